"""The order of a crawl, over made-up chains of pages."""

from __future__ import annotations

import datetime as dt
import random

from hoopcast import schemas
from hoopcast.operators.crawl import crawl_order, follow_chains, pages_to_fetch

INDEX = "https://mirror.test/cbb/boxscores/index.cgi"
T0 = dt.datetime(2017, 4, 1)


def follow(links):
    """Place and last url of every page, one step at a time."""
    out = {}
    for url in links:
        seen, at = [url], links[url]
        while at is not None and at not in seen:
            seen.append(at)
            at = links[at]
        out[url] = [0, None if at is not None else seen[-1]]
    for url in links:
        at, steps = links[url], 1
        while at is not None and steps <= len(links):
            out[at][0] = max(out[at][0], steps)
            at, steps = links[at], steps + 1
    for url in links:
        at = links[url]
        for _ in links:
            at = links.get(at) if at != url else at
        if at == url:
            out[url][0] = None
    return out


def check(spark, links):
    rows = follow_chains(spark.createDataFrame(list(links.items()), "url string, next_url string"))
    assert {r.url: [r.place, r.last_url] for r in rows.collect()} == follow(links)


def test_chains_of_any_length_that_meet_or_loop(spark):
    long = {f"p{i}": f"p{i + 1}" for i in range(200)} | {"p200": None}
    check(spark, long | {"q": "p150", "r": "q", "x": "y", "y": "z", "z": "y", "w": "x", "self": "self", "alone": None})
    draw = random.Random(3)
    for size in (1, 2, 30):
        names = [f"n{i}" for i in range(size)]
        check(spark, {n: draw.choice([*names, None]) for n in names})


def day(month, number, year):
    return f"{INDEX}?month={month}&day={number}&year={year}"


def index_page(*linked):
    return '<div id="page_content">' + "".join(f'<a href="{x.removeprefix("https://mirror.test").replace("&", "&amp;")}">Day</a>' for x in linked) + "</div>"


def test_index_pages_in_the_order_of_the_crawl(spark):
    a, b, c, d, e = day(12, 1, 2016), day(12, 2, 2016), day(12, 3, 2016), day(12, 4, 2016), day(5, 1, 2016)
    pages = [
        (a, index_page(c, b), T0), (a, index_page(d), T0 - dt.timedelta(days=1)), (b, index_page(c), T0), (d, index_page(c), T0),
        (e, index_page(day(5, 2, 2016)), T0), (day(1, 1, 2016), "<h1>page not found</h1>", T0), ("https://mirror.test/cbb/", index_page(a), T0),
    ]
    found = {r.url: (r.stored, r.next_url, r.place, r.last_url) for r in crawl_order(spark.createDataFrame(pages, schemas.WEB_PAGES)).collect()}
    november = day(11, 1, 2016)
    assert found == {
        a: (True, b, 0, c), b: (True, c, 1, c), d: (True, c, 0, c), c: (False, None, 2, c),
        e: (True, november, 0, november), november: (False, None, 1, november), day(1, 1, 2016): (True, None, 0, day(1, 1, 2016)),
    }


def test_pages_still_to_fetch(spark):
    site, day1, day2 = "https://mirror.test", day(12, 1, 2016), day(12, 2, 2016)
    schools = "".join(f'<tr><td><a href="/cbb/schools/{s}/2017.html">{s}</a></td></tr>' for s in "abcd")
    finals = "".join(f'<a href="/cbb/boxscores/2016-12-01-{s}.html">Final</a>' for s in "abcd")
    school_table = '<table class="sortable" id="{}"><tbody><tr><td>1</td></tr></tbody></table>'
    lost = "<h1>page not found</h1>"
    early = T0 - dt.timedelta(days=1)
    web = [
        (f"{site}/cbb/seasons/2017-school-stats.html", f'<table id="basic_school_stats"><tbody>{schools}</tbody></table>', T0),
        (day1, index_page(day2) + finals, T0), (day2, lost, T0),
        # School a has its pages; b had a schedule, which an error page replaced; c has one table of two.
        (f"{site}/cbb/schools/a/2017-schedule.html", school_table.format("schedule"), T0),
        (f"{site}/cbb/schools/a/2017.html", school_table.format("team_stats_conf") + school_table.format("per_game_conf"), T0),
        (f"{site}/cbb/schools/b/2017-schedule.html", school_table.format("schedule"), early), (f"{site}/cbb/schools/b/2017-schedule.html", lost, T0),
        (f"{site}/cbb/schools/c/2017.html", school_table.format("team_stats_conf"), T0),
        # The game at a is held, that at b lacks a school, that at c is stored.
        (f"{site}/cbb/boxscores/2016-12-01-a.html", school_table.format("a") + school_table.format("b"), T0),
        (f"{site}/cbb/boxscores/2016-12-01-b.html", school_table.format("a") + school_table.format("a_advanced"), T0),
    ]
    games = spark.createDataFrame([(2017, dt.date(2016, 12, 1), "c", "d", 1, 2, "REG", "H")], schemas.GAMES)
    totals = spark.createDataFrame([(2017, "d"), (2017, "c")], "season int, id string")
    players = spark.createDataFrame([(2017, "d"), (2017, "d"), (2016, "c")], "season int, schoolid string")
    docs = spark.createDataFrame([("2016_2017/2016-12-01-c", "", T0)], schemas.BOX_DOCUMENTS)
    found = pages_to_fetch(spark.createDataFrame(web, schemas.WEB_PAGES), games, totals, players, docs)
    assert sorted((r.kind, r.url.removeprefix(site), r.season) for r in found.collect()) == [
        ("box", "/cbb/boxscores/2016-12-01-b.html", 2017), ("box", "/cbb/boxscores/2016-12-01-d.html", 2017),
        ("index", day2.removeprefix(site), 2017),
        ("schedule", "/cbb/schools/b/2017-schedule.html", 2017), ("schedule", "/cbb/schools/d/2017-schedule.html", 2017),
        ("school", "/cbb/schools/b/2017.html", 2017), ("school", "/cbb/schools/c/2017.html", 2017),
    ]
