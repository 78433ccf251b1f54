"""Extraction from hand-written pages, including malformed ones.

All pages here are made up for the test; they follow the archive's layout.
"""

from __future__ import annotations

import datetime as dt
import time
from html.parser import HTMLParser

from hoopcast import schemas
from hoopcast.operators import box as BX
from hoopcast.operators import pages as PG
from hoopcast.plans import jobs
from hoopcast.sources.html import _parse, _Tables, page_rows
from hoopcast.storage import written

HOST = "https://mirror.test"
T0 = dt.datetime(2017, 4, 1, 12, 0, 0)


def page(body: str) -> str:
    return ('<!DOCTYPE html><html><head><title>t</title></head><body><div id="wrap">'
            f'<div id="header"><a href="/cbb/">Home</a></div><div id="page_content">{body}</div></div></body></html>')


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.WEB_PAGES)


def sched_row(n, date, cells_before_opp, opp, scores, layout_new):
    date_cell = f'<td><a href="/cbb/boxscores/{date}-home.html">{date}</a></td>' if date else "<td>Sat</td>"
    opp_cell = f'<td><a href="/cbb/schools/{opp}/2017.html">{opp}</a></td>' if opp else "<td>Exhibition U</td>"
    s1, s2 = scores
    if layout_new:
        return (f"<tr><td>{n}</td>{date_cell}<td>7 pm</td><td></td>{cells_before_opp}{opp_cell}<td></td><td>W</td>"
                f"<td>{s1}</td><td>{s2}</td><td></td></tr>")
    return f"<tr><td>{n}</td>{date_cell}{cells_before_opp}{opp_cell}<td></td><td>W</td><td>{s1}</td><td>{s2}</td></tr>"


def test_schedule_both_layouts_and_rejects(spark):
    new_rows = "".join([
        sched_row(1, "2016-11-10", "<td>REG</td><td></td>", "beta", (70, 60), True),
        sched_row(2, "2016-11-12", "<td>REG</td><td>@</td>", "gamma", (55, 66), True),
        '<tr class="no_ranker thead"><th>G</th></tr>',
        sched_row(3, "2016-11-15", "<td>REG</td><td>N</td>", None, (80, 40), True),
        sched_row(4, "2016-11-18", "<td>NCAA</td><td>N</td>", "delta", ("", ""), True),
        sched_row(5, None, "<td>REG</td><td></td>", "beta", (71, 61), True),
    ])
    old_rows = sched_row(1, "2013-11-09", "<td>REG</td><td>@</td>", "beta", (62, 64), False)
    rows = [
        (f"{HOST}/cbb/schools/alpha/2017-schedule.html",
         page(f'<table id="schedule"><tbody>{new_rows}</tbody></table>'), T0),
        (f"{HOST}/cbb/schools/alpha/2014-schedule.html",
         page(f'<table id="schedule"><tbody>{old_rows}</tbody></table>'), T0),
        (f"{HOST}/cbb/schools/alpha/2014-schedule.html", page("<table id='schedule'><tbody></tbody></table>"),
         T0 - dt.timedelta(days=90)),
    ]
    games, rejects = PG.schedule_games(pages_df(spark, rows))
    got = sorted(tuple(r) for r in games.collect())
    assert got == [
        (2014, dt.date(2013, 11, 9), "alpha", "beta", 62, 64, "REG", "A"),
        (2017, dt.date(2016, 11, 10), "alpha", "beta", 70, 60, "REG", "H"),
        (2017, dt.date(2016, 11, 12), "alpha", "gamma", 55, 66, "REG", "A"),
    ]
    assert sorted(r.reason for r in rejects.collect()) == ["no_date", "no_score"]


def team_row(label, values):
    return f"<tr><th>{label}</th>" + "".join(f"<td>{v}</td>" for v in values) + "</tr>"


TEAM = [16, 3250, 356, 911, ".391", 254, 592, ".429", 102, 319, ".320", 222, 326, ".681", 124, 362, 486, 184,
        108, 61, 220, 260, 1036, "64.8"]


def test_team_totals_need_48_values(spark):
    good = team_row("Team", TEAM) + team_row("Rank", range(24)) + team_row("Opponent", TEAM) + team_row("Rank", range(24))
    blank = team_row("Team", TEAM[:5] + [""] + TEAM[6:]) + team_row("Rank", range(24)) + team_row("Opponent", TEAM)
    rows = [
        (f"{HOST}/cbb/schools/alpha/2017.html", page(f'<table id="team_stats_conf"><tbody>{good}</tbody></table>'), T0),
        (f"{HOST}/cbb/schools/beta/2017.html", page(f'<table id="team_stats_conf"><tbody>{blank}</tbody></table>'), T0),
        (f"{HOST}/cbb/schools/gamma/2017.html", page("<h1>404 error</h1>"), T0),
    ]
    totals, rejects = PG.page_team_totals(pages_df(spark, rows))
    out = totals.collect()
    assert len(out) == 1
    r = out[0]
    assert (r.season, r.id, r.g, r.fgp, r.ptsg, r.opp_pts) == (2017, "alpha", 16, 0.391, 64.8, 1036)
    assert [(x.url.split("/")[-2], x.reason) for x in rejects.collect()] == [("beta", "team_values")]


def test_player_averages_blank_reads_zero(spark):
    vals = ["4"] + ["1.5"] * 3 + [""] + ["2.0"] * 16
    row = ('<tr><th>1</th><td><a href="/cbb/players/jo-ann-1.html">Jo</a></td><td>FR</td>'
           + "".join(f"<td>{v}</td>" for v in vals) + "</tr>")
    nolink = "<tr><th>2</th><td>Walk On</td><td>FR</td>" + "".join(f"<td>{v}</td>" for v in vals) + "</tr>"
    rows = [(f"{HOST}/cbb/schools/alpha/2016.html",
             page(f'<table id="per_game_conf"><tbody>{row}{nolink}</tbody></table>'), T0)]
    players, rejects = PG.page_player_averages(pages_df(spark, rows))
    p = players.first()
    assert (p.season, p.schoolid, p.playerid, p.g, p.mp, p.fgp, p.twp) == (2016, "alpha", "jo-ann-1", 4, 1.5, 0.0, 2.0)
    assert [r.reason for r in rejects.collect()] == ["no_player_link"]


def test_index_links_and_next_pages(spark):
    def index(m, d, y, prev, nxt, finals):
        links = "".join(f'<a href="/cbb/boxscores/{g}.html">Final</a>' for g in finals)
        return page(f'<a href="/cbb/boxscores/index.cgi?month={prev[0]}&amp;day={prev[1]}&amp;year={prev[2]}">Prev</a>'
                    f'<a href="/cbb/boxscores/index.cgi?month={nxt[0]}&amp;day={nxt[1]}&amp;year={nxt[2]}">Next</a>'
                    f'<div class="game_summaries">{links}</div>')
    rows = [
        (f"{HOST}/cbb/boxscores/index.cgi?month=12&day=7&year=2016",
         index(12, 7, 2016, (12, 6, 2016), (12, 8, 2016), ["2016-12-07-alpha", "2016-12-07-beta"]), T0),
        (f"{HOST}/cbb/boxscores/index.cgi?month=12&day=7&year=2016",
         index(12, 7, 2016, (12, 6, 2016), (12, 8, 2016), ["2016-12-07-alpha"]), T0 - dt.timedelta(days=1)),
        (f"{HOST}/cbb/boxscores/index.cgi?month=4&day=30&year=2016",
         index(4, 30, 2016, (4, 29, 2016), (5, 1, 2016), []), T0),
        (f"{HOST}/cbb/boxscores/index.cgi?month=4&day=30&year=2017",
         index(4, 30, 2017, (4, 29, 2017), (5, 1, 2017), []), T0),
    ]
    pg = pages_df(spark, rows)
    links = sorted(tuple(r) for r in PG.box_links(pg).collect())
    assert links == [
        (2017, "2016-12-07-alpha", "2016_2017", f"{HOST}/cbb/boxscores/2016-12-07-alpha.html"),
        (2017, "2016-12-07-beta", "2016_2017", f"{HOST}/cbb/boxscores/2016-12-07-beta.html"),
    ]
    nxt = {r.url: r.next_url for r in PG.next_index_pages(pg, end=2017).collect()}
    assert nxt == {
        f"{HOST}/cbb/boxscores/index.cgi?month=12&day=7&year=2016": f"{HOST}/cbb/boxscores/index.cgi?month=12&day=8&year=2016",
        f"{HOST}/cbb/boxscores/index.cgi?month=4&day=30&year=2016": f"{HOST}/cbb/boxscores/index.cgi?month=11&day=1&year=2016",
    }


def box_table(school, totals):
    head = ('<thead><tr class="over_header"><th colspan="3">Basic</th></tr><tr><th>Starters</th>'
            + "".join(f"<th>{h}</th>" for h in schemas.BOX_STATS) + "</tr></thead>")
    player = ('<tr><td><a href="/cbb/players/x-1.html">Zoë Ñ</a></td>' + "".join("<td>1</td>" for _ in range(21))
              + "<td></td></tr>")
    sub = '<tr class="thead"><th>Reserves</th>' + "".join(f"<th>{h}</th>" for h in schemas.BOX_STATS) + "</tr>"
    foot = "<tfoot><tr><td>School Totals</td>" + "".join(f"<td>{v}</td>" for v in totals) + "</tr></tfoot>"
    return (f'<table class="sortable stats_table" id="{school}"><tbody></tbody>{head}<tbody>{player}{sub}{player}</tbody>'
            f'{foot}</table><table class="sortable stats_table" id="{school}_advanced"><tbody><tr><td>x</td></tr>'
            "</tbody></table>")


def test_box_page_renders_a_document_that_parses_back(spark):
    t1 = [200, 25, 54, ".463", 18, 34, ".529", 7, 20, ".350", 13, 18, ".722", 10, 24, 34, 14, 6, 3, 11, 16, 70]
    t2 = [200, 23, 55, ".418", 17, 37, ".459", 6, 18, ".333", 12, 16, ".750", 9, 22, 31, 11, 5, 2, 13, 18, 64]
    rows = [
        (f"{HOST}/cbb/boxscores/2016-12-07-alpha.html", page(box_table("beta", t1) + box_table("alpha", t2)), T0),
        (f"{HOST}/cbb/boxscores/2016-12-08-alpha.html", page(box_table("beta", t1)), T0),
    ]
    box_rows, rejects = PG.page_box_rows(pages_df(spark, rows))
    kinds = [r.kind for r in box_rows.filter("side = 0").orderBy("row_index").collect()]
    assert kinds == ["header", "player", "subheader", "player", "totals"]
    first_player = box_rows.filter("side = 0 AND row_index = 1").first().cells
    assert first_player[0] == "Zoë Ñ" and first_player[-1] == "0"
    assert [(r.url.split("/")[-1], r.reason) for r in rejects.collect()] == [("2016-12-08-alpha.html", "box_tables")]
    docs = PG.page_box_documents(box_rows)
    doc = docs.first()
    assert doc.path == "2016_2017/2016-12-07-alpha"
    assert doc.text.split("\n")[0] == "beta" and doc.text.split("\n")[1].startswith("Starters, mp, fg")
    totals = {r.schoolid: r for r in BX.box_totals(docs).collect()}
    assert totals["beta"].pts == 70.0 and totals["beta"].fgp == 0.463 and totals["alpha"].side == 1
    assert totals["alpha"].pts == 64.0 and totals["alpha"].season == 2017


def test_rows_of_a_box_page_are_shuffled_once_and_once_as_documents(spark):
    # Made-up tables: one with repeated headers and footers, one without rows, and an older page of the same game on another host.
    head = '<thead><tr class="over_header"><th>Basic</th></tr><tr><th>Starters</th><th></th></tr><tr><th>again</th></tr></thead>'
    full = f'<table class="sortable" id="a">{head}<tbody><tr><td>P</td><td></td></tr></tbody><tfoot><tr><td>School Totals</td></tr><tr><td>x</td></tr></tfoot></table>'
    body = page(full + '<table class="sortable" id="b"></table>')
    game = "/cbb/boxscores/2016-12-07-alpha.html"
    pages = pages_df(spark, [(HOST + game, body, T0), (HOST + game, body, T0), ("https://other.test" + game, page(full + full), T0 - dt.timedelta(days=1)),
                             (f"{HOST}/cbb/boxscores/2016-12-08-alpha.html", page(full * 3), T0)])
    records = written(page_rows(PG.latest_pages(pages), every_page=True), "test_page_rows")
    rows, rejects = PG.box_rows_from(records, PG.latest_games(records))
    assert [tuple(r) for r in rows.orderBy("side", "row_index").select("side", "schoolid", "row_index", "kind", "cells").collect()] == [
        (0, "a", 0, "header", ["Starters", ""]), (0, "a", 1, "player", ["P", "0"]), (0, "a", 2, "totals", ["School Totals"])]
    assert [r.url for r in rejects.collect()] == [f"{HOST}/cbb/boxscores/2016-12-08-alpha.html"]
    docs = PG.page_box_documents(rows)
    # Two of the exchanges only choose each game's latest page, by its url and time.
    assert docs._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4
    assert [r.text for r in docs.collect()] == ["a\nStarters, \nP, 0\nSchool Totals"]


def test_box_document_rejects(spark):
    good = "a\nStarters, MP\nSchool Totals, " + ", ".join(["1"] * 22)
    rows = [
        ("2015_2016/2016-01-05-a", "", T0),
        ("2015_2016/2016-01-06-a", good + "\nb\nStarters, MP\nPlayer, 1", T0),
        ("2015_2016/2016-01-07-a", good + "\nb\nSchool Totals, " + ", ".join(["1"] * 21), T0),
        ("2015_2016/2016-01-08-a", good, T0),
        ("2015_2016/2016-01-09-a", good + "\nb\nSchool Totals, " + ", ".join(["2"] * 22), T0),
    ]
    parsed = BX.parse_box_documents(spark.createDataFrame(rows, schemas.BOX_DOCUMENTS))
    reasons = {r.path[-12:]: r.reason for r in parsed.collect()}
    assert reasons == {"2016-01-05-a": "empty_text", "2016-01-06-a": "box_totals", "2016-01-07-a": "box_totals",
                       "2016-01-08-a": "box_schools", "2016-01-09-a": None}
    rows_out = BX.box_totals_from_parsed(parsed).collect()
    assert sorted((r.schoolid, r.side, r.pts) for r in rows_out) == [("a", 0, 1.0), ("b", 1, 2.0)]


def test_latest_fetch_wins_and_links_are_typed(spark):
    school = page('<table id="basic_school_stats"><tbody><tr><td><a href="/cbb/schools/beta/2016.html">B</a>'
                  '</td></tr><tr class=" thead"><td><a href="/cbb/schools/zeta/2016.html">Z</a></td></tr>'
                  '<tr><td><a href="/cbb/schools/beta/2016.html">B2</a><a href="/cbb/players/p-2.html">P</a>'
                  '</td></tr></tbody></table>')
    rows = [
        (f"{HOST}/cbb/seasons/2016-school-stats.html", school, T0),
        (f"{HOST}/cbb/seasons/2016-school-stats.html", page("<h1>early</h1>"), T0 - dt.timedelta(days=3)),
        (f"{HOST}/cbb/seasons/2015-school-stats.html", page("<h1>404 error</h1>"), T0),
    ]
    pg = pages_df(spark, rows)
    sl = [tuple(r) for r in PG.school_links(pg).collect()]
    assert sl == [(2016, "beta", f"{HOST}/cbb/schools/beta/2016.html", f"{HOST}/cbb/schools/beta/2016-schedule.html")]
    links = PG.page_links(pg).orderBy("ordinal").collect()
    missing = f"{HOST}/cbb/seasons/2015-school-stats.html"
    assert [(r.kind, r.href) for r in links if r.url == missing] == [("other", "/cbb/")]
    assert [(r.kind, r.target_id) for r in links if r.url != missing] == [
        ("other", None), ("school", "beta"), ("school", "zeta"), ("school", "beta"), ("player", "p-2")]
    latest = {r.url: r.n_fetches for r in PG.latest_pages(pg).collect()}
    assert latest[f"{HOST}/cbb/seasons/2016-school-stats.html"] == 2


# Made-up fragments: comments inside cells, self-closing cells, escaped links,
# script text with '<', unclosed rows and a truncated trailing tag.
ODD_HTML = [
    '<table id="t"><tr><td>a &amp; b<!-- c -->d</td><td/><td><a href="/x?a=1&amp;b=2">Final</a></td></tr></table>',
    '<div id=page_content><a href=/p>Prev</a><script>if (a<b) {}</script><a href="/n">Next',
    '<table class="sortable" id="s"><thead><tr><th>x</th></tr><tbody><tr class=" thead"><td>1<td>2</table>tail <b',
    "<TABLE ID='u'><TR><TD CLASS=x>&eacute;t&#233;</TD></TR></TABLE>",
    "",
]


def test_plain_tags_are_read_as_any_others(monkeypatch):
    class Slow(_Tables):
        parse_starttag, parse_endtag, updatepos = HTMLParser.parse_starttag, HTMLParser.parse_endtag, HTMLParser.updatepos

    def read(parser, html):
        parser.feed(html)
        parser.finish()
        return parser.rows, parser.anchors

    odd = ["<script>a</td><td></script ><table><td>1</td><!-- <td>2</td> --><td >3</TD><td title='</td>'>4</td x></table>",
           "<style><tr></tr></style><table><tr><td>5<td/>6</table></table></td><a href=/x>y</a", "<table><tr><td>7</td", "<table><tr><td", "<title><td></title>"]
    table = '<table id="t">' + "<tr><td>1</td><td>2</td></tr>\n" * 20 + "</table>"
    for html in [*ODD_HTML, *odd, "".join(ODD_HTML + odd), page(table)]:
        assert read(_Tables(), html) == read(Slow(), html)
    searched, search = [], HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: searched.append(i) or search(self, i))
    assert len(read(_Tables(), table)[0]) == 21 and len(searched) == 1


def test_stray_quotes_and_unclosed_links_lose_nothing():
    page = _parse("<table><tr><td title=it's>1</td><td>2</td></tr></table><a href=/x>one <a href=/y>two</a>")
    assert [[c["texts"] for c in row[6]] for row in page.rows if row[4] == 0] == [[["1"], ["2"]]]
    assert [(a[0], a[1]) for a in page.anchors] == [("/x", "one "), ("/y", "two")]


def test_time_grows_linearly_on_unclosed_quotes():
    def seconds(copies):
        start = time.perf_counter()
        _parse('<a href="x <b>' * copies)
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(40_000) < 12 * seconds(10_000) + 0.5


def test_box_pages_are_parsed_once_for_their_documents(spark, scratch, monkeypatch):
    # Two made-up school tables on one made-up page.
    table = '<table id="{0}" class="sortable stats_table"><thead><tr><th>Starters</th></tr></thead><tbody><tr><td>A. Player</td></tr></tbody></table>'
    body = table.format("home-u") + table.format("away-u")
    pages_df(spark, [(f"{HOST}/cbb/boxscores/2017-01-02-home-u.html", page(body), T0)]).write.parquet(f"{scratch}/web_pages.parquet")
    plans, stored = [], jobs.written

    def noted(df, job):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return stored(df, job)

    monkeypatch.setattr(jobs, "written", noted)
    jobs.page_box_documents(spark, scratch, store=f"{scratch}/store")
    assert sum(plan.count("MapInPandas") for plan in plans) == 1
