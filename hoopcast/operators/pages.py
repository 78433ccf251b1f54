"""Extraction jobs over stored web pages.

Pages are kept as fetched: a URL may be fetched several times, and only its
latest fetch counts (``latest_pages``).  The kind of a page follows from its
URL path; each kind names the table it must hold.  Extraction rules are
column expressions over the generic records of ``hoopcast.sources.html``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.functions.columns import (
    date_from_name,
    game_id_from_href,
    last_segment,
    number,
    player_id_from_href,
    resolve_href,
    school_id_from_href,
    season_folder,
    season_from_month_year,
    url_origin,
    url_path,
    venue_code,
)
from hoopcast.sources.html import page_anchors, page_rows

SEASON_INDEX = r"^/cbb/seasons/(\d+)-school-stats\.html$"
SCHEDULE = r"^/cbb/schools/([^/]+)/(\d+)-schedule\.html$"
SCHOOL = r"^/cbb/schools/([^/]+)/(\d+)\.html$"
DAY_INDEX = r"^/cbb/boxscores/index\.cgi$"
BOX_SCORE = r"^/cbb/boxscores/([^/]+)\.html$"
PLAYER = r"^/cbb/players/([^/]+)\.html$"

# The layout of schedule tables changed after season 2014: cell positions of
# (type, venue, opponent, own score, opponent score); the date is cell 1 in both.
OLD_SCHEDULE_CELLS = (2, 3, 4, 7, 8)
NEW_SCHEDULE_CELLS = (4, 5, 6, 9, 10)
LAST_OLD_LAYOUT_SEASON = 2014


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of every URL (ties: greatest html) and its fetch count."""
    agg = pages.groupBy("url").agg(
        F.max(F.struct("fetched_at", "html")).alias("_last"), F.count(F.lit(1)).alias("n_fetches"))
    return agg.select("url", F.col("_last.html").alias("html"), F.col("_last.fetched_at").alias("fetched_at"),
                      "n_fetches")


def page_kind(url) -> F.Column:
    """season_index, schedule, school, day_index, box_score or other, from the URL path."""
    p = url_path(url)
    return (
        F.when(p.rlike(SEASON_INDEX), "season_index")
        .when(p.rlike(SCHEDULE), "schedule")
        .when(p.rlike(SCHOOL), "school")
        .when(p.rlike(DAY_INDEX), "day_index")
        .when(p.rlike(BOX_SCORE), "box_score")
        .otherwise("other")
    )


def pages_of_kind(pages: DataFrame, kind: str) -> DataFrame:
    """Latest fetches of the pages of one kind."""
    return latest_pages(pages).filter(page_kind("url") == kind).select("url", "fetched_at", "html")


def page_seasons(pages: DataFrame) -> DataFrame:
    """Every distinct URL with its path and the season spelled by the path's digits."""
    urls = pages.select("url").distinct()
    path = F.try_parse_url("url", F.lit("PATH"))
    digits = F.nullif(F.regexp_replace(path, r"[^0-9]", ""), F.lit(""))
    return urls.select("url", path.alias("path"), digits.try_cast("bigint").alias("season"))


def _texts0(cell) -> F.Column:
    return F.get(cell["texts"], 0)


def _cell(cells, i: int | F.Column) -> F.Column:
    return F.get(cells, i if isinstance(i, F.Column) else F.lit(i))


def _is_school_table(t_id, t_class) -> F.Column:
    return (
        F.coalesce(F.array_contains(F.split(F.coalesce(t_class, F.lit("")), r"\s+"), "sortable"), F.lit(False))
        & t_id.isNotNull() & ~t_id.contains("_advanced")
    )


# ---------------------------------------------------------------- season index pages

def school_links(pages: DataFrame, begin: int | None = None, end: int | None = None) -> DataFrame:
    """Every school of each season from the season index pages, with page URLs.

    One row per (season, schoolid); when a school is linked more than once the
    first link in page order gives the URLs.
    """
    idx = pages_of_kind(pages, "season_index").withColumn(
        "season", F.regexp_extract(url_path("url"), SEASON_INDEX, 1).cast("int"))
    if begin is not None:
        idx = idx.filter(F.col("season") >= begin)
    if end is not None:
        idx = idx.filter(F.col("season") <= end)
    rows = page_rows(idx.select("url", "fetched_at", "html")).filter(
        (F.col("t_id") == "basic_school_stats") & (F.col("section") == "tbody")
        & ~F.coalesce(F.col("r_class").contains(" thead"), F.lit(False)))
    rows = rows.join(idx.select("url", "season"), "url")
    cells = rows.select("url", "season", "r_ord", F.posexplode("cells").alias("c_ord", "cell"))
    links = cells.select("url", "season", "r_ord", "c_ord", F.posexplode("cell.hrefs").alias("h_ord", "href"))
    links = links.filter(url_path("href").rlike(SCHOOL))
    school_url = F.concat(url_origin("url"), url_path("href"))
    links = links.select(
        "season", school_id_from_href("href").alias("schoolid"),
        F.struct("url", "r_ord", "c_ord", "h_ord", school_url.alias("school_url")).alias("_k"))
    first = links.groupBy("season", "schoolid").agg(F.min("_k").alias("_k"))
    return first.select(
        "season", "schoolid", F.col("_k.school_url").alias("school_url"),
        F.regexp_replace("_k.school_url", r"\.html$", "-schedule.html").alias("schedule_url"))


# ---------------------------------------------------------------- schedule pages

def _schedule_rows(pages: DataFrame) -> DataFrame:
    """Schedule rows with a reject ``reason`` from the latest fetch of each schedule page."""
    return schedule_rows_from(page_rows(pages_of_kind(pages, "schedule")))


def schedule_rows_from(parsed: DataFrame) -> DataFrame:
    """Schedule rows with a reject ``reason`` from parsed page records."""
    rows = parsed.filter(
        (F.col("t_id") == "schedule") & (F.col("section") == "tbody") & (page_kind("url") == "schedule")
        & ~F.coalesce(F.col("r_class").contains("no_ranker thead"), F.lit(False)))
    p = url_path("url")
    rows = rows.select(
        "url", "fetched_at", "r_ord", "cells",
        F.regexp_extract(p, SCHEDULE, 1).alias("id1"),
        F.regexp_extract(p, SCHEDULE, 2).cast("int").alias("season"),
    )
    old = F.col("season") <= LAST_OLD_LAYOUT_SEASON

    def pos(k: int) -> F.Column:
        return F.when(old, F.lit(OLD_SCHEDULE_CELLS[k])).otherwise(F.lit(NEW_SCHEDULE_CELLS[k]))

    cells = F.col("cells")
    date_href = F.get(_cell(cells, 1)["hrefs"], 0)
    opp_href = F.get(_cell(cells, pos(2))["hrefs"], 0)
    s1 = _texts0(_cell(cells, pos(3)))
    s2 = _texts0(_cell(cells, pos(4)))
    integer = r"^\s*-?\d+\s*$"
    reason = (
        F.when(~F.coalesce(s1.rlike(integer) & s2.rlike(integer), F.lit(False)), "no_score")
        .when(date_href.isNull(), "no_date")
    )
    date = F.try_to_date(F.substring(last_segment(url_path(date_href)), 1, 10), "yyyy-MM-dd")
    reason = F.when(reason.isNull() & date.isNull(), "no_date").otherwise(reason)
    return rows.filter(opp_href.isNotNull()).select(
        "url", "fetched_at", "r_ord", "season", date.alias("date"), "id1",
        school_id_from_href(opp_href).alias("id2"),
        F.trim(s1).try_cast("int").alias("score1"), F.trim(s2).try_cast("int").alias("score2"),
        _texts0(_cell(cells, pos(0))).alias("type"),
        venue_code(_texts0(_cell(cells, pos(1)))).alias("field"),
        reason.alias("reason"),
    )


def schedule_games(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Game rows from schedule pages, in the games layout, and the rejected rows.

    Rows without a linked opponent (exhibitions) are not games and are
    skipped; rows with a blank or non-integer score or an unlinked date are
    rejected with (url, r_ord, reason) while the rest of the page counts.
    """
    rows = _schedule_rows(pages)
    games = rows.filter(F.col("reason").isNull()).select(*schemas.GAME_COLUMNS)
    rejects = rows.filter(F.col("reason").isNotNull()).select("url", "r_ord", "reason")
    return games, rejects


# ---------------------------------------------------------------- school pages

def page_team_totals(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conference totals from school pages, and (url, reason) of rejected pages."""
    return team_totals_from(page_rows(pages_of_kind(pages, "school")))


def team_totals_from(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conference totals from parsed school-page records, and rejected pages.

    Body rows 0 (team) and 2 (opponents) of ``team_stats_conf`` less their
    label cell must give exactly 48 text values that all parse; a blank cell
    has no text, so such a page is rejected rather than misaligned.  Pages
    without the table yield nothing.  One aggregation per page.
    """
    rows = parsed.filter((F.col("t_id") == "team_stats_conf") & (page_kind("url") == "school"))
    vals = F.flatten(F.transform(F.slice("cells", F.lit(2), F.size("cells")), lambda c: c["texts"]))
    body = F.col("section") == "tbody"
    per_page = rows.groupBy("url").agg(
        F.max(F.when(body & (F.col("r_ord") == 0), vals)).alias("_team"),
        F.max(F.when(body & (F.col("r_ord") == 2), vals)).alias("_opp"))
    p = url_path("url")
    empty = F.array().cast("array<string>")
    per_page = per_page.select(
        "url", F.regexp_extract(p, SCHOOL, 1).alias("_id"), F.regexp_extract(p, SCHOOL, 2).cast("int").alias("_season"),
        F.concat(F.coalesce("_team", empty), F.coalesce("_opp", empty)).alias("_v"))
    parsed_values = []
    for i, name in enumerate(schemas.TEAM_VALUE_COLUMNS):
        typ = schemas.TEAM_TOTALS[name].dataType.simpleString()
        v = F.trim(F.get(F.col("_v"), i))
        if typ == "int":
            parsed_values.append(F.when(v.rlike(r"^-?\d+$"), v.try_cast("int")).alias(name))
        else:
            parsed_values.append(number(v).alias(name))
    out = per_page.select("url", F.col("_season").alias("season"), F.col("_id").alias("id"),
                          F.size("_v").alias("_n"), *parsed_values)
    parses = reduce(lambda a, b: a & b, [F.col(name).isNotNull() for name in schemas.TEAM_VALUE_COLUMNS])
    reason = F.when(F.col("_n") != len(schemas.TEAM_VALUE_COLUMNS), "team_values").when(~parses, "bad_value")
    totals = out.filter(reason.isNull()).select("season", "id", *schemas.TEAM_VALUE_COLUMNS)
    rejects = out.filter(reason.isNotNull()).select("url", reason.alias("reason"))
    return totals, rejects


PLAYER_COLUMNS = ["season", "schoolid", "playerid", "g"] + schemas.PLAYER_STATS


def page_player_averages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-game player averages from school pages, and (url, r_ord, reason) rejects."""
    return player_averages_from(page_rows(pages_of_kind(pages, "school")))


def player_averages_from(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-game player averages from parsed school-page records, and rejects.

    One row per body row of ``per_game_conf``: the player id from the row's
    first link, then the data cells from the third on (g and 20 averages),
    a cell without text read as 0.
    """
    rows = parsed.filter((F.col("t_id") == "per_game_conf") & (F.col("section") == "tbody")
                         & (page_kind("url") == "school"))
    p = url_path("url")
    first_link = F.get(F.flatten(F.transform("cells", lambda c: c["hrefs"])), 0)
    data = F.slice(F.filter("cells", lambda c: c["tag"] == "td"), F.lit(3), F.size("cells"))
    texts = F.transform(data, lambda c: F.coalesce(F.get(c["texts"], 0), F.lit("0")))
    staged = rows.select("url", "r_ord", F.regexp_extract(p, SCHOOL, 2).cast("int").alias("season"),
                         F.regexp_extract(p, SCHOOL, 1).alias("schoolid"),
                         first_link.alias("_link"), texts.alias("_t"))
    staged = staged.withColumn("_x", F.transform("_t", lambda t: number(F.trim(t))))
    g = F.get(F.col("_x"), 0)
    bad_values = (
        (F.size("_x") != 1 + len(schemas.PLAYER_STATS)) | F.exists("_x", lambda x: x.isNull()) | (g != F.floor(g))
    )
    staged = staged.withColumn("reason", F.when(F.col("_link").isNull(), "no_player_link").when(bad_values, "bad_value"))
    players = staged.filter(F.col("reason").isNull()).select(
        "season", "schoolid", player_id_from_href("_link").alias("playerid"), g.cast("int").alias("g"),
        *[F.get(F.col("_x"), i + 1).alias(c) for i, c in enumerate(schemas.PLAYER_STATS)])
    rejects = staged.filter(F.col("reason").isNotNull()).select("url", "r_ord", "reason")
    return players, rejects


# ---------------------------------------------------------------- daily index pages

def _query(url, key: str) -> F.Column:
    return F.try_parse_url(url, F.lit("QUERY"), F.lit(key)).try_cast("int")


def _index_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(url_path("url").rlike(DAY_INDEX)).filter(
        _query("url", "month").isNotNull() & _query("url", "day").isNotNull() & _query("url", "year").isNotNull())


def box_links(pages: DataFrame) -> DataFrame:
    """Finished box-score pages linked from daily index pages, one per (season, game_id).

    Every fetch of every index page contributes; the same game linked many
    times gives one row.
    """
    idx = _index_pages(pages).select("url", "fetched_at", "html").distinct()
    anchors = page_anchors(idx).filter(F.col("text") == "Final")
    season = season_from_month_year(_query("url", "month"), _query("url", "year"))
    links = anchors.select(season.alias("season"), game_id_from_href("href").alias("game_id"),
                           F.concat(url_origin("url"), F.col("href")).alias("link"))
    one = links.groupBy("season", "game_id").agg(F.min("link").alias("url"))
    return one.select("season", "game_id", season_folder("season").alias("folder"), "url")


SEASON_MONTHS = (11, 12, 1, 2, 3, 4)


def day_links(pages: DataFrame) -> DataFrame:
    """Every daily index page (url) by its latest fetch, with ``day_url``, the last link to another day.

    That is the last link directly under ``div#page_content`` with a month, day
    and year query; null where there is none.
    """
    idx = latest_pages(_index_pages(pages)).select("url", "fetched_at", "html")
    anchors = page_anchors(idx).filter((F.col("parent_tag") == "div") & (F.col("parent_id") == "page_content"))
    absolute = resolve_href("url", "href")
    anchors = anchors.withColumn("_abs", absolute).filter(
        _query("_abs", "month").isNotNull() & _query("_abs", "day").isNotNull() & _query("_abs", "year").isNotNull())
    last = anchors.groupBy("url").agg(F.max_by("_abs", "a_ord").alias("day_url"))
    return idx.select("url").join(last, "url", "left")


def next_index_url(end: int) -> F.Column:
    """Where the crawl goes from a row of ``day_links``.

    ``day_url`` is followed while its month lies in the season (November to
    April); otherwise the crawl jumps to 1 November of the page's year while
    that year is before ``end``, and stops after (null).
    """
    year = _query("url", "year")
    jump = F.concat(url_origin("url"), F.lit("/cbb/boxscores/index.cgi?month=11&day=1&year="), year.cast("string"))
    return F.when(_query("day_url", "month").isin(*SEASON_MONTHS), F.col("day_url")).when(year < end, jump)


def next_index_pages(pages: DataFrame, end: int = 2017) -> DataFrame:
    """The next daily index page to read after each index page that leads to one."""
    return day_links(pages).select("url", next_index_url(end).alias("next_url")).filter(F.col("next_url").isNotNull())


# ---------------------------------------------------------------- box-score pages

def game_season(game_id) -> F.Column:
    """Season of a game id, which starts with the date; null if it does not."""
    day = date_from_name(game_id)
    return season_from_month_year(F.month(day), F.year(day))


def season_pages(pages: DataFrame, season: int) -> DataFrame:
    """The schedule and box-score pages of one season, every fetch of them."""
    p = url_path("url")
    scheduled = F.regexp_extract(p, SCHEDULE, 2).try_cast("int") == season
    played = game_season(F.regexp_extract(p, BOX_SCORE, 1)) == season
    return pages.where(F.coalesce(scheduled, F.lit(False)) | F.coalesce(played, F.lit(False)))


def latest_box_pages(pages: DataFrame) -> DataFrame:
    """Latest fetch per game id among the box-score pages (mirror hosts merged)."""
    box = pages_of_kind(pages, "box_score").withColumn(
        "game_id", F.regexp_extract(url_path("url"), BOX_SCORE, 1))
    w = Window.partitionBy("game_id").orderBy(F.col("fetched_at").desc(), F.col("url").desc())
    return box.withColumn("_rk", F.row_number().over(w)).filter("_rk = 1").drop("_rk")


def latest_games(parsed: DataFrame) -> DataFrame:
    """The pages (url, game_id) that ``latest_box_pages`` keeps, from parsed records of every page."""
    box = parsed.where(F.col("section").isNull() & (page_kind("url") == "box_score"))
    last = box.groupBy(F.regexp_extract(url_path("url"), BOX_SCORE, 1).alias("game_id")).agg(F.max(F.struct("fetched_at", "url")).alias("last"))
    return last.select("last.url", "game_id")


def page_box_rows(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows per school of box-score pages, and (url, reason) rejects."""
    box = latest_box_pages(pages)
    return box_rows_from(page_rows(box.select("url", "fetched_at", "html")), box.select("url", "game_id"))


def box_rows_from(parsed: DataFrame, box: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed box rows from parsed records of the box pages listed in ``box`` (url, game_id).

    Per school table: the first header row that is not an over-header, every
    body row (``subheader`` when its class contains ``thead``), and the first
    footer row.  Pages without exactly two school tables are rejected
    (``box_tables``).  A page's rows meet in one task, with only the texts they
    keep, and every later step works within the page.  The list of pages grows
    with the games, so it is shuffled, never broadcast.
    """
    school = parsed.filter(_is_school_table(F.col("t_id"), F.col("t_class")))
    counts = box.join(school.filter(F.col("r_ord") == -1).groupBy("url").agg(F.count(F.lit(1)).alias("n_tables")), "url", "left")
    rejects = counts.filter(F.coalesce("n_tables", F.lit(0)) != 2).select("url", F.lit("box_tables").alias("reason"))
    kind = (
        F.when(F.col("section") == "thead", "header")
        .when(F.col("section") == "tfoot", "totals")
        .when(F.coalesce(F.col("r_class").contains("thead"), F.lit(False)), "subheader")
        .otherwise("player")
    )
    default = F.when(F.col("section") == "thead", F.lit("")).otherwise(F.lit("0"))
    # The record that only marks a table has no section and stands before its rows.
    sec_order = F.when(F.col("section") == "thead", 0).when(F.col("section") == "tbody", 1).when(F.col("section") == "tfoot", 2)
    is_over = (F.col("section") == "thead") & F.coalesce(F.col("r_class").contains("over_header"), F.lit(False))
    rows = school.select(
        "url", "fetched_at", "t_ord", F.col("t_id").alias("schoolid"), "r_ord", sec_order.alias("_so"), is_over.alias("_over"), kind.alias("kind"),
        F.transform("cells", lambda c: F.coalesce(F.get(c["texts"], 0), default)).alias("cells")).repartition("url")
    section = Window.partitionBy("url", "t_ord", "_so").orderBy("r_ord")
    rows = rows.withColumn("_first", F.min(F.when(~F.col("_over"), F.col("r_ord"))).over(section)).withColumn(
        "side", F.dense_rank().over(Window.partitionBy("url").orderBy("t_ord")) - 1).withColumn(
        "n_tables", F.count_if(F.col("r_ord") == -1).over(Window.partitionBy("url")))
    kept = rows.filter((F.col("n_tables") == 2) & F.col("_so").isNotNull() & ((F.col("_so") == 1) | (F.col("r_ord") == F.col("_first"))))
    order = Window.partitionBy("url", "t_ord").orderBy("_so", "r_ord")
    out = kept.withColumn("row_index", F.row_number().over(order) - 1).join(box.hint("merge"), "url").select(
        game_season("game_id").alias("season"), "game_id", "side", "schoolid", "row_index", "kind", "cells", "fetched_at")
    return out, rejects


def page_box_documents(box_rows: DataFrame) -> DataFrame:
    """Render typed box rows as stored box documents (path, text, stored_at).

    Per side: the school id line, then each row's cells joined by ``", "``;
    lines joined by newlines.  A game has a few dozen lines, so gathering them
    per game is bounded.
    """
    line = F.array_join("cells", ", ")
    headed = F.when(F.col("row_index") == 0, F.concat_ws("\n", "schoolid", line)).otherwise(line)
    docs = box_rows.groupBy("season", "game_id").agg(
        F.array_sort(F.collect_list(F.struct("side", "row_index", headed.alias("line")))).alias("_l"),
        F.max("fetched_at").alias("stored_at"))
    return docs.select(
        F.concat(season_folder("season"), F.lit("/"), F.col("game_id")).alias("path"),
        F.array_join(F.transform("_l", lambda s: s["line"]), "\n").alias("text"),
        "stored_at",
    )


def held_tables(pages: DataFrame) -> DataFrame:
    """The tables on the latest fetch of each url: (url, tables, school_tables), their ids and how many belong to a school.

    Pages without a table give no row.
    """
    tables = page_rows(latest_pages(pages).select("url", "fetched_at", "html")).where("r_ord = -1")
    return tables.groupBy("url").agg(
        F.collect_set("t_id").alias("tables"), F.count_if(_is_school_table(F.col("t_id"), F.col("t_class"))).alias("school_tables"))


def pending_box_links(links: DataFrame, docs: DataFrame) -> DataFrame:
    """Box links whose (season, game_id) has no stored document, empty ones included."""
    stored = docs.select(
        F.right(F.split("path", "/").getItem(0), F.lit(4)).try_cast("int").alias("season"),
        last_segment("path").alias("game_id"),
    ).distinct()
    return links.join(stored, ["season", "game_id"], "left_anti")


# ---------------------------------------------------------------- links of any page

NAMED_TABLE = {
    "season_index": ["basic_school_stats"],
    "schedule": ["schedule"],
    "school": ["team_stats_conf", "per_game_conf"],
}


def page_links(pages: DataFrame) -> DataFrame:
    """Every link on the latest fetch of each page, absolute and typed by target."""
    anchors = page_anchors(latest_pages(pages))
    absolute = resolve_href("url", "href")
    p = url_path(absolute)
    kind = (
        F.when(p.rlike(SCHEDULE), "schedule")
        .when(p.rlike(SCHOOL), "school")
        .when(p.rlike(PLAYER), "player")
        .when(p.rlike(DAY_INDEX), "index")
        .when(p.rlike(BOX_SCORE), "game")
        .otherwise("other")
    )
    target = (
        F.when(kind.isin("school", "schedule"), school_id_from_href(absolute))
        .when(kind == "player", player_id_from_href(absolute))
        .when(kind == "game", game_id_from_href(absolute))
    )
    return anchors.select("url", F.col("a_ord").alias("ordinal"), "href", absolute.alias("absolute"),
                          kind.alias("kind"), target.alias("target_id"))


# Reference SQL (DuckDB) for the page bookkeeping jobs.
LATEST_FETCHES_SQL = """
SELECT url, html, fetched_at, n_fetches FROM (
  SELECT url, html, fetched_at, count(*) OVER (PARTITION BY url) AS n_fetches,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html DESC) AS rk
  FROM web_pages) WHERE rk = 1
"""

PATH_SEASONS_SQL = """
WITH u AS (SELECT DISTINCT url FROM web_pages),
p AS (SELECT url, regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path FROM u)
SELECT url, path, TRY_CAST(nullif(regexp_replace(path, '[^0-9]', '', 'g'), '') AS BIGINT) AS season FROM p
"""
