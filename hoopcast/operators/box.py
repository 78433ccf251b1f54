"""Stored box-score documents: keys, totals, per-game statistics.

A document holds two blocks, visitor then home.  Each block starts with the
school id line and has a ``School Totals`` line of 22 values.  Parsing is a
chain of SQL array functions over the split lines (no Python), so it runs in
the JVM and splits with the input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.functions.columns import date_from_name, number, path_folder, path_name, season_folder, season_from_folder

TOTALS_LABEL = "School Totals"


def box_document_keys(docs: DataFrame) -> DataFrame:
    """Season, date and home school read from each document path.

    ``consistent`` is true when the folder is ``<season-1>_<season>`` and the
    date falls between 1 November of season-1 and 30 April of season.
    """
    folder = path_folder("path")
    name = path_name("path")
    season = season_from_folder(folder)
    date = date_from_name(name)
    start = F.make_date(season - 1, F.lit(11), F.lit(1))
    end = F.make_date(season, F.lit(4), F.lit(30))
    ok = (folder == season_folder(season)) & date.between(start, end)
    return docs.select(
        "path",
        season.alias("season"),
        date.alias("date"),
        F.substring(name, F.lit(12), F.length(name)).alias("home_id"),
        F.coalesce(ok, F.lit(False)).alias("consistent"),
    )


def _first_at_or_after(positions, start) -> F.Column:
    """First element of a sorted index array that is at least ``start``."""
    return F.get(F.filter(positions, lambda i: i >= start), 0)


def _values(line) -> F.Column:
    values = F.split(line, ", ")
    return F.slice(values, F.lit(2), F.size(values))


def parse_box_documents(docs: DataFrame, keep_lines: bool = False) -> DataFrame:
    """One row per document with both parsed blocks and a reject ``reason``.

    A block says between which lines its players stand (``top``, ``end``);
    ``keep_lines`` keeps all lines as ``lines``.

    ``reason`` is NULL for a good document, else ``empty_text``,
    ``box_schools`` (fewer than two school blocks), ``box_totals`` (a block
    without a totals line of exactly 22 values) or ``bad_value`` (one is no number).  The text is
    split once and its lines scanned once for totals lines; later steps index
    into the stored arrays.
    """
    stage = docs.select(
        "path", "text", F.split(F.col("text"), "\n").alias("_lines"),
    ).select(
        "path", "text", "_lines",
        F.filter(
            F.transform("_lines", lambda l, i: F.when(F.startswith(l, F.lit(TOTALS_LABEL)), i)),
            lambda i: i.isNotNull(),
        ).alias("_tot"),
    )
    lines = F.col("_lines")
    t1 = _first_at_or_after(F.col("_tot"), F.lit(1))
    stage = stage.select("path", "text", "_lines", "_tot", t1.alias("_t1"))
    b2 = F.col("_t1") + 1
    t2 = _first_at_or_after(F.col("_tot"), b2 + 1)
    stage = stage.select(
        "path", "text", F.size(lines).alias("_n"), "_t1",
        F.trim(F.get(lines, 0)).alias("_s1"), F.trim(F.get(lines, b2)).alias("_s2"),
        t2.alias("_t2"), "_lines",
        _values(F.get(lines, F.col("_t1"))).alias("_v1"), _values(F.get(lines, t2)).alias("_v2"),
    ).select(
        "*",
        F.transform("_v1", number).alias("_n1"),
        F.transform("_v2", number).alias("_n2"),
    )

    def short(vals):
        return F.size(vals) != len(schemas.BOX_STATS)

    def unread(nums):
        return F.exists(nums, lambda x: x.isNull())

    reason = (
        F.when(F.col("text").isNull() | (F.col("text") == ""), "empty_text")
        .when(F.col("_t1").isNull() & (F.col("_n") < 2), "box_schools")
        .when(F.col("_t1").isNull(), "box_totals")
        .when((F.col("_t1") + 1 >= F.col("_n")) | (F.coalesce(F.col("_s2"), F.lit("")) == ""), "box_schools")
        .when(F.col("_t2").isNull(), "box_totals")
        .when(short(F.col("_v1")) | short(F.col("_v2")), "box_totals")
        .when(unread(F.col("_n1")) | unread(F.col("_n2")), "bad_value")
    )
    folder = path_folder("path")
    return stage.select(
        "path",
        season_from_folder(folder).alias("season"),
        F.try_to_date(F.substring(path_name("path"), 1, 10), "yyyy-MM-dd").alias("date"),
        F.array(
            F.struct(F.lit(0).alias("side"), F.col("_s1").alias("schoolid"), F.col("_n1").alias("vals"),
                     F.lit(0).alias("top"), F.col("_t1").alias("end")),
            F.struct(F.lit(1).alias("side"), F.col("_s2").alias("schoolid"), F.col("_n2").alias("vals"),
                     (F.col("_t1") + 1).alias("top"), F.col("_t2").alias("end")),
        ).alias("blocks"),
        reason.alias("reason"),
        *([lines.alias("lines")] if keep_lines else []),
    )


BOX_TOTALS_COLUMNS = ["path", "season", "date", "schoolid", "side"] + schemas.BOX_STATS


def box_totals_from_parsed(parsed: DataFrame) -> DataFrame:
    """Explode the good documents of ``parse_box_documents`` into team rows.

    Whether a document is good goes through the explode with its blocks: a
    filter on ``reason`` itself would be evaluated before it, and with it the
    whole parse a second time.
    """
    good = F.col("reason").isNull().alias("good")
    blocks = parsed.select("path", "season", "date", F.explode(F.transform("blocks", lambda b: F.struct(b.alias("block"), good))).alias("marked"))
    return blocks.filter("marked.good").withColumn("b", F.col("marked.block")).select(
        "path", "season", "date", F.col("b.schoolid").alias("schoolid"), F.col("b.side").cast("int").alias("side"),
        *[F.col("b.vals")[i].alias(c) for i, c in enumerate(schemas.BOX_STATS)],
    )


def both_sides(parsed: DataFrame) -> DataFrame:
    """One row per school of every good document, with its statistics (``own``) and its opponent's (``other``)."""
    good = F.col("reason").isNull().alias("good")
    sides = F.transform("blocks", lambda b, i: F.struct(
        b["schoolid"].alias("schoolid"), b["vals"].alias("own"), F.get("blocks", 1 - i)["vals"].alias("other"), good))
    return parsed.select("path", "season", "date", F.explode(sides).alias("team")).filter("team.good").select(
        "path", "season", "date", "team.schoolid", "team.own", "team.other")


def box_rejects(parsed: DataFrame) -> DataFrame:
    """(path, reason) of every rejected document."""
    return parsed.filter(F.col("reason").isNotNull()).select("path", "reason")


def box_totals(docs: DataFrame) -> DataFrame:
    """Each school's game totals from stored documents; malformed ones yield nothing."""
    return box_totals_from_parsed(parse_box_documents(docs))


def player_lines(docs: DataFrame) -> DataFrame:
    """Every player line of every good document, with a ``reason`` where it cannot be read.

    The last 22 cells of a line are the player's statistics and all before
    them the name.  ``line`` counts the player lines of a school from 0;
    ``started`` marks those above the school's reserves.
    """
    parsed = parse_box_documents(docs, keep_lines=True)
    good = F.col("reason").isNull().alias("good")
    blocks = parsed.select(
        "path", "season", "date", "lines", F.explode(F.transform("blocks", lambda b: F.struct(b.alias("block"), good))).alias("marked")
    ).filter("marked.good").select("path", "season", "date", "lines", "marked.block.*")
    body = F.slice("lines", F.col("top") + 2, F.greatest(F.col("end") - F.col("top") - 1, F.lit(0)))
    blocks = blocks.select("path", "season", "date", "schoolid", "side", body.alias("body"))
    reserves = F.get(F.filter(F.transform("body", lambda x, i: F.when(x.startswith("Reserves, "), i)), lambda i: i.isNotNull()), 0)
    blocks = blocks.withColumn("reserves", F.coalesce(reserves, F.size("body")))
    marked = F.transform("body", lambda x, i: F.struct(x.alias("text"), (i < F.col("reserves")).alias("started")))
    players = F.filter(marked, lambda x: ~x["text"].startswith("Starters, ") & ~x["text"].startswith("Reserves, "))
    rows = blocks.select("path", "season", "date", "schoolid", "side", F.posexplode(players).alias("line", "at"))
    width = len(schemas.BOX_STATS)
    cells = rows.select("path", "season", "date", "schoolid", "side", "line", "at.started", F.split("at.text", ", ").alias("cells"))
    known = F.size("cells") > width
    name = F.array_join(F.slice("cells", F.lit(1), F.greatest(F.size("cells") - width, F.lit(0))), ", ")
    stats = F.when(known, F.transform(F.slice("cells", F.lit(-width), F.lit(width)), number))
    read = cells.select("path", "season", "date", "schoolid", "side", "line", F.when(known, name).alias("player"), "started", stats.alias("stats"))
    reason = F.when(F.col("stats").isNull(), "player_cells").when(F.exists("stats", lambda x: x.isNull()), "bad_value")
    return read.withColumn("reason", reason)


def player_game_log(lines: DataFrame) -> DataFrame:
    """The readable rows of ``player_lines``, one column for each statistic."""
    return lines.filter(F.col("reason").isNull()).select(
        "path", "season", "date", "schoolid", "side", "line", "player", "started",
        *[F.col("stats")[i].alias(c) for i, c in enumerate(schemas.BOX_STATS)])


GAME_STATS_COLUMNS = ["season", "date", "schoolid", "type"] + schemas.BOX_STATS


def attach_game_type(totals: DataFrame, games: DataFrame, keep_path: bool = False) -> DataFrame:
    """Per-game statistics: box totals joined to the schedule's game type.

    The join is on school and date, not season; a box row with no scheduled
    game drops, and every distinct scheduled row it matches gives a row.
    Identical repeated schedule rows count once.  The schedule is keyed by a
    listed school (never the placeholder opponent), so the join has no hot key.
    It shuffles both sides, as the schedule grows with the schools and is many
    times larger in memory than its files, by which Spark would broadcast it.
    """
    sched = games.distinct().select(F.col("id1").alias("_id1"), F.col("date").alias("_date"), "type")
    j = totals.join(sched.hint("merge"), (F.col("schoolid") == F.col("_id1")) & (F.col("date") == F.col("_date")))
    cols = (["path"] if keep_path else []) + GAME_STATS_COLUMNS
    return j.select(*cols)


def box_score_mismatches(totals: DataFrame, games: DataFrame) -> DataFrame:
    """Box totals whose points match none of the school's scheduled scores that day.

    The schedule is first reduced to one row per (school, date) with its set
    of listed scores, so the join carries no repeated rows.
    """
    listed = games.groupBy(F.col("id1").alias("_id1"), F.col("date").alias("_date")).agg(
        F.array_sort(F.collect_set("score1")).alias("listed"))
    j = totals.join(listed, (F.col("schoolid") == F.col("_id1")) & (F.col("date") == F.col("_date")))
    return j.filter(~F.exists("listed", lambda s: s.cast("double") == F.col("pts"))).select(
        "season", "date", "schoolid", "pts", "listed")


def late_box_documents(docs: DataFrame, days: int = 7) -> DataFrame:
    """Documents stored more than ``days`` after the game date in their path."""
    keyed = docs.select("path", "stored_at", date_from_name(path_name("path")).alias("date"))
    lag = F.datediff(F.to_date("stored_at"), F.col("date"))
    return keyed.filter(F.col("date").isNotNull() & (lag > days)).select(
        "path", "date", "stored_at", lag.cast("int").alias("lag_days"))


# Reference SQL (DuckDB) for the box-document jobs, written relationally
# (one row per line) so that it shares no logic with the array expressions.
_STAT_LIST = ", ".join(f"nums[{i + 1}] AS {c}" for i, c in enumerate(schemas.BOX_STATS))

DOCUMENT_KEYS_SQL = """
WITH k AS (
  SELECT path, split_part(path, '/', 1) AS folder, string_split(path, '/')[-1] AS name FROM box_documents),
p AS (
  SELECT path, folder, name, TRY_CAST(right(folder, 4) AS INTEGER) AS season,
         CAST(try_strptime(left(name, 10), '%Y-%m-%d') AS DATE) AS date FROM k)
SELECT path, season, date, substr(name, 12) AS home_id,
       coalesce(folder = CAST(season - 1 AS VARCHAR) || '_' || CAST(season AS VARCHAR)
                AND date BETWEEN make_date(season - 1, 11, 1) AND make_date(season, 4, 30), false) AS consistent
FROM p
"""

LATE_DOCUMENTS_SQL = """
WITH p AS (
  SELECT path, stored_at,
         CAST(try_strptime(left(string_split(path, '/')[-1], 10), '%Y-%m-%d') AS DATE) AS date
  FROM box_documents)
SELECT path, date, stored_at, CAST(date_diff('day', date, CAST(stored_at AS DATE)) AS INTEGER) AS lag_days
FROM p WHERE date IS NOT NULL AND date_diff('day', date, CAST(stored_at AS DATE)) > 7
"""

_BOX_TOTALS_CTE = f"""
lines AS (
  SELECT path, unnest(string_split(text, chr(10))) AS line,
         generate_subscripts(string_split(text, chr(10)), 1) AS i
  FROM box_documents WHERE text <> ''),
nl AS (SELECT path, count(*) AS n FROM lines GROUP BY path),
t1 AS (SELECT path, min(i) AS t1 FROM lines WHERE i > 1 AND starts_with(line, 'School Totals') GROUP BY path),
t2 AS (
  SELECT l.path, min(l.i) AS t2 FROM lines l JOIN t1 USING (path)
  WHERE l.i > t1.t1 + 1 AND starts_with(l.line, 'School Totals') GROUP BY l.path),
blocks AS (
  SELECT t1.path, 0 AS side, 1 AS school_line, t1.t1 AS totals_line FROM t1
  UNION ALL
  SELECT t1.path, 1, t1.t1 + 1, t2.t2 FROM t1 JOIN t2 USING (path)),
parts AS (
  SELECT b.path, b.side, trim(s.line) AS schoolid, list_slice(string_split(t.line, ', '), 2, 1000) AS vals
  FROM blocks b JOIN lines s ON s.path = b.path AND s.i = b.school_line
                JOIN lines t ON t.path = b.path AND t.i = b.totals_line),
typed AS (SELECT *, list_transform(vals, lambda v: TRY_CAST(v AS DOUBLE)) AS nums FROM parts),
good AS (
  SELECT path FROM typed JOIN nl USING (path)
  GROUP BY path
  HAVING count(*) = 2 AND bool_and(len(vals) = 22 AND list_count(nums) = 22 AND schoolid <> ''))
,
box_totals AS (
  SELECT typed.path, TRY_CAST(right(split_part(typed.path, '/', 1), 4) AS INTEGER) AS season,
         CAST(try_strptime(left(string_split(typed.path, '/')[-1], 10), '%Y-%m-%d') AS DATE) AS date,
         schoolid, side, {_STAT_LIST}
  FROM typed JOIN good USING (path))
"""

BOX_TOTALS_SQL = "WITH " + _BOX_TOTALS_CTE + " SELECT * FROM box_totals"

_GAME_STATS_CTE = _BOX_TOTALS_CTE + """,
game_stats AS (
  SELECT b.season, b.date, b.schoolid, g.type, """ + ", ".join(f"b.{c}" for c in schemas.BOX_STATS) + """
  FROM box_totals b JOIN (SELECT DISTINCT * FROM games) g ON g.id1 = b.schoolid AND g.date = b.date)
"""

GAME_STATS_SQL = "WITH " + _GAME_STATS_CTE + " SELECT * FROM game_stats"

SCORE_MISMATCHES_SQL = "WITH " + _BOX_TOTALS_CTE + """,
listed AS (
  SELECT id1, date, coalesce(list_sort(list(DISTINCT score1) FILTER (WHERE score1 IS NOT NULL)), []) AS listed,
         bool_or(score1 IS NOT NULL) AS any_score
  FROM games GROUP BY id1, date)
SELECT b.season, b.date, b.schoolid, b.pts, CAST(l.listed AS INTEGER[]) AS listed
FROM box_totals b JOIN listed l ON l.id1 = b.schoolid AND l.date = b.date
WHERE NOT EXISTS (SELECT 1 FROM games x WHERE x.id1 = b.schoolid AND x.date = b.date AND x.score1 = b.pts)
"""
