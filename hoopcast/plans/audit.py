"""Per-source counts of what each extraction rejected, and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.operators import box as BX
from hoopcast.operators import pages as PG
from hoopcast.sources.html import page_rows


def missing_tables(parsed: DataFrame) -> DataFrame:
    """(source, reason='no_table') for every season, schedule or school page that lacks a table it should hold."""
    kind = PG.page_kind("url")
    held = parsed.where(F.col("section").isNull() & kind.isin(*PG.NAMED_TABLE)).groupBy("url").agg(F.collect_set("t_id").alias("held"))
    lacks = [(kind == name) & (F.size(F.array_except(F.array(*map(F.lit, ids)), "held")) > 0) for name, ids in PG.NAMED_TABLE.items()]
    return held.where(reduce(lambda a, b: a | b, lacks)).select(F.col("url").alias("source"), F.lit("no_table").alias("reason"))


def extract_audit(pages: DataFrame, docs: DataFrame, work_dir: str | None = None) -> DataFrame:
    """One row per (source, reason) with at least one reject; n counts them.

    Only the latest fetch of each URL counts.  The latest pages are parsed once
    (and stored under ``work_dir`` when given) and every extraction reads the
    same records, which name every page, so no later step needs the HTML.  A
    page that lacks a table it should hold counts once, even where it should
    hold two.
    """
    parsed = page_rows(PG.latest_pages(pages).where(PG.page_kind("url").isin(*PG.NAMED_TABLE, "box_score")), every_page=True)
    if work_dir is not None:
        parsed.write.mode("overwrite").parquet(f"{work_dir}/page_rows")
        parsed = pages.sparkSession.read.parquet(f"{work_dir}/page_rows")
    _, team_rejects = PG.team_totals_from(parsed)
    _, player_rejects = PG.player_averages_from(parsed)
    schedule = PG.schedule_rows_from(parsed).filter(F.col("reason").isNotNull())
    _, box_rejects = PG.box_rows_from(parsed, PG.latest_games(parsed))
    documents = BX.box_rejects(BX.parse_box_documents(docs)).select(F.col("path").alias("source"), "reason")
    parts = [x.select(F.col("url").alias("source"), "reason") for x in (team_rejects, player_rejects, schedule, box_rejects)]
    return reduce(DataFrame.unionByName, [missing_tables(parsed), *parts, documents]).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n"))
