"""The order of a crawl that follows one link from each page.

Every page names at most one next page, so the links form chains that can meet
but never fork.  Chains are followed by pointer doubling: after round k a row
knows the page 2^k links ahead, so a chain of any length is walked in as many
rounds as its length has binary digits, each of them two joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.columns import season_from_month_year
from hoopcast.operators.pages import _query, box_links, day_links, held_tables, next_index_url, pending_box_links, school_links
from hoopcast.storage import written


def follow_chains(links: DataFrame) -> DataFrame:
    """Add ``place`` and ``last_url`` to ``links`` (url, next_url, ...), one row per url.

    ``place`` is the number of links in the longest chain that ends at a url, and
    null on a loop.  ``last_url`` is the end of the chain that starts there, the
    url itself where it leads nowhere, and null if it runs into a loop.  A
    ``next_url`` without a row of its own is an error in the result, so every
    one needs a row.

    Each round is stored, which keeps the plan short and lets a lost executor
    cost only its tasks.
    """
    leads = F.col("next_url").isNotNull()
    walk = written(
        links.select("url", F.col("next_url").alias("ahead"), F.when(~leads, F.col("url")).alias("last_url"), F.lit(0).cast("bigint").alias("place")),
        "crawl_walk",
    )
    step, walking = 1, walk.where("ahead IS NOT NULL").count()
    while walking:
        reached = walk.where("ahead IS NOT NULL").groupBy(F.col("ahead").alias("url")).agg((F.max("place") + step).alias("behind"))
        further = walk.select(F.col("url").alias("ahead"), F.col("ahead").alias("next"), F.col("last_url").alias("end"))
        walk = written(
            walk.join(reached, "url", "left").join(further, "ahead", "left").select(
                "url", F.col("next").alias("ahead"), F.coalesce("last_url", "end").alias("last_url"),
                F.greatest("place", "behind").alias("place"),
            ),
            "crawl_walk",
        )
        # Whoever still walks after this many links has passed more pages than there are on open chains.
        looping = step >= walking
        step, walking = 2 * step, walk.where("ahead IS NOT NULL").count()
        if looping:
            break
    loops = walk.where("ahead IS NOT NULL").select(F.col("ahead").alias("url"), F.lit(True).alias("looped")).distinct()
    placed = walk.join(loops, "url", "left").select("url", F.when(F.col("looped").isNull(), F.col("place")).alias("place"), "last_url")
    return links.join(placed, "url")


def index_links(pages: DataFrame, days: DataFrame, end: int) -> DataFrame:
    """(url, stored, next_url) of every daily index page and every page one of them leads to.

    ``days`` are the rows of ``day_links`` for ``pages``.
    """
    index = written(days.select("url", F.when(F.col("day_url").isNotNull(), next_index_url(end)).alias("next_url")), "index_pages")
    named = index.select(F.col("next_url").alias("url")).where("url IS NOT NULL").distinct()
    known = pages.select("url", F.lit(True).alias("stored")).distinct()
    urls = index.select("url").union(named).distinct().join(known, "url", "left")
    return urls.join(index, "url", "left").select("url", F.coalesce("stored", F.lit(False)).alias("stored"), "next_url")


def crawl_order(pages: DataFrame, end: int = 2017) -> DataFrame:
    """Every daily index page, and every page one of them leads to, with its place in the crawl.

    A stored index page leads to the page that ``next_index_pages`` names, by its
    latest fetch; one without a link to another day leads nowhere.  ``stored``
    tells whether the page was fetched, so the ends of broken chains are the
    rows with ``stored`` false.
    """
    return follow_chains(written(index_links(pages, day_links(pages), end), "crawl_links")).select("url", "stored", "next_url", "place", "last_url")


def pages_to_fetch(pages: DataFrame, games: DataFrame, team_totals: DataFrame, player_averages: DataFrame, docs: DataFrame, end: int = 2017) -> DataFrame:
    """Every page (url, kind, season) that a resumed crawl still has to fetch.

    Wanted are the schedule and the school page of each listed school, the box
    score of each finished game and the daily index pages, unless the stored
    tables have their content or the latest fetch of the url holds it: its
    table or tables, or for an index page a link to another day.  An error page
    under the url holds neither.  Only stored pages that are wanted otherwise are
    searched for tables.
    """
    schools = written(school_links(pages), "listed_schools")
    scheduled = games.select("season", F.col("id1").alias("schoolid")).distinct()
    rosters = player_averages.select("season", "schoolid").distinct()
    loaded = team_totals.select("season", F.col("id").alias("schoolid")).distinct().join(rosters, ["season", "schoolid"])
    lacking = written(reduce(DataFrame.unionByName, [
        schools.join(scheduled, ["season", "schoolid"], "left_anti").select(F.col("schedule_url").alias("url"), F.lit("schedule").alias("kind"), "season"),
        schools.join(loaded, ["season", "schoolid"], "left_anti").select(F.col("school_url").alias("url"), F.lit("school").alias("kind"), "season"),
        pending_box_links(box_links(pages), docs).select("url", F.lit("box").alias("kind"), "season"),
    ]).where("url IS NOT NULL"), "lacking_pages")
    held = held_tables(pages.join(lacking.select("url").distinct(), "url", "left_semi"))
    has = (
        F.when(F.col("kind") == "box", F.col("school_tables") == 2)
        .when(F.col("kind") == "schedule", F.array_contains("tables", "schedule"))
        .otherwise(F.array_contains("tables", "team_stats_conf") & F.array_contains("tables", "per_game_conf"))
    )
    lacking = lacking.join(held, "url", "left").where(~F.coalesce(has, F.lit(False))).select("url", "kind", "season")
    days = written(day_links(pages), "day_links")
    index = index_links(pages, days, end).join(days.where("day_url IS NOT NULL"), "url", "left_anti").select(
        "url", F.lit("index").alias("kind"), season_from_month_year(_query("url", "month"), _query("url", "year")).alias("season"))
    wanted = lacking.unionByName(index).groupBy("url").agg(F.min(F.struct("kind", "season")).alias("page"))
    return wanted.select("url", "page.kind", "page.season")
