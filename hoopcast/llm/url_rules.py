"""Judge urls by host and path rules, longest rule first.

A host is written label by label from its end (``en.example.net`` becomes
``net.example.en.``), so the host of a rule and all its subdomains form one
interval of the sorted keys.  Urls and rules are dealt into key ranges, each
range is sorted, and one sweep keeps a stack of the rules whose interval is
open.  Intervals are nested or disjoint, so a stack suffices.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_RANGE = 20
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Host of a url, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a url up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels of a host from last to first, each followed by a dot."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Longest fitting rule of each url, over rows sorted by (range, key, rules first)."""
    zone, stack = None, []
    for frame in frames:
        found = []
        for now, key, is_url, path, verdict in zip(
            frame["zone"], frame["key"], frame["is_url"], frame["path"], frame["verdict"]
        ):
            if now != zone:
                zone, stack = now, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, set()))
                _, paths, sizes = stack[-1]
                paths[path] = min(verdict, paths.get(path, verdict), key=lambda v: v != "block")
                sizes.add(len(path))
                continue
            best = None
            for host, paths, sizes in stack:
                for size in sizes:
                    if size <= len(path) and path[:size] in paths:
                        best = max(best or (0, 0, "", ""), (len(host) + size, len(host), host, path[:size]))
            if best:
                rules = next(paths for host, paths, _ in reversed(stack) if host == best[2])
                name = ".".join(reversed(best[2][:-1].split("."))) + best[3]
                found.append((name, rules[best[3]]))
            else:
                found.append((None, None))
        urls = frame[frame["is_url"]]
        chosen = pd.DataFrame([f for f in found], columns=["rule", "verdict"], index=urls.index, dtype=object)
        yield pd.DataFrame({"id": urls["id"], "host": urls["host"], "path": urls["path"],
                            "rule": chosen["rule"], "verdict": chosen["verdict"]})


def judge_urls(urls: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge every row of ``urls`` (id, url) by ``rules`` (host, path, verdict).

    A rule fits its host and all subdomains where the url's path starts with
    the rule's path; the longest rule wins, then the one with the longer host.
    Urls that no rule fits get a null rule and the verdict ``otherwise``.
    Returns id, host, path, rule, verdict: one row per input row, repeated rows
    included.  A null url, or one without ``://``, has an empty host and path.
    Rules with a null host, path or verdict are ignored; of two verdicts for
    one host and path, ``block`` wins.

    A key that fills several ranges by itself is spread over all of them, and
    the rules are copied to every range that they reach into.
    """
    spark = urls.sparkSession
    pages = urls.select("id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    pages = pages.withColumn("key", host_key(F.col("host")))
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = F.xxhash64("id", "host", "path")
    sample = pages.select("key", spread.alias("at")).orderBy("at").limit(SAMPLE_PER_RANGE * ranges)
    keys = sorted(r.key for r in sample.collect())
    bounds = [keys[i * len(keys) // ranges] for i in range(1, ranges)] if keys else []

    @F.pandas_udf("int")
    def zone_of(key: pd.Series, at: pd.Series) -> pd.Series:
        ends = {k: (bisect_left(bounds, k), bisect_right(bounds, k)) for k in set(key)}
        return pd.Series([ends[k][0] + a % (ends[k][1] - ends[k][0] + 1) for k, a in zip(key, at)], dtype="int32")

    @F.pandas_udf("array<int>")
    def zones_of(key: pd.Series) -> pd.Series:
        return pd.Series([list(range(bisect_left(bounds, k), bisect_right(bounds, k + chr(0x10FFFF)) + 1)) for k in key])

    dealt = pages.select(
        zone_of("key", spread).alias("zone"), "key", F.lit(True).alias("is_url"), "id", "host", "path",
        F.lit(None).cast("string").alias("verdict"),
    )
    copied = rules.dropna(subset=["host", "path", "verdict"]).withColumn("key", host_key(F.lower("host"))).select(
        F.explode(zones_of("key")).alias("zone"), "key", F.lit(False).alias("is_url"),
        F.lit(None).cast(urls.schema["id"].dataType).alias("id"), "host", "path", "verdict",
    )
    rows = dealt.unionByName(copied).repartition(ranges, "zone").sortWithinPartitions("zone", "key", "is_url")
    kind = urls.schema["id"].dataType.simpleString()
    judged = rows.mapInPandas(_sweep, f"id {kind}, host string, path string, rule string, verdict string")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
