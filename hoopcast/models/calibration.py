"""Honest chances from raw scores, by isotonic regression.

The chance of winning is the never-falling function of the score that fits the
outcomes of other games best, by least squares.  Every game counts from both
sides, so that listing the schools the other way round gives the opposite chance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrated(scored: DataFrame) -> DataFrame:
    """Add ``p`` to ``scored`` (model, season, score, label, ...): the chance that goes with the score.

    Each season's chances come from the same model's games of all other
    seasons; ``p`` is null where there are none.  Scores between two known ones
    are interpolated, and beyond the outermost the chance stays the same.
    ``scored`` is read several times, so it should be stored.
    """
    # Adding 0 turns the negative zero, which sorts before the other one, into it.
    points = scored.select("model", "season", (F.col("score") + 0.0).alias("score"), F.col("label").cast("double").alias("label")).where("score IS NOT NULL AND label IS NOT NULL")
    points = points.unionByName(points.select("model", "season", (0.0 - F.col("score")).alias("score"), (1 - F.col("label")).alias("label"))).persist()
    parts = []
    try:
        folds = [tuple(r) for r in scored.select("model", "season").distinct().orderBy("model", "season").collect()]
        for model, season in folds:
            own = scored.where((F.col("model") == model) & (F.col("season") == season))
            if not any(m == model and s != season for m, s in folds):
                parts.append(own.withColumn("p", F.lit(None).cast("double")))
                continue
            others = points.where((F.col("model") == model) & (F.col("season") != season))
            curve = IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="p").fit(others)
            parts.append(curve.transform(own))
    finally:
        points.unpersist()
    return reduce(DataFrame.unionByName, parts) if parts else scored.withColumn("p", F.lit(None).cast("double"))


def brier_scores(chances: DataFrame) -> DataFrame:
    """Mean squared error of the uncalibrated ``chance`` and of ``p`` for each model: (model, games, before, after)."""
    def error(column: str):
        return F.avg((F.col(column) - F.col("label")) ** 2)

    return chances.where("p IS NOT NULL").groupBy("model").agg(F.count("*").alias("games"), error("chance").alias("before"), error("p").alias("after"))
