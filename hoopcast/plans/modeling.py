"""Training and test rows, predictions and season-by-season backtests.

The matchup table (labelled game rows with both teams' vectors) is built
once and persisted; each fold is a filter of it plus one distributed fit, so
the feature joins run once per backtest instead of once per fold.  Only
weights and accuracy figures reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopcast import schemas
from hoopcast.models.forest import forest_chances
from hoopcast.models.logistic import LinearWeights, fit_logistic_folds
from hoopcast.operators.features import has_null, vectors_for_rows
from hoopcast.operators.games import dedupe_mirrored_games, label_games, tournament_games, training_games
from hoopcast.storage import written

KEY = ["season", "date", "id1", "id2"]


def training_rows(games: DataFrame, team_totals: DataFrame, test_season: int,
                  seasons: Iterable[int] = schemas.DEFAULT_SEASONS,
                  profiles: DataFrame | None = None, form: DataFrame | None = None) -> DataFrame:
    """Training rows of a fold with ``features``; rows with a NULL feature drop."""
    rows = training_games(games, test_season, seasons)
    return _with_features(rows, team_totals, profiles, form)


def test_rows(games: DataFrame, team_totals: DataFrame, test_season: int,
              profiles: DataFrame | None = None, form: DataFrame | None = None) -> DataFrame:
    """Held-out tournament rows of a fold: one row per game, with features."""
    rows = label_games(dedupe_mirrored_games(tournament_games(games, [test_season]).drop("label")))
    return _with_features(rows, team_totals, profiles, form)


def _with_features(rows: DataFrame, team_totals: DataFrame, profiles: DataFrame | None,
                   form: DataFrame | None) -> DataFrame:
    if form is None:
        out = vectors_for_rows(rows, team_totals, profiles)
    else:
        from hoopcast.operators.form import vectors_with_form
        out = vectors_with_form(rows, team_totals, form)
    return out.filter(~has_null("features"))


def one_way_predictions(rows: DataFrame, weights: LinearWeights) -> DataFrame:
    """Predict 1 when ``w·features + b > 0``, from side 1's view only."""
    pred = F.when(weights.margin("features") > 0, 1).otherwise(0).cast("int")
    return rows.select(*KEY, "label", pred.alias("prediction")).withColumn(
        "correct", (F.col("prediction") == F.col("label")).cast("int"))


def symmetric_predictions(rows: DataFrame, weights: LinearWeights) -> DataFrame:
    """Predict from both orientations: p = (q(x) + 1 - q(swapped x)) / 2.

    The answer no longer depends on which school is listed first; p = 0.5
    predicts 0.
    """
    p = (weights.probability("features") + 1 - weights.probability("swapped")) / 2
    return (
        rows.select(*KEY, "label", p.alias("p"))
        .withColumn("prediction", F.when(F.col("p") > 0.5, 1).otherwise(0).cast("int"))
        .withColumn("correct", (F.col("prediction") == F.col("label")).cast("int"))
    )


def win_probability(rows: DataFrame, weights: LinearWeights) -> DataFrame:
    """Chance that side 1 wins each matchup row; NULL when a feature is NULL."""
    return rows.select(*KEY, "label", weights.probability("features").alias("p"))


BACKTEST_SCHEMA = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("train_accuracy", T.DoubleType()),
    T.StructField("test_accuracy", T.DoubleType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
])


def backtest(spark: SparkSession, games: DataFrame, team_totals: DataFrame,
             seasons: Iterable[int] = schemas.DEFAULT_SEASONS, c: float = 1.0,
             profiles: DataFrame | None = None, form: DataFrame | None = None,
             model: str = "logistic_regression") -> DataFrame:
    """Hold out each season's tournament in turn, train on the rest, score both.

    train_accuracy is one-way accuracy on the fold's training rows;
    test_accuracy is symmetric accuracy on its deduplicated tournament games.
    Later seasons are in training by design: this measures fit, not a
    walk-forward forecast.  One row per season that has test rows.

    The labelled matchup table and the held-out games of every season are
    built once and persisted; each fold is a filter of it.  The folds are
    fitted together (each pass over the table serves every fold).  Every fold
    is judged in one aggregation over each table.  ``model`` names the kind of win
    model (see ``hoopcast.plans.scorers``).
    """
    from hoopcast.plans.scorers import FITS, FOLD_FITS
    fit = FITS[model]
    seasons = [int(s) for s in seasons]
    all_rows = label_games(games.filter(F.col("season").isin(seasons)))
    table = _with_features(all_rows, team_totals, profiles, form).persist()
    held = label_games(dedupe_mirrored_games(
        tournament_games(games, seasons).drop("label"), within_season=True))
    tests = _with_features(held, team_totals, profiles, form).persist()
    try:
        with_tests = sorted(r.season for r in tests.groupBy("season").count().collect())

        def keep(ts: int):
            return _fold_rows(seasons, ts)

        fitted = {}
        if model in FOLD_FITS:
            fitted = dict(zip(with_tests, FOLD_FITS[model](table, [keep(ts) for ts in with_tests], c=c)))
        for ts in with_tests:
            if ts not in fitted:
                fitted[ts] = fit(table.filter(keep(ts)), c=c)
        if not with_tests:
            return spark.createDataFrame([], BACKTEST_SCHEMA)
        out = _score_in_one_scan(model, fitted, with_tests, keep, table, tests)
    finally:
        table.unpersist()
        tests.unpersist()
    return spark.createDataFrame(sorted(out), BACKTEST_SCHEMA)


def _fold_rows(seasons: list[int], test_season: int) -> Column:
    """Whether a game row trains the fold that holds out ``test_season``'s tournament."""
    others = [s for s in seasons if s != test_season]
    return F.col("field").isin("H", "A", "N") & (
        F.col("season").isin(others)
        | ((F.col("season") == test_season) & (F.col("type").isNull() | (F.col("type") != schemas.TOURNAMENT))))


def forecast_calibration(games: DataFrame, team_totals: DataFrame, seasons: Iterable[int] = schemas.DEFAULT_SEASONS,
                         c: float = 1.0) -> DataFrame:
    """How often held-out tournament games were won in each tenth of their forecast chance.

    Every season's tournament is scored by the model that did not see it; the
    scored games of all seasons are pooled.
    """
    seasons = [int(s) for s in seasons]
    table = _with_features(label_games(games.filter(F.col("season").isin(seasons))), team_totals, None, None)
    played = games.dropna(subset=["score1", "score2"])
    held = dedupe_mirrored_games(tournament_games(played, seasons).drop("label"), within_season=True)
    models = fit_logistic_folds(table, [_fold_rows(seasons, s) for s in seasons], c=c)
    chance = F.coalesce(*[
        F.when(F.col("season") == s, (m.probability("features") + 1 - m.probability("swapped")) / 2) for s, m in zip(seasons, models)])
    scored = _with_features(label_games(held), team_totals, None, None).select("label", chance.alias("p"))
    return scored.groupBy(F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"), F.avg("label").alias("win_rate"),
        F.avg((F.col("p") - F.col("label")) ** 2).alias("brier"))


def held_out_scores(games: DataFrame, team_totals: DataFrame, kind: str, name: str,
                    seasons: Iterable[int] = schemas.DEFAULT_SEASONS) -> DataFrame:
    """Raw scores of every held-out tournament game by a model that did not see it.

    Returns (model, season, date, id1, id2, label, score, chance): ``score`` is
    half the difference of the two sides' raw scores, and ``chance`` what the
    model gives for a chance of winning without calibration.
    """
    from hoopcast.plans.scorers import FOLD_FITS, chance_of_margin, margin_column
    seasons = [int(s) for s in seasons]
    table = _with_features(label_games(games.filter(F.col("season").isin(seasons))), team_totals, None, None)
    played = games.dropna(subset=["score1", "score2"])
    held = label_games(dedupe_mirrored_games(tournament_games(played, seasons).drop("label"), within_season=True))
    held = written(_with_features(held, team_totals, None, None).select(*KEY, "label", "features", "swapped"), "held_out_games")
    models = FOLD_FITS[kind](table, [_fold_rows(seasons, s) for s in seasons])
    parts = []
    for season, model in zip(seasons, models):
        both = held.filter(F.col("season") == season).select(
            *KEY, "label", margin_column(kind, model, "features").alias("own"), margin_column(kind, model, "swapped").alias("other"))
        chance = (chance_of_margin(kind, F.col("own")) + 1 - chance_of_margin(kind, F.col("other"))) / 2
        parts.append(both.select(F.lit(name).alias("model"), *KEY, "label", ((F.col("own") - F.col("other")) / 2).alias("score"), chance.alias("chance")))
    return reduce(DataFrame.unionByName, parts)


def _symmetric_correct(q1: Column, q2: Column) -> Column:
    p = (q1 + 1 - q2) / 2
    return (F.when(p > 0.5, 1).otherwise(0) == F.col("label")).cast("int")


def _score_in_one_scan(kind, fitted, with_tests, keep, table, tests):
    """Every fold's accuracies from one aggregation over each table.

    Each fold contributes one conditional column (its model's verdict on the
    rows it trains or holds out), so the training table and the held-out
    games are each read once, however many folds there are.  Forests score
    their rows beforehand, those of all folds together.
    """
    from hoopcast.plans.scorers import prediction_column, probability_column
    if kind == "random_forest":
        forests = [fitted[ts] for ts in with_tests]
        table = forest_chances(forests, table, "features", "_q")
        tests = forest_chances(forests, forest_chances(forests, tests, "features", "_q1"), "swapped", "_q2")
    train_aggs, test_aggs = [], []
    for i, ts in enumerate(with_tests):
        m = fitted[ts]
        predicted = F.when(F.col("_q")[i] > 0.5, 1).otherwise(0) if kind == "random_forest" else prediction_column(kind, m)
        correct = (predicted == F.col("label")).cast("int")
        train_aggs += [F.avg(F.when(keep(ts), correct)).alias(f"a{i}"), F.count_if(keep(ts)).alias(f"n{i}")]
        held = F.col("season") == ts
        sides = [F.col("_q1")[i], F.col("_q2")[i]] if kind == "random_forest" else [probability_column(kind, m, c) for c in ("features", "swapped")]
        both = _symmetric_correct(*sides)
        test_aggs += [F.avg(F.when(held, both)).alias(f"a{i}"), F.count_if(held).alias(f"n{i}")]
    tr = table.agg(*train_aggs).first()
    te = tests.agg(*test_aggs).first()
    return [(int(ts), _num(tr[f"a{i}"]), _num(te[f"a{i}"]), int(tr[f"n{i}"]), int(te[f"n{i}"]))
            for i, ts in enumerate(with_tests)]


def _num(v):
    return None if v is None else float(v)


def mean_fold_accuracy(folds: DataFrame) -> DataFrame:
    """Unweighted mean of the per-season test accuracies."""
    return folds.agg(F.count(F.lit(1)).cast("int").alias("folds"),
                     F.avg("test_accuracy").alias("mean_test_accuracy"))
