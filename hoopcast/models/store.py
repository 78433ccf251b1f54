"""Load a named saved model, or fit and save it.

Linear models are saved as a small Parquet table of (idx, weight); forests
as their tops and the table of their subtrees; the random-feature SVM as its feature map plus
the (idx, weight) table of its linear SVM.  A one-row ``kind`` table tells the loader which.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopcast.models.forest import NODE, Forest
from hoopcast.models.kernel import RandomFeatureSvm
from hoopcast.models.logistic import LinearWeights
from hoopcast.storage import path_exists


def save_model(spark: SparkSession, model, path: str) -> None:
    """Save ``model`` under ``path``, replacing an earlier save."""
    if isinstance(model, LinearWeights):
        kind = "linear"
        model.to_frame(spark).write.mode("overwrite").parquet(f"{path}/weights")
    elif isinstance(model, Forest):
        kind = "forest"
        model.parts.write.mode("overwrite").parquet(f"{path}/subtrees")
        tops = [(t, nodes.tobytes()) for t, nodes in model.tops.items()]
        spark.createDataFrame(tops, "tree int, nodes binary").write.mode("overwrite").parquet(f"{path}/tops")
        features = [(i, e.tolist(), float(v)) for i, (e, v) in enumerate(zip(model.edges, model.importances))]
        spark.createDataFrame(features, "i int, edges array<double>, importance double").write.mode("overwrite").parquet(f"{path}/features")
    elif isinstance(model, RandomFeatureSvm):
        kind = "rbf_svm"
        rows = [(i, [float(v) for v in model.w[i]], float(model.b[i])) for i in range(len(model.b))]
        schema = T.StructType([T.StructField("i", T.IntegerType()),
                               T.StructField("w", T.ArrayType(T.DoubleType())),
                               T.StructField("b", T.DoubleType())])
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{path}/feature_map")
        LinearWeights(tuple(float(v) for v in model.coef), float(model.intercept)).to_frame(spark).write.mode(
            "overwrite").parquet(f"{path}/weights")
    else:
        raise TypeError(f"cannot save {type(model).__name__}")
    spark.createDataFrame([(kind,)], "kind string").write.mode("overwrite").parquet(f"{path}/kind")


def _load_weights(spark: SparkSession, path: str) -> LinearWeights:
    rows = spark.read.parquet(f"{path}/weights").orderBy("idx").collect()
    return LinearWeights(tuple(r.weight for r in rows if r.idx >= 0), next(r.weight for r in rows if r.idx == -1))


def load_model(spark: SparkSession, path: str):
    """Load a model saved by ``save_model``."""
    kind = spark.read.parquet(f"{path}/kind").first().kind
    if kind == "linear":
        return _load_weights(spark, path)
    if kind == "forest":
        features = spark.read.parquet(f"{path}/features").orderBy("i").collect()
        tops = {r.tree: np.frombuffer(r.nodes, NODE) for r in spark.read.parquet(f"{path}/tops").collect()}
        return Forest(tuple(np.array(r.edges, dtype=float) for r in features), tops, spark.read.parquet(f"{path}/subtrees"), np.array([r.importance for r in features]))
    if kind == "rbf_svm":
        rows = spark.read.parquet(f"{path}/feature_map").orderBy("i").collect()
        w = np.array([r.w for r in rows])
        b = np.array([r.b for r in rows])
        linear = _load_weights(spark, path)
        return RandomFeatureSvm(w, b, np.array(linear.weights), linear.intercept)
    raise ValueError(f"unknown model kind {kind!r} at {path}")


def weight_table(spark: SparkSession, model) -> DataFrame:
    """(idx, weight) of any model kind: importances of a forest, else weights with idx -1 the intercept."""
    if isinstance(model, LinearWeights):
        return model.to_frame(spark)
    if isinstance(model, RandomFeatureSvm):
        return LinearWeights(tuple(map(float, model.coef)), float(model.intercept)).to_frame(spark)
    rows = [(i, float(v)) for i, v in enumerate(model.importances)]
    return spark.createDataFrame(rows, "idx int, weight double")


def fingerprint(rows: DataFrame, **parameters) -> str:
    """A short name for training ``rows`` and ``parameters``.

    It is the same for the same rows in any order and partitioning, and changes
    with any value, with a row more or less, and with any parameter.
    """
    columns = [F.col(f"`{c}`") for c in sorted(rows.columns)]
    marks = [F.sum(F.xxhash64(F.lit(i), *columns).cast("decimal(20,0)")) for i in range(2)]
    found = [str(v) for v in rows.agg(F.count(F.lit(1)), *marks).first()]
    text = repr([sorted(rows.dtypes), found, sorted(parameters.items())])
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def load_or_fit(spark: SparkSession, name: str, store: str, fit: Callable[[], object],
                retrain: bool = False, mark: str = "any") -> tuple[object, str]:
    """The model saved as ``name`` in ``store`` for the data named by ``mark``, or a fresh fit, which is saved.

    ``mark`` is the ``fingerprint`` of the rows and parameters, so a model is
    loaded only for the data it was fitted on.  Returns ``(model, action)`` with
    action ``loaded`` or ``fitted``.
    """
    path = f"{store.rstrip('/')}/{name}/{mark}"
    if not retrain and path_exists(spark, f"{path}/kind/_SUCCESS"):
        return load_model(spark, path), "loaded"
    model = fit()
    save_model(spark, model, path)
    return model, "fitted"


__all__ = ["fingerprint", "load_model", "load_or_fit", "save_model", "weight_table"]
