"""L2-regularised logistic regression with a penalised intercept.

The win model minimises ``½(‖w‖² + b²) + c·Σ log(1 + exp(-y(w·x + b)))`` over
unscaled features.  The features are raw per-game counts and rates that are
strongly collinear (field goals are two- plus three-pointers), which leaves
first-order solvers far from the optimum after hundreds of passes.  The fit is
therefore Newton's method (iteratively reweighted least squares):

* each iteration is one distributed pass that adds up gradient, Hessian and
  objective for every fold of a backtest at once (``hoopcast.models.newton``);
* the driver solves the d × d Newton system, halving the step whenever the
  objective would rise, and stops when the step is negligible.

It converges in about six to ten passes, for one fold or many.  Scoring uses the weights as literals in
JVM-side array expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopcast.models.newton import fit_folds, logistic_loss


@dataclass(frozen=True)
class LinearWeights:
    """Weights ``w`` and intercept ``b`` of a linear score ``w·x + b``."""

    weights: tuple[float, ...]
    intercept: float

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per weight: idx 0… in feature order, idx -1 for the intercept."""
        rows = [(-1, float(self.intercept))] + [(i, float(w)) for i, w in enumerate(self.weights)]
        schema = T.StructType([T.StructField("idx", T.IntegerType()), T.StructField("weight", T.DoubleType())])
        return spark.createDataFrame(rows, schema)

    def margin(self, features="features") -> Column:
        """``w·features + b``; NULL when any feature is NULL."""
        arr = F.col(features) if isinstance(features, str) else features
        w = F.array(*[F.lit(float(x)) for x in self.weights])
        dot = F.aggregate(F.zip_with(arr, w, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, v: acc + v)
        return dot + F.lit(float(self.intercept))

    def probability(self, features="features") -> Column:
        """Logistic probability ``1 / (1 + exp(-(w·x + b)))``."""
        return 1.0 / (1.0 + F.exp(-self.margin(features)))


def fit_logistic_folds(rows: DataFrame, folds: Sequence[Column], c: float = 1.0, max_iter: int = 50,
                       tol: float = 1e-10, features: str = "features", label: str = "label",
                       init: LinearWeights | None = None) -> list[LinearWeights]:
    """Fit one win model per fold, all folds in the same passes over ``rows``.

    ``folds`` are boolean conditions on ``rows`` choosing each fold's training
    rows.  Each pass reads the rows once and sums every still-unconverged
    fold's gradient and Hessian, so k folds cost about as many passes as the
    slowest fold alone rather than k times as many.  Each fold runs its own
    damped Newton iteration (the step is halved while the objective would
    rise) and stops when its step is negligible.  Rows with a NULL feature or
    label are left out.
    """
    start = None if init is None else np.array(list(init.weights) + [init.intercept], dtype=float)
    thetas = fit_folds(rows, folds, logistic_loss, c=c, max_iter=max_iter, tol=tol, features=features,
                       label=label, init=start, name="logistic")
    return [LinearWeights(tuple(float(v) for v in th[:-1]), float(th[-1])) for th in thetas]


def fit_logistic(train: DataFrame, c: float = 1.0, max_iter: int = 50, tol: float = 1e-10,
                 features: str = "features", label: str = "label",
                 init: LinearWeights | None = None) -> LinearWeights:
    """Fit the win model on rows of (``features`` array<double>, ``label`` 0/1).

    Rows with a NULL feature are left out.  ``init`` optionally starts Newton's
    method from earlier weights; the objective is strictly convex, so the
    answer is the same, reached in fewer passes.  Only the fitted weights come
    back to the driver.
    """
    return fit_logistic_folds(train, [F.lit(True)], c=c, max_iter=max_iter, tol=tol,
                              features=features, label=label, init=init)[0]
