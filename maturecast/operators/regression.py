"""Grouped linear models over daily series.

A model is a row of coefficients per group and target, so any number of
segments or promotions is fitted in one job. One-variable fits with an
intercept use Spark's ``regr_slope`` / ``regr_intercept`` aggregates. Fits
on several features without an intercept need a minimum-norm least-squares
solve; a group's training rows are one row per day of its series (at most
the lookback's length), so each group is solved with NumPy inside an
``applyInPandas`` task and only the coefficients come back to the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from maturecast.operators.windows import latest_day


def maturity_split(df: DataFrame, by: Sequence[str], mature: int = 8, history: int = 45) -> DataFrame:
    """Label each day by its age against its own group's last day.

    age = last_dt - dt in calendar days: ``test`` below ``mature``, ``train``
    from ``mature`` to ``history``, ``validation`` beyond.
    """
    out = latest_day(df, by, "dt", "last_dt").withColumn("age", F.datediff("last_dt", "dt"))
    split = (
        F.when(F.col("age") < mature, F.lit("test"))
        .when(F.col("age") <= history, F.lit("train"))
        .otherwise(F.lit("validation"))
    )
    return out.withColumn("split", split)


def fit_linear(train: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Least squares y = intercept + slope * x per group.

    With constant x or a single row the slope is 0 and the intercept the
    mean of y. Returns by..., intercept, slope, train_days.
    """
    return train.groupBy(*by).agg(
        F.coalesce(F.regr_intercept(F.col(y), F.col(x)), F.avg(y)).alias("intercept"),
        F.coalesce(F.regr_slope(F.col(y), F.col(x)), F.lit(0.0)).alias("slope"),
        F.count(F.lit(1)).alias("train_days"),
    )


def predict_linear(df: DataFrame, models: DataFrame, by: Sequence[str], x: str, out: str) -> DataFrame:
    """Score every row with its group's model, unclipped; NULL where the group has no model."""
    scored = df.join(models.select(*by, "intercept", "slope"), list(by), "left")
    return scored.withColumn(out, F.col("intercept") + F.col("slope") * F.col(x)).drop("intercept", "slope")


def _fit_schema(by_fields: list[StructField]) -> StructType:
    return StructType(
        by_fields
        + [
            StructField("coefficients", ArrayType(DoubleType())),
            StructField("std_errors", ArrayType(DoubleType())),
            StructField("rank", IntegerType()),
            StructField("rows", LongType()),
            StructField("rss", DoubleType()),
            StructField("uncentered_tss", DoubleType()),
        ]
    )


def solve_min_norm(x: np.ndarray, y: np.ndarray) -> dict:
    """Minimum-norm least squares with statistics of the fit.

    Standard errors follow the usual OLS formula with the pseudo-inverse of
    X'X and residual variance rss / (rows - rank); they are NaN when no
    degree of freedom is left.
    """
    coef, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    rss = float(resid @ resid)
    rows = x.shape[0]
    dof = rows - int(rank)
    if dof > 0:
        cov = (rss / dof) * np.linalg.pinv(x.T @ x)
        se = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    else:
        se = np.full(x.shape[1], np.nan)
    return {
        "coefficients": [float(v) for v in coef],
        "std_errors": [float(v) for v in se],
        "rank": int(rank),
        "rows": int(rows),
        "rss": rss,
        "uncentered_tss": float(y @ y),
    }


def fit_least_squares(
    train: DataFrame, by: Sequence[str], features: Sequence[str], target: str, order: str = "dt"
) -> DataFrame:
    """No-intercept least squares of ``target`` on ``features`` per group.

    Collinear features or fewer rows than features give the minimum-norm
    solution. Rows are sorted by ``order`` inside each group so results do
    not depend on partitioning. Returns by..., coefficients (feature order),
    std_errors, rank, rows, rss, uncentered_tss.
    """
    by = list(by)
    features = list(features)
    data = train.select(*by, order, *[F.col(f).cast("double").alias(f) for f in features], F.col(target).cast("double").alias(target))
    by_fields = [data.schema[c] for c in by]
    schema = _fit_schema(by_fields)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        fit = solve_min_norm(pdf[features].to_numpy(dtype=float), pdf[target].to_numpy(dtype=float))
        row = {c: pdf[c].iloc[0] for c in by}
        row.update(fit)
        return pd.DataFrame([row], columns=[f.name for f in schema.fields])

    return data.groupBy(*by).applyInPandas(solve, schema=schema)


def dot(coefficients: Column, features: Sequence[str]) -> Column:
    """x . w for a coefficient array in feature order."""
    terms = [coefficients[i] * F.col(f).cast("double") for i, f in enumerate(features)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def predict_dot(df: DataFrame, models: DataFrame, by: Sequence[str], features: Sequence[str], out: str) -> DataFrame:
    """Score every row as x . w of its group's model; NULL where the group has no model."""
    scored = df.join(models.select(*by, F.col("coefficients").alias("_w")), list(by), "left")
    return scored.withColumn(out, dot(F.col("_w"), features)).drop("_w")


def forecast_multivariate(
    series: DataFrame, by: Sequence[str], features: Sequence[str], target: str, out: str
) -> DataFrame:
    """Fit on the train days of each group and score all its days."""
    models = fit_least_squares(series.filter(F.col("split") == "train"), by, features, target)
    return predict_dot(series, models, by, features, out)


def forecast_two_stage(
    series: DataFrame, by: Sequence[str], features: Sequence[str], mid: str, target: str, mid_out: str, out: str
) -> DataFrame:
    """Two-stage forecast: ``mid`` from the features, then ``target`` from the fitted ``mid``.

    Stage 1 is :func:`forecast_multivariate` for ``mid``, giving p. Stage 2
    regresses ``target`` on p without an intercept over the train days:
    c = sum(p * target) / sum(p^2), or 0 when sum(p^2) is 0.
    """
    stage1 = forecast_multivariate(series, by, features, mid, mid_out)
    train = stage1.filter(F.col("split") == "train")
    c = train.groupBy(*by).agg(
        F.sum(F.col(mid_out) * F.col(target)).alias("_pt"),
        F.sum(F.col(mid_out) * F.col(mid_out)).alias("_pp"),
    ).select(*by, F.when(F.col("_pp") == 0, F.lit(0.0)).otherwise(F.col("_pt") / F.col("_pp")).alias("_c"))
    return stage1.join(c, list(by), "left").withColumn(out, F.col("_c") * F.col(mid_out)).drop("_c")


def forecast_rmse(df: DataFrame, by: Sequence[str], y: str, predicted: str) -> DataFrame:
    """Root mean squared error and day count per group, over rows with a prediction."""
    scored = df.filter(F.col(predicted).isNotNull())
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("days"),
        F.sqrt(F.avg(F.pow(F.col(y) - F.col(predicted), 2))).alias("rmse"),
    )


def fit_summary(models: DataFrame, by: Sequence[str], features: Sequence[str]) -> DataFrame:
    """One row per group and feature: coefficient, standard error, t value, plus fit-level rows, rank, R².

    R² is uncentred (no intercept): 1 - rss / sum(y²).
    """
    feats = F.array(*[F.lit(f) for f in features])
    exploded = models.select(
        *by,
        "rank",
        "rows",
        (1 - F.try_divide(F.col("rss"), F.col("uncentered_tss"))).alias("r_squared_uncentered"),
        F.posexplode(F.arrays_zip(feats.alias("feature"), F.col("coefficients").alias("coefficient"), F.col("std_errors").alias("std_error"))).alias("position", "f"),
    )
    return exploded.select(
        *by,
        F.col("position").cast("int").alias("position"),
        F.col("f.feature").alias("feature"),
        F.col("f.coefficient").alias("coefficient"),
        F.col("f.std_error").alias("std_error"),
        F.try_divide(F.col("f.coefficient"), F.col("f.std_error")).alias("t_value"),
        F.col("rows"),
        F.col("rank"),
        F.col("r_squared_uncentered"),
    )


class SparseFit(NamedTuple):
    """A lasso with the penalty that cross-validation chose, in the features' own units."""

    intercept: float
    coefficients: list[float]
    penalty: float
    cv_mse: float


def fit_lasso_cv(
    train: DataFrame, features: Sequence[str], target: str, order: str = "dt", folds: int = 6, penalties: int = 12
) -> SparseFit | None:
    """Lasso with intercept over one daily series, its penalty chosen by cross-validation.

    Folds are consecutive stretches of ``order``, so each is predicted from days
    around it and not from its neighbours alone. ``penalties`` values are
    tried, from the smallest that leaves no feature down to a ten-thousandth of it.
    With fewer days than folds each day is a fold; a series of fewer than two
    days has no fit. Spark ML solves each fit from one pass over its rows.
    """
    data = train.select(order, F.col(target).cast("double").alias("label"), *[F.col(f).cast("double").alias(f) for f in features])
    pulls = [F.abs(F.covar_pop(f, "label")) / F.nullif(F.stddev_pop(f), F.lit(0.0)) for f in features]
    days, strongest = data.agg(F.count("*"), F.greatest(*pulls)).first()
    if days < 2:
        return None
    folds = min(folds, days)
    # The series has one row per day, so numbering its days takes one small task.
    numbered = data.withColumn("fold", F.ntile(folds).over(Window.orderBy(order)) - 1)
    rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(numbered).select("features", "label", "fold")
    lasso = LinearRegression(elasticNetParam=1.0, solver="normal", maxIter=1000, tol=1e-9)
    scale = [10 ** (-4 * i / max(penalties - 1, 1)) for i in range(penalties)]
    grid = ParamGridBuilder().addGrid(lasso.regParam, [strongest * x for x in scale] if strongest else [0.0]).build()
    search = CrossValidator(
        estimator=lasso, estimatorParamMaps=grid, evaluator=RegressionEvaluator(metricName="mse"), numFolds=folds, foldCol="fold", parallelism=8
    )
    found = search.fit(rows)
    best = found.bestModel
    return SparseFit(best.intercept, best.coefficients.toArray().tolist(), best.getRegParam(), min(found.avgMetrics))


# The per-group solvers travel with each task by value, so executors need
# NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
