"""Forecasts of realized metrics from their early readings.

All models are fitted on train days only and score every day of their
series. Groups (segments, promotions) are rows, so one job fits them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maturecast.config import EARLY_MEASURES, METRIC_PAIRS
from maturecast.operators.regression import (
    dot,
    fit_lasso_cv,
    fit_least_squares,
    fit_linear,
    fit_summary,
    forecast_multivariate,
    forecast_rmse,
    forecast_two_stage,
    predict_linear,
)
from maturecast.plans.series import metric_long

# Metrics of the forecast summary, in column order.
SUMMARY_METRICS = ("spend", "net", "d7_iap", "d7_spend_capacity")


def one_variable_fits(split_series: DataFrame, by: Sequence[str] = ("segment",), pairs=METRIC_PAIRS) -> DataFrame:
    """Intercept, slope and train-day count per group and metric."""
    long = metric_long(split_series, by, pairs).filter(F.col("split") == "train")
    return fit_linear(long, [*by, "metric"], "early", "realized")


def one_variable_forecasts(split_series: DataFrame, by: Sequence[str] = ("segment",), pairs=METRIC_PAIRS) -> DataFrame:
    """Per group, metric and day: split, early, realized and the one-variable expected value."""
    long = metric_long(split_series, by, pairs)
    fits = one_variable_fits(split_series, by, pairs)
    return predict_linear(long, fits, [*by, "metric"], "early", "expected").select(
        *by, "metric", "dt", "split", "early", "realized", "expected"
    )


def segment_forecasts(split_series: DataFrame, segments: Sequence[str]) -> DataFrame:
    return one_variable_forecasts(split_series.filter(F.col("segment").isin(list(segments))))


def linear_fits(split_series: DataFrame, segments: Sequence[str]) -> DataFrame:
    fits = one_variable_fits(split_series.filter(F.col("segment").isin(list(segments))))
    return fits.select("segment", "metric", "intercept", "slope", "train_days")


def spend_forecast(split_series: DataFrame) -> DataFrame:
    """Overall early spend, realized spend and one-variable expected spend per day."""
    overall = split_series.filter(F.col("segment") == "overall")
    pairs = [p for p in METRIC_PAIRS if p[0] == "spend"]
    f = one_variable_forecasts(overall, ["segment"], pairs)
    return f.select(
        "dt",
        "split",
        F.col("early").alias("d1_spend_22h"),
        F.col("realized").alias("realized_spend"),
        F.col("expected").alias("expected_spend"),
    )


def wide_expected(forecasts: DataFrame, by: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Pivot one-variable forecasts to one ``expected_<metric>`` column per metric."""
    return (
        forecasts.filter(F.col("metric").isin(list(metrics)))
        .groupBy(*by, "dt")
        .pivot("metric", list(metrics))
        .agg(F.first("expected"))
        .select(*by, "dt", *[F.col(m).alias(f"expected_{m}") for m in metrics])
    )


def forecast_summary(split_series: DataFrame) -> DataFrame:
    """Overall early spend, net, IAP and capacity with their one-variable forecasts."""
    overall = split_series.filter(F.col("segment") == "overall")
    pairs = [p for p in METRIC_PAIRS if p[0] in SUMMARY_METRICS]
    expected = wide_expected(one_variable_forecasts(overall, ["segment"], pairs), ["segment"], SUMMARY_METRICS)
    return overall.join(expected, ["segment", "dt"], "left").select(
        "dt",
        *[F.col(c).cast("double").alias(c) for c in ("d1_spend_22h", "d1_net_22h", "d1_iap_22h", "d1_spend_capacity_22h")],
        *[f"expected_{m}" for m in SUMMARY_METRICS],
    )


def net_multivariate(split_series: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Realized net from the seven early measures, no intercept, minimum-norm, per group."""
    scored = forecast_multivariate(split_series, by, EARLY_MEASURES, "realized_net", "expected_net_multi")
    return scored.select(*by, "dt", "split", F.col("realized_net").cast("double").alias("realized_net"), "expected_net_multi")


def net_model(split_series: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    """The fitted net models: coefficients and fit statistics per group."""
    return fit_least_squares(split_series.filter(F.col("split") == "train"), by, EARLY_MEASURES, "realized_net")


def net_model_fit_summary(split_series: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    return fit_summary(net_model(split_series, by), by, EARLY_MEASURES)


def iap_two_stage(split_series: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Day-7 IAP in two stages: day-3 IAP from the early measures, then day 7 from that fit."""
    scored = forecast_two_stage(
        split_series, by, EARLY_MEASURES, "realized_d3_iap", "realized_d7_iap", "expected_d3_iap", "expected_d7_iap_two_stage"
    )
    return scored.select(
        *by,
        "dt",
        "split",
        "expected_d3_iap",
        F.col("realized_d7_iap").cast("double").alias("realized_d7_iap"),
        "expected_d7_iap_two_stage",
    )


def forecast_error_by_split(one_variable: DataFrame, multivariate_net: DataFrame) -> DataFrame:
    """RMSE and day count per model, segment, metric and split (rows with a prediction only)."""
    a = one_variable.select(F.lit("one_variable").alias("model"), "segment", "metric", "split", "realized", "expected")
    b = multivariate_net.select(
        F.lit("multivariate").alias("model"),
        "segment",
        F.lit("net").alias("metric"),
        "split",
        F.col("realized_net").alias("realized"),
        F.col("expected_net_multi").alias("expected"),
    )
    return forecast_rmse(a.unionByName(b), ["model", "segment", "metric", "split"], "realized", "expected").select(
        "model", "segment", "metric", "split", "days", "rmse"
    )


def iap_sparse_cv(split_series: DataFrame, folds: int = 6) -> DataFrame:
    """Day-3 IAP of one series from the early measures by a lasso whose penalty cross-validation picks.

    Scores every day; the forecast is NULL if the series has fewer than two train days.
    """
    fit = fit_lasso_cv(split_series.filter(F.col("split") == "train"), EARLY_MEASURES, "realized_d3_iap", folds=folds)
    if fit is None:
        forecast, penalty, nonzero, error = F.lit(None), None, None, None
    else:
        forecast = F.lit(fit.intercept) + dot(F.array(*map(F.lit, fit.coefficients)), EARLY_MEASURES)
        penalty, nonzero, error = fit.penalty, sum(c != 0 for c in fit.coefficients), fit.cv_mse
    return split_series.select(
        "dt",
        "split",
        F.col("realized_d3_iap").cast("double").alias("realized_d3_iap"),
        forecast.cast("double").alias("expected_d3_iap_sparse"),
        F.lit(penalty).cast("double").alias("penalty"),
        F.lit(nonzero).cast("int").alias("nonzero_features"),
        F.lit(error).cast("double").alias("cv_mse"),
    )


def spend_alerts(forecasts: DataFrame, by: Sequence[str] = ("promotion_id",), threshold: float = 3.0) -> DataFrame:
    """Days whose realized spend strays from the group's one-variable forecast by more than ``threshold`` RMSEs.

    ``forecasts`` holds by..., dt, split, realized_spend and expected_spend.
    The RMSE is the group's error on its train days; every day of the group
    is scored against it. Intercept and slope are fitted to the same days, so the
    squared errors are divided by two days less than there are; ``alert`` is
    NULL where that leaves none or the group has no forecast.
    """
    train = forecasts.filter((F.col("split") == "train") & F.col("expected_spend").isNotNull())
    freedom = F.greatest(F.col("days") - 2, F.lit(0))
    rmse = forecast_rmse(train, by, "realized_spend", "expected_spend").select(
        *by, (F.col("rmse") * F.sqrt(F.try_divide(F.col("days"), freedom))).alias("train_rmse")
    )
    scored = forecasts.join(rmse, list(by), "left")
    residual = F.col("realized_spend") - F.col("expected_spend")
    z = F.try_divide(residual, F.col("train_rmse"))
    alert = F.when(residual.isNotNull() & F.col("train_rmse").isNotNull(), F.abs(residual) > threshold * F.col("train_rmse"))
    return scored.select(
        *by, "dt", "split", "realized_spend", "expected_spend", residual.alias("residual"), "train_rmse",
        z.alias("z_score"), alert.alias("alert"),
    )
