"""Daily series: per-segment and per-promotion totals, maturity splits and metric pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maturecast.config import EARLY_MEASURES, METRIC_PAIRS, REALIZED_MEASURES, ForecastConfig
from maturecast.operators.aggregates import daily_totals, segment_totals, split_periods
from maturecast.operators.filters import exclude_dates
from maturecast.operators.regression import maturity_split

SERIES_MEASURES = (*EARLY_MEASURES, *REALIZED_MEASURES)


def segment_daily_totals(rows: DataFrame, cfg: ForecastConfig, segments: Sequence[str] | None = None) -> DataFrame:
    """Daily sums of the eighteen measures for every segment, excluded days removed.

    A performance row counts in each segment it meets; an all-NULL sum is 0.
    """
    kept = exclude_dates(rows, "dt", cfg.excluded_days)
    return segment_totals(kept, SERIES_MEASURES, segments)


def segment_splits(series: DataFrame, cfg: ForecastConfig, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Each series day labelled train, validation or test against its own series' last day."""
    return maturity_split(series, list(by), cfg.mature_age, cfg.history_age)


def maturity_labels(split_series: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    return split_series.select(*by, "dt", "last_dt", F.col("age").cast("int").alias("age"), "split")


def periods(split_series: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    return split_periods(split_series, list(by)).select(*by, "split", "first_dt", "last_dt", "days")


def promotion_series(rows: DataFrame, cfg: ForecastConfig, measures: Sequence[str] = SERIES_MEASURES) -> DataFrame:
    """Per realized promotion and day, the sums of ``measures`` (all-NULL giving 0), split by its own last day.

    One row per promotion-day, so each promotion's group holds at most the
    lookback's number of days.
    """
    kept = exclude_dates(rows.filter(F.col("realized_promotion_id").isNotNull()), "dt", cfg.excluded_days)
    kept = kept.withColumnRenamed("promotion_id", "_early_promotion_id").withColumnRenamed(
        "realized_promotion_id", "promotion_id"
    )
    totals = daily_totals(kept, measures, by=["promotion_id"])
    return maturity_split(totals, ["promotion_id"], cfg.mature_age, cfg.history_age)


def metric_long(split_series: DataFrame, by: Sequence[str] = ("segment",), pairs=METRIC_PAIRS) -> DataFrame:
    """One row per group, metric and day: early (x) and realized (y) of each metric pair, as doubles."""
    structs = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(x).cast("double").alias("early"),
            F.col(y).cast("double").alias("realized"),
        )
        for name, x, y in pairs
    ]
    return split_series.select(*by, "dt", "split", F.inline(F.array(*structs)))
