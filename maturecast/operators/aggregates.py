"""Aggregations: distinct rows, daily totals over overlapping segments, split periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maturecast.config import (
    COUNT_MEASURES,
    PLATFORM_SEGMENTS,
    VALUE_STRATEGY,
    VOLUME_STRATEGY,
)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``SELECT DISTINCT``; NULLs compare equal. Partial aggregation drops repeats before the shuffle."""
    return (df.select(*cols) if cols else df).distinct()


def segment_predicates() -> list[tuple[str, Column]]:
    """The nine daily segments and the predicate a row must meet to count in each.

    Every segment but ``overall`` also needs ``is_volume = 0``; a NULL flag or
    value meets no predicate, except that ``strategy_other`` takes NULL
    strategies (a value that equals neither named strategy).
    """
    non_volume = F.col("is_volume") == 0
    strategy = F.col("model_strategy")
    named = strategy.isin(VALUE_STRATEGY, VOLUME_STRATEGY)
    preds = [
        ("overall", F.lit(True)),
        ("automation_on", non_volume & (F.col("in_campaign_automation") == 1)),
        ("automation_off", non_volume & (F.col("in_campaign_automation") == 0)),
        ("strategy_value", non_volume & (strategy == VALUE_STRATEGY)),
        ("strategy_volume", non_volume & (strategy == VOLUME_STRATEGY)),
        ("strategy_other", non_volume & ~F.coalesce(named, F.lit(False))),
    ]
    preds += [(name, non_volume & (F.col("platform") == value)) for name, value in PLATFORM_SEGMENTS]
    return preds


def segment_labels(segments: Sequence[str] | None = None) -> Column:
    """Array of the segments a row belongs to (segments overlap)."""
    chosen = [(n, p) for n, p in segment_predicates() if segments is None or n in segments]
    return F.array_compact(F.array(*[F.when(p, F.lit(n)) for n, p in chosen]))


def _zero_sum(measure: str) -> Column:
    zero = F.lit(0).cast("bigint") if measure in COUNT_MEASURES else F.lit(0.0)
    s = F.sum(measure)
    return F.coalesce(s if measure in COUNT_MEASURES else s.cast("double"), zero).alias(measure)


def daily_totals(df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Sum each measure per ``by`` and day; a group whose values are all NULL sums to 0."""
    return df.groupBy(*by, "dt").agg(*[_zero_sum(m) for m in measures])


def segment_totals(df: DataFrame, measures: Sequence[str], segments: Sequence[str] | None = None) -> DataFrame:
    """Daily totals of every segment in one pass.

    Each row is tagged with the segments it meets and exploded once per tag,
    then one aggregation on (segment, dt) covers all segments. The partial
    aggregate before the shuffle holds at most segments x days rows per task,
    whatever the input size.
    """
    tagged = df.select(F.explode(segment_labels(segments)).alias("segment"), "dt", *measures)
    return daily_totals(tagged, measures, by=["segment"])


def split_periods(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """First and last day and day count of each split per group."""
    return df.groupBy(*by, "split").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count_distinct("dt").alias("days"),
    )
