"""Row filters over day columns, value lists and snapshots.

Bounds are Python dates, so they reach the plan as literals: Catalyst folds
them, pushes them into the parquet scan and prunes ``dt`` partitions.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maturecast.functions.scalars import safe_int


def _days_before(as_of: datetime.date, n: int) -> datetime.date:
    return as_of - datetime.timedelta(days=n)


def between_days(df: DataFrame, day: str | Column, as_of: datetime.date, oldest: int = 45, newest: int = 1) -> DataFrame:
    """Keep days in [as_of - oldest, as_of - newest], both ends included."""
    c = F.col(day) if isinstance(day, str) else day
    return df.filter(c.between(F.lit(_days_before(as_of, oldest)), F.lit(_days_before(as_of, newest))))


def lookback(df: DataFrame, day: str, as_of: datetime.date, days: int = 80) -> DataFrame:
    """Keep days on or after as_of - days; no upper bound, so late rows of newer days stay."""
    return df.filter(F.col(day) >= F.lit(_days_before(as_of, days)))


def snapshot_on(df: DataFrame, day: str, as_of: datetime.date, lag: int = 2) -> DataFrame:
    """Keep the snapshot dated exactly as_of - lag (no fallback to another day)."""
    return df.filter(F.col(day) == F.lit(_days_before(as_of, lag)))


def exclude_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """SQL ``NOT IN``: drops the listed values and NULLs as well."""
    return df.filter(~F.col(column).isin(list(values)))


def exclude_dates(df: DataFrame, day: str, dates: Iterable[datetime.date]) -> DataFrame:
    """Drop the listed days."""
    return df.filter(~F.col(day).isin([F.lit(d) for d in dates]))


def pick_dates(df: DataFrame, day: str, dates: Iterable[datetime.date]) -> DataFrame:
    """Keep only the listed days."""
    return df.filter(F.col(day).isin([F.lit(d) for d in dates]))


def cutoff_snapshot(df: DataFrame, hour: int = 22) -> DataFrame:
    """Keep observations taken at ``hour`` of their own activity day.

    The hour is text ('22', '07', 'NA'); it counts when it reads as the integer.
    """
    return df.filter((safe_int("hour_pst_now") == hour) & (F.col("date_pst_now") == F.col("dt")))


TRAILING_PRESETS = ("1w", "2w", "1m", "3m", "ytd", "all")


def preset_start(preset: str, end: Column) -> Column | None:
    """First day kept by a trailing-range preset ending at ``end``; None keeps every row."""
    if preset == "1w":
        return F.date_sub(end, 7)
    if preset == "2w":
        return F.date_sub(end, 14)
    if preset == "1m":
        return F.add_months(end, -1)
    if preset == "3m":
        return F.add_months(end, -3)
    if preset == "ytd":
        return F.trunc(end, "year")
    if preset == "all":
        return None
    raise ValueError(f"unknown preset {preset!r}")


def preset_labels(day: Column, end: Column, presets: Iterable[str] = TRAILING_PRESETS) -> Column:
    """Array of the presets whose trailing window, ending at ``end``, holds ``day``."""
    labels = []
    for p in presets:
        start = preset_start(p, end)
        labels.append(F.lit(p) if start is None else F.when(day >= start, F.lit(p)))
    return F.array_compact(F.array(*labels))


def trailing_range(df: DataFrame, day: str, by: list[str], presets: Iterable[str] = TRAILING_PRESETS) -> DataFrame:
    """Rows inside trailing windows that end at each group's last day, one copy per preset.

    The group's last day comes from a window over ``by``; the presets a row
    falls in are exploded, so no join against a preset table is needed.
    """
    from pyspark.sql import Window

    with_end = df.withColumn("_end", F.max(day).over(Window.partitionBy(*by)))
    labels = preset_labels(F.col(day), F.col("_end"), presets)
    return with_end.withColumn("preset", F.explode(labels)).drop("_end")
