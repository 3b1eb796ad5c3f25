"""Window operators over daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_day(df: DataFrame, by: Sequence[str], day: str = "dt", name: str = "last_dt") -> DataFrame:
    """Put each group's greatest ``day`` on its rows.

    Groups here are daily series, one row per day, so a partition holds at
    most as many rows as the series has days.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return df.withColumn(name, F.max(day).over(w))
