"""Small helpers for joins of tables with any columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def small_side(df: DataFrame, most: int = 10_000) -> DataFrame:
    """Mark ``df`` to be broadcast if it has at most ``most`` rows, so that a frequent key of the other side is not one task.

    ``df`` is counted and should be checkpointed or cheap.
    """
    return F.broadcast(df) if df.count() <= most else df
