"""Report tables over the overall daily series, in long form (metric, series, day, value).

These restate the daily charts as data: each is an unpivot of one wide
per-day frame, so no chart state lives outside Spark.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maturecast.functions.scalars import margin, ratio, weekday_name
from maturecast.operators.filters import TRAILING_PRESETS, pick_dates, trailing_range
from maturecast.plans.forecasts import wide_expected

# Days the comparison of like weekdays shows by default (consecutive Saturdays).
LISTED_DAYS = (
    datetime.date(2024, 1, 13),
    datetime.date(2024, 1, 6),
    datetime.date(2023, 12, 30),
    datetime.date(2023, 12, 23),
    datetime.date(2023, 12, 16),
)


def overall_frame(split_series: DataFrame, one_variable: DataFrame, net_multi: DataFrame, iap_two: DataFrame) -> DataFrame:
    """The overall series with every forecast beside it, one row per day."""
    overall = split_series.filter(F.col("segment") == "overall")
    expected = wide_expected(
        one_variable.filter(F.col("segment") == "overall"), ["segment"], ("impression", "install", "spend")
    )
    net = net_multi.filter(F.col("segment") == "overall").select("segment", "dt", "expected_net_multi")
    iap = iap_two.filter(F.col("segment") == "overall").select("segment", "dt", "expected_d3_iap", "expected_d7_iap_two_stage")
    return (
        overall.join(expected, ["segment", "dt"], "left")
        .join(net, ["segment", "dt"], "left")
        .join(iap, ["segment", "dt"], "left")
    )


def _long(frame: DataFrame, entries: Sequence[tuple], key_names: Sequence[str], value_name: str) -> DataFrame:
    structs = [
        F.struct(*[F.lit(k).alias(n) for k, n in zip(keys, key_names)], F.col("dt"), value.cast("double").alias(value_name))
        for *keys, value in entries
    ]
    return frame.select(F.inline(F.array(*structs)))


def comparison_series(frame: DataFrame) -> DataFrame:
    """Early, realized and expected values of impressions, installs, spend and net per day.

    Expected net is the seven-feature model; the others are one-variable.
    """
    entries = []
    for metric in ("impression", "install", "spend", "net"):
        expected = "expected_net_multi" if metric == "net" else f"expected_{metric}"
        entries += [
            (metric, "early", F.col(f"d1_{metric}_22h")),
            (metric, "realized", F.col(f"realized_{metric}")),
            (metric, "expected", F.col(expected)),
        ]
    return _long(frame, entries, ["metric", "series"], "value").select("metric", "series", "dt", "value")


def margin_series(frame: DataFrame) -> DataFrame:
    """Early (early net over realized spend), expected and realized margin per day; NULL on a zero divisor."""
    entries = [
        ("early", margin("d1_net_22h", "realized_spend")),
        ("expected", margin("expected_net_multi", "expected_spend")),
        ("realized", margin("realized_net", "realized_spend")),
    ]
    return _long(frame, entries, ["series"], "margin").select("series", "dt", "margin")


def iap_maturity_series(frame: DataFrame) -> DataFrame:
    """Early day-1, realized day-1, 3 and 7 IAP and the two-stage day-7 forecast per day."""
    entries = [
        ("early_d1", F.col("d1_iap_22h")),
        ("realized_d1", F.col("realized_d1_iap")),
        ("realized_d3", F.col("realized_d3_iap")),
        ("realized_d7", F.col("realized_d7_iap")),
        ("expected_d7", F.col("expected_d7_iap_two_stage")),
    ]
    return _long(frame, entries, ["series"], "value").select("series", "dt", "value")


def trailing_range_series(comparison: DataFrame, presets: Sequence[str] = TRAILING_PRESETS) -> DataFrame:
    """Comparison rows inside trailing windows ending at each metric's last day, one copy per preset."""
    return trailing_range(comparison, "dt", ["metric"], presets).select("preset", "metric", "series", "dt", "value")


def compare_listed_days(summary: DataFrame, days: Sequence[datetime.date] = LISTED_DAYS) -> DataFrame:
    """Forecast summary rows of the listed days with their weekday name."""
    picked = pick_dates(summary, "dt", days)
    cols = [c for c in summary.columns if c != "dt"]
    return picked.select("dt", weekday_name("dt").alias("weekday"), *cols)


def series_preview(series: DataFrame, n: int = 5) -> DataFrame:
    """Each segment's first and last ``n`` days (early and realized spend)."""
    by = Window.partitionBy("segment")
    head = series.withColumn("_r", F.row_number().over(by.orderBy(F.col("dt").asc()))).filter(F.col("_r") <= n)
    tail = series.withColumn("_r", F.row_number().over(by.orderBy(F.col("dt").desc()))).filter(F.col("_r") <= n)
    cols = [F.col("dt"), F.col("d1_spend_22h").cast("double").alias("d1_spend_22h"), F.col("realized_spend").cast("double").alias("realized_spend")]
    return head.select("segment", F.lit("head").alias("end"), *cols).unionByName(
        tail.select("segment", F.lit("tail").alias("end"), *cols)
    )


def maturity_ratios(split_series: DataFrame) -> DataFrame:
    """How much each overall measure grows from its hour-22 reading to its realized value."""
    overall = split_series.filter(F.col("segment") == "overall")
    pairs = [
        ("impression", "d1_impression_22h", "realized_impression"),
        ("install", "d1_install_22h", "realized_install"),
        ("spend", "d1_spend_22h", "realized_spend"),
        ("net", "d1_net_22h", "realized_net"),
        ("iap", "d1_iap_22h", "realized_d7_iap"),
    ]
    structs = [
        F.struct(F.lit(m).alias("metric"), F.col(x).cast("double").alias("early"), F.col(y).cast("double").alias("realized"))
        for m, x, y in pairs
    ]
    long = overall.select("dt", F.inline(F.array(*structs)))
    return long.select("metric", "dt", "early", "realized", ratio("realized", "early").alias("ratio"))


def segment_margin_series(split_series: DataFrame, spend_forecasts: DataFrame, net_multi: DataFrame) -> DataFrame:
    """Early, expected and realized margin per segment and day, in long form.

    Like :func:`margin_series` for every segment: expected net comes from
    the segment's own seven-feature model and expected spend from its own
    one-variable spend model. All inputs are one row per segment and day.
    """
    spend = spend_forecasts.filter(F.col("metric") == "spend").select("segment", "dt", F.col("expected").alias("expected_spend"))
    net = net_multi.select("segment", "dt", "expected_net_multi")
    frame = split_series.join(spend, ["segment", "dt"], "left").join(net, ["segment", "dt"], "left")
    entries = [
        ("early", margin("d1_net_22h", "realized_spend")),
        ("expected", margin("expected_net_multi", "expected_spend")),
        ("realized", margin("realized_net", "realized_spend")),
    ]
    structs = [F.struct(F.lit(name).alias("series"), value.alias("margin")) for name, value in entries]
    return frame.select("segment", "dt", F.inline(F.array(*structs))).select("segment", "series", "dt", "margin")


def promotion_maturity_curve(promotion_series: DataFrame, as_of) -> DataFrame:
    """Per promotion and day, realized over hour-22 spend and day-7 over early IAP, by the day's age at as_of.

    A promotion whose ratios stay high at greater ages keeps collecting
    long after its day closed, so its early readings understate it. One row
    per promotion-day; ratios are NULL where the early reading is 0.
    """
    return promotion_series.select(
        "promotion_id",
        "dt",
        F.datediff(F.lit(as_of), F.col("dt")).cast("int").alias("age"),
        F.col("d1_spend_22h").cast("double").alias("early_spend"),
        F.col("realized_spend").cast("double").alias("realized_spend"),
        ratio("realized_spend", "d1_spend_22h").alias("spend_ratio"),
        F.col("d1_iap_22h").cast("double").alias("early_iap"),
        F.col("realized_d7_iap").cast("double").alias("realized_d7_iap"),
        ratio("realized_d7_iap", "d1_iap_22h").alias("iap_ratio"),
    )


def weekday_profile(split_series: DataFrame) -> DataFrame:
    """Average overall realized spend and net by weekday over mature (train and validation) days."""
    mature = split_series.filter((F.col("segment") == "overall") & F.col("split").isin("train", "validation"))
    return mature.groupBy(weekday_name("dt").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("realized_spend").alias("avg_spend"),
        F.avg("realized_net").alias("avg_net"),
    )
