"""The daily performance table: realized grains beside their hour-22 early values.

Plan shape: both facts are rolled up first (partial aggregation shrinks
each input to its grain before any shuffle, which also tames a promotion
that holds a large share of raw rows: after the rollup it holds at most one
row per grain and day). The two rollups meet in one sort-merge join on the
five grain keys; the promotion dimension joins next, by promotion id, and the
settings last, at (dt, promotion) grain. The window over promotion-days reuses
that last partitioning, which spreads a large promotion over its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maturecast.config import ForecastConfig
from maturecast.functions.scalars import cost_per_install, net_revenue, safe_int, spend_capacity, weekday_name
from maturecast.operators.filters import cutoff_snapshot, exclude_dates, exclude_values, lookback

GRAIN_KEYS = ("dt", "promotion_id", "model_strategy", "adexchange", "model_version")

# The thirteen early-side attributes the snapshot rollup groups on.
EARLY_KEYS = (
    "dt",
    "model_strategy",
    "adexchange",
    "model_version",
    "promotion_id",
    "promotion_name",
    "in_campaign_automation",
    "is_volume",
    "type",
    "studio",
    "platform",
    "tier",
    "attribution_provider",
)


def realized_rollup(fact: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Realized measures per day, integer promotion id, strategy, version and exchange.

    Facts from as_of - lookback on (no upper bound), strategies not excluded
    (NULL strategies drop out as with SQL NOT IN). Grouping is on the cast id,
    so '7' and '007' merge and junk ids form one NULL group. Paid is
    converted from thousandths; net is a difference of two sums.
    """
    rows = lookback(fact, "dt", cfg.as_of, cfg.lookback)
    rows = exclude_values(rows, "model_strategy", cfg.excluded_strategies)
    return rows.groupBy(
        "dt",
        safe_int("promotion_id").alias("promotion_id"),
        "model_strategy",
        "model_version",
        "adexchange",
    ).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("installs").alias("installs"),
        F.sum(F.col("money_paid") / 1000).alias("money_paid"),
        F.sum("money_collected").alias("money_collected"),
        net_revenue("money_collected", "money_paid").alias("net"),
        F.sum("d1_iap_revenue").alias("d1_iap"),
        F.sum("d3_iap_revenue").alias("d3_iap"),
        F.sum("d7_iap_revenue").alias("d7_iap"),
    )


def early_filtered(snapshots: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Snapshot rows that count as the early reading: hour 22 of their own day, in range."""
    rows = cutoff_snapshot(snapshots, cfg.cutoff_hour)
    rows = lookback(rows, "dt", cfg.as_of, cfg.lookback)
    rows = exclude_dates(rows, "dt", cfg.excluded_days)
    return exclude_values(rows, "model_strategy", cfg.excluded_strategies)


def early_aggregate(rows: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sum the seven snapshot measures per the thirteen early keys (paid as stored).

    ``extra_keys`` are further grouping columns that depend on the keys
    (such as the day as a timestamp for a streaming watermark).
    """
    return rows.groupBy(*extra_keys, *EARLY_KEYS).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("installs").alias("installs"),
        F.sum("money_paid").alias("money_paid"),
        F.sum("money_collected").alias("money_collected"),
        F.sum("net").alias("net"),
        F.sum("d1_iap").alias("d1_iap"),
        F.sum("d1_spend_capacity").alias("d1_spend_capacity"),
    )


def early_rollup(snapshots: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Hour-22 same-day snapshot measures summed per day and the thirteen early attributes."""
    return early_aggregate(early_filtered(snapshots, cfg))


def joined_rows(realized: DataFrame, early: DataFrame, settings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Realized grains left-joined to early rows, settings and dimension rows, fan-out kept.

    NULL keys never match (plain equality), and unmatched early rows drop out.
    """
    r = realized.select(
        F.col("dt"),
        F.col("promotion_id").alias("realized_promotion_id"),
        F.col("model_strategy").alias("_r_strategy"),
        F.col("adexchange").alias("_r_exchange"),
        F.col("model_version").alias("_r_version"),
        F.col("impressions").alias("realized_impression"),
        F.col("installs").alias("realized_install"),
        F.col("money_paid").alias("realized_paid"),
        F.col("money_collected").alias("realized_spend"),
        F.col("net").alias("realized_net"),
        F.col("d1_iap").alias("realized_d1_iap"),
        F.col("d3_iap").alias("realized_d3_iap"),
        F.col("d7_iap").alias("realized_d7_iap"),
    )
    e = early.select(
        F.col("dt").alias("_e_dt"),
        "model_strategy",
        "adexchange",
        "model_version",
        "promotion_id",
        "promotion_name",
        "in_campaign_automation",
        "is_volume",
        "type",
        "studio",
        "platform",
        "tier",
        "attribution_provider",
        F.col("impressions").alias("d1_impression_22h"),
        F.col("installs").alias("d1_install_22h"),
        F.col("money_paid").alias("d1_paid_22h"),
        F.col("money_collected").alias("d1_spend_22h"),
        F.col("net").alias("d1_net_22h"),
        F.col("d1_iap").alias("d1_iap_22h"),
        F.col("d1_spend_capacity").alias("d1_spend_capacity_22h"),
    )
    on_grain = (
        (r["dt"] == e["_e_dt"])
        & (r["realized_promotion_id"] == e["promotion_id"])
        & (r["_r_strategy"] == e["model_strategy"])
        & (r["_r_exchange"] == e["adexchange"])
        & (r["_r_version"] == e["model_version"])
    )
    s = settings.select(
        F.col("dt").alias("_s_dt"),
        F.col("promotion_id").alias("_s_id"),
        "customer_budget",
        "spend_target",
        "padded_daily_budget",
        "d7_roas_goal",
    )
    d = dimension.select(
        F.col("promotion_id").alias("_d_id"),
        "company_name",
        "region",
        "new_launch",
        "ops_owner_name",
    )
    return (
        r.join(e, on_grain, "left")
        .join(d, F.col("realized_promotion_id") == d["_d_id"], "left")
        .join(s, (F.col("dt") == s["_s_dt"]) & (F.col("realized_promotion_id") == s["_s_id"]), "left")
        .withColumn("d1_cpi", cost_per_install("d1_spend_22h", "d1_install_22h"))
        .withColumn("realized_d1_spend_capacity", spend_capacity("realized_d1_iap", "d7_roas_goal"))
        .withColumn("realized_d3_spend_capacity", spend_capacity("realized_d3_iap", "d7_roas_goal"))
        .withColumn("realized_d7_spend_capacity", spend_capacity("realized_d7_iap", "d7_roas_goal"))
    )


EARLY_COLUMNS = (
    "d1_impression_22h",
    "d1_install_22h",
    "d1_paid_22h",
    "d1_spend_22h",
    "d1_net_22h",
    "d1_iap_22h",
    "d1_cpi",
    "d1_spend_capacity_22h",
)
REALIZED_COLUMNS = (
    "realized_impression",
    "realized_install",
    "realized_paid",
    "realized_spend",
    "realized_net",
    "realized_d1_iap",
    "realized_d3_iap",
    "realized_d7_iap",
    "realized_d1_spend_capacity",
    "realized_d3_spend_capacity",
    "realized_d7_spend_capacity",
)

PERFORMANCE_ROW_COLUMNS = (
    "dt",
    "realized_promotion_id",
    "promotion_id",
    "model_strategy",
    "adexchange",
    "model_version",
    "in_campaign_automation",
    "is_volume",
    "platform",
    *EARLY_COLUMNS,
    *REALIZED_COLUMNS,
)


def performance_rows(realized: DataFrame, early: DataFrame, settings: DataFrame, dimension: DataFrame) -> DataFrame:
    """The measure core of the performance table, with the join fan-out kept.

    ``realized_promotion_id`` is the realized side's id; the other
    dimensions come from the early side and are NULL when no snapshot matched.
    """
    return joined_rows(realized, early, settings, dimension).select(*PERFORMANCE_ROW_COLUMNS)


PERFORMANCE_TABLE_COLUMNS = (
    "dt",
    "DOW",
    "model_strategy",
    "adexchange",
    "model_version",
    "promotion_id",
    "promotion_name",
    "in_campaign_automation",
    "is_volume",
    "type",
    "studio",
    "platform",
    "tier",
    "attribution_provider",
    *EARLY_COLUMNS,
    *REALIZED_COLUMNS,
    "company_name",
    "region",
    "new_launch",
    "ops_owner_name",
    "customer_budget",
    "spend_target",
    "padded_daily_budget",
    "sum_d1_net",
    "sum_d1_spend",
    "sum_d1_iap",
    "sum_d1_capacity",
)


def performance_table(realized: DataFrame, early: DataFrame, settings: DataFrame, dimension: DataFrame) -> DataFrame:
    """The 44-column daily performance table.

    Promotion-day early totals are window sums over the early side's (dt,
    promotion). A matched row's early keys equal its realized keys, so the
    window is partitioned by the realized side's (dt, id), which the
    settings join has already clustered on, and unmatched rows get NULL (the
    early side's NULL group holds only NULL measures). This keeps every
    unmatched row of the whole table out of a single window partition.
    """
    rows = joined_rows(realized, early, settings, dimension)
    w = Window.partitionBy("dt", "realized_promotion_id")
    matched = F.col("promotion_id").isNotNull()

    def total(measure: str) -> F.Column:
        return F.when(matched, F.sum(measure).over(w))

    return rows.select(
        "dt",
        weekday_name("dt").alias("DOW"),
        *PERFORMANCE_TABLE_COLUMNS[2:-4],
        total("d1_net_22h").alias("sum_d1_net"),
        total("d1_spend_22h").alias("sum_d1_spend"),
        total("d1_iap_22h").alias("sum_d1_iap"),
        total("d1_spend_capacity_22h").alias("sum_d1_capacity"),
    )


def promotion_day_early_totals(rows: DataFrame) -> DataFrame:
    """Early net, spend, IAP and capacity per early (dt, promotion) over performance rows.

    Rows without an early match form one (dt, NULL) group per day. An
    aggregation rather than a window: partial sums before the shuffle.
    """
    return rows.groupBy("dt", "promotion_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("d1_net_22h").alias("sum_d1_net"),
        F.sum("d1_spend_22h").alias("sum_d1_spend"),
        F.sum("d1_iap_22h").alias("sum_d1_iap"),
        F.sum("d1_spend_capacity_22h").alias("sum_d1_capacity"),
    )


def sort_by_day(df: DataFrame, descending: bool = True, within: Sequence[str] = ()) -> DataFrame:
    """Order rows by day over all files of a written table, newest first by default, and by ``within`` inside a day.

    Rows are dealt to tasks in ranges. A hash of the whole row ends the order,
    so a day that holds a large share of the rows is split over several tasks.
    """
    day = F.col("dt").desc() if descending else F.col("dt").asc()
    return df.orderBy(day, *within, F.xxhash64(*df.columns))
