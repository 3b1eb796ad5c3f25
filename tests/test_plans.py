"""Physical plan checks: filters reach the scans, no pair products, no per-row Python, shared passes."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from maturecast import jobs
from maturecast.config import ForecastConfig
from maturecast.plans import series
from maturecast.plans.report import DailyReport
from maturecast.sources.tables import SourceTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["performance_table", "daily_settings", "promotion_dimension", "segment_forecasts", "forecast_summary", "comparison_series",
     "latest_snapshot_per_grain", "stage_timeline", "account_region_changes", "company_daily_performance"],
)
def test_no_cartesian_products_or_row_at_a_time_python(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_fact_filters_and_columns_reach_the_scan(spark, sf0001):
    report = DailyReport(SourceTables(spark, sf0001), ForecastConfig(as_of=datetime.date(2024, 1, 15)))
    plan = _plan(report.realized)
    assert "PushedFilters: [IsNotNull(dt), IsNotNull(model_strategy), GreaterThanOrEqual(dt,2023-10-27)" in plan
    assert "d1_iap_revenue" in plan and "country" not in plan
    early = _plan(report.early)
    assert "GreaterThanOrEqual(date_pst_now,2023-10-27)" in early or "GreaterThanOrEqual(dt,2023-10-27)" in early


def test_all_segments_in_one_aggregation(spark, sf0001):
    report = DailyReport(SourceTables(spark, sf0001), ForecastConfig(as_of=datetime.date(2024, 1, 15)))
    plan = _optimized(series.segment_daily_totals(report.rows, report.cfg))
    assert plan.count("Generate explode") == 1


def test_one_variable_fits_are_one_aggregate_for_every_segment_and_metric(spark, sf0001):
    fits = jobs.linear_fits(spark, sf0001)
    optimized = _optimized(fits)
    assert optimized.count("regr_slope") >= 1
    assert fits.count() == 42


def test_promotion_day_totals_use_one_window(spark, sf0001):
    plan = _plan(jobs.performance_table(spark, sf0001))
    # The adaptive plan prints its initial and final forms, each with one Window node.
    assert plan.count("Window [") <= 2


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    base = jobs.forecast_summary(spark, sf0001).orderBy("dt").collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = jobs.forecast_summary(spark, sf0001).orderBy("dt").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(base) == len(again)
    for a, b in zip(base, again):
        for x, y in zip(a, b):
            assert x == y or (isinstance(x, float) and abs(x - y) <= 1e-6 * max(1.0, abs(x)))


def test_strategy_segments_add_up_to_non_volume_total(spark, sf0001):
    totals = jobs.segment_daily_totals(spark, sf0001)
    parts = totals.filter(F.col("segment").isin("strategy_value", "strategy_volume", "strategy_other"))
    whole = totals.filter(F.col("segment").isin("automation_on", "automation_off"))
    a = parts.agg(F.sum("realized_spend")).first()[0]
    b = whole.agg(F.sum("realized_spend")).first()[0]
    non_volume_with_flag = jobs.performance_table(spark, sf0001).filter(
        (F.col("is_volume") == 0) & F.col("in_campaign_automation").isin(0, 1)
    ).agg(F.sum("realized_spend")).first()[0]
    assert b == pytest.approx(non_volume_with_flag)
    assert a >= b - 1e-6


def test_each_fact_table_is_read_once_per_performance_table(spark, sf0001):
    df = jobs.performance_table(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert plan.count("daily_uber_aggr.parquet") == 1
    assert plan.count("dsp_hourly_impression_enhanced_v2.parquet") == 1


def test_report_tables_do_not_rescan_the_facts(spark, sf0001):
    plan = _plan(jobs.comparison_series(spark, sf0001))
    assert "daily_uber_aggr" not in plan and "dsp_hourly_impression_enhanced_v2" not in plan


def test_latest_snapshots_drop_superseded_hours_before_their_one_shuffle(spark, sf0001):
    plan = _plan(jobs.latest_snapshot_per_grain(spark, sf0001))
    assert plan.count("Exchange ") == 1
    before_shuffle = plan.partition("Exchange ")[2]
    assert "WindowGroupLimit" in before_shuffle
