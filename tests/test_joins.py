"""Rollups, lookups and joins of the performance table on small rows with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from maturecast.config import ForecastConfig
from maturecast.plans import dimensions, performance

CFG = ForecastConfig(as_of=datetime.date(2024, 1, 15))
DAY = datetime.date(2024, 1, 10)
NEXT = datetime.date(2024, 1, 11)

SNAPSHOT = (
    "hour_pst_now string, date_pst_now date, dt date, model_strategy string, adexchange string, model_version string, promotion_id long, "
    "promotion_name string, in_campaign_automation int, is_volume int, type string, studio string, platform string, tier string, "
    "attribution_provider string, impressions long, installs long, money_paid double, money_collected double, net double, d1_iap double, "
    "d1_spend_capacity double"
)


def _snapshot(**changed):
    row = dict(
        hour_pst_now="22", date_pst_now=DAY, dt=DAY, model_strategy="s", adexchange="x", model_version="v", promotion_id=7, promotion_name="Seven",
        in_campaign_automation=1, is_volume=0, type="t", studio="st", platform="iOS", tier="a", attribution_provider="p", impressions=10,
        installs=2, money_paid=3.0, money_collected=8.0, net=5.0, d1_iap=1.0, d1_spend_capacity=4.0,
    )
    return row | changed | ({"date_pst_now": changed["dt"]} if "dt" in changed else {})


def _early(spark, rows):
    return performance.early_rollup(spark.createDataFrame(rows, SNAPSHOT), CFG)


def test_early_rollup_takes_the_cutoff_hour_of_each_day(spark):
    rows = [
        _snapshot(), _snapshot(installs=1, net=None), _snapshot(platform="Amazon"),
        _snapshot(hour_pst_now="21"), _snapshot() | {"date_pst_now": NEXT}, _snapshot(dt=datetime.date(2023, 12, 1)),
        _snapshot(model_strategy="unified_d7_roas"), _snapshot(dt=datetime.date(2023, 10, 26)),
    ]
    got = {(r.dt, r.platform): (r.impressions, r.installs, r.net) for r in _early(spark, rows).collect()}
    assert got == {(DAY, "iOS"): (20, 3, 5.0), (DAY, "Amazon"): (10, 2, 5.0)}


def test_mean_overbid_counts_day_seven_goals_of_promotions(spark):
    rows = [(7, DAY, "promotion", "d7_roas", 1.0), (7, DAY, "promotion", "d7_roas", 2.0), (7, DAY, "campaign", "d7_roas", 9.0), (7, DAY, "promotion", "D7_ROAS", 9.0)]
    got = dimensions.mean_overbid(spark.createDataFrame(rows, "type_id long, ds date, type string, goal_type string, value double")).collect()
    assert [tuple(r) for r in got] == [(7, DAY, 1.5)]


def test_new_launches_break_ties_by_stage_then_flag(spark):
    def at(day):
        return int(datetime.datetime(2024, 1, day, 20, tzinfo=datetime.timezone.utc).timestamp())

    rows = [
        (1, DAY, "b", at(5), 0), (1, DAY, "a", at(6), 1), (1, DAY, "a", at(6), 0), (1, NEXT, "c", at(4), 1),  # the earliest date is a later record's
        (2, DAY, None, at(5), 1), (2, DAY, "z", at(5), None),
        (3, DAY, "a", at(15), 1),  # began on the reporting day
    ]
    table = spark.createDataFrame([(*r, 1, 0) for r in rows], "id long, ds date, stage string, stage_since_timestamp long, in_campaign_automation int, active int, is_volume int")
    got = {tuple(r) for r in dimensions.new_launches(table, CFG).collect()}
    assert got == {(1, "a", datetime.date(2024, 1, 4), 0), (2, "z", datetime.date(2024, 1, 5), None)}


def _settings(spark, days):
    budgets = [("007", DAY, "daily", 100.0, 1.5, 50.0), ("7", DAY, "daily", 200.0, 1.0, None), ("7", DAY, "daily", 200.0, 1.0, None), ("7", DAY, "weekly", 9.0, 9.0, 9.0)]
    return dimensions.daily_settings(
        spark.createDataFrame(days, "dt date, promotion_id long"),
        spark.createDataFrame(budgets, "promotion_id string, ds date, type string, amount double, target_percentage double, d7 double"),
        spark.createDataFrame([("7", DAY, "auto", 5.0, 2.0)], "promotion_id string, ds date, mode string, install_goal double, ecpi_goal double"),
        spark.createDataFrame([(7, DAY, "promotion", "d7_roas", 1.2)], "type_id long, ds date, type string, goal_type string, value double"),
    )


def test_daily_settings_keep_each_different_budget_once(spark):
    got = {tuple(r) for r in _settings(spark, [(DAY, 7), (NEXT, 7), (DAY, None)]).collect()}
    assert got == {
        (DAY, 7, 100.0, 1.5, 150.0, 0.5, "auto", 5.0, 2.0, 1.2),
        (DAY, 7, 200.0, 1.0, 200.0, 0.0, "auto", 5.0, 2.0, 1.2),
        (NEXT, 7, None, None, None, 0.0, None, None, None, None),
        (DAY, None, None, None, None, 0.0, None, None, None, None),
    }


@pytest.fixture()
def table(spark):
    fact = (
        "dt date, promotion_id string, model_strategy string, model_version string, adexchange string, impressions long, installs long, "
        "money_paid double, money_collected double, d1_iap_revenue double, d3_iap_revenue double, d7_iap_revenue double"
    )
    rows = [
        (DAY, "7", "s", "v", "x", 1, 1, 2000.0, 10.0, 1.0, 2.0, 3.0),
        (NEXT, "7", "s", "v", "x", 1, 1, 2000.0, 20.0, 1.0, 2.0, 3.0),  # no snapshot
        (DAY, "n/a", "s", "v", "x", 1, 1, 2000.0, 30.0, 1.0, 2.0, 3.0),
        (DAY, "8", "s", None, "x", 1, 1, 2000.0, 40.0, 1.0, 2.0, 3.0),
    ]
    early = _early(spark, [_snapshot(), _snapshot(promotion_id=None), _snapshot(promotion_id=8, model_version=None)])
    # The company of promotion 7 has two account rows.
    dimension = spark.createDataFrame([(7, "C", "EU", 1, "O"), (7, "C", "US", 1, "O")], "promotion_id long, company_name string, region string, new_launch int, ops_owner_name string")
    realized = performance.realized_rollup(spark.createDataFrame(rows, fact), CFG)
    return performance.performance_table(realized, early, _settings(spark, [(DAY, 7)]), dimension)


def test_performance_table_repeats_rows_for_budgets_and_accounts(table):
    got = sorted((r.region, r.customer_budget, r.promotion_id, r.d1_spend_22h, r.d1_cpi, r.realized_d7_spend_capacity, r.sum_d1_spend) for r in table.filter("realized_spend = 10").collect())
    assert got == [("EU", 100.0, 7, 8.0, 4.0, 6.0, 32.0), ("EU", 200.0, 7, 8.0, 4.0, None, 32.0), ("US", 100.0, 7, 8.0, 4.0, 6.0, 32.0), ("US", 200.0, 7, 8.0, 4.0, None, 32.0)]


def test_performance_table_keeps_grains_without_a_match(table):
    got = sorted((r.realized_spend, r.region, r.promotion_id, r.d1_spend_22h, r.sum_d1_spend) for r in table.filter("realized_spend > 10").collect())
    assert got == [(20.0, "EU", None, None, None), (20.0, "US", None, None, None), (30.0, None, None, None, None), (40.0, None, None, None, None)]


def test_window_reuses_the_partitioning_of_the_settings_join(spark, table):
    kept = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = table.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
    after_window = plan[plan.index("Window") :]
    first = after_window[after_window.index("hashpartitioning(") :].split(")")[0]
    assert "dt#" in first and "realized_promotion_id#" in first
