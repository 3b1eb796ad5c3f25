"""Dashboards, monitors and dimensions on small rows with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from maturecast.config import ForecastConfig
from maturecast.plans import dimensions

CFG = ForecastConfig(as_of=datetime.date(2024, 1, 15))
DAY = datetime.date(2024, 1, 10)
NEXT = datetime.date(2024, 1, 11)
ROLLUP = (
    "dt date, promotion_id long, model_strategy string, adexchange string, model_version string, impressions long, installs long, "
    "money_paid double, money_collected double, net double, d7_iap double"
)


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def realized(spark):
    rows = [
        (DAY, 7, "s", "x", "v", 10, 1, 2.0, 10.0, 8.0, 5.0),
        (DAY, 7, "s", "y", "v", 20, 2, 1.0, 30.0, 29.0, None),
        (NEXT, 7, "s", "x", "v", 5, 0, 0.0, 0.0, 0.0, 1.0),
        (DAY, 8, "s", "x", None, None, 1, 1.0, 5.0, 4.0, 2.0),
        (DAY, None, "s", None, "v", 1, 1, 1.0, 100.0, 99.0, 3.0),
    ]
    return spark.createDataFrame(rows, ROLLUP)


@pytest.fixture()
def budgets(spark):
    rows = [("007", DAY, "daily", 20.0, 1.5, 10.0), ("7", DAY, "daily", 0.0, 1.0, None), ("7", NEXT, "lifetime", 9.0, 9.0, 9.0)]
    return spark.createDataFrame(rows, "promotion_id string, ds date, type string, amount double, target_percentage double, d7 double")


@pytest.fixture()
def dimension(spark):
    # The company of promotion 7 has two account rows.
    rows = [(7, "C", "EU", "Ann O"), (7, "C", "US", "Ann O"), (8, None, None, None)]
    return spark.createDataFrame(rows, "promotion_id long, company_name string, region string, ops_owner_name string")


def test_promotion_dimension_follows_owners_and_accounts(spark):
    def table(rows, ddl):
        return spark.createDataFrame(rows, ddl)

    promotion = table([(1, "One", 10, 0, 1), (2, None, 11, 1, 0), (3, "Three", None, 0, 0), (4, "Four", 99, 0, 0)], "id long, name string, campaign_id long, is_volume int, in_campaign_automation int")
    campaign = table([(10, "Ten", "st", "a", "iOS", 5, 6, 100), (11, "Eleven", None, None, None, 6, 77, 101)],
                     "id long, name string, studio string, tier string, platform string, business_owner long, ops_owner long, advertiser_app long")
    users = table([(5, "Ann", "O "), (6, "Bo", None)], "login_id long, first_name string, last_name string")
    app = table([(100, 1000), (101, 1001), (102, None)], "app_id long, company_id long")
    company = table([(1000, "Co"), (1001, "Other")], "company_id long, company_name string")
    lag, other = CFG.days_before(2), CFG.days_before(1)
    accounts = table([(1000, lag, "EMEA"), (1000, lag, "EMEA"), (1001, other, "NA")], "company_id long, dt date, management_region string")
    began = int(datetime.datetime(2024, 1, 5, 20, tzinfo=datetime.timezone.utc).timestamp())
    stages = table([(1, DAY, "a", began, 1, 1, 0), (2, DAY, "a", began, 1, 1, 1), (3, DAY, "a", None, 1, 1, 0)],
                   "id long, ds date, stage string, stage_since_timestamp long, in_campaign_automation int, active int, is_volume int")

    assert _rows(dimensions.app_companies(app, company, accounts, CFG)) == [(100, 1000, "Co", "EMEA")] * 2
    assert _rows(dimensions.campaign_owners(campaign, users)) == [(10, 5, "Ann O ", 6, None), (11, 6, None, 77, None)]
    assert _rows(dimensions.promotion_campaigns(promotion, campaign)) == [
        (1, "(1) One", 10, "Ten", "st", "a", "iOS", 100), (2, None, 11, "Eleven", None, None, None, 101),
        (3, "(3) Three", None, None, None, None, None, None), (4, "(4) Four", None, None, None, None, None, None),
    ]
    assert _rows(dimensions.recent_stages(stages, CFG)) == [(1, DAY, "a", datetime.date(2024, 1, 5), 1)]
    got = dimensions.promotion_dimension(promotion, campaign, users, app, company, accounts, stages, CFG)
    chosen = got.select("promotion_id", "label", "campaign_id", "biz_owner_name", "ops_owner_name", "company_name", "region", "new_launch")
    assert _rows(chosen) == [(1, "(1) One", 10, "Ann O ", None, "Co", "EMEA", 1)] * 2 + [
        (2, None, 11, None, None, None, None, 0), (3, "(3) Three", None, None, None, None, None, 0), (4, "(4) Four", None, None, None, None, None, 0),
    ]


def test_automation_settings_have_a_row_per_match(spark):
    days = spark.createDataFrame([(DAY, 7), (NEXT, 7)], "dt date, promotion_id long")
    targets = spark.createDataFrame([(7, DAY, 0.2)], "id long, ds date, margin_target double")
    bounds = [("07", DAY, "cpi_updater", 4.0, 2.0, 1.1), ("7", DAY, "cpi_updater", 5.0, None, None), ("7", NEXT, "CPI_updater", 9.0, 9.0, 9.0)]
    automation = spark.createDataFrame(bounds, "promotion_id string, ds date, strategy string, max_cpi double, min_cpi double, padding_factor double")
    assert _rows(dimensions.automation_settings_lookup(days, targets, automation, DAY)) == [
        (DAY, 7, 0.2, 4.0, 2.0, 1.1), (DAY, 7, 0.2, 5.0, None, None), (NEXT, 7, None, None, None, None),
    ]
