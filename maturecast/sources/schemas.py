"""Declared schemas of the source tables.

Ids that arrive as text (``promotion_id`` of the realized fact and of the
settings tables, ``hour_pst_now``) stay strings at rest and are cast with
``try_cast`` where they are used, so junk values become NULL instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_DDL = {
    "daily_uber_aggr": (
        "dt DATE, promotion_id STRING, model_strategy STRING, model_version STRING, adexchange STRING, "
        "country STRING, impressions BIGINT, installs BIGINT, money_paid DOUBLE, money_collected DOUBLE, "
        "d1_iap_revenue DOUBLE, d3_iap_revenue DOUBLE, d7_iap_revenue DOUBLE"
    ),
    "dsp_hourly_impression_enhanced_v2": (
        "dt DATE, date_pst_now DATE, hour_pst_now STRING, model_strategy STRING, adexchange STRING, "
        "model_version STRING, promotion_id BIGINT, promotion_name STRING, in_campaign_automation INT, "
        "is_volume INT, type STRING, studio STRING, platform STRING, tier STRING, attribution_provider STRING, "
        "impressions BIGINT, installs BIGINT, money_paid DOUBLE, money_collected DOUBLE, net DOUBLE, "
        "d1_iap DOUBLE, d1_spend_capacity DOUBLE"
    ),
    "daily_promotion": (
        "id BIGINT, ds DATE, stage STRING, stage_since_timestamp BIGINT, in_campaign_automation INT, "
        "active INT, is_volume INT, margin_target DOUBLE"
    ),
    "daily_shared_budget": (
        "promotion_id STRING, ds DATE, type STRING, amount DOUBLE, target_percentage DOUBLE, d7 DOUBLE"
    ),
    "daily_eig": "promotion_id STRING, ds DATE, mode STRING, install_goal BIGINT, ecpi_goal DOUBLE",
    "daily_overbid": "type_id BIGINT, ds DATE, type STRING, goal_type STRING, value DOUBLE",
    "promotion": "id BIGINT, name STRING, campaign_id BIGINT, is_volume INT, in_campaign_automation INT",
    "campaign": (
        "id BIGINT, name STRING, studio STRING, tier STRING, platform STRING, business_owner BIGINT, "
        "ops_owner BIGINT, advertiser_app BIGINT"
    ),
    "app": "app_id BIGINT, company_id BIGINT",
    "admin_user": "login_id BIGINT, first_name STRING, last_name STRING",
    "company": "company_id BIGINT, company_name STRING",
    "sfdc_accounts_users": "company_id BIGINT, dt DATE, management_region STRING",
    # Optional: CPI-updater bounds per promotion-day. Not every deployment has it.
    "daily_automation": (
        "promotion_id STRING, ds DATE, strategy STRING, max_cpi DOUBLE, min_cpi DOUBLE, padding_factor DOUBLE"
    ),
}

# The twelve tables every run reads.
SOURCE_TABLES = (
    "daily_uber_aggr",
    "dsp_hourly_impression_enhanced_v2",
    "daily_promotion",
    "daily_shared_budget",
    "daily_eig",
    "daily_overbid",
    "promotion",
    "campaign",
    "app",
    "admin_user",
    "company",
    "sfdc_accounts_users",
)

OPTIONAL_TABLES = ("daily_automation",)


def schema_of(name: str) -> StructType:
    """The declared schema of source table ``name``."""
    return StructType.fromDDL(_DDL[name])


def ddl_of(name: str) -> str:
    return _DDL[name]
