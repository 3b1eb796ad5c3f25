"""Promotion dimensions and same-day settings.

Dimension tables (promotions, campaigns, apps, users, companies, account
snapshots) are small next to the facts; the joins are left equi-joins and
Spark's size checks decide between broadcast and shuffle (statically from
file sizes, again at runtime with adaptive execution).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maturecast.config import ForecastConfig, STAGE_ZONE
from maturecast.functions.scalars import (
    display_label,
    full_name,
    padded_budget,
    roas_goal,
    safe_int,
    local_date,
)
from maturecast.operators.aggregates import distinct_rows
from maturecast.operators.filters import between_days, snapshot_on


def recent_stages(daily_promotion: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Distinct stage records of active, non-volume promotions whose stage began recently.

    The stage date is the Los Angeles calendar date of ``stage_since_timestamp``
    and must lie in [as_of - 45, as_of - 1]; NULL timestamps never qualify.
    """
    rows = daily_promotion.filter((F.col("active") == 1) & (F.col("is_volume") == 0)).select(
        F.col("id").alias("promotion_id"),
        "ds",
        "stage",
        local_date("stage_since_timestamp", STAGE_ZONE).alias("stage_date"),
        "in_campaign_automation",
    )
    rows = between_days(rows, "stage_date", cfg.as_of, cfg.launch_oldest, cfg.launch_newest)
    return distinct_rows(rows)


def new_launches(daily_promotion: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """One row per recently launched promotion.

    earliest_stage_date is the smallest stage date over its recent stage
    records; earliest_stage and in_campaign_automation come from the record
    with the smallest ``ds`` (ties by stage, then flag, NULLs last), so the
    stage and the date may come from different records. One aggregation per
    promotion, with partial aggregation before the shuffle.
    """
    stages = recent_stages(daily_promotion, cfg)
    order = F.struct(
        F.col("ds"),
        F.col("stage").isNull(),
        F.col("stage"),
        F.col("in_campaign_automation").isNull(),
        F.col("in_campaign_automation"),
    )
    first = F.min_by(F.struct("stage", "in_campaign_automation"), order)
    return stages.groupBy("promotion_id").agg(
        first.getField("stage").alias("earliest_stage"),
        F.min("stage_date").alias("earliest_stage_date"),
        first.getField("in_campaign_automation").alias("in_campaign_automation"),
    )


def membership_flag(df: DataFrame, key: str, members: DataFrame, member_key: str, name: str) -> DataFrame:
    """Add ``name`` = 1 when ``key`` is among the members' keys, else 0 (never NULL, never adds rows)."""
    keys = members.select(F.col(member_key).alias("_member")).distinct().withColumn("_hit", F.lit(1))
    out = df.join(keys, df[key] == keys["_member"], "left")
    return out.withColumn(name, F.coalesce(F.col("_hit"), F.lit(0))).drop("_member", "_hit")


def app_companies(app: DataFrame, company: DataFrame, accounts: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Each app with its company name and the management region of the account snapshot of as_of - 2.

    Only apps whose company has an account row that day are kept; repeated
    account rows repeat the app.
    """
    snapshot = snapshot_on(accounts, "dt", cfg.as_of, cfg.account_lag).select(
        "company_id", F.col("management_region").alias("region")
    )
    return (
        app.join(company, "company_id", "left")
        .join(snapshot, "company_id", "inner")
        .select("app_id", "company_id", "company_name", "region")
    )


def campaign_owners(campaign: DataFrame, admin_user: DataFrame) -> DataFrame:
    """Business and operations owner names of each campaign, from one user table in two roles."""
    users = admin_user.select("login_id", full_name("first_name", "last_name").alias("_name"))
    biz = users.select(F.col("login_id").alias("_biz_id"), F.col("_name").alias("biz_owner_name"))
    ops = users.select(F.col("login_id").alias("_ops_id"), F.col("_name").alias("ops_owner_name"))
    return (
        campaign.join(biz, campaign["business_owner"] == biz["_biz_id"], "left")
        .join(ops, campaign["ops_owner"] == ops["_ops_id"], "left")
        .select(
            F.col("id").alias("campaign_id"),
            "business_owner",
            "biz_owner_name",
            "ops_owner",
            "ops_owner_name",
        )
    )


def promotion_campaigns(promotion: DataFrame, campaign: DataFrame) -> DataFrame:
    """Each promotion with its campaign's attributes and advertised app."""
    c = campaign.select(
        F.col("id").alias("_campaign_id"),
        F.col("name").alias("campaign_name"),
        "studio",
        "tier",
        "platform",
        "advertiser_app",
    )
    return promotion.join(c, promotion["campaign_id"] == c["_campaign_id"], "left").select(
        F.col("id").alias("promotion_id"),
        display_label(F.col("id"), F.col("name")).alias("label"),
        F.col("_campaign_id").alias("campaign_id"),
        "campaign_name",
        "studio",
        "tier",
        "platform",
        "advertiser_app",
    )


def promotion_dimension(
    promotion: DataFrame,
    campaign: DataFrame,
    admin_user: DataFrame,
    app: DataFrame,
    company: DataFrame,
    accounts: DataFrame,
    daily_promotion: DataFrame,
    cfg: ForecastConfig,
) -> DataFrame:
    """One row per promotion (more when its app's company has repeated account rows that day).

    Label, campaign attributes, both owners' names, company and region from
    the account snapshot of as_of - 2, and the new-launch flag.
    """
    owners = campaign_owners(campaign, admin_user).select(
        F.col("campaign_id").alias("_oc"), "biz_owner_name", "ops_owner_name"
    )
    companies = app_companies(app, company, accounts, cfg).select(
        F.col("app_id").alias("_app"), "company_name", "region"
    )
    camp = campaign.select(
        F.col("id").alias("campaign_id"),
        F.col("name").alias("campaign_name"),
        "studio",
        "tier",
        "platform",
        "advertiser_app",
    )
    p = promotion.select(
        F.col("id").alias("promotion_id"),
        F.col("name").alias("promotion_name"),
        F.col("campaign_id").alias("_pc"),
        "is_volume",
        F.col("in_campaign_automation").alias("current_in_ca"),
    )
    out = (
        p.join(camp, p["_pc"] == camp["campaign_id"], "left")
        .join(owners, F.col("campaign_id") == owners["_oc"], "left")
        .join(companies, F.col("advertiser_app") == companies["_app"], "left")
    )
    out = membership_flag(out, "promotion_id", new_launches(daily_promotion, cfg), "promotion_id", "new_launch")
    return out.select(
        "promotion_id",
        "promotion_name",
        display_label(F.col("promotion_id"), F.col("promotion_name")).alias("label"),
        "is_volume",
        "current_in_ca",
        "campaign_id",
        "campaign_name",
        "studio",
        "tier",
        "platform",
        "biz_owner_name",
        "ops_owner_name",
        "company_name",
        "region",
        "new_launch",
    )


def mean_overbid(daily_overbid: DataFrame) -> DataFrame:
    """Mean overbid per promotion and day for type 'promotion' and goal 'd7_roas' (exact text)."""
    return (
        daily_overbid.filter((F.col("type") == "promotion") & (F.col("goal_type") == "d7_roas"))
        .groupBy("type_id", "ds")
        .agg(F.avg("value").alias("overbid"))
    )


def promotion_days(realized_rollup: DataFrame) -> DataFrame:
    """Distinct (dt, promotion_id) of the realized rollup, NULL ids included."""
    return realized_rollup.select("dt", "promotion_id").distinct()


def settings_days(
    budgets: DataFrame, eig: DataFrame, daily_overbid: DataFrame, start: datetime.date | None = None
) -> DataFrame:
    """Distinct (dt, promotion_id) that carry any daily budget, install-goal or day-7 overbid setting.

    Driving :func:`daily_settings` with these keys instead of the realized
    promotion-days gives the same rows for every realized promotion-day that
    has a setting, and reads only the settings tables. Joined onto realized
    rows it therefore yields the same budgets and goals without a second pass
    over the realized fact; a realized day without any setting matches
    nothing, where the realized-driven form gives it one row of NULL budgets
    and a 0 goal.
    """
    b = _daily_budgets(budgets, start).select(F.col("_bid").alias("promotion_id"), F.col("_bds").alias("dt"))
    e = eig.select(safe_int("promotion_id").alias("promotion_id"), F.col("ds").alias("dt"))
    o = mean_overbid(daily_overbid).select(F.col("type_id").alias("promotion_id"), F.col("ds").alias("dt"))
    if start is not None:
        e = e.filter(F.col("dt") >= F.lit(start))
        o = o.filter(F.col("dt") >= F.lit(start))
    return b.unionByName(e).unionByName(o).filter(F.col("promotion_id").isNotNull()).distinct().select("dt", "promotion_id")


def _daily_budgets(budgets: DataFrame, start: datetime.date | None) -> DataFrame:
    b = budgets.filter(F.col("type") == "daily")
    if start is not None:
        b = b.filter(F.col("ds") >= F.lit(start))
    return b.select(
        safe_int("promotion_id").alias("_bid"),
        F.col("ds").alias("_bds"),
        F.col("amount").alias("customer_budget"),
        F.col("target_percentage").alias("spend_target"),
        padded_budget("amount", "target_percentage").alias("padded_daily_budget"),
        F.col("d7").alias("_d7"),
    )


def daily_budget_lookup(days: DataFrame, budgets: DataFrame, start: datetime.date | None = None) -> DataFrame:
    """Same-day budgets of type 'daily' for each promotion-day: one row per match, or one NULL row.

    Ids compare as integers ('0123' = 123). ``start`` bounds the budget days
    read, since the promotion-days never reach back further. Further columns of
    ``days``, such as its totals, are kept.
    """
    b = _daily_budgets(budgets, start)
    out = days.join(b, (days["promotion_id"] == b["_bid"]) & (days["dt"] == b["_bds"]), "left")
    return out.select(
        *days.columns,
        "customer_budget",
        "spend_target",
        "padded_daily_budget",
        roas_goal(F.col("_d7")).alias("d7_roas_goal"),
    )


def daily_goals_lookup(
    days: DataFrame, eig: DataFrame, daily_overbid: DataFrame, start: datetime.date | None = None
) -> DataFrame:
    """Same-day install-goal settings (one row per match) and mean day-7 ROAS overbid of each promotion-day."""
    e = eig
    o = mean_overbid(daily_overbid)
    if start is not None:
        e = e.filter(F.col("ds") >= F.lit(start))
        o = o.filter(F.col("ds") >= F.lit(start))
    e = e.select(
        safe_int("promotion_id").alias("_eid"),
        F.col("ds").alias("_eds"),
        F.col("mode").alias("daily_eig_mode"),
        F.col("install_goal").alias("daily_install_goal"),
        F.col("ecpi_goal").alias("daily_ecpi_goal"),
    )
    o = o.select(F.col("type_id").alias("_oid"), F.col("ds").alias("_ods"), F.col("overbid").alias("promotion_overbid"))
    out = days.join(e, (days["promotion_id"] == e["_eid"]) & (days["dt"] == e["_eds"]), "left").join(
        o, (F.col("promotion_id") == o["_oid"]) & (F.col("dt") == o["_ods"]), "left"
    )
    return out.select("dt", "promotion_id", "daily_eig_mode", "daily_install_goal", "daily_ecpi_goal", "promotion_overbid")


def daily_settings(
    days: DataFrame,
    budgets: DataFrame,
    eig: DataFrame,
    daily_overbid: DataFrame,
    start: datetime.date | None = None,
) -> DataFrame:
    """Budget, ROAS goal, install-goal and overbid settings of every realized promotion-day.

    Distinct rows: two different daily budgets on one day give two rows,
    identical ones one. Works at (dt, promotion_id) grain from the start, so
    the distinct runs over settings, not over fact rows.
    """
    b = _daily_budgets(budgets, start)
    e = eig
    o = mean_overbid(daily_overbid)
    if start is not None:
        e = e.filter(F.col("ds") >= F.lit(start))
        o = o.filter(F.col("ds") >= F.lit(start))
    e = e.select(
        safe_int("promotion_id").alias("_eid"),
        F.col("ds").alias("_eds"),
        F.col("mode").alias("daily_eig_mode"),
        F.col("install_goal").alias("daily_install_goal"),
        F.col("ecpi_goal").alias("daily_ecpi_goal"),
    )
    o = o.select(F.col("type_id").alias("_oid"), F.col("ds").alias("_ods"), F.col("overbid").alias("promotion_overbid"))
    out = (
        days.join(b, (days["promotion_id"] == b["_bid"]) & (days["dt"] == b["_bds"]), "left")
        .join(e, (F.col("promotion_id") == e["_eid"]) & (F.col("dt") == e["_eds"]), "left")
        .join(o, (F.col("promotion_id") == o["_oid"]) & (F.col("dt") == o["_ods"]), "left")
    )
    return out.select(
        "dt",
        "promotion_id",
        "customer_budget",
        "spend_target",
        "padded_daily_budget",
        roas_goal(F.col("_d7")).alias("d7_roas_goal"),
        "daily_eig_mode",
        "daily_install_goal",
        "daily_ecpi_goal",
        "promotion_overbid",
    ).distinct()


def automation_settings_lookup(
    days: DataFrame,
    daily_promotion: DataFrame,
    automation: DataFrame | None = None,
    start: datetime.date | None = None,
) -> DataFrame:
    """Same-day margin target and CPI-updater bounds of each promotion-day.

    One row per match of the promotion's settings row and of its
    ``cpi_updater`` automation row. Without an automation table the three
    bounds are NULL.
    """
    p = daily_promotion
    if start is not None:
        p = p.filter(F.col("ds") >= F.lit(start))
    p = p.select(F.col("id").alias("_pid"), F.col("ds").alias("_pds"), F.col("margin_target").alias("daily_margin_target"))
    out = days.join(p, (days["promotion_id"] == p["_pid"]) & (days["dt"] == p["_pds"]), "left")
    if automation is not None:
        a = automation.filter(F.col("strategy") == "cpi_updater")
        if start is not None:
            a = a.filter(F.col("ds") >= F.lit(start))
        a = a.select(
            safe_int("promotion_id").alias("_aid"),
            F.col("ds").alias("_ads"),
            F.col("max_cpi").alias("daily_max_cpi"),
            F.col("min_cpi").alias("daily_min_cpi"),
            F.col("padding_factor").alias("daily_padding_factor"),
        )
        out = out.join(a, (F.col("promotion_id") == a["_aid"]) & (F.col("dt") == a["_ads"]), "left")
    else:
        out = (
            out.withColumn("daily_max_cpi", F.lit(None).cast("double"))
            .withColumn("daily_min_cpi", F.lit(None).cast("double"))
            .withColumn("daily_padding_factor", F.lit(None).cast("double"))
        )
    return out.select(
        "dt",
        "promotion_id",
        "daily_margin_target",
        "daily_max_cpi",
        "daily_min_cpi",
        "daily_padding_factor",
    )
