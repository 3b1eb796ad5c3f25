"""Runnable jobs: each reads the source tables under a location and returns one report table.

Every job takes ``(spark, source_dir)`` plus keyword options. ``as_of``
defaults to the session's ``spark.maturecast.asOf`` or else to the newest day of the
tables that the job reads; jobs that write tables put them under ``output`` or, by default, under the shared folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maturecast.config import EXCLUDED_STRATEGIES, FITTED_SEGMENTS, ForecastConfig
from maturecast.plans import dashboards, dimensions, forecasts, monitoring, performance, performance_sql, reports, runs, series
from maturecast.plans.report import DailyReport
from maturecast.sources import ingest
from maturecast.sources.schemas import SOURCE_TABLES
from maturecast.sources.storage import job_folder
from maturecast.sources.tables import (
    SourceTables,
    check_schema,
    export_csv,
    read_csv,
    resolve_as_of,
    sql_query,
    table_path,
)
from maturecast.streaming.early_rollup_stream import read_early_rollup, run_early_rollup_stream
from maturecast.streaming.realized_merge import merge_realized_files, read_realized_table

As_of = datetime.date | str | None


#: Tables other than the realized fact whose newest day is the default reporting day of jobs that read them.
SNAPSHOT_DAYS = ("dsp_hourly_impression_enhanced_v2", "dt")
PROMOTION_DAYS = ("daily_promotion", "ds")
ACCOUNT_DAYS = ("sfdc_accounts_users", "dt")


def _report(spark: SparkSession, source_dir: str, as_of: As_of, days: tuple[str, str] = ("daily_uber_aggr", "dt")) -> DailyReport:
    sources = SourceTables(spark, source_dir)
    return DailyReport(sources, ForecastConfig(as_of=resolve_as_of(sources, as_of, *days)))


# Rollups.


def realized_rollup(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Realized measures per day, integer promotion id, strategy, version and exchange over the lookback."""
    return _report(spark, source_dir, as_of).realized


def early_rollup(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Hour-22 same-day snapshot measures per day and the thirteen early attributes."""
    return _report(spark, source_dir, as_of, SNAPSHOT_DAYS).early


def mean_overbid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean day-7 ROAS overbid per promotion and day."""
    return dimensions.mean_overbid(SourceTables(spark, source_dir).table("daily_overbid"))


# Dimensions and settings.


def recent_stages(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Distinct recent stage records of active, non-volume promotions (Los Angeles stage dates)."""
    r = _report(spark, source_dir, as_of, PROMOTION_DAYS)
    return dimensions.recent_stages(r.t("daily_promotion"), r.cfg)


def new_launches(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Promotions whose stage began within the 45 days before as_of, with first stage and date."""
    return _report(spark, source_dir, as_of, PROMOTION_DAYS).new_launches


def app_companies(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Each app's company and region from the account snapshot two days before as_of."""
    r = _report(spark, source_dir, as_of, ACCOUNT_DAYS)
    return dimensions.app_companies(r.t("app"), r.t("company"), r.t("sfdc_accounts_users"), r.cfg)


def campaign_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business and operations owner names of each campaign."""
    s = SourceTables(spark, source_dir)
    return dimensions.campaign_owners(s.table("campaign"), s.table("admin_user"))


def promotion_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each promotion with its label, campaign attributes and advertised app."""
    s = SourceTables(spark, source_dir)
    return dimensions.promotion_campaigns(s.table("promotion"), s.table("campaign"))


def promotion_dimension(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """One row per promotion with label, campaign, owners, company, region and new-launch flag."""
    return _report(spark, source_dir, as_of, PROMOTION_DAYS).dimension


def daily_settings(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Budget, ROAS goal, install-goal and overbid settings of every realized promotion-day."""
    return _report(spark, source_dir, as_of).settings


def daily_budget_lookup(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Same-day daily budgets of each realized promotion-day, one row per match."""
    r = _report(spark, source_dir, as_of)
    return dimensions.daily_budget_lookup(r.promotion_days, r.t("daily_shared_budget"), r.cfg.lookback_start)


def daily_goals_lookup(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Same-day install-goal settings and mean overbid of each realized promotion-day."""
    r = _report(spark, source_dir, as_of)
    return dimensions.daily_goals_lookup(r.promotion_days, r.t("daily_eig"), r.t("daily_overbid"), r.cfg.lookback_start)


def automation_settings_lookup(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Same-day margin target and CPI-updater bounds of each realized promotion-day.

    The bounds come from the optional ``daily_automation`` table; without it they are NULL.
    """
    r = _report(spark, source_dir, as_of)
    automation = r.t("daily_automation") if r.sources.has_table("daily_automation") else None
    return dimensions.automation_settings_lookup(r.promotion_days, r.t("daily_promotion"), automation, r.cfg.lookback_start)


# Performance table.


def performance_rows(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Realized grains beside their hour-22 early values, with the join fan-out kept."""
    return _report(spark, source_dir, as_of).rows


def performance_table(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """The 44-column daily performance table."""
    return _report(spark, source_dir, as_of).table


def performance_table_sql(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """The performance table as one parameterised SQL statement over the source tables, registered as views."""
    r = _report(spark, source_dir, as_of)
    r.sources.register_views(performance_sql.SOURCE_VIEWS)
    return sql_query(spark, performance_sql.PERFORMANCE_TABLE_SQL, performance_sql.parameters(r.cfg))


def promotion_day_early_totals(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Early net, spend, IAP and capacity per early (dt, promotion) over the performance rows."""
    return performance.promotion_day_early_totals(_report(spark, source_dir, as_of).rows)


# Daily series.


def segment_daily_totals(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Daily sums of the eighteen measures for all nine segments."""
    return _report(spark, source_dir, as_of).series


def maturity_split(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Each segment-day labelled train, validation or test by age against the segment's last day."""
    return series.maturity_labels(_report(spark, source_dir, as_of).split_series)


def split_periods(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """First and last day and day count of each split per segment."""
    return series.periods(_report(spark, source_dir, as_of).split_series)


def series_preview(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """First and last five days of each segment's series."""
    return reports.series_preview(_report(spark, source_dir, as_of).series)


# One-variable forecasts.


def spend_forecast(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Overall early, realized and one-variable expected spend per day, with its split."""
    return forecasts.spend_forecast(_report(spark, source_dir, as_of).split_series)


def segment_forecasts(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """One-variable forecasts of seven metrics for the six fitted segments, every day."""
    return _report(spark, source_dir, as_of).one_variable


def automation_segment_forecasts(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """One-variable forecasts for the automation-on and automation-off segments."""
    return _report(spark, source_dir, as_of).automation_forecasts


def linear_fits(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Intercept, slope and train-day count per fitted segment and metric."""
    return forecasts.linear_fits(_report(spark, source_dir, as_of).split_series, FITTED_SEGMENTS)


def forecast_summary(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Overall early spend, net, IAP and capacity with their one-variable forecasts."""
    return _report(spark, source_dir, as_of).summary


def compare_listed_days(
    spark: SparkSession, source_dir: str, as_of: As_of = None, days: Sequence[datetime.date] = reports.LISTED_DAYS
) -> DataFrame:
    """Forecast summary rows of chosen days side by side, with weekday names."""
    return reports.compare_listed_days(_report(spark, source_dir, as_of).summary, days)


def export_forecast_summary_csv(
    spark: SparkSession, source_dir: str, as_of: As_of = None, output: str | None = None
) -> DataFrame:
    """Write the forecast summary as a CSV folder with a header line and return it read back."""
    summary = _report(spark, source_dir, as_of).summary
    path = output or f"{job_folder(spark, 'export_forecast_summary_csv', source_dir)}/forecast_summary_csv"
    export_csv(summary, path)
    return read_csv(spark, path, summary.schema)


# Multivariate forecasts.


def forecast_net_multivariate(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Overall realized net from the seven early measures (no intercept, minimum norm)."""
    return _report(spark, source_dir, as_of).overall_net_multi.drop("segment")


def forecast_iap_two_stage(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Overall day-7 IAP forecast in two stages through day-3 IAP."""
    return _report(spark, source_dir, as_of).overall_iap_two.drop("segment")


def segment_net_multivariate(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """The no-intercept net model fitted separately for each of the nine segments."""
    return _report(spark, source_dir, as_of).net_multi


def segment_iap_two_stage(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """The two-stage day-7 IAP model fitted separately for each of the nine segments."""
    return _report(spark, source_dir, as_of).iap_two.select(
        "segment", "dt", "split", "realized_d7_iap", "expected_d7_iap_two_stage"
    )


def promotion_net_multivariate(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """The no-intercept net model fitted for every promotion on its own daily series."""
    return forecasts.net_multivariate(_report(spark, source_dir, as_of).promotion_series, ["promotion_id"])


def promotion_spend_forecasts(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """The one-variable spend model fitted for every promotion on its own daily series."""
    pairs = [("spend", "d1_spend_22h", "realized_spend")]
    f = forecasts.one_variable_forecasts(_report(spark, source_dir, as_of).promotion_series, ["promotion_id"], pairs)
    return f.select(
        "promotion_id",
        "dt",
        "split",
        F.col("early").alias("d1_spend_22h"),
        F.col("realized").alias("realized_spend"),
        F.col("expected").alias("expected_spend"),
    )


def promotion_spend_alerts(
    spark: SparkSession, source_dir: str, as_of: As_of = None, threshold: float = 3.0
) -> DataFrame:
    """Promotion-days whose realized spend strays from the promotion's own forecast by more than ``threshold`` train RMSEs."""
    return forecasts.spend_alerts(promotion_spend_forecasts(spark, source_dir, as_of), threshold=threshold)


def forecast_error_by_split(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """RMSE per model, segment, metric and split of the one-variable and multivariate forecasts."""
    r = _report(spark, source_dir, as_of)
    return forecasts.forecast_error_by_split(r.one_variable, r.overall_net_multi)


def net_model_fit_summary(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Coefficients, standard errors, t values, rows, rank and uncentred R² of the overall net model."""
    return forecasts.net_model_fit_summary(_report(spark, source_dir, as_of).overall_split_series)


def forecast_iap_sparse_cv(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Overall day-3 IAP from the early measures by a lasso tuned with six-fold cross-validation."""
    return forecasts.iap_sparse_cv(_report(spark, source_dir, as_of).overall_split_series)


# Report series.


def comparison_series(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Early, realized and expected impressions, installs, spend and net per day."""
    return _report(spark, source_dir, as_of).comparison


def margin_series(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Early, expected and realized margin per day."""
    return _report(spark, source_dir, as_of).margins


def iap_maturity_series(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Early and realized day-1, 3 and 7 IAP and the two-stage day-7 forecast per day."""
    return _report(spark, source_dir, as_of).iap_maturity


def trailing_range_series(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Comparison rows inside each trailing window preset (1w, 2w, 1m, 3m, ytd, all)."""
    return reports.trailing_range_series(_report(spark, source_dir, as_of).comparison)


def segment_margin_series(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Early, expected and realized margin per segment and day, from each segment's own models."""
    return _report(spark, source_dir, as_of).segment_margins


def promotion_maturity_curve(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Per promotion and day: realized over early spend and IAP by the day's age, to find late-maturing promotions."""
    return _report(spark, source_dir, as_of).maturity_curve


def maturity_ratios(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Realized over early value of each overall measure per day."""
    return reports.maturity_ratios(_report(spark, source_dir, as_of).split_series)


def weekday_profile(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Average overall realized spend and net by weekday over mature days."""
    return reports.weekday_profile(_report(spark, source_dir, as_of).split_series)


# Coverage and data quality.


def unmatched_realized_grains(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Per day, realized grains without an hour-22 snapshot and the spend they carry."""
    r = _report(spark, source_dir, as_of)
    return monitoring.unmatched_realized_grains(r.realized, r.early)


def early_only_grains(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Hour-22 snapshot grains with no realized counterpart."""
    r = _report(spark, source_dir, as_of)
    return monitoring.early_only_grains(r.early, r.realized)


GROWING_TABLES = (
    "daily_uber_aggr",
    "dsp_hourly_impression_enhanced_v2",
    "daily_promotion",
    "daily_shared_budget",
    "daily_eig",
    "daily_overbid",
    "sfdc_accounts_users",
)


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of each growing source table."""
    s = SourceTables(spark, source_dir)
    return monitoring.duplicate_rows_report({name: s.table(name) for name in GROWING_TABLES})


def promotion_id_cast_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw realized promotion ids, the integers they become, and which merge."""
    return monitoring.promotion_id_cast_report(SourceTables(spark, source_dir).table("daily_uber_aggr"))


def latest_snapshot_per_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest same-day observation of each snapshot grain."""
    return monitoring.latest_snapshot_per_grain(SourceTables(spark, source_dir).table("dsp_hourly_impression_enhanced_v2"))


def hourly_snapshot_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Same-day snapshot totals per activity day and observation hour."""
    return monitoring.hourly_snapshot_totals(
        SourceTables(spark, source_dir).table("dsp_hourly_impression_enhanced_v2"), EXCLUDED_STRATEGIES
    )


def account_region_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company snapshot days whose region set differs from the previous snapshot day."""
    return monitoring.account_region_changes(SourceTables(spark, source_dir).table("sfdc_accounts_users"))


def stage_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive settings days in one stage, per promotion."""
    return monitoring.stage_timeline(SourceTables(spark, source_dir).table("daily_promotion"))


def approx_active_promotions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct promotions with realized spend per day."""
    return monitoring.approx_active_promotions(SourceTables(spark, source_dir).table("daily_uber_aggr"))


def cpi_quantiles(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Approximate median and 90th percentile of hour-22 cost per install across grains, per day."""
    return monitoring.cpi_quantiles(_report(spark, source_dir, as_of, SNAPSHOT_DAYS).early)


# Performance dashboards.


def exchange_daily_totals(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Realized totals per ad exchange and day."""
    return dashboards.exchange_daily_totals(_report(spark, source_dir, as_of).realized)


def company_daily_performance(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Realized spend, net and day-7 IAP per company, region and day."""
    r = _report(spark, source_dir, as_of)
    return dashboards.company_daily_performance(r.realized, r.dimension)


def owner_daily_performance(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Realized spend and net per operations owner and day."""
    r = _report(spark, source_dir, as_of)
    return dashboards.owner_daily_performance(r.realized, r.dimension)


def budget_pacing(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Realized spend of each promotion-day against its padded daily budget."""
    r = _report(spark, source_dir, as_of)
    return dashboards.budget_pacing(r.realized, r.t("daily_shared_budget"), r.cfg.lookback_start)


def roas_goal_attainment(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Realized day-7 ROAS of each promotion-day against its goal."""
    r = _report(spark, source_dir, as_of)
    return dashboards.roas_goal_attainment(r.realized, r.t("daily_shared_budget"), r.cfg.lookback_start)


def margin_target_attainment(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Realized margin of each promotion-day against its same-day margin target."""
    r = _report(spark, source_dir, as_of)
    return dashboards.margin_target_attainment(r.realized, r.t("daily_promotion"), r.cfg.lookback_start)


def cpi_bound_breaches(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Promotion-days' early and realized cost per install against the bounds that automation set."""
    r = _report(spark, source_dir, as_of)
    return dashboards.cpi_bound_breaches(r.realized, r.early, r.t("daily_automation"), r.cfg.lookback_start)


def new_launch_daily_performance(spark: SparkSession, source_dir: str, as_of: As_of = None) -> DataFrame:
    """Daily realized spend, net and day-7 IAP of new launches against all other promotions."""
    r = _report(spark, source_dir, as_of)
    return dashboards.new_launch_daily_performance(r.realized, r.new_launches)


def top_promotions_by_net(spark: SparkSession, source_dir: str, as_of: As_of = None, n: int = 20) -> DataFrame:
    """The promotions with the highest realized net over the mature window [as_of - 46, as_of - 8]."""
    r = _report(spark, source_dir, as_of)
    return dashboards.top_promotions_by_net(
        r.realized, r.cfg.days_before(r.cfg.history_age + 1), r.cfg.days_before(r.cfg.mature_age), n
    )


# Loading, ingestion, streaming and runs.


def load_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each of the twelve source tables, after checking each against its declared schema."""
    for name in SOURCE_TABLES:
        check_schema(spark, source_dir, name)
    s = SourceTables(spark, source_dir)
    parts = [s.table(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_realized_fact(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Load the realized fact files into a day-partitioned table; per-day row and validation counts."""
    check_schema(spark, source_dir, "daily_uber_aggr")
    target = output or f"{job_folder(spark, 'ingest_realized_fact', source_dir)}/daily_uber_aggr"
    return ingest.ingest_realized_fact(spark, SourceTables(spark, source_dir).table("daily_uber_aggr"), target)


def ingest_snapshots(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Load the snapshot files into a day-partitioned table; per-day row and validation counts."""
    check_schema(spark, source_dir, "dsp_hourly_impression_enhanced_v2")
    name = "dsp_hourly_impression_enhanced_v2"
    target = output or f"{job_folder(spark, 'ingest_snapshots', source_dir)}/{name}"
    return ingest.ingest_snapshots(spark, SourceTables(spark, source_dir).table(name), target)


def streaming_early_rollup(
    spark: SparkSession, source_dir: str, as_of: As_of = None, output: str | None = None
) -> DataFrame:
    """Bring the streamed early rollup up to date with the snapshot files and return it."""
    sources = SourceTables(spark, source_dir)
    cfg = ForecastConfig(as_of=resolve_as_of(sources, as_of, *SNAPSHOT_DAYS))
    folder = output or job_folder(spark, "streaming_early_rollup", source_dir)
    source = table_path(source_dir, "dsp_hourly_impression_enhanced_v2")
    run_early_rollup_stream(spark, source, f"{folder}/rollup", f"{folder}/checkpoint", cfg)
    return read_early_rollup(spark, f"{folder}/rollup", cfg)


def realized_upsert(spark: SparkSession, source_dir: str, as_of: As_of = None, output: str | None = None) -> DataFrame:
    """Merge the realized fact files into the realized rollup table, replacing the days they cover."""
    sources = SourceTables(spark, source_dir)
    cfg = ForecastConfig(as_of=resolve_as_of(sources, as_of))
    target = output or f"{job_folder(spark, 'realized_upsert', source_dir)}/{cfg.as_of.isoformat()}"
    merge_realized_files(spark, [table_path(source_dir, "daily_uber_aggr")], target, cfg)
    return read_realized_table(spark, target)


def daily_forecast_run(spark: SparkSession, source_dir: str, as_of: As_of = None, output: str | None = None) -> DataFrame:
    """The daily entry point: write every report table for as_of and return their row counts."""
    sources = SourceTables(spark, source_dir)
    cfg = ForecastConfig(as_of=resolve_as_of(sources, as_of))
    out = output or job_folder(spark, "daily_forecast_run", source_dir)
    return runs.daily_forecast_run(spark, sources, cfg, out)


def backfill_forecasts(
    spark: SparkSession, source_dir: str, first_as_of: As_of = None, last_as_of: As_of = None, days: int = 14
) -> DataFrame:
    """The forecast summary recomputed for each as_of in a range, each seeing data up to its as_of only.

    By default the range is the ``days`` reporting days ending at the newest activity day.
    """
    sources = SourceTables(spark, source_dir)
    last = resolve_as_of(sources, last_as_of)
    first = resolve_as_of(sources, first_as_of) if first_as_of is not None else last - datetime.timedelta(days=days - 1)
    return runs.backfill_forecast_summary(
        sources.table("daily_uber_aggr"),
        sources.table("dsp_hourly_impression_enhanced_v2"),
        sources.table("daily_shared_budget"),
        first,
        last,
        ForecastConfig(as_of=last),
    )



def forecast_drift(
    spark: SparkSession, source_dir: str, first_as_of: As_of = None, last_as_of: As_of = None, days: int = 14
) -> DataFrame:
    """Per reporting day, how the previous day's forecasts of its test days moved after one more day of data.

    By default the range is the ``days`` reporting days ending at the newest
    activity day; the backfill also runs the day before the range.
    """
    sources = SourceTables(spark, source_dir)
    last = resolve_as_of(sources, last_as_of)
    first = resolve_as_of(sources, first_as_of) if first_as_of is not None else last - datetime.timedelta(days=days - 1)
    backfill = runs.backfill_forecast_summary(
        sources.table("daily_uber_aggr"),
        sources.table("dsp_hourly_impression_enhanced_v2"),
        sources.table("daily_shared_budget"),
        first - datetime.timedelta(days=1),
        last,
        ForecastConfig(as_of=last),
    )
    return runs.forecast_drift(backfill)
