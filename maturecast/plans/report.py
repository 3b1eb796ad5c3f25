"""One reporting day's plan: every table of the daily report, built lazily from the sources.

``DailyReport`` wires the operators together once, so queries that share a
stage share its DataFrame. The daily series, which every model reads several
times, is checkpointed once; everything else stays lazy until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from maturecast.config import AUTOMATION_SEGMENTS, FITTED_SEGMENTS, METRIC_PAIRS, ForecastConfig
from maturecast.plans import dimensions, forecasts, performance, reports, series
from maturecast.sources.storage import cut_lineage
from maturecast.sources.tables import SourceTables

SPEND_PAIR = [p for p in METRIC_PAIRS if p[0] == "spend"]


class DailyReport:
    """All stages of the daily report for ``cfg.as_of`` over ``sources``."""

    def __init__(self, sources: SourceTables, cfg: ForecastConfig):
        self.sources = sources
        self.cfg = cfg

    def t(self, name: str) -> DataFrame:
        return self.sources.table(name)

    # Rollups, settings and dimensions.

    @cached_property
    def realized(self) -> DataFrame:
        return performance.realized_rollup(self.t("daily_uber_aggr"), self.cfg)

    @cached_property
    def early(self) -> DataFrame:
        return performance.early_rollup(self.t("dsp_hourly_impression_enhanced_v2"), self.cfg)

    @cached_property
    def promotion_days(self) -> DataFrame:
        return dimensions.promotion_days(self.realized)

    @cached_property
    def settings(self) -> DataFrame:
        return dimensions.daily_settings(
            self.promotion_days,
            self.t("daily_shared_budget"),
            self.t("daily_eig"),
            self.t("daily_overbid"),
            self.cfg.lookback_start,
        )

    @cached_property
    def row_settings(self) -> DataFrame:
        """Settings keyed by the settings tables' own days, for joining onto realized rows."""
        budgets, eig, overbid = self.t("daily_shared_budget"), self.t("daily_eig"), self.t("daily_overbid")
        start = self.cfg.lookback_start
        keys = dimensions.settings_days(budgets, eig, overbid, start)
        return dimensions.daily_settings(keys, budgets, eig, overbid, start)

    @cached_property
    def new_launches(self) -> DataFrame:
        return dimensions.new_launches(self.t("daily_promotion"), self.cfg)

    @cached_property
    def dimension(self) -> DataFrame:
        return dimensions.promotion_dimension(
            self.t("promotion"),
            self.t("campaign"),
            self.t("admin_user"),
            self.t("app"),
            self.t("company"),
            self.t("sfdc_accounts_users"),
            self.t("daily_promotion"),
            self.cfg,
        )

    # Performance table.

    @cached_property
    def rows(self) -> DataFrame:
        return performance.performance_rows(self.realized, self.early, self.row_settings, self.dimension)

    @cached_property
    def table(self) -> DataFrame:
        return performance.performance_table(self.realized, self.early, self.row_settings, self.dimension)

    # Daily series and models.

    @cached_property
    def series(self) -> DataFrame:
        # Nine segments times the lookback's days: tiny, and read by every model and report below.
        return cut_lineage(series.segment_daily_totals(self.rows, self.cfg))

    @cached_property
    def split_series(self) -> DataFrame:
        return series.segment_splits(self.series, self.cfg)

    @cached_property
    def one_variable(self) -> DataFrame:
        return forecasts.segment_forecasts(self.split_series, FITTED_SEGMENTS)

    @cached_property
    def automation_forecasts(self) -> DataFrame:
        return forecasts.segment_forecasts(self.split_series, AUTOMATION_SEGMENTS)

    @cached_property
    def segment_spend(self) -> DataFrame:
        """The one-variable spend model for every one of the nine segments."""
        return forecasts.one_variable_forecasts(self.split_series, ["segment"], SPEND_PAIR)

    @cached_property
    def net_multi(self) -> DataFrame:
        return forecasts.net_multivariate(self.split_series)

    @cached_property
    def iap_two(self) -> DataFrame:
        return forecasts.iap_two_stage(self.split_series)

    @cached_property
    def summary(self) -> DataFrame:
        return forecasts.forecast_summary(self.split_series)

    @cached_property
    def overall_split_series(self) -> DataFrame:
        return self.split_series.filter("segment = 'overall'")

    @cached_property
    def overall_net_multi(self) -> DataFrame:
        return forecasts.net_multivariate(self.overall_split_series)

    @cached_property
    def overall_iap_two(self) -> DataFrame:
        return forecasts.iap_two_stage(self.overall_split_series)

    @cached_property
    def overall_one_variable(self) -> DataFrame:
        return forecasts.segment_forecasts(self.overall_split_series, ["overall"])

    @cached_property
    def overall(self) -> DataFrame:
        return reports.overall_frame(
            self.overall_split_series, self.overall_one_variable, self.overall_net_multi, self.overall_iap_two
        )

    @cached_property
    def comparison(self) -> DataFrame:
        return reports.comparison_series(self.overall)

    @cached_property
    def margins(self) -> DataFrame:
        return reports.margin_series(self.overall)

    @cached_property
    def iap_maturity(self) -> DataFrame:
        return reports.iap_maturity_series(self.overall)

    @cached_property
    def segment_margins(self) -> DataFrame:
        return reports.segment_margin_series(self.split_series, self.segment_spend, self.net_multi)

    @cached_property
    def maturity_curve(self) -> DataFrame:
        return reports.promotion_maturity_curve(self.promotion_series, self.cfg.as_of)

    @cached_property
    def promotion_series(self) -> DataFrame:
        # One row per promotion and day, read by the fit and again by the scoring join.
        return cut_lineage(series.promotion_series(self.rows, self.cfg))
