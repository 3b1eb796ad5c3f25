"""Settings of a forecast run.

Every date range hangs on ``as_of``, the reporting day, which is a parameter
rather than the wall clock so that a run can be repeated or backfilled.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

# Bidding strategies named by the segment definitions.
VALUE_STRATEGY = "go_linear_d7_roas"
VOLUME_STRATEGY = "go_linear_ecpi"

# Strategies left out of both rollups.
EXCLUDED_STRATEGIES = ("unified_d7_roas",)

# Activity days with anomalous data, left out of the early rollup and of every daily series.
EXCLUDED_DAYS = (datetime.date(2023, 12, 1), datetime.date(2023, 12, 2))

# Platform segments: segment name and the exact platform text it selects.
PLATFORM_SEGMENTS = (("google_play", "Google Play"), ("ios", "iOS"), ("amazon", "Amazon"))

# Time zone of the stage timestamps' calendar dates.
STAGE_ZONE = "America/Los_Angeles"

# The seven early measures read at hour 22 of the activity day, in model feature order.
EARLY_MEASURES = (
    "d1_impression_22h",
    "d1_install_22h",
    "d1_paid_22h",
    "d1_spend_22h",
    "d1_net_22h",
    "d1_iap_22h",
    "d1_spend_capacity_22h",
)

# The eleven realized measures known at run time.
REALIZED_MEASURES = (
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

# Measures that are counts (64-bit integers); the others are doubles.
COUNT_MEASURES = ("d1_impression_22h", "d1_install_22h", "realized_impression", "realized_install")

# One-variable model pairs: metric name, early feature, realized target.
METRIC_PAIRS = (
    ("impression", "d1_impression_22h", "realized_impression"),
    ("install", "d1_install_22h", "realized_install"),
    ("paid", "d1_paid_22h", "realized_paid"),
    ("spend", "d1_spend_22h", "realized_spend"),
    ("net", "d1_net_22h", "realized_net"),
    ("d7_iap", "d1_iap_22h", "realized_d7_iap"),
    ("d7_spend_capacity", "d1_spend_capacity_22h", "realized_d7_spend_capacity"),
)

# All nine segments, and those that get one-variable models in the daily report.
SEGMENTS = (
    "overall",
    "automation_on",
    "automation_off",
    "strategy_value",
    "strategy_volume",
    "strategy_other",
    "google_play",
    "ios",
    "amazon",
)
FITTED_SEGMENTS = ("overall", "strategy_value", "strategy_volume", "google_play", "ios", "amazon")
AUTOMATION_SEGMENTS = ("automation_on", "automation_off")


@dataclass(frozen=True)
class ForecastConfig:
    """Parameters of one run for reporting day ``as_of``.

    launch_oldest / launch_newest: stage dates counted as a new launch lie in
    [as_of - launch_oldest, as_of - launch_newest].
    account_lag: the account snapshot used for company regions is as_of - account_lag.
    lookback: facts are read from as_of - lookback on, with no upper bound.
    cutoff_hour: the observation hour of the early snapshot.
    mature_age / history_age: a day of age a (days before the series' last day)
    is test for a < mature_age, train for mature_age <= a <= history_age, and
    validation beyond.
    """

    as_of: datetime.date
    launch_oldest: int = 45
    launch_newest: int = 1
    account_lag: int = 2
    lookback: int = 80
    cutoff_hour: int = 22
    mature_age: int = 8
    history_age: int = 45
    excluded_days: tuple[datetime.date, ...] = EXCLUDED_DAYS
    excluded_strategies: tuple[str, ...] = EXCLUDED_STRATEGIES

    def days_before(self, n: int) -> datetime.date:
        return self.as_of - datetime.timedelta(days=n)

    @property
    def lookback_start(self) -> datetime.date:
        return self.days_before(self.lookback)


def as_date(value: datetime.date | str) -> datetime.date:
    """A date from a ``datetime.date`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, datetime.datetime):
        return value.date()
    if isinstance(value, datetime.date):
        return value
    return datetime.date.fromisoformat(str(value))
