"""Column expressions used across the pipeline.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from maturecast.config import STAGE_ZONE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_int(c: Column | str) -> Column:
    """64-bit integer, or NULL when the text does not read as one ('007' gives 7, 'n/a' NULL)."""
    return _col(c).try_cast("bigint")


def local_date(epoch_seconds: Column | str, zone: str = STAGE_ZONE) -> Column:
    """Calendar date in ``zone`` of an instant given as epoch seconds.

    Built on a zone-less timestamp, so the answer does not depend on the
    session time zone.
    """
    utc_wall = F.timestamp_add("SECOND", _col(epoch_seconds), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall))


def weekday_name(day: Column | str) -> Column:
    """Full English weekday name ('Saturday')."""
    return F.date_format(_col(day), "EEEE")


def parse_date(text: Column | str) -> Column:
    """Parse yyyy-MM-dd; malformed text fails the job under ANSI mode."""
    return F.to_date(_col(text), "yyyy-MM-dd")


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first last``; NULL when either part is NULL; spaces kept as they are."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def display_label(id_: Column | str, name: Column | str) -> Column:
    """``(id) name``; NULL when the name is NULL."""
    return F.concat(F.lit("("), _col(id_).cast("string"), F.lit(") "), _col(name))


def net_revenue(collected: Column | str, paid_milli: Column | str) -> Column:
    """Aggregate: sum(collected) - sum(paid / 1000), a difference of two sums."""
    return F.sum(_col(collected)) - F.sum(_col(paid_milli) / 1000)


def padded_budget(amount: Column | str, target: Column | str) -> Column:
    """Budget times its spend multiplier (1.25 means 125%)."""
    return _col(amount) * _col(target)


def roas_goal(percent: Column | str) -> Column:
    """Day-7 ROAS goal as a fraction; 0 when unset."""
    return F.coalesce(_col(percent) / 100, F.lit(0.0))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when den is 0 or NULL (never infinity or NaN)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def cost_per_install(spend: Column | str, installs: Column | str) -> Column:
    """Spend per install: 0 for zero installs, NULL for NULL installs."""
    return F.when(_col(installs) == 0, F.lit(0.0)).otherwise(ratio(spend, installs))


def spend_capacity(iap: Column | str, goal: Column | str) -> Column:
    """IAP over the ROAS goal, NULL for a zero or NULL goal."""
    return ratio(iap, goal)


def margin(net: Column | str, spend: Column | str) -> Column:
    """Net over spend, NULL for a zero or NULL spend."""
    return ratio(net, spend)
