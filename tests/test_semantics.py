"""Edge cases of the scalar functions, filters and daily totals on tiny hand-made frames."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from maturecast.config import ForecastConfig
from maturecast.functions import scalars as S
from maturecast.operators import aggregates as A
from maturecast.operators import filters as P
from maturecast.plans import performance, reports

AS_OF = datetime.date(2024, 1, 15)


def _one(df, col):
    return [r[col] for r in df.collect()]


def test_safe_int_merges_padded_ids_and_nulls_junk(spark):
    df = spark.createDataFrame([("7",), ("007",), ("n/a",), ("",), (None,), ("12.5",)], "v string")
    assert _one(df.select(S.safe_int("v").alias("i")), "i") == [7, 7, None, None, None, None]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_local_date_ignores_session_zone(spark, zone):
    # 2024-01-02 07:30 UTC is still 2024-01-01 in Los Angeles.
    epoch = int(datetime.datetime(2024, 1, 2, 7, 30, tzinfo=datetime.timezone.utc).timestamp())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.createDataFrame([(epoch,)], "e bigint")
        assert _one(df.select(S.local_date("e").alias("d")), "d") == [datetime.date(2024, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ana ", "Lee"), (None, "Lee"), ("Ana", None)], "f string, l string")
    assert _one(df.select(S.full_name("f", "l").alias("n")), "n") == ["Ana  Lee", None, None]


def test_display_label(spark):
    df = spark.createDataFrame([(12, "Game"), (13, None)], "i bigint, n string")
    assert _one(df.select(S.display_label("i", "n").alias("x")), "x") == ["(12) Game", None]


def test_weekday_name_is_full(spark):
    df = spark.createDataFrame([(datetime.date(2024, 1, 13),)], "d date")
    assert _one(df.select(S.weekday_name("d").alias("w")), "w") == ["Saturday"]


def test_divisions_by_zero(spark):
    df = spark.createDataFrame([(10.0, 0, 0.0), (10.0, None, None), (10.0, 4, 2.0)], "s double, n bigint, g double")
    out = df.select(
        S.cost_per_install("s", "n").alias("cpi"), S.spend_capacity("s", "g").alias("cap"), S.margin("s", "g").alias("m")
    ).collect()
    assert [tuple(r) for r in out] == [(0.0, None, None), (None, None, None), (2.5, 5.0, 5.0)]


def test_roas_goal_and_padded_budget(spark):
    df = spark.createDataFrame([(120.0, 1000.0, 1.25), (None, 10.0, None)], "p double, a double, t double")
    out = df.select(S.roas_goal("p").alias("g"), S.padded_budget("a", "t").alias("b")).collect()
    assert [tuple(r) for r in out] == [(1.2, 1250.0), (0.0, None)]


def test_net_is_a_difference_of_sums(spark):
    df = spark.createDataFrame([("a", 10.0, None), ("a", None, 4000.0)], "k string, c double, p double")
    row = df.groupBy("k").agg(S.net_revenue("c", "p").alias("net")).collect()[0]
    assert row["net"] == 6.0


def test_cutoff_hour_reads_padded_text(spark):
    d = datetime.date(2024, 1, 10)
    rows = [("22", d, d), ("022", d, d), ("07", d, d), ("NA", d, d), (None, d, d), ("22", d + datetime.timedelta(days=1), d)]
    df = spark.createDataFrame(rows, "hour_pst_now string, date_pst_now date, dt date")
    assert P.cutoff_snapshot(df).count() == 2


def test_not_in_drops_null_strategies(spark):
    df = spark.createDataFrame([("a",), ("unified_d7_roas",), (None,)], "model_strategy string")
    assert _one(P.exclude_values(df, "model_strategy", ["unified_d7_roas"]), "model_strategy") == ["a"]


def test_lookback_has_no_upper_bound(spark):
    days = [AS_OF - datetime.timedelta(days=81), AS_OF - datetime.timedelta(days=80), AS_OF + datetime.timedelta(days=3)]
    df = spark.createDataFrame([(d,) for d in days], "dt date")
    assert _one(P.lookback(df, "dt", AS_OF), "dt") == days[1:]


def test_between_days_is_inclusive(spark):
    days = [AS_OF - datetime.timedelta(days=n) for n in (46, 45, 1, 0)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert _one(P.between_days(df, "d", AS_OF), "d") == days[1:3]


def test_all_null_day_sums_to_zero(spark):
    df = spark.createDataFrame([(AS_OF, None, None), (AS_OF, None, None)], "dt date, d1_impression_22h bigint, realized_spend double")
    row = A.daily_totals(df, ["d1_impression_22h", "realized_spend"]).collect()[0]
    assert (row["d1_impression_22h"], row["realized_spend"]) == (0, 0.0)


def _segment_row(**kw):
    base = dict(dt=AS_OF, is_volume=0, in_campaign_automation=1, model_strategy="go_linear_d7_roas", platform="iOS", realized_spend=1.0)
    base.update(kw)
    return base


def test_segments_overlap_and_volume_rows_count_only_overall(spark):
    rows = [
        _segment_row(),
        _segment_row(is_volume=1),
        _segment_row(model_strategy=None, platform="Amazon", in_campaign_automation=0),
        _segment_row(is_volume=None, platform="Google Play"),
    ]
    df = spark.createDataFrame(rows, "dt date, is_volume int, in_campaign_automation int, model_strategy string, platform string, realized_spend double")
    got = {r["segment"]: r["realized_spend"] for r in A.segment_totals(df, ["realized_spend"]).collect()}
    assert got == {
        "overall": 4.0,
        "automation_on": 1.0,
        "automation_off": 1.0,
        "strategy_value": 1.0,
        "strategy_other": 1.0,
        "ios": 1.0,
        "amazon": 1.0,
    }


def test_trailing_range_presets(spark):
    end = datetime.date(2024, 3, 31)
    days = [end - datetime.timedelta(days=n) for n in (0, 7, 8, 14, 29, 31, 91, 92)]
    df = spark.createDataFrame([("s", d) for d in days], "g string, dt date")
    out = P.trailing_range(df, "dt", ["g"]).groupBy("preset").agg(F.min("dt").alias("first")).collect()
    first = {r["preset"]: r["first"] for r in out}
    assert first["1w"] == end - datetime.timedelta(days=7)
    assert first["2w"] == end - datetime.timedelta(days=14)
    assert first["1m"] == datetime.date(2024, 2, 29)
    assert first["3m"] == datetime.date(2023, 12, 31)
    assert first["ytd"] == datetime.date(2024, 2, 29)
    assert first["all"] == min(days)


def test_realized_rollup_groups_on_cast_id(spark):
    cfg = ForecastConfig(as_of=AS_OF)
    cols = ("dt date, promotion_id string, model_strategy string, model_version string, adexchange string, "
            "impressions bigint, installs bigint, money_paid double, money_collected double, "
            "d1_iap_revenue double, d3_iap_revenue double, d7_iap_revenue double")
    d = AS_OF - datetime.timedelta(days=3)
    rows = [
        (d, "7", "s", "v", "x", 1, 1, 1000.0, 5.0, 1.0, 1.0, 1.0),
        (d, "007", "s", "v", "x", 2, 1, 2000.0, 5.0, 1.0, 1.0, 1.0),
        (d, "n/a", "s", "v", "x", 3, 1, 0.0, 1.0, None, None, None),
        (d, "", "s", "v", "x", 4, 1, 0.0, 1.0, None, None, None),
        (d, "8", "unified_d7_roas", "v", "x", 5, 1, 0.0, 1.0, None, None, None),
    ]
    out = {r["promotion_id"]: r for r in performance.realized_rollup(spark.createDataFrame(rows, cols), cfg).collect()}
    assert set(out) == {7, None}
    assert (out[7]["impressions"], out[7]["money_paid"], out[7]["net"]) == (3, 3.0, 7.0)
    assert out[None]["impressions"] == 7


def test_maturity_curve_ages_against_as_of_and_nulls_zero_early(spark):
    d = datetime.date
    # Per promotion-day totals as the daily series gives them: a day with no snapshot sums to 0.
    rows = [
        (1, d(2024, 1, 14), 10.0, 15.0, 2.0, 6.0),
        (1, d(2024, 1, 5), 0.0, 8.0, 0.0, 3.0),
        (2, d(2024, 1, 15), 4.0, 4.0, -1.0, 0.0),
    ]
    series = spark.createDataFrame(
        rows, "promotion_id bigint, dt date, d1_spend_22h double, realized_spend double, d1_iap_22h double, realized_d7_iap double"
    )
    got = {(r["promotion_id"], r["dt"]): r for r in reports.promotion_maturity_curve(series, AS_OF).collect()}
    assert got[(1, d(2024, 1, 14))]["age"] == 1
    assert got[(1, d(2024, 1, 14))]["spend_ratio"] == pytest.approx(1.5)
    assert got[(1, d(2024, 1, 14))]["iap_ratio"] == pytest.approx(3.0)
    assert got[(1, d(2024, 1, 5))]["age"] == 10
    assert got[(1, d(2024, 1, 5))]["spend_ratio"] is None and got[(1, d(2024, 1, 5))]["iap_ratio"] is None
    assert got[(2, d(2024, 1, 15))]["age"] == 0
    assert got[(2, d(2024, 1, 15))]["iap_ratio"] == pytest.approx(0.0)
