"""Model and report queries against brute-force pandas and NumPy rebuilds of their inputs.

The daily series and performance rows themselves are checked against SQL
elsewhere; here they are the inputs, and every fit is redone with NumPy.
"""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from maturecast import jobs
from maturecast.config import EARLY_MEASURES, EXCLUDED_DAYS

AS_OF = datetime.date(2024, 1, 15)


@pytest.fixture(scope="module")
def split_series(spark, odd_dir) -> pd.DataFrame:
    totals = jobs.segment_daily_totals(spark, odd_dir).toPandas()
    labels = jobs.maturity_split(spark, odd_dir).toPandas()[["segment", "dt", "split"]]
    return totals.merge(labels, on=["segment", "dt"])


def _lstsq_predict(group: pd.DataFrame, target: str) -> np.ndarray | None:
    train = group[group["split"] == "train"].sort_values("dt")
    if train.empty:
        return None
    x = train[list(EARLY_MEASURES)].to_numpy(float)
    w = np.linalg.lstsq(x, train[target].to_numpy(float), rcond=None)[0]
    return group[list(EARLY_MEASURES)].to_numpy(float) @ w


def _close(got, want, scale):
    np.testing.assert_allclose(np.asarray(got, float), np.asarray(want, float), rtol=1e-6, atol=1e-7 * max(scale, 1.0))


def test_overall_net_multivariate(spark, odd_dir, split_series):
    overall = split_series[split_series["segment"] == "overall"].sort_values("dt")
    got = jobs.forecast_net_multivariate(spark, odd_dir).toPandas().sort_values("dt")
    assert list(got.columns) == ["dt", "split", "realized_net", "expected_net_multi"]
    assert list(got["dt"]) == list(overall["dt"]) and list(got["split"]) == list(overall["split"])
    _close(got["expected_net_multi"], _lstsq_predict(overall, "realized_net"), overall["realized_net"].abs().max())


def test_overall_iap_two_stage(spark, odd_dir, split_series):
    overall = split_series[split_series["segment"] == "overall"].sort_values("dt").reset_index(drop=True)
    got = jobs.forecast_iap_two_stage(spark, odd_dir).toPandas().sort_values("dt").reset_index(drop=True)
    assert list(got.columns) == ["dt", "split", "expected_d3_iap", "realized_d7_iap", "expected_d7_iap_two_stage"]
    p = _lstsq_predict(overall, "realized_d3_iap")
    train = (overall["split"] == "train").to_numpy()
    pp = float(p[train] @ p[train])
    c = 0.0 if pp == 0 else float(p[train] @ overall["realized_d7_iap"].to_numpy(float)[train]) / pp
    scale = overall["realized_d7_iap"].abs().max()
    _close(got["expected_d3_iap"], p, scale)
    _close(got["expected_d7_iap_two_stage"], c * p, scale)


def test_every_segment_net_and_iap(spark, odd_dir, split_series):
    net = jobs.segment_net_multivariate(spark, odd_dir).toPandas()
    iap = jobs.segment_iap_two_stage(spark, odd_dir).toPandas()
    assert set(net["segment"]) == set(split_series["segment"])
    for segment, group in split_series.groupby("segment"):
        group = group.sort_values("dt").reset_index(drop=True)
        g_net = net[net["segment"] == segment].sort_values("dt")
        want = _lstsq_predict(group, "realized_net")
        if want is None:
            assert g_net["expected_net_multi"].isna().all()
        else:
            _close(g_net["expected_net_multi"], want, group["realized_net"].abs().max())
        p = _lstsq_predict(group, "realized_d3_iap")
        g_iap = iap[iap["segment"] == segment].sort_values("dt")
        if p is None:
            assert g_iap["expected_d7_iap_two_stage"].isna().all()
            continue
        train = (group["split"] == "train").to_numpy()
        pp = float(p[train] @ p[train])
        c = 0.0 if pp == 0 else float(p[train] @ group["realized_d7_iap"].to_numpy(float)[train]) / pp
        _close(g_iap["expected_d7_iap_two_stage"], c * p, group["realized_d7_iap"].abs().max())


@pytest.fixture(scope="module")
def promotion_days(spark, odd_dir) -> pd.DataFrame:
    rows = jobs.performance_rows(spark, odd_dir).toPandas()
    rows = rows[rows["realized_promotion_id"].notna() & ~rows["dt"].isin(EXCLUDED_DAYS)]
    measures = [*EARLY_MEASURES, "realized_net", "realized_spend"]
    for m in measures:
        rows[m] = rows[m].astype(float)
    per = rows.groupby(["realized_promotion_id", "dt"])[measures].sum(min_count=0).reset_index()
    per = per.rename(columns={"realized_promotion_id": "promotion_id"})
    last = per.groupby("promotion_id")["dt"].transform("max")
    age = (pd.to_datetime(last) - pd.to_datetime(per["dt"])).dt.days
    per["split"] = np.where(age < 8, "test", np.where(age <= 45, "train", "validation"))
    return per


def test_promotion_net_multivariate(spark, odd_dir, promotion_days):
    got = jobs.promotion_net_multivariate(spark, odd_dir).toPandas()
    assert list(got.columns) == ["promotion_id", "dt", "split", "realized_net", "expected_net_multi"]
    assert len(got) == len(promotion_days)
    for pid, group in promotion_days.groupby("promotion_id"):
        group = group.sort_values("dt")
        g = got[got["promotion_id"] == pid].sort_values("dt")
        assert list(g["split"]) == list(group["split"])
        want = _lstsq_predict(group, "realized_net")
        if want is None:
            assert g["expected_net_multi"].isna().all()
        else:
            _close(g["expected_net_multi"], want, group["realized_net"].abs().max())


def test_promotion_spend_forecasts(spark, odd_dir, promotion_days):
    got = jobs.promotion_spend_forecasts(spark, odd_dir).toPandas()
    assert list(got.columns) == ["promotion_id", "dt", "split", "d1_spend_22h", "realized_spend", "expected_spend"]
    assert len(got) == len(promotion_days)
    for pid, group in promotion_days.groupby("promotion_id"):
        group = group.sort_values("dt")
        g = got[got["promotion_id"] == pid].sort_values("dt")
        train = group[group["split"] == "train"]
        if train.empty:
            assert g["expected_spend"].isna().all()
            continue
        x, y = train["d1_spend_22h"].to_numpy(float), train["realized_spend"].to_numpy(float)
        if len(train) < 2 or np.all(x == x[0]):
            a, b = y.mean(), 0.0
        else:
            b, a = np.polyfit(x, y, 1)
        _close(g["expected_spend"], a + b * group["d1_spend_22h"].to_numpy(float), np.abs(y).max())


def test_forecast_error_by_split(spark, odd_dir):
    one = jobs.segment_forecasts(spark, odd_dir).toPandas()
    multi = jobs.forecast_net_multivariate(spark, odd_dir).toPandas()
    want = []
    for (segment, metric, split), g in one[one["expected"].notna()].groupby(["segment", "metric", "split"]):
        want.append(("one_variable", segment, metric, split, len(g), float(np.sqrt(((g["realized"] - g["expected"]) ** 2).mean()))))
    for split, g in multi[multi["expected_net_multi"].notna()].groupby("split"):
        want.append(("multivariate", "overall", "net", split, len(g), float(np.sqrt(((g["realized_net"] - g["expected_net_multi"]) ** 2).mean()))))
    got = jobs.forecast_error_by_split(spark, odd_dir).toPandas()
    assert list(got.columns) == ["model", "segment", "metric", "split", "days", "rmse"]
    got_map = {tuple(r[:4]): (r[4], r[5]) for r in got.itertuples(index=False)}
    assert len(got_map) == len(want)
    for model, segment, metric, split, days, rmse in want:
        g_days, g_rmse = got_map[(model, segment, metric, split)]
        assert g_days == days
        assert g_rmse == pytest.approx(rmse, rel=1e-6, abs=1e-6)


def test_report_series_recompose_their_inputs(spark, odd_dir):
    summary = jobs.forecast_summary(spark, odd_dir).toPandas()
    one = jobs.segment_forecasts(spark, odd_dir).toPandas()
    one = one[one["segment"] == "overall"]
    multi = jobs.forecast_net_multivariate(spark, odd_dir).toPandas().set_index("dt")
    two = jobs.forecast_iap_two_stage(spark, odd_dir).toPandas().set_index("dt")
    comparison = jobs.comparison_series(spark, odd_dir).toPandas()
    assert list(comparison.columns) == ["metric", "series", "dt", "value"]
    days = set(summary["dt"])
    assert len(comparison) == 12 * len(days)
    c = comparison.set_index(["metric", "series", "dt"])["value"]
    for row in one[one["metric"].isin(["impression", "install", "spend"])].itertuples(index=False):
        assert c[(row.metric, "expected", row.dt)] == pytest.approx(row.expected)
        assert c[(row.metric, "realized", row.dt)] == pytest.approx(row.realized)
        assert c[(row.metric, "early", row.dt)] == pytest.approx(row.early)
    for dt, r in multi.iterrows():
        assert c[("net", "expected", dt)] == pytest.approx(r["expected_net_multi"])
    margins = jobs.margin_series(spark, odd_dir).toPandas().set_index(["series", "dt"])["margin"]
    spend = one[one["metric"] == "spend"].set_index("dt")
    net_one = one[one["metric"] == "net"].set_index("dt")
    for dt in days:
        rs, es = spend.loc[dt, "realized"], spend.loc[dt, "expected"]
        want_early = None if not rs else net_one.loc[dt, "early"] / rs
        want_exp = None if not es else multi.loc[dt, "expected_net_multi"] / es
        for series, want in (("early", want_early), ("expected", want_exp)):
            got = margins[(series, dt)]
            assert (pd.isna(got) and want is None) or got == pytest.approx(want)
    iap = jobs.iap_maturity_series(spark, odd_dir).toPandas().set_index(["series", "dt"])["value"]
    assert len(iap) == 5 * len(days)
    for dt, r in two.iterrows():
        assert iap[("expected_d7", dt)] == pytest.approx(r["expected_d7_iap_two_stage"])
        assert iap[("realized_d7", dt)] == pytest.approx(r["realized_d7_iap"])


def test_trailing_range_series(spark, odd_dir):
    comparison = jobs.comparison_series(spark, odd_dir).toPandas()
    got = jobs.trailing_range_series(spark, odd_dir).toPandas()
    assert list(got.columns) == ["preset", "metric", "series", "dt", "value"]
    comparison["dt"] = pd.to_datetime(comparison["dt"])
    end = comparison.groupby("metric")["dt"].transform("max")
    starts = {
        "1w": end - pd.Timedelta(days=7),
        "2w": end - pd.Timedelta(days=14),
        "1m": end - pd.DateOffset(months=1),
        "3m": end - pd.DateOffset(months=3),
        "ytd": end.apply(lambda d: pd.Timestamp(d.year, 1, 1)),
    }
    for preset, start in starts.items():
        assert (got["preset"] == preset).sum() == int((comparison["dt"] >= start).sum()), preset
    assert (got["preset"] == "all").sum() == len(comparison)


def test_approx_active_promotions_within_tolerance(spark, odd_dir):
    from pyspark.sql import functions as F

    fact = spark.read.parquet(f"{odd_dir}/daily_uber_aggr.parquet")
    spent = fact.filter(F.col("money_collected") > 0)
    exact = spent.groupBy("dt").agg(
        F.count_distinct(F.col("promotion_id").try_cast("bigint")).alias("n"), F.count(F.lit(1)).alias("rows")
    ).toPandas().set_index("dt")
    got = jobs.approx_active_promotions(spark, odd_dir).toPandas().set_index("dt")
    assert set(got.index) == set(exact.index)
    for dt, r in exact.iterrows():
        assert got.loc[dt, "exact_rows"] == r["rows"]
        tol = 1 if r["n"] < 20 else 0.05 * r["n"]
        assert abs(got.loc[dt, "promotions"] - r["n"]) <= tol


def test_cpi_quantiles_rank_tolerance(spark, odd_dir):
    early = jobs.early_rollup(spark, odd_dir).toPandas()
    early = early[(early["installs"] > 0) & early["money_collected"].notna()]
    early["cpi"] = early["money_collected"] / early["installs"]
    got = jobs.cpi_quantiles(spark, odd_dir).toPandas().set_index("dt")
    assert set(got.index) == set(early["dt"])
    for dt, g in early.groupby("dt"):
        values = np.sort(g["cpi"].to_numpy())
        n = len(values)
        assert got.loc[dt, "grains"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = np.searchsorted(values, got.loc[dt, col], side="left")
            hi = np.searchsorted(values, got.loc[dt, col], side="right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def _linear_predict(group: pd.DataFrame, x_col: str, y_col: str) -> np.ndarray | None:
    train = group[group["split"] == "train"]
    if train.empty:
        return None
    x, y = train[x_col].to_numpy(float), train[y_col].to_numpy(float)
    if len(train) < 2 or np.all(x == x[0]):
        a, b = y.mean(), 0.0
    else:
        b, a = np.polyfit(x, y, 1)
    return a + b * group[x_col].to_numpy(float)


def _ratio(num, den):
    return np.where(pd.isna(den) | (den == 0), np.nan, num / np.where(den == 0, 1.0, den))


def test_segment_margin_series(spark, odd_dir, split_series):
    got = jobs.segment_margin_series(spark, odd_dir).toPandas()
    assert list(got.columns) == ["segment", "series", "dt", "margin"]
    assert len(got) == 3 * len(split_series)
    by_key = got.set_index(["segment", "series", "dt"])["margin"]
    for segment, group in split_series.groupby("segment"):
        group = group.sort_values("dt").reset_index(drop=True)
        spend = group["realized_spend"].to_numpy(float)
        want = {
            "early": _ratio(group["d1_net_22h"].to_numpy(float), spend),
            "realized": _ratio(group["realized_net"].to_numpy(float), spend),
        }
        net = _lstsq_predict(group, "realized_net")
        expected_spend = _linear_predict(group, "d1_spend_22h", "realized_spend")
        if net is None or expected_spend is None:
            want["expected"] = np.full(len(group), np.nan)
        else:
            want["expected"] = _ratio(net, expected_spend)
        for series, values in want.items():
            g = np.array([by_key[(segment, series, dt)] for dt in group["dt"]], dtype=float)
            assert np.array_equal(np.isnan(g), np.isnan(values)), (segment, series)
            ok = ~np.isnan(values)
            np.testing.assert_allclose(g[ok], values[ok], rtol=1e-6, atol=1e-9)


def test_promotion_spend_alerts_against_train_error(spark, odd_dir):
    forecasts = jobs.promotion_spend_forecasts(spark, odd_dir).toPandas()
    got = jobs.promotion_spend_alerts(spark, odd_dir).toPandas()
    assert list(got.columns) == [
        "promotion_id", "dt", "split", "realized_spend", "expected_spend", "residual", "train_rmse", "z_score", "alert",
    ]
    assert len(got) == len(forecasts)
    train = forecasts[(forecasts["split"] == "train") & forecasts["expected_spend"].notna()]
    rmse = train.groupby("promotion_id").apply(
        lambda g: float(np.sqrt(((g["realized_spend"] - g["expected_spend"]) ** 2).sum() / (len(g) - 2))) if len(g) > 2 else None,
        include_groups=False,
    )
    got = got.set_index(["promotion_id", "dt"])
    checked = 0
    for r in forecasts.itertuples(index=False):
        row = got.loc[(r.promotion_id, r.dt)]
        want_rmse = rmse.get(r.promotion_id)
        if want_rmse is None or pd.isna(want_rmse):
            assert pd.isna(row["train_rmse"]) and pd.isna(row["alert"])
            continue
        assert row["train_rmse"] == pytest.approx(want_rmse, rel=1e-9, abs=1e-9)
        if pd.isna(r.expected_spend):
            assert pd.isna(row["alert"])
            continue
        residual = r.realized_spend - r.expected_spend
        assert row["residual"] == pytest.approx(residual, rel=1e-9, abs=1e-6)
        # Only rows clear of the threshold by more than rounding can be compared exactly.
        if abs(abs(residual) - 3 * want_rmse) > 1e-6 * max(1.0, abs(residual)):
            assert bool(row["alert"]) == (abs(residual) > 3 * want_rmse)
            checked += 1
    assert checked > 0
