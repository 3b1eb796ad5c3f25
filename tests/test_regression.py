"""Grouped linear models agree with NumPy on small, hand-built series."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from maturecast.operators import regression as R

DAY0 = datetime.date(2024, 1, 1)


def _series(spark, groups: dict[str, tuple[np.ndarray, np.ndarray]], split="train"):
    rows = []
    for g, (x, y) in groups.items():
        for i in range(len(y)):
            rows.append((g, DAY0 + datetime.timedelta(days=i), split, *[float(v) for v in x[i]], float(y[i])))
    k = next(iter(groups.values()))[0].shape[1]
    cols = ["g", "dt", "split", *[f"x{j}" for j in range(k)], "y"]
    return spark.createDataFrame(rows, cols), [f"x{j}" for j in range(k)]


def test_one_variable_fit_matches_polyfit(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(30, 1)) * 10
    y = 3.5 + 2.25 * x[:, 0] + rng.normal(size=30)
    df, _ = _series(spark, {"a": (x, y)})
    fit = R.fit_linear(df, ["g"], "x0", "y").collect()[0]
    slope, intercept = np.polyfit(x[:, 0], y, 1)
    assert fit["slope"] == pytest.approx(slope, rel=1e-9)
    assert fit["intercept"] == pytest.approx(intercept, rel=1e-9)
    assert fit["train_days"] == 30


def test_constant_feature_predicts_mean(spark):
    x = np.full((5, 1), 4.0)
    y = np.array([1.0, 2.0, 3.0, 4.0, 10.0])
    df, _ = _series(spark, {"a": (x, y)})
    fit = R.fit_linear(df, ["g"], "x0", "y").collect()[0]
    assert fit["slope"] == 0.0
    assert fit["intercept"] == pytest.approx(y.mean())


def test_single_training_row_predicts_its_value(spark):
    df, _ = _series(spark, {"a": (np.array([[2.0]]), np.array([7.0]))})
    fit = R.fit_linear(df, ["g"], "x0", "y").collect()[0]
    assert (fit["slope"], fit["intercept"]) == (0.0, 7.0)


def test_untrained_group_gets_null_prediction(spark):
    df, _ = _series(spark, {"a": (np.array([[1.0], [2.0], [3.0]]), np.array([2.0, 4.0, 6.0]))})
    other = spark.createDataFrame([("b", DAY0, "test", 5.0, 1.0)], df.columns)
    models = R.fit_linear(df, ["g"], "x0", "y")
    scored = R.predict_linear(df.unionByName(other), models, ["g"], "x0", "p")
    got = {r["g"]: r["p"] for r in scored.collect()}
    assert got["b"] is None


def test_groups_are_fitted_independently(spark):
    rng = np.random.default_rng(2)
    xa, xb = rng.normal(size=(20, 1)), rng.normal(size=(20, 1))
    df, _ = _series(spark, {"a": (xa, 1 + 2 * xa[:, 0]), "b": (xb, -3 + 0.5 * xb[:, 0])})
    fits = {r["g"]: r for r in R.fit_linear(df, ["g"], "x0", "y").collect()}
    assert fits["a"]["slope"] == pytest.approx(2.0) and fits["a"]["intercept"] == pytest.approx(1.0)
    assert fits["b"]["slope"] == pytest.approx(0.5) and fits["b"]["intercept"] == pytest.approx(-3.0)


def test_rank_deficient_fit_is_minimum_norm(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(38, 7)) * [1e4, 1e2, 50, 80, 1, 10, 30]
    x[:, 4] = x[:, 3] - x[:, 2]  # net = spend - paid makes the design rank 6
    y = x @ np.array([0.1, 2, -1, 1.5, 0.3, 4, 0.2]) + rng.normal(size=38)
    df, feats = _series(spark, {"a": (x, y)})
    model = R.fit_least_squares(df, ["g"], feats, "y").collect()[0]
    coef, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    assert model["rank"] == rank == 6
    np.testing.assert_allclose(model["coefficients"], coef, rtol=1e-8, atol=1e-10)
    pred = R.predict_dot(df, R.fit_least_squares(df, ["g"], feats, "y"), ["g"], feats, "p")
    got = np.array([r["p"] for r in pred.orderBy("dt").collect()])
    np.testing.assert_allclose(got, x @ coef, rtol=1e-8)


def test_under_determined_fit(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3, 7))
    y = rng.normal(size=3)
    df, feats = _series(spark, {"a": (x, y)})
    model = R.fit_least_squares(df, ["g"], feats, "y").collect()[0]
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    np.testing.assert_allclose(model["coefficients"], coef, rtol=1e-8, atol=1e-12)
    assert all(v is None or np.isnan(v) for v in model["std_errors"])


def test_two_stage_closed_form(spark):
    rng = np.random.default_rng(5)
    x = np.abs(rng.normal(size=(25, 3))) * 100
    mid = x @ np.array([0.2, 0.5, 0.1]) + rng.normal(size=25)
    target = 1.7 * mid + rng.normal(size=25)
    rows = [("a", DAY0 + datetime.timedelta(days=i), "train", *map(float, x[i]), float(mid[i]), float(target[i])) for i in range(25)]
    df = spark.createDataFrame(rows, ["g", "dt", "split", "x0", "x1", "x2", "mid", "target"])
    out = R.forecast_two_stage(df, ["g"], ["x0", "x1", "x2"], "mid", "target", "p_mid", "p").orderBy("dt").collect()
    w = np.linalg.lstsq(x, mid, rcond=None)[0]
    p = x @ w
    c = (p @ target) / (p @ p)
    np.testing.assert_allclose([r["p_mid"] for r in out], p, rtol=1e-9)
    np.testing.assert_allclose([r["p"] for r in out], c * p, rtol=1e-9)


def test_holdout_targets_do_not_change_coefficients(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(20, 2))
    y = x @ np.array([1.0, 2.0])
    df, feats = _series(spark, {"a": (x, y)})
    test_rows = spark.createDataFrame([("a", DAY0, "test", 1.0, 1.0, 1e9)], df.columns)
    a = R.fit_least_squares(df.filter(F.col("split") == "train"), ["g"], feats, "y").collect()[0]
    both = df.unionByName(test_rows)
    b = R.forecast_multivariate(both, ["g"], feats, "y", "p").filter(F.col("split") == "test").collect()[0]
    assert b["p"] == pytest.approx(float(np.array([1.0, 1.0]) @ np.array(a["coefficients"])))


def test_fit_summary_statistics(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(30, 2))
    y = x @ np.array([1.5, -0.5]) + rng.normal(size=30) * 0.1
    df, feats = _series(spark, {"a": (x, y)})
    models = R.fit_least_squares(df, ["g"], feats, "y")
    summary = R.fit_summary(models, ["g"], feats).orderBy("position").collect()
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    resid = y - x @ coef
    se = np.sqrt(np.diag(resid @ resid / (30 - 2) * np.linalg.inv(x.T @ x)))
    r2 = 1 - (resid @ resid) / (y @ y)
    for i, row in enumerate(summary):
        assert row["feature"] == feats[i]
        assert row["coefficient"] == pytest.approx(coef[i], rel=1e-9)
        assert row["std_error"] == pytest.approx(se[i], rel=1e-7)
        assert row["t_value"] == pytest.approx(coef[i] / se[i], rel=1e-7)
        assert row["r_squared_uncentered"] == pytest.approx(r2, rel=1e-9)
        assert (row["rows"], row["rank"]) == (30, 2)


def test_rmse(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, 1.0), ("a", 5.0, None)], ["g", "y", "p"])
    row = R.forecast_rmse(df, ["g"], "y", "p").collect()[0]
    assert row["days"] == 2
    assert row["rmse"] == pytest.approx(np.sqrt((1 + 4) / 2))


def _planted(spark, days, noise=0.05):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(days, 7)) * np.arange(1, 8)
    y = 4.0 + 3.0 * x[:, 1] - 2.0 * x[:, 5] + rng.normal(size=days) * noise
    df, feats = _series(spark, {"a": (x, y)})
    return x, y, df, feats


def test_lasso_recovers_planted_signal(spark):
    x, y, df, feats = _planted(spark, 60)
    fit = R.fit_lasso_cv(df, feats, "y")
    coef = np.array(fit.coefficients)
    assert coef[1] == pytest.approx(3.0, abs=0.05)
    assert coef[5] == pytest.approx(-2.0, abs=0.05)
    assert np.all(np.abs(np.delete(coef, [1, 5])) < 0.05)
    assert fit.intercept == pytest.approx(4.0, abs=0.05)


def test_lasso_is_optimal_for_its_penalty(spark):
    x, y, df, feats = _planted(spark, 40, noise=20.0)
    fit = R.fit_lasso_cv(df, feats, "y", penalties=8)
    coef = np.array(fit.coefficients)
    left = y - fit.intercept - x @ coef
    assert left.mean() == pytest.approx(0, abs=1e-6)
    pull = ((x - x.mean(axis=0)) / x.std(axis=0, ddof=1) * left[:, None]).mean(axis=0)
    assert np.all(np.abs(pull) <= fit.penalty * 1.03)
    np.testing.assert_allclose(pull[coef != 0], np.sign(coef[coef != 0]) * fit.penalty, rtol=0.03)


def test_lasso_of_short_and_constant_series(spark):
    x, y, df, feats = _planted(spark, 1)
    assert R.fit_lasso_cv(df, feats, "y") is None
    x, y, df, feats = _planted(spark, 4)
    assert np.isfinite(R.fit_lasso_cv(df, feats, "y", penalties=3).coefficients).all()
    flat = R.fit_lasso_cv(df.withColumn("y", F.lit(5.0)), feats, "y", penalties=3)
    assert (flat.intercept, flat.cv_mse) == (5.0, 0.0) and not any(flat.coefficients)


def test_maturity_split_by_age(spark):
    days = [DAY0 + datetime.timedelta(days=i) for i in range(60)]
    df = spark.createDataFrame([("a", d) for d in days] + [("b", days[0])], ["g", "dt"])
    out = {(r["g"], r["dt"]): (r["age"], r["split"]) for r in R.maturity_split(df, ["g"]).collect()}
    last = days[-1]
    assert out[("a", last)] == (0, "test")
    assert out[("a", last - datetime.timedelta(days=7))] == (7, "test")
    assert out[("a", last - datetime.timedelta(days=8))] == (8, "train")
    assert out[("a", last - datetime.timedelta(days=45))] == (45, "train")
    assert out[("a", last - datetime.timedelta(days=46))] == (46, "validation")
    assert out[("b", days[0])] == (0, "test")
