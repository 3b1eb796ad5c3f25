"""Every query that has a DuckDB statement returns the same rows as that statement.

The comparison runs on the small table copy with NULL keys, repeated rows and
repeated keys, and on the smallest regular sample.
"""

from __future__ import annotations

import re

import pytest

from frames import assert_same_rows, duckdb_result
from maturecast import jobs
from maturecast.plans import reference_sql

QUERY_NAMES = sorted(n.lower() for n in re.findall(r"^([A-Z_]+)_SQL = ", open(reference_sql.__file__).read(), re.M))


def _intermediate(spark, source_dir):
    return {name: getattr(jobs, name)(spark, source_dir).toArrow() for name in reference_sql.INTERMEDIATE}


@pytest.fixture(scope="module")
def odd_views(spark, odd_dir):
    return _intermediate(spark, odd_dir)


@pytest.fixture(scope="module")
def sample_views(spark, sf0001):
    return _intermediate(spark, sf0001)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, odd_views, name):
    expected = duckdb_result(odd_dir, getattr(reference_sql, f"{name.upper()}_SQL"), odd_views)
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), expected)


@pytest.mark.parametrize("name", ["segment_forecasts", "forecast_summary", "latest_snapshot_per_grain"])
def test_matches_reference_sql_on_sample(spark, sf0001, sample_views, name):
    expected = duckdb_result(sf0001, getattr(reference_sql, f"{name.upper()}_SQL"), sample_views)
    assert_same_rows(getattr(jobs, name)(spark, sf0001), expected)


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_performance_table_sql_text_agrees_with_dataframe_plan(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    got = jobs.performance_table_sql(spark, source_dir)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert [plan.count(f"/{fact}.parquet") for fact in ("daily_uber_aggr", "dsp_hourly_impression_enhanced_v2")] == [1, 1]
    assert_same_rows(got, jobs.performance_table(spark, source_dir).toPandas())
