"""Reading source tables: schemas of single files, days stored as text, the default reporting day."""

from __future__ import annotations

import datetime
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from maturecast import jobs
from maturecast.config import ForecastConfig
from maturecast.plans.performance import sort_by_day
from maturecast.sources.schemas import SOURCE_TABLES
from maturecast.sources.tables import SchemaMismatch, SourceTables, check_schema, scan_table


def _copy(spark, source_dir, target, name, change=lambda df: df):
    change(scan_table(spark, source_dir, name)).coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


@pytest.mark.parametrize("odd_file_first", [True, False])
@pytest.mark.parametrize("change", [
    lambda df: df.drop("installs"),
    lambda df: df.withColumn("installs", F.col("installs").cast("int")),
    lambda df: df.withColumn("more", F.lit(1)),
])
def test_one_odd_file_fails_the_table(spark, sf0001, scratch_dir, change, odd_file_first):
    kinds = [change, lambda df: df][:: 1 if odd_file_first else -1]
    for kind in kinds:
        _copy(spark, sf0001, scratch_dir, "daily_uber_aggr", kind)
    with pytest.raises(SchemaMismatch):
        jobs.ingest_realized_fact(spark, scratch_dir, output=f"{scratch_dir}/out")
    assert not Path(scratch_dir, "out").exists()


def test_partitioned_tables_in_any_column_order_pass(spark, sf0001, scratch_dir):
    rows = scan_table(spark, sf0001, "daily_uber_aggr").filter("dt > '2024-01-12'")
    rows.select("installs", "dt", *[c for c in rows.columns if c not in ("installs", "dt")]).write.partitionBy("dt").parquet(f"{scratch_dir}/daily_uber_aggr.parquet")
    check_schema(spark, scratch_dir, "daily_uber_aggr")


def test_tables_with_days_as_text_give_the_same_report(spark, sf0001, scratch_dir):
    for name in SOURCE_TABLES:
        rows = scan_table(spark, sf0001, name)
        texts = [F.col(c).cast("string").alias(c) if kind == "date" else F.col(c) for c, kind in rows.dtypes]
        rows.select(*texts).write.parquet(f"{scratch_dir}/{name}.parquet")
    cfg = ForecastConfig(as_of=datetime.date(2024, 1, 15))
    got = jobs.DailyReport(SourceTables(spark, scratch_dir, text_days=True), cfg).table
    assert_same_rows(got, jobs.performance_table(spark, sf0001).toPandas())


def test_text_that_is_no_day_fails(spark, scratch_dir):
    spark.createDataFrame([(1, "2024-13-01", "NA")], "company_id long, dt string, management_region string").write.parquet(f"{scratch_dir}/sfdc_accounts_users.parquet")
    with pytest.raises(Exception, match="2024-13-01"):
        scan_table(spark, scratch_dir, "sfdc_accounts_users", text_days=True).collect()


def test_jobs_read_only_the_tables_they_need(spark, sf0001, scratch_dir):
    _copy(spark, sf0001, scratch_dir, "daily_promotion")
    _copy(spark, sf0001, scratch_dir, "dsp_hourly_impression_enhanced_v2")
    assert_same_rows(jobs.new_launches(spark, scratch_dir), jobs.new_launches(spark, sf0001, "2024-01-15").toPandas())
    assert_same_rows(jobs.early_rollup(spark, scratch_dir), jobs.early_rollup(spark, sf0001, "2024-01-15").toPandas())


def test_the_session_can_fix_the_reporting_day(spark, sf0001):
    spark.conf.set("spark.maturecast.asOf", "2024-01-02")
    try:
        got = jobs.new_launches(spark, sf0001).toPandas()
    finally:
        spark.conf.unset("spark.maturecast.asOf")
    assert_same_rows(jobs.new_launches(spark, sf0001, "2024-01-02"), got)


def test_daily_run_stores_the_newest_day_first(spark, sf0001, scratch_dir):
    jobs.daily_forecast_run(spark, sf0001, output=scratch_dir)

    def stored(name):
        files = sorted(Path(scratch_dir, "as_of=2024-01-15", name).glob("part-*.parquet"))
        return [day for file in files for day in pq.read_table(file, columns=["dt"])["dt"].to_pylist()]

    table, series = stored("performance_table"), stored("segment_daily_totals")
    assert len(set(table)) > 50 and table == sorted(table, reverse=True)
    assert len(set(series)) > 50 and series == sorted(series)


def test_a_day_with_most_rows_is_split_over_tasks(spark):
    days = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, F.lit("2024-01-01")).otherwise(F.lit("2024-01-02")).cast("date").alias("dt"), (F.col("id") + 1).alias("n"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in sort_by_day(days).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 6_000


def test_stream_counts_files_with_an_old_time(spark, sf0001, scratch_dir):
    name = "dsp_hourly_impression_enhanced_v2"
    folder, out = Path(scratch_dir, f"{name}.parquet"), f"{scratch_dir}/out"
    _copy(spark, sf0001, scratch_dir, name, lambda df: df.filter("dt <= '2024-01-05'"))
    jobs.streaming_early_rollup(spark, scratch_dir, "2024-01-15", output=out)
    before = set(folder.glob("part-*"))
    _copy(spark, sf0001, scratch_dir, name, lambda df: df.filter("dt > '2024-01-05'"))
    month_ago = datetime.datetime.now().timestamp() - 31 * 86400
    for file in set(folder.glob("part-*")) - before:
        os.utime(file, (month_ago, month_ago))
    got = jobs.streaming_early_rollup(spark, scratch_dir, "2024-01-15", output=out)
    assert_same_rows(got, jobs.early_rollup(spark, sf0001, "2024-01-15").toPandas())
