"""The hour-22 early rollup, maintained while snapshot files arrive.

Structured Streaming reads the snapshot folder as a stream of files, and its
checkpoint records which files each micro-batch took, so every file counts once
across restarts. A micro-batch sums its own rows on the thirteen early keys
and writes these partial sums to ``<target>/batch_id=<n>``; a batch that is run
again after a failure replaces that folder. Readers add the partial sums up.

Nothing is held in memory between batches and no row is too late: rows of any
day may come in any order. The reporting day and its lookback apply on
reading, so one rollup serves every reporting day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maturecast.config import ForecastConfig
from maturecast.operators.filters import cutoff_snapshot, exclude_dates, exclude_values, lookback
from maturecast.plans.performance import early_aggregate
from maturecast.sources.schemas import schema_of


def _streamable(spark: SparkSession, source: str) -> str:
    """``source`` itself if it is a folder, which may be partitioned; a pattern for it if it is one file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return f"{source}*" if files.exists(path) and files.getFileStatus(path).isFile() else source


def run_early_rollup_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    cfg: ForecastConfig,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every snapshot file not yet seen under ``source`` and stop (an available-now trigger).

    Run it on a schedule, or swap the trigger for ``processingTime`` to keep
    it running.
    """
    # By default Spark forgets files a week older than the newest one, so a file copied with its old time would be lost.
    reader = spark.readStream.schema(schema_of("dsp_hourly_impression_enhanced_v2")).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = cutoff_snapshot(reader.parquet(_streamable(spark, source)), cfg.cutoff_hour)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        early_aggregate(batch).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    query = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_early_rollup(spark: SparkSession, target: str, cfg: ForecastConfig) -> DataFrame:
    """The rollup of all files processed so far, as the report of ``cfg.as_of`` sees it."""
    rows = lookback(spark.read.parquet(target), "dt", cfg.as_of, cfg.lookback)
    rows = exclude_values(exclude_dates(rows, "dt", cfg.excluded_days), "model_strategy", cfg.excluded_strategies)
    return early_aggregate(rows)
