"""Reading the source tables, running SQL over them and writing CSV.

Every table lives at ``<location>/<name>.parquet`` (a file or a folder of
parquet files, partitioned or not) and is read with its declared schema, so
Spark skips schema inference and prunes columns and partitions from the plan.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from maturecast.config import as_date
from maturecast.functions.scalars import parse_date
from maturecast.sources.schemas import SOURCE_TABLES, schema_of


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def _days_as_text(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType() if f.dataType == DateType() else f.dataType) for f in schema.fields])


def _parse_days(rows: DataFrame, schema: StructType) -> DataFrame:
    return rows.select(*[parse_date(f.name).alias(f.name) if f.dataType == DateType() else f.name for f in schema.fields])


def scan_table(spark: SparkSession, location: str, name: str, text_days: bool = False) -> DataFrame:
    """Read source table ``name`` under ``location`` with its declared schema.

    ``text_days`` reads exports that store days as yyyy-MM-dd text; other text in
    their place fails the job.
    """
    schema, path = schema_of(name), table_path(location, name)
    if text_days:
        return _parse_days(spark.read.schema(_days_as_text(schema)).parquet(path), schema)
    return spark.read.schema(schema).parquet(path)


def check_schema(spark: SparkSession, location: str, name: str, readers: int = 16) -> None:
    """Fail unless the columns and types of every stored file equal the declaration.

    A declared-schema read alone would fill a missing column with NULLs or
    widen some types silently, and Spark infers a table's schema from one of its
    files. So the footers of all files are read, ``readers`` at a time, and one
    file of each kind found is compared. The order of columns is free, and
    partition columns count as stored.
    """
    path = table_path(location, name)
    jvm, hadoop = spark._jvm, spark._jsc.hadoopConfiguration()
    path_of, input_of = jvm.org.apache.hadoop.fs.Path, jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath
    open_file = jvm.org.apache.parquet.hadoop.ParquetFileReader.open

    def columns(file: str) -> tuple[str, str]:
        reader = open_file(input_of(path_of(file), hadoop))
        try:
            return reader.getFileMetaData().getSchema().toString(), file
        finally:
            reader.close()

    with ThreadPoolExecutor(readers) as pool:
        kinds = dict(pool.map(columns, map(unquote, scan_table(spark, location, name).inputFiles())))
    declared = [(f.name, f.dataType) for f in schema_of(name).fields]
    for file in kinds.values():
        # A table that is one file has no partition columns above it.
        reader = spark.read if file.endswith(f"/{name}.parquet") else spark.read.option("basePath", path)
        stored = [(f.name, f.dataType) for f in reader.parquet(file).schema.fields]
        missing, extra = [c for c in declared if c not in stored], [c for c in stored if c not in declared]
        if missing or extra:
            raise SchemaMismatch(
                f"{file}: schema differs from the declaration of {name}; declared but not stored {missing}, stored but not declared {extra}"
            )


class SourceTables:
    """The source tables of one location, read lazily with declared schemas; see ``scan_table`` for ``text_days``."""

    def __init__(self, spark: SparkSession, location: str, text_days: bool = False):
        self.spark = spark
        self.location = location
        self.text_days = text_days
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_table(self.spark, self.location, name, self.text_days)
        return self._frames[name]

    def has_table(self, name: str) -> bool:
        """True when ``name`` exists under the location (used for optional tables)."""
        try:
            self.spark.read.parquet(table_path(self.location, name)).schema
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
        return True

    def register_views(self, names: Iterable[str] = SOURCE_TABLES) -> None:
        """Register each table as a temporary view under its own name."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)


#: Session setting that fixes the reporting day for all jobs of a session.
AS_OF_SETTING = "spark.maturecast.asOf"


def latest_day(table: DataFrame, day: str) -> datetime.date:
    """The newest ``day`` of a table. Only one scalar comes back to the driver; the scan reads that column only."""
    value = table.agg(F.max(day)).first()[0]
    if value is None:
        raise ValueError("the table holds no days; pass as_of explicitly")
    return value


def resolve_as_of(
    sources: SourceTables, as_of: datetime.date | str | None, table: str = "daily_uber_aggr", day: str = "dt"
) -> datetime.date:
    """The reporting day: ``as_of``, or the session's ``spark.maturecast.asOf``, or the newest ``day`` of ``table``.

    A job names a table that it reads anyway, so it needs no other.
    """
    as_of = as_of or sources.spark.conf.get(AS_OF_SETTING, None)
    return latest_day(sources.table(table), day) if as_of is None else as_date(as_of)


def sql_query(spark: SparkSession, text: str, params: Mapping[str, object] | None = None) -> DataFrame:
    """Run a parameterised SQL statement over the registered views.

    Parameters bind as typed literals (``:as_of``), so date arithmetic on
    them folds to constants and prunes partitions like a hand-written filter.
    """
    return spark.sql(text, args=dict(params or {}))


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header line, replacing an earlier export.

    Dates are written as yyyy-MM-dd and doubles in Java's shortest round-trip
    form, so reading back with the same schema gives the same values; NULL
    becomes an empty cell.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`export_csv` back with ``schema``; malformed days and numbers fail the job."""
    rows = spark.read.schema(_days_as_text(schema)).option("header", True).option("nullValue", "").option("mode", "FAILFAST").csv(path)
    return _parse_days(rows, schema)
