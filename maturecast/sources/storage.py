"""Where jobs keep the tables they write.

Jobs that need a working location take it as an argument. When none is
given they use a folder under the cluster's shared checkpoint location
(``spark.checkpoint.dir``), read from the running session, never a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import warnings

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir for the cluster or pass an output location"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder for ``job``'s tables over ``source``, stable across reruns of the same job and source."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/maturecast/{job}/{tag}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's reliable checkpoint folder and continue from the written copy.

    Used on small intermediate results that several later stages read, so
    the fact tables behind them are scanned once and a lost executor does not
    replay the whole plan. Without a checkpoint folder the plan is left as is,
    with a warning.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        warnings.warn("spark.checkpoint.dir is not set: each later stage reads the source tables again", stacklevel=2)
        return df
    return df.checkpoint(eager=True)
