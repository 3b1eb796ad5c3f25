"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from maturecast.llm.graphs import connected_components, groups, in_blocks, least_reachable


def _sign(tables: int, bits: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(bits)
        for batch in batches:
            signed = []
            for vector in batch.column("embedding"):
                x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng([seed, len(x)]).standard_normal((tables * bits, len(x)))
                signed.append(((planes[len(x)] @ x > 0).reshape(tables, bits) * weights).sum(axis=1))
            codes = np.array(signed, dtype=np.int32).reshape(-1)
            lists = pa.ListArray.from_arrays(np.arange(0, len(codes) + 1, tables, dtype=np.int32), pa.array(codes))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "codes"])

    return run


def _link(tables: int, cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in groups(batches, "unit_id"):
            n, table = unit.num_rows, unit.column("table")[0].as_py()
            ids = unit.column("row_key").to_numpy()
            block = unit.column("block").to_numpy()
            codes = unit.column("codes").combine_chunks().flatten().to_numpy().reshape(n, tables)[:, :table]
            x = unit.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(n, -1)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
            links = x @ x.T >= cosine
            np.fill_diagonal(links, False)
            if block.min() != block.max():  # each block is compared with itself in a unit of its own
                links &= block[:, None] != block[None, :]
            counted = links.copy()
            for t in range(table):  # a pair counts in the first table in which it meets
                counted &= codes[:, None, t] != codes[None, :, t]
            linked = np.flatnonzero(links.any(axis=1))
            if len(linked):
                least = least_reachable(links[np.ix_(linked, linked)], ids[linked])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(least), pa.array(counted.sum(axis=1)[linked])], ["a", "b", "n_links"]
                )

    return run


def near_vector_groups(
    vectors: DataFrame, cosine: float = 0.9, tables: int = 32, bits: int = 10, block: int = 1024, seed: int = 7
) -> DataFrame:
    """Link embeddings whose cosine, in double precision, is at least ``cosine``, and group what links reach.

    In each of ``tables`` tables a vector's bucket is its sides of ``bits`` random
    hyperplanes. Vectors that share a bucket are compared exactly; a large
    bucket is compared in pairs of blocks, so no bucket is capped. A pair just at a
    cosine of 0.9 shares one of 32 buckets of 10 bits with probability 0.9995,
    a closer one more surely. Raise ``bits`` with the logarithm of the number of vectors.

    ``vectors`` needs vec_id and embedding (array of numbers). Returns vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id
    reachable by links, itself included) and kept (vec_id is its component_id). A
    vector that is null, empty, zero or has a null, infinite or NaN component
    links with nothing, as do vectors of different lengths. Rows with equal
    vec_id and embedding are one vector and each get its result.
    """
    keyed = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    keyed = keyed.withColumn("row_key", F.xxhash64("vec_id", "embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = keyed.filter(finite & F.exists("embedding", lambda x: x != 0)).dropDuplicates(["row_key"])
    signed = usable.select("row_key", "embedding").mapInArrow(
        _sign(tables, bits, seed), "row_key long, embedding array<double>, codes array<int>"
    )
    buckets = signed.select("row_key", "codes", F.posexplode("codes").alias("table", "code"), F.size("embedding").alias("width"))
    units = in_blocks(buckets, ["table", "code", "width"], "row_key", block)
    compared = (
        units.withColumn("unit_id", F.xxhash64("table", "code", "width", "unit"))
        .join(usable.select("row_key", "embedding"), "row_key")
        .select("unit_id", "table", "block", "row_key", "codes", "embedding")
        .repartition("unit_id").sortWithinPartitions("unit_id")
        .mapInArrow(_link(tables, cosine), "a long, b long, n_links long")
        .checkpoint()
    )
    degrees = compared.groupBy("a").agg(F.sum("n_links").alias("n_links")).withColumnRenamed("a", "row_key")
    reached = connected_components(compared.select("a", "b")).withColumnRenamed("node", "row_key")
    rows = keyed.select("vec_id", "row_key").join(degrees, "row_key", "left").join(reached, "row_key", "left")
    rows = rows.withColumn("component", F.coalesce("component", "row_key"))
    least = rows.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return rows.join(least, "component").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vector_groups(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
