"""Connected components over edge tables, and comparison of large groups in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b; longs) with the smallest node it reaches.

    Alternates two star contractions: each node's larger neighbours, then its
    smaller ones, are linked to the smallest node around. The number of rounds
    grows with the logarithm of the longest path. Minima are partial
    aggregates and neighbours are joined, so a node with very many neighbours
    is never one task's group. Each round is checkpointed.

    Returns (node, component) for all nodes of edges between different nodes.
    """
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (
            links.join(least, "a").select("b", "low").filter("b <> low").union(least).distinct().toDF("a", "b").checkpoint()
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.union(links.select("b", "b").distinct()).toDF("node", "component")
        before = state


def in_blocks(rows: DataFrame, group: list[str], member: str, size: int) -> DataFrame:
    """Deal the members of each group into units in which every pair of them meets.

    A group of up to ``size`` rows is one unit. A larger one is cut into
    blocks by the hash of ``member``, and there is a unit for each pair of
    blocks, so no task holds a whole large group. Adds ``unit`` (array of the two
    block numbers) and ``block`` (the row's own).
    """
    counts = rows.groupBy(*group).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    blocks = F.ceil(F.col("_rows") / size).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    return (
        rows.join(counts, group)
        .withColumn("_blocks", blocks)
        .withColumn("block", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("unit", F.array(F.least("block", "_other"), F.greatest("block", "_other")))
        .drop("_rows", "_blocks", "_other")
    )


def connect_groups(
    rows: DataFrame, group: list[str], member: str, size: int, compare: Callable[[DataFrame], DataFrame], pivots: int = 8
) -> DataFrame:
    """Connected components over the links inside each group, without comparing all pairs of a large one.

    ``compare`` takes rows with a further column ``unit`` and returns the links
    (a, b) among the members of each unit. A group of up to ``size`` rows is one
    unit. A larger one is cut into blocks, and some ``pivots`` of its members join
    every block: what a pivot links, in whatever block, needs no comparison any
    more. Only members outside the group's main component then meet all others;
    these rows also have a column ``part``, and links inside one part are known.

    Returns (node, component) for all members that are linked.
    """
    counts = rows.groupBy(*group).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    placed = (
        rows.join(counts, group)
        .withColumn("_blocks", F.ceil(F.col("_rows") / size).cast("int"))
        .withColumn("_own", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
        .withColumn("_pivot", F.pmod(F.xxhash64(F.lit(1), member), F.greatest(F.floor(F.col("_rows") / pivots), F.lit(1))) == 0)
        .checkpoint()
    )
    kept = rows.columns
    all_blocks = F.sequence(F.lit(0), F.col("_blocks") - 1)
    nearby = F.when(F.col("_pivot") & (F.col("_blocks") > 1), all_blocks).otherwise(F.array("_own"))
    links = compare(placed.select(*kept, F.explode(nearby).alias("_block")).select(*kept, F.array("_block").alias("unit")))
    found = connected_components(links)

    # Groups of several blocks: who is outside the component that most members share?
    large = placed.filter("_blocks > 1").join(found.withColumnRenamed("node", member), member, "left")
    large = large.withColumn("_part", F.coalesce("component", member)).drop("component", "_rows", "_pivot").checkpoint()
    shares = large.groupBy(*group, "_part").agg(F.count("*").alias("_rows"))
    main = shares.groupBy(*group).agg(F.max_by("_part", F.struct("_rows", "_part")).alias("_main"), F.sum("_rows").alias("_all"), F.max("_rows").alias("_most"))
    open_ = main.filter("_all > _most").withColumn("_lots", F.ceil((F.col("_all") - F.col("_most")) / size).cast("int")).drop("_all", "_most").checkpoint()
    if open_.isEmpty():
        return found
    lots = F.sequence(F.lit(0), F.col("_lots") - 1)
    lot = F.pmod(F.xxhash64(F.lit(2), member), F.col("_lots")).cast("int")
    at_home = F.transform(lots, lambda other: F.array(F.col("_own"), other))
    outside = F.when(F.col("_part") != F.col("_main"), F.transform(all_blocks, lambda block: F.array(block, lot))).otherwise(F.array().cast("array<array<int>>"))
    links = compare(large.join(open_, group).select(*kept, F.col("_part").alias("part"), F.explode(F.array_union(at_home, outside)).alias("unit")))
    return connected_components(found.toDF("a", "b").union(links.select("a", "b")))


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of rows with equal ``key`` in a partition sorted by it, one after another."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            held.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def least_reachable(links: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For a small symmetric link matrix, the smallest node that each node reaches."""
    label, worst = nodes.copy(), np.iinfo(nodes.dtype).max
    while True:
        near = np.minimum(label, np.where(links, label[None, :], worst).min(axis=1, initial=worst))
        if (near == label).all():
            return label
        label = near
