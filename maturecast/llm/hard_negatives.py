"""Hard negatives for contrastive training, by exact integer products of embedding tiles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

#: Sides up to which a product is left to NumPy.
_LEAF = 32
#: Anchors multiplied with a tile of candidates at once.
_ANCHORS = 256
_CANDIDATES = 2048


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's recursion: seven products of quarters in place of eight.

    An odd side gets a row or column of zeros. Integer sums are exact; where
    one in between passes 64 bits it wraps, and wraps back in the result.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= _LEAF:
        return a @ b
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
        return multiply(a, b)[:rows, :columns]
    r, i, c = rows // 2, inner // 2, columns // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    both = multiply(a11 + a22, b11 + b22)
    low_left, top_right = multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    low_right, top_left = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    out = np.empty((rows, columns), dtype=np.int64)
    out[:r, :c] = both + low_right - top_left + multiply(a12 - a22, b21 + b22)
    out[:r, c:] = top_right + top_left
    out[r:, :c] = low_left + low_right
    out[r:, c:] = both - low_left + top_right + multiply(a21 - a11, b11 + b12)
    return out


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest allowed scores; of equal scores the first columns."""
    held = np.where(allowed, scores, np.iinfo(np.int64).min)
    if held.shape[1] > k:
        allowed = allowed & (held >= np.partition(held, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    chosen = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[chosen], column[chosen]


def _whole(vectors: pa.Array, unit: int) -> np.ndarray:
    """Vectors of one length as rows of whole numbers, each component times ``unit`` rounded down."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * unit).astype(np.int64).reshape(len(vectors), -1)


def _tiles(unit: int, pick) -> Iterator[pa.RecordBatch]:
    """Hold the candidates of each block, multiply the anchors that follow with them, and let ``pick`` choose."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, candidates = None, [], None
        for part in _runs(batches):
            if part.column("block")[0].as_py() != block:
                block, held, candidates = part.column("block")[0].as_py(), [], None
            if not part.column("is_anchor")[0].as_py():
                held.append(part)
                continue
            if not held:
                continue
            if candidates is None:
                rows = pa.Table.from_batches(held).combine_chunks().sort_by("vec_id").to_batches()[0]
                candidates = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), np.ascontiguousarray(_whole(rows.column("embedding"), unit).T)
            ids, labels, matrix = candidates
            for first in range(0, part.num_rows, _ANCHORS):
                anchors = part.slice(first, _ANCHORS)
                own = _whole(anchors.column("embedding"), unit)
                for start in range(0, len(ids), _CANDIDATES):
                    tile = slice(start, start + _CANDIDATES)
                    yield from pick(anchors, ids[tile], labels[tile], multiply(own, matrix[:, tile]))

    return run


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds rows of one block, anchors or candidates alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("block").to_numpy() * 2 + batch.column("is_anchor").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            yield batch.slice(start, end - start)


def _positives(k: int):
    def pick(anchors: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[pa.RecordBatch]:
        own, label = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
        row, column = best(scores, (labels == label[:, None]) & (ids != own[:, None]), k)
        yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(ids[column]), pa.array(scores[row, column])], ["anchor_id", "vec_id", "score"])

    return pick


def _negatives(k: int, low: int, high: int):
    def pick(anchors: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[pa.RecordBatch]:
        own, label = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
        positives = anchors.column("positives")
        counts = positives.value_lengths().to_numpy()
        flat = positives.flatten()
        names, limits = flat.field("vec_id").to_numpy(), flat.field("score").to_numpy()
        starts, other = np.cumsum(counts) - counts, labels != label[:, None]
        for place in range(int(counts.max(initial=0))):
            has = np.flatnonzero(counts > place)
            at = starts[has] + place
            limit = limits[at][:, None]
            inside = other[has] & (low * limit <= 100 * scores[has]) & (100 * scores[has] <= high * limit)
            row, column = best(scores[has], inside, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[has[row]]), pa.array(names[at[row]]), pa.array(limits[at[row]]), pa.array(ids[column]), pa.array(scores[has[row], column])],
                ["anchor_id", "positive_id", "positive_score", "vec_id", "score"],
            )

    return pick


def _merged(heaps: DataFrame, by: list[str], k: int) -> DataFrame:
    """Merge the heaps that tiles left: the ``k`` highest scores of each key, ranked from 1; ties by the smaller vec_id."""
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "vec_id")
    return heaps.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, k: int = 5, low: int = 80, high: int = 100, unit: int = 256, block: int = 100_000
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score almost as high.

    A score is the inner product of two vectors whose components, times ``unit``,
    are rounded down to whole numbers, so it is exact and the same on every run.
    An anchor's positives are the ``k`` other rows of its label with the highest
    scores. The negatives for a positive are the first ``k`` rows of other labels
    whose score lies between ``low`` and ``high`` percent of the positive's. Higher
    scores come first, ties by smaller vec_id.

    Candidates are dealt into blocks of at most about ``block`` rows, and every
    block meets all anchors, tile by tile; a tile leaves at most ``k`` rows per
    anchor and purpose, and these are merged. So the score matrix is never stored
    and the anchors never gather in one task. The tiles are multiplied twice, as
    positives must be known before their negatives are.

    ``vectors`` needs vec_id, embedding (array of numbers) and label; the Boolean
    ``is_anchor`` picks the anchors. Rows with a null in these, in a component, or
    with a component that is no finite number take no part. Only vectors of equal length are compared.
    A repeated vec_id is never its own partner; as an anchor it counts once, with
    its smallest label, as a candidate each time. Scores times 100 must fit
    64 bits. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("_anchor"))
    anchors = (
        usable.filter("_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.*", F.size("row.embedding").alias("width"))
    )
    # Enough blocks for every core, more when the blocks would grow too large.
    sizes = usable.groupBy(F.size("embedding").alias("width")).count().collect()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    parts = {r["width"]: max(2 * cores, math.ceil(r["count"] / block)) for r in sizes if r["width"]}
    if not parts:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    blocks = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])
    width = F.size("embedding")
    candidates = usable.filter(width > 0).select(
        (F.pmod(F.xxhash64("vec_id", "embedding"), blocks[width]) * 65536 + width).alias("block"), F.lit(False).alias("is_anchor"), "vec_id", "label", "embedding"
    )

    def meet(anchors: DataFrame, extra: list[str], pick, result: str) -> DataFrame:
        everywhere = anchors.filter("width > 0").withColumn("part", F.explode(F.sequence(F.lit(0), blocks[F.col("width")] - 1)))
        tagged = everywhere.select((F.col("part") * 65536 + F.col("width")).cast("long").alias("block"), F.lit(True).alias("is_anchor"), "vec_id", "label", "embedding", *extra)
        rows = candidates.unionByName(tagged, allowMissingColumns=True)
        return rows.repartition(sum(parts.values()), "block").sortWithinPartitions("block", "is_anchor").mapInArrow(_tiles(unit, pick), result)

    heaps = meet(anchors, [], _positives(k), "anchor_id long, vec_id long, score long")
    positives = _merged(heaps, ["anchor_id"], k).groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    informed = anchors.join(positives.withColumnRenamed("anchor_id", "vec_id"), "vec_id").checkpoint()
    heaps = meet(informed, ["positives"], _negatives(k, low, high), "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    return _merged(heaps, ["anchor_id", "positive_id"], k).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh embedding first moves to the next of ten labels."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
