"""Exact similarity join of documents on their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from maturecast.llm.graphs import connect_groups, groups, least_reachable
from maturecast.llm.tables import free_name, small_side
from maturecast.llm.words import mix, shingle_sets, slices

#: Upper set sizes of the classes whose members share one number of hash ranges.
_CLASSES = np.unique((9 * 1.5 ** np.arange(60)).astype(np.int64))
#: Counters of how often shingles occur; shingles with equal last bits share one. They are summed in pieces.
_COUNTERS, _PIECE = 1 << 18, 1 << 10


def _set_ids(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, equal for equal sets."""
    totals = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(totals[offsets[1:]] - totals[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _ranges(hashes: np.ndarray, offsets: np.ndarray, level: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the contents of each set's hash ranges, and the set each belongs to.

    Two linked sets of a class differ in at most ``apart`` shingles, so of
    ``apart + 1 + spare`` ranges, more than ``spare`` have the same content in both. Each
    set leaves out its ``spare`` most common ranges, those whose rarest shingle is
    frequent, and empty ones first of all. The order depends on nothing but
    content and place, so the least common range that two linked sets share is named by both.
    """
    sizes = np.diff(offsets)
    apart = 2 * _CLASSES[level] * (100 - percent) // (100 + percent)
    spare = 1 + apart // 2
    ranges = np.where(apart > 0, apart + 1 + spare, 0)
    base = np.concatenate([[0], np.cumsum(ranges)])
    owners = np.repeat(np.arange(len(sizes)), sizes)
    used = ranges[owners] > 0
    owners, hashes = owners[used], hashes[used]
    slots = base[owners] + ((hashes >> np.uint64(32)) * ranges[owners].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    content = np.zeros(base[-1], dtype=np.uint64)
    rarest = np.full(base[-1], 256)
    if len(slots):
        first = np.flatnonzero(np.diff(slots, prepend=-1))
        content[slots[first]] = np.add.reduceat(mix(hashes), first)
        rarest[slots[first]] = np.minimum.reduceat(common[(hashes & np.uint64(_COUNTERS - 1)).astype(np.int64)], first)
    of = np.repeat(np.arange(len(sizes)), ranges)
    place = np.arange(base[-1]) - base[of]
    order = np.argsort(of * 257 + 256 - rarest, kind="stable")  # by set, then most common first, then place
    named = order[place >= spare[of]]
    places = (place + (level[of] << 32) + 1).astype(np.uint64)
    return mix(content[named] + mix(places[named])).view(np.int64), of[named]


def _sketches(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """For each set a bitmap, about as many bits as shingles; a bit tells whether an odd number of shingles fall on it.

    Two bitmaps differ in no more bits than their sets differ in shingles. The
    number of bits is a power of two, so halves can be folded onto each other.
    """
    sizes = np.diff(offsets)
    bits = np.int64(1) << np.ceil(np.log2(np.maximum(sizes, 8))).astype(np.int64)
    base = np.concatenate([[0], np.cumsum(bits)])
    places = np.repeat(base[:-1], sizes) + (hashes & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(places, minlength=base[-1]) & 1).astype(np.uint8)
    data = np.packbits(odd, bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((base // 8).astype(np.int32)), pa.py_buffer(data)])


def _describe(width: int):
    """One row per document, and at the end of a task its counters, in rows that have nothing but ``piece`` and ``counts``."""
    schema = pa.schema({"doc_id": pa.int64(), "row_key": pa.int64(), "n_shingles": pa.int64(), "set_id": pa.int64(), "sketch": pa.binary(), "piece": pa.int32(), "counts": pa.binary()})

    def rows(**columns: pa.Array) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, dtype=np.int64)
        for part in slices(batches):
            hashes, offsets = shingle_sets(part.column("text"), width)
            counts += np.bincount((hashes & np.uint64(_COUNTERS - 1)).astype(np.int64), minlength=_COUNTERS)
            yield rows(
                doc_id=part.column("doc_id"), row_key=part.column("row_key"), n_shingles=pa.array(np.diff(offsets)),
                set_id=pa.array(_set_ids(hashes, offsets)), sketch=_sketches(hashes, offsets),
            )
        if counts.any():
            pieces = counts.reshape(-1, _PIECE)
            yield rows(piece=pa.array(np.arange(len(pieces), dtype=np.int32)), counts=pa.array([p.tobytes() for p in pieces], pa.binary()))

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            totals[piece] = totals.get(piece, 0) + np.frombuffer(counts, dtype=np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["piece", "counts"])


def _commonness(counts: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are, from 0 to 255, eight steps for each doubling; 2 MB reach the driver at any size."""
    totals = np.zeros((_COUNTERS // _PIECE, _PIECE), dtype=np.int64)
    for row in counts.repartition("piece").mapInArrow(_add_counts, "piece int, counts binary").collect():
        totals[row.piece] = np.frombuffer(row.counts, dtype=np.int64)
    return np.minimum(8 * np.log2(1 + totals.ravel()), 255).astype(np.uint8)


def _index(width: int, percent: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, offsets = shingle_sets(part.column("text"), width)
            ids, sizes = _set_ids(hashes, offsets), np.diff(offsets)
            fresh = np.zeros(len(ids), dtype=bool)
            fresh[np.unique(ids, return_index=True)[1]] = True
            fresh &= sizes > 0
            level = np.searchsorted(_CLASSES, sizes)
            # A partner may be in the next class; such sets are listed under both.
            for kept, at in ((fresh, level), (fresh & (100 * sizes >= percent * _CLASSES[level]), level + 1)):
                chosen = np.flatnonzero(kept)
                inside = np.repeat(kept, sizes)
                ends = np.concatenate([[0], np.cumsum(sizes[chosen])])
                keys, of = _ranges(hashes[inside], ends, at[chosen], percent, common)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids[chosen][of])], ["content", "set_id"])

    return run


def _possible(unit: pa.Table, percent: int) -> np.ndarray:
    """Which pairs of a unit's sets their bitmaps and sizes allow to be linked."""
    sizes = unit.column("n_shingles").to_numpy()
    sketches = [np.frombuffer(s, dtype=np.uint8) for s in unit.column("sketch").to_pylist()]
    width = min(map(len, sketches))
    folded = np.stack([np.bitwise_xor.reduce(s.reshape(-1, width), axis=0) for s in sketches])
    both = np.zeros((len(sizes), len(sizes)), dtype=np.int64)
    for start in range(0, width, 1024):
        held = np.unpackbits(folded[:, start : start + 1024], axis=1).astype(np.float32)
        both += np.rint(held @ held.T).astype(np.int64)
    own = both.diagonal()
    apart = np.maximum(own[:, None] + own[None, :] - 2 * both, abs(sizes[:, None] - sizes[None, :]))
    return (100 + percent) * apart <= (100 - percent) * (sizes[:, None] + sizes[None, :])


def _screen(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in groups(batches, "unit_id"):
            ids = unit.column("set_id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(least_reachable(_possible(unit, percent), ids))], ["a", "b"])

    return run


def _open(percent: int):
    """The sets of each unit that may be linked with a set of another part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in groups(batches, "unit_id"):
            part = unit.column("part").to_numpy()
            near = (_possible(unit, percent) & (part[:, None] != part[None, :])).any(axis=1)
            yield from unit.select(["unit_id", "set_id", "row_key"]).filter(pa.array(near)).to_batches()

    return run


def _compare(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in groups(batches, "unit_id"):
            texts = unit.column("text").combine_chunks()
            hashes, offsets = shingle_sets(texts, width)
            sizes, n = np.diff(offsets), len(texts)
            # What all members or only one of them hold needs no comparison.
            kinds, column, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            shared = np.full((n, n), int((counts == n).sum()), dtype=np.int64)
            varied = np.flatnonzero((counts > 1) & (counts < n))
            place = np.full(len(kinds), -1)
            place[varied] = np.arange(len(varied))
            rows, columns = np.repeat(np.arange(n), sizes), place[column]
            for start in range(0, len(varied), 8192):
                chosen = (columns >= start) & (columns < start + 8192)
                held = np.zeros((n, min(8192, len(varied) - start)), dtype=np.float32)
                held[rows[chosen], columns[chosen] - start] = 1
                shared += np.rint(held @ held.T).astype(np.int64)
            union = sizes[:, None] + sizes[None, :] - shared
            ids = unit.column("set_id").to_numpy()
            least = least_reachable(100 * shared >= percent * union, ids)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(least)], ["a", "b"])

    return run


def near_copy_groups(docs: DataFrame, width: int = 3, percent: int = 90, block: int = 256) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or through others.

    A document's set holds its distinct runs of ``width`` words, A to Z in
    either case. The join is exact and lists no pairs:

    * Each distinct set is indexed once, whatever number of documents have it.
      The shingles, ordered by hash, are cut into blocks by position in that
      order, more than two linked sets can differ in. Sets are listed under the
      content of each block, so all sets that differ in a block are skipped at
      once, and linked sets share a list at least once. Blocks made of frequent
      shingles only, as of a passage that many documents quote, are left out as far as others remain.
    * Within a list, small bitmaps of the sets give the least number of shingles
      in which two sets differ. Pairs with too many, such as texts that only share a
      passage, are not linked; the bound never parts a linked pair. Lists
      with the same members are screened once.
    * Sets joined by the links that are left form families. A family's members are compared
      together: shingles that all of them hold are counted once, and each
      pair's overlap is that answer plus the few shingles in which members vary.
    * A large list or family is cut into blocks of ``block`` sets. A few of its
      sets are compared with all others; what they link is one group, and only
      the sets outside it are compared further.

    ``docs`` needs doc_id and text. Returns, per row, doc_id, n_shingles (size
    of the set) and component_id (smallest doc_id reachable over links, itself
    included). A document without words has an empty set and is alone. Repeated
    rows are copies of each other; with a null doc_id, component_id is the smallest
    known id of its group, or null. Also returns row_key (hash of doc_id and text) and
    group_id (null without words). Sets are told apart by 64-bit hashes.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must lie between 67 and 100: linked sets must be in neighbouring size classes")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    described = docs.mapInArrow(
        _describe(width), "doc_id long, row_key long, n_shingles long, set_id long, sketch binary, piece int, counts binary"
    ).checkpoint()
    sets = described.filter("piece is null").drop("piece", "counts")
    common = _commonness(described.filter("piece is not null").select("piece", "counts"))
    lists = docs.mapInArrow(_index(width, percent, common), "content long, set_id long")
    members = Window.partitionBy("content")
    lists = (
        lists.select(
            "set_id", F.min("set_id").over(members).alias("low"), F.max("set_id").over(members).alias("high"),
            F.sum(F.shiftrightunsigned(F.xxhash64("set_id"), 24)).over(members).alias("total"),
        )
        .filter("low <> high").select(F.xxhash64("low", "high", "total").alias("list_id"), "set_id").distinct().checkpoint()
    )
    sketches = sets.select("set_id", "n_shingles", "sketch").dropDuplicates(["set_id"])

    def screened(units: DataFrame) -> DataFrame:
        return (
            units.join(sketches, "set_id").select(F.xxhash64("list_id", "unit").alias("unit_id"), "set_id", "n_shingles", "sketch")
            .repartition("unit_id").sortWithinPartitions("unit_id").mapInArrow(_screen(percent), "a long, b long")
        )

    def compared(units: DataFrame) -> DataFrame:
        units = units.withColumn("unit_id", F.xxhash64("family", "unit"))
        if "part" in units.columns:  # few sets are still open, and only their texts are needed
            units = (
                units.join(sketches, "set_id").select("unit_id", "set_id", "row_key", "part", "n_shingles", "sketch")
                .repartition("unit_id").sortWithinPartitions("unit_id").mapInArrow(_open(percent), "unit_id long, set_id long, row_key long")
            )
        # Where few texts are wanted, 24 bytes for each go to the texts, and those of all documents stay where they are.
        texts = docs.join(small_side(units.select("row_key", "unit_id", "set_id").checkpoint(), 100_000), "row_key")
        return (
            texts.select("unit_id", "set_id", "text").repartition("unit_id").dropDuplicates(["unit_id", "set_id"])  # rows that repeat
            .sortWithinPartitions("unit_id").mapInArrow(_compare(width, percent), "a long, b long")
        )

    met = connect_groups(lists, ["list_id"], "set_id", block, screened)
    one_each = (
        sets.join(met.withColumnRenamed("node", "set_id"), "set_id")
        .groupBy("set_id", "component").agg(F.min("row_key").alias("row_key"))
    )
    linked = connect_groups(one_each.withColumnRenamed("component", "family"), ["family"], "set_id", block, compared)

    named = sets.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "group_id", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id"))
    )
    least = named.filter("n_shingles > 0").groupBy("group_id").agg(F.min("doc_id").alias("component_id"))
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return named.join(least, "group_id", "left").select("doc_id", "n_shingles", alone.alias("component_id"), "row_key", "group_id")


def drop_near_copies(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id, and all documents without words."""
    found = near_copy_groups(docs, width, percent)
    grouped = found.filter("group_id is not null").groupBy("group_id").agg(
        F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("row_key")
    )
    kept = grouped.select("row_key").union(found.filter("group_id is null").select("row_key").distinct())
    key = free_name(docs, "row_key")
    rows = docs.withColumn(key, F.xxhash64(F.col("doc_id").cast("long"), "text")).join(kept.toDF(key), key)
    return rows.dropDuplicates([key]).select(docs.columns)


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    found = near_copy_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id")
