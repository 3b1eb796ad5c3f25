"""Phrases whose words occur together far more often than apart."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from maturecast.llm.tables import small_side
from maturecast.llm.words import mix, slices, split_words, text_bytes

#: Longest phrase counted.
LONGEST = 5
#: Counters that one row of a sketch holds.
_CHUNK = 1 << 15
#: Lengths whose runs one pass over the texts counts. Most of a pass is spent on finding the words, and few runs are left from four words on.
_COUNTED_TOGETHER = ((1, 2), (3,), (4, 5))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: What parts words, what parts phrases, and A to Z in lower case, by byte.
_GAPS, _BREAKS, _LOWER = np.zeros(256, bool), np.zeros(256, bool), np.arange(256, dtype=np.uint8)
_GAPS[list(b" \t")] = True
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_LOWER[ord("A") : ord("Z") + 1] += 32


class _Phrased:
    """The words of some texts in a row: their codes, spellings and texts, and which are followed by another in the same phrase."""

    def __init__(self, part: pa.RecordBatch):
        data, edges = text_bytes(part.column("text"))
        apart = _GAPS[data] | _BREAKS[data]
        fresh = np.zeros(len(data) + 1, dtype=bool)
        fresh[edges] = True
        begins = ~apart
        begins[1:] &= apart[:-1] | fresh[1:-1]
        starts = np.flatnonzero(begins)
        self.owner = np.searchsorted(edges, starts, side="right") - 1
        piece = np.cumsum(_BREAKS[data])[starts]
        self.followed = np.zeros(len(starts), dtype=bool)
        self.followed[:-1] = (self.owner[1:] == self.owner[:-1]) & (piece[1:] == piece[:-1])
        offsets = np.append(np.cumsum(~apart)[starts] - 1, np.count_nonzero(~apart)) if len(starts) else np.zeros(1, np.int64)
        letters = np.ascontiguousarray(_LOWER[data[~apart]])
        spelled = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)]).dictionary_encode()
        self.codes, self.spellings = spelled.indices.to_numpy().astype(np.int64), spelled.dictionary
        self.hashes = split_words(self.spellings).hashes[self.codes] if len(starts) else np.zeros(0, np.uint64)
        self.language = part.column("lang_key").to_numpy().view(np.uint64)[self.owner]

    def runs(self, bits: int, frequent: dict[int, bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length by length: the runs of words, by first word, that may be frequent, and the sketch's counters of all.

        A run may be only if its beginning and its end are, and if its own counter is where that is known.
        """
        hashes, open_ = mix(self.hashes ^ self.language), np.ones(len(self.hashes), dtype=bool)
        for length in range(1, min(LONGEST, len(self.hashes)) + 1):
            if length > 1:
                hashes = mix(hashes[:-1] * _SPREAD + self.hashes[length - 1 :])
                open_ = open_[:-1] & open_[1:] & self.followed[length - 2 : -1]
            place = hashes >> np.uint64(64 - bits)
            if length in frequent:
                flags, at = np.frombuffer(frequent[length], dtype=np.uint8), place[open_]
                open_[open_] = flags[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1
            yield length, open_, place


def _sketch(bits: int, enough: int, lengths: tuple[int, ...], frequent: Broadcast):
    """Count the runs of some lengths by hash, up to ``enough``.

    Every task sends counters for the whole input's runs, few of them other than
    zero and most of those one, so they are compressed more tightly than a shuffle does.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, dtype=np.min_scalar_type(2 * enough))
        for part in slices(batches):
            for length, open_, places in _Phrased(part).runs(bits, frequent.value):
                if length in lengths:
                    place, found = np.unique(places[open_], return_counts=True)
                    counts[place] = np.minimum(counts[place] + np.minimum(found, enough), enough)
                if length == max(lengths):
                    break
        for chunk in range(0, len(counts), _CHUNK):
            held = counts[chunk : chunk + _CHUNK]
            if held.any():
                packed = pa.compress(held, codec="zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([chunk // _CHUNK]), pa.array([packed], pa.binary())], ["chunk", "counts"])

    return run


def _frequent(enough: int):
    """Add the counters of all tasks up, chunk by chunk; say which reach ``enough``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        kind = np.dtype(np.min_scalar_type(2 * enough))
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                found = np.frombuffer(pa.decompress(counts, _CHUNK * kind.itemsize, codec="zstd"), dtype=kind)
                totals[chunk] = np.minimum(totals[chunk] + found, enough) if chunk in totals else found
        flags = [np.packbits(found >= enough, bitorder="little").tobytes() for found in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(flags, pa.binary())], ["chunk", "flags"])

    return run


def _windows(bits: int, frequent: Broadcast):
    """Each word's window of up to five words, counted; padded where the phrase ends or can't be frequent any more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = _Phrased(part)
            if not len(words.codes):
                continue
            languages = part.column("lang").dictionary_encode()
            key, size = languages.indices.to_numpy().astype(np.int64)[words.owner], len(words.spellings) + 1
            columns = np.zeros((LONGEST, len(words.codes)), dtype=np.int64)
            for length, open_, _ in words.runs(bits, frequent.value):  # the word itself, then the words that follow it
                columns[length - 1, : len(open_)] = np.where(open_, words.codes[length - 1 :] + 1, 0)
                key = np.unique(key * size + columns[length - 1], return_inverse=True)[1]
            _, first, counts = np.unique(key, return_index=True, return_counts=True)
            spelled = [words.spellings.take(pa.array(c - 1, mask=c == 0)).cast(pa.string()) for c in columns[:, first]]
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").take(pa.array(words.owner[first])), *spelled, pa.array(counts)], ["lang", *WORDS, "n"]
            )

    return run


WORDS = [f"word_{k}" for k in range(1, LONGEST + 1)]


def count_phrases(docs: DataFrame, enough: int = 100) -> DataFrame:
    """All phrases of up to five words that occur at least ``enough`` times in their language, and each language's words.

    Only the longest windows are counted: every word leads one, padded at the end
    of its phrase, and a ROLLUP over its columns adds up the shorter phrases, which
    are the windows' beginnings. No phrase can be more frequent than a part of
    it. So the windows are first padded from the word on with which they can't reach
    ``enough``, and few different ones are left to shuffle. Which can is known from
    sketches, counters by hash, gathered from the short lengths to the long ones. A
    sketch never undercounts, and the counts themselves are exact. It has a counter per
    hundred bytes of text and 2^27 at most, 16 MB once it is broadcast; with more
    text it spares less of the shuffle.

    Returns lang, words (array; empty for the total of a language) and n.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("lang_key", F.xxhash64("lang"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(math.ceil(math.log2(size / 100 + 1)), 16), 27)
    share = docs.sparkSession.sparkContext.broadcast
    frequent: dict[int, bytes] = {}
    for lengths in _COUNTED_TOGETHER:
        counters = docs.mapInArrow(_sketch(bits, enough, lengths, share(frequent)), "chunk long, counts binary").repartition("chunk")
        flags = bytearray((1 << bits) // 8)
        for row in counters.mapInArrow(_frequent(enough), "chunk long, flags binary").collect():
            flags[row.chunk * _CHUNK // 8 : (row.chunk + 1) * _CHUNK // 8] = row.flags
        frequent = frequent | dict.fromkeys(lengths, bytes(flags))
    windows = docs.mapInArrow(_windows(bits, share(frequent)), f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long")
    rolled = windows.groupBy("lang", *WORDS).agg(F.sum("n").alias("n")).rollup("lang", *WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    # The level has a bit for each column summed over, from the last word on.
    length = LONGEST - F.length(F.regexp_replace(F.bin("level"), "0", ""))
    words = F.array(*WORDS)
    return rolled.withColumn("length", length.cast("int")).filter(
        (F.col("length") == 0) | ((F.col("length") > 0) & (F.col("n") >= enough) & F.element_at(words, F.greatest("length", F.lit(1))).isNotNull())
    ).select("lang", F.slice(words, F.lit(1), F.col("length")).alias("words"), "n")


def find_collocations(docs: DataFrame, enough: int = 100, covered: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of two to five words of each language that stick together most.

    A phrase with ``a`` occurrences, cut in two parts that occur ``l`` and ``r``
    times among ``n`` words, scores 1000 * a * n / (l * r), rounded down: a
    thousand times how much more often the parts meet than by chance. Its
    weakest cut counts, the earliest of equal ones. Phrases with fewer than ``enough`` occurrences
    are left out, and so is one inside a longer phrase that has at least
    ``covered`` percent of its occurrences.

    ``docs`` needs text and lang. A to Z count as lower case; marks and line ends
    part phrases, blanks and tabs part words. A null text has no words, a null lang is
    ``und``, and repeated rows count each time. Returns, per language, its first ``top`` phrases by
    score, then occurrences, then spelling: lang, rank, phrase, a, l, r, n and score.
    """
    counted = count_phrases(docs, enough).checkpoint()
    spelled = counted.select("lang", F.array_join("words", " ").alias("part"), "n")
    totals = small_side(counted.filter(F.size("words") == 0).select("lang", "n"))
    phrases = counted.filter(F.size("words") > 1).select("lang", "words", F.col("n").alias("a"))

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", joined(F.lit(1), F.size("words")).alias("phrase"), "a", "cut",
        joined(F.lit(1), F.col("cut")).alias("first"), joined(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("rest"),
    )
    wide = "decimal(20,0)"
    scored = (
        cuts.join(spelled.toDF("lang", "first", "l"), ["lang", "first"]).join(spelled.toDF("lang", "rest", "r"), ["lang", "rest"]).join(totals, "lang")
        .withColumn("score", F.expr(f"(1000 * CAST(a AS {wide}) * CAST(n AS {wide})) DIV (CAST(l AS {wide}) * CAST(r AS {wide}))"))
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("weakest"))
        .select("lang", "phrase", "weakest.*")
    )
    inside = (
        phrases.filter(F.size("words") > 2)
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.size("words") - F.col("start") + 1)))
        .filter(F.col("length") < F.size("words"))
        .groupBy("lang", joined(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    )
    kept = scored.join(inside, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return find_collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
