"""Removal of passages that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from maturecast.llm.words import mix, slices, split_words, windows

#: Bytes kept of the hash of each span around an anchor.
_SPAN_BYTES = 6
_SPAN_MASK = np.uint64((1 << (8 * _SPAN_BYTES)) - 2)
_FOUND = "route long, row_key long, first int, last int, spans binary"


def _runs(changes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs between the places where ``changes`` holds."""
    starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
    return starts, np.append(starts[1:], n)


def _anchored(length: int, seed_words: int):
    """Cut every text's spans into runs that share an anchor and say which spans repeat close by."""
    reach = length - seed_words + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"))
            spans, first = windows(words, length)
            if not len(spans):
                continue
            seeds = np.full(len(words.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
            hashes, at = windows(words, seed_words)
            seeds[at] = hashes
            anchor, covered = seeds, 1
            while covered < reach:  # the smallest seed inside each span
                step = min(covered, reach - covered)
                anchor = np.minimum(anchor[: len(anchor) - step], anchor[step:])
                covered += step
            anchor, text = anchor[first], words.owners[first]
            order = np.argsort(spans, kind="stable")
            same = spans[order][1:] == spans[order][:-1]
            repeated, later = np.zeros(len(spans), bool), np.zeros(len(spans), bool)
            repeated[order[1:]] |= same
            repeated[order[:-1]] |= same
            later[order[1:]] = same
            starts, ends = _runs((anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]), len(spans))
            # One copy of a passage stands for all that this part of the corpus has.
            news = np.logical_or.reduceat(~later, starts)
            coded = (mix(spans) & _SPAN_MASK) | repeated
            packed = coded.view(np.uint8).reshape(-1, 8)[:, :_SPAN_BYTES].tobytes()
            keys = part.column("row_key").to_numpy()
            place = first - words.offsets[text]
            sent = np.flatnonzero(news)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor[starts[sent]].view(np.int64)),
                    pa.array(keys[text[starts[sent]]]),
                    pa.array(place[starts[sent]].astype(np.int32)),
                    pa.array(place[ends[sent] - 1].astype(np.int32)),
                    pa.array([packed[a * _SPAN_BYTES : b * _SPAN_BYTES] for a, b in zip(starts[sent], ends[sent], strict=True)], pa.binary()),
                ],
                ["route", "row_key", "first", "last", "spans"],
            )
            # The other copies are settled; neighbouring runs of a text join into one.
            settled = np.flatnonzero(~news)
            if len(settled):
                a, b, t = place[starts[settled]], place[ends[settled] - 1], text[starts[settled]]
                left, right = _runs((a[1:] != b[:-1] + 1) | (t[1:] != t[:-1]), len(settled))
                rows = keys[t[left]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), pa.array(rows), pa.array(a[left].astype(np.int32)), pa.array(b[right - 1].astype(np.int32)), pa.nulls(len(left), pa.binary())],
                    ["route", "row_key", "first", "last", "spans"],
                )

    return run


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all spans around equal anchors; return the runs of spans that have an equal."""
    names = ["row_key", "first", "last"]
    held = []
    for batch in batches:
        open_ = batch.column("spans").is_valid()
        yield batch.filter(pa.compute.invert(open_)).select(names)
        held.append(batch.filter(open_))
    table = pa.Table.from_batches(held) if held else None
    if table is None or not table.num_rows:
        return
    first, last = table.column("first").to_numpy(), table.column("last").to_numpy()
    counts = last - first + 1
    raw = np.frombuffer(b"".join(table.column("spans").to_pylist()), dtype=np.uint8).reshape(-1, _SPAN_BYTES)
    wide = np.zeros((len(raw), 8), dtype=np.uint8)
    wide[:, :_SPAN_BYTES] = raw
    coded = wide.view(np.uint64).ravel()
    repeated = (coded & np.uint64(1)).astype(bool)
    route = np.repeat(mix(table.column("route").to_numpy().view(np.uint64)), counts)
    spans = mix(route ^ (coded >> np.uint64(1)))
    order = np.argsort(spans)
    same = spans[order][1:] == spans[order][:-1]
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + first[row]
    row, place = row[repeated], place[repeated]
    if len(row):
        left, right = _runs((row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1), len(row))
        keys = table.column("row_key").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[row[left]]), pa.array(place[left].astype(np.int32)), pa.array(place[right - 1].astype(np.int32))], names
        )


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts, removed, kept = [], [], []
            for text, repeats in zip(part.column("text").to_pylist(), part.column("repeats").to_pylist(), strict=True):
                words = (text or "").encode().split()
                counts.append(len(words))
                if repeats:
                    gone = np.zeros(len(words), dtype=bool)
                    for span in repeats:
                        gone[span["first"] : span["last"] + length] = True
                    words = [words[i] for i in np.flatnonzero(~gone)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return run


def without_repeated_passages(docs: DataFrame, length: int = 35, seed_words: int = 12) -> DataFrame:
    """Remove every word that lies in a run of ``length`` words which also starts elsewhere in the corpus.

    Seed and extend: the smallest hash of ``seed_words`` words inside a span of
    ``length`` words is its anchor, so equal spans have equal anchors, and about one
    position in thirteen is one. Rows meet on their anchors, and each brings the
    hashes of all spans that reach from its anchor to either side; those found twice
    are joined into the longest repeats. Copies inside one slice of a task's
    input are settled there and only one of them is sent on, so a passage
    with very many copies doesn't gather in one task.

    ``docs`` needs doc_id and text. Returns, per row, doc_id, n_words, n_removed
    and kept_text (kept words joined by one space). All copies of a passage go,
    the first included. A null text has no words; repeated rows are copies of each
    other. Spans around one anchor are told apart by 47 bits, others by 111.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    found = docs.select("row_key", "text").mapInArrow(_anchored(length, seed_words), _FOUND)
    repeats = found.repartition("route").mapInArrow(_extended, "row_key long, first int, last int")
    per_row = repeats.groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("repeats"))
    return docs.join(per_row, "row_key", "left").select("doc_id", "text", "repeats").mapInArrow(
        _cut(length), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere, as a digest."""
    kept = without_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
