"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from maturecast.llm.word_codec import TextEncoder
from maturecast.llm.words import slices

#: Token ids held back before they are placed; longer documents are placed first among them.
HELD_TOKENS = 8_000_000


class LibraryEncoder(TextEncoder):
    """Token ids of whole texts, with words not met before encoded by the tokenizers library, many in one call."""

    @cached_property
    def _ends(self) -> np.ndarray:
        """For each id, whether it ends a word."""
        return pc.ends_with(self.names, self._model["end_of_word_suffix"]).to_numpy(zero_copy_only=False)

    def _learn_pieces(self, new: list[bytes]) -> None:
        groups = [b" ".join(new[i : i + 50]).decode("latin-1") for i in range(0, len(new), 50)]
        found = self._tokenizer.encode_batch_fast(groups, add_special_tokens=False)
        ids = np.array([i for group in found for i in group.ids], dtype="<u4")
        ends, data = (4 * np.flatnonzero(self._ends[ids]) + 4).tolist(), ids.tobytes()
        self._pieces |= {piece: data[start:end] for piece, start, end in zip(new, [0, *ends[:-1]], ends, strict=True)}

    def _learn_words(self, new: list[str]) -> None:
        found = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self._words |= {word: array("I", group.ids).tobytes() for word, group in zip(new, found, strict=True)}


@lru_cache(maxsize=1)
def _encoder(path: str) -> LibraryEncoder:
    return LibraryEncoder(path)


class SumOfSquares:
    """Places pieces so that the squared counts of open sequences per gap stay smallest."""

    def __init__(self, capacity: int, first_id: int):
        self._capacity, self._next = capacity, first_id
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._counts = np.zeros(capacity + 1, dtype=np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` tokens, and its offset there."""
        counts, capacity = self._counts, self._capacity
        gaps = length + np.flatnonzero(counts[length:])
        left = gaps - length
        # Filling a sequence exactly only removes a gap; a new sequence only adds one.
        change = np.where(left > 0, 2 * counts[left] + 1, 0) - 2 * counts[gaps] + 1
        best = int(change.argmin()) if len(gaps) else -1
        fresh = 2 * counts[capacity - length] + 1 if length < capacity else 0
        if best >= 0 and change[best] <= fresh:
            gap = int(gaps[best])
            sequence = self._open[gap].pop()
            counts[gap] -= 1
        else:
            gap, sequence = capacity, self._next
            self._next += 1
        if gap > length:
            self._open[gap - length].append(sequence)
            counts[gap - length] += 1
        return sequence, capacity - gap


def _pack(tokenizer: str, capacity: int, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def placed(held: list[tuple], packer: SumOfSquares) -> pa.RecordBatch:
        rows = []
        for length, doc_id, piece, ids in sorted(held, key=lambda row: -row[0]):
            rows.append((doc_id, piece, piece * capacity, length, *packer.place(length), ids))
        columns = list(zip(*rows, strict=True))
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = ["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        packer = SumOfSquares(capacity, TaskContext.get().partitionId() << 40)
        held, tokens = [], 0
        for part in slices(batches):
            texts = part.column("text").fill_null("").to_pylist()
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                ids += end
                for piece in range(-(-len(ids) // (4 * capacity))):
                    cut = ids[4 * capacity * piece : 4 * capacity * (piece + 1)]
                    held.append((len(cut) // 4, doc_id, piece, cut))
                tokens += len(ids) // 4
            if tokens >= HELD_TOKENS:
                yield placed(held, packer)
                held, tokens = [], 0
        encoder.forget()  # Spark keeps the process for other tasks
        if held:
            yield placed(held, packer)
        held.clear()
        pa.default_memory_pool().release_unused()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Each document is its ids by the tokenizer file ``tokenizer`` and then
    ``end_id``. Only one longer than a sequence is cut, into full pieces and a rest.
    Each task packs what it reads by the sum-of-squares rule: of all open
    sequences and a new one, a piece takes the place that leaves the squared counts
    of open sequences per gap smallest, which keeps gaps of every size at
    hand. Token ids are never shuffled, and a task leaves only its last few open
    sequences part empty.

    ``docs`` needs doc_id and text; a null or empty text is just ``end_id``.
    Returns, per piece, doc_id, piece, start (its document's ids before it),
    length, sequence_id, offset (its place there) and ids (little-endian
    unsigned 32-bit integers). Repeated rows are packed as often as they occur.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pack(tokenizer, capacity, end_id),
        "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary",
    )


def packed_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
