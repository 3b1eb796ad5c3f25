"""Vectorised words, word windows and their hashes over Arrow string columns.

A word is a longest run of bytes other than the six ASCII white-space
characters. All functions work on a whole column at once, so a task spends its
time in NumPy rather than in a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: Text handed to NumPy at once; its temporary arrays take some fifty bytes for each byte of text.
SLICE_BYTES = 4_000_000


class Words(NamedTuple):
    """The words of a column of texts: text i has words offsets[i] to offsets[i + 1]."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """For each word, the text it belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one text that is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each text begins; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[edges[0] : edges[-1]], edges - edges[0]


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Split texts into words and hash each; ``lower`` lower-cases A to Z first."""
    data, edges = text_bytes(column)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(edges), np.int64), np.zeros(0, np.int64))
    if lower:
        data = _LOWER[data]
    solid = ~SPACE[data]
    begins = solid.copy()
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[edges] = True
    begins[1:] &= ~solid[:-1] | fresh[1:-1]
    starts = np.flatnonzero(begins)
    offsets = np.searchsorted(starts, edges)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), offsets, starts)
    spans = np.diff(starts, append=len(data))
    within = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    lengths = np.add.reduceat(solid[starts[0] :].astype(np.int64), starts - starts[0])
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, dtype=np.uint64))
    values = (data[starts[0] :].astype(np.uint64) + np.uint64(1)) * powers[np.minimum(within, len(powers) - 1)]
    values[~solid[starts[0] :]] = 0
    return Words(mix(np.add.reduceat(values, starts - starts[0]) + lengths.astype(np.uint64)), offsets, starts)


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and the index of each run's first word."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = words.hashes[:n].copy()
    for k in range(1, width):
        rolled *= _BASE
        rolled += words.hashes[k : k + n]
    owners = words.owners
    first = np.flatnonzero(owners[:n] == owners[width - 1 :])
    return mix(rolled[first]), first


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word shingles in ascending order, all in a row, and where each text's begin.

    Letters A to Z count in either case. A text with fewer words than
    ``width`` has its whole word sequence as its one shingle; one without words has none.
    """
    words = split_words(column, lower=True)
    hashes, first = windows(words, width)
    owners = words.owners[first]
    counts = np.diff(words.offsets)
    for length in range(1, width):
        short = np.flatnonzero(counts == length)
        rolled = np.full(len(short), length, dtype=np.uint64)
        for k in range(length):
            rolled = rolled * _BASE + words.hashes[words.offsets[short] + k]
        hashes, owners = np.concatenate([hashes, mix(rolled)]), np.concatenate([owners, short])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(len(counts) + 1))
