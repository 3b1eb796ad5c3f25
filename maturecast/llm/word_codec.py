"""Byte-pair encoding and decoding of whole texts, words with a common prefix encoded together."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from maturecast.llm.words import slices

#: Words whose ids a task remembers before it starts afresh; they take some 200 bytes each.
REMEMBERED_WORDS = 700_000
#: What ends a word: Unicode white space. Python's own notion also holds the separators U+001C to U+001F.
_GAP = re.compile(r"[^\S\x1c-\x1f]+")
#: One-byte characters: their lower case, and the classes that a tokenizer's pattern may name.
_LOWER = bytes(ord(chr(c).lower()) for c in range(256))
_CLASSES = {
    r"\p{L}": "".join(chr(c) for c in range(256) if chr(c).isalpha()),
    r"\p{N}": "".join(chr(c) for c in range(256) if chr(c).isnumeric()),
    r"\s": "".join(re.escape(chr(c)) for c in range(256) if _GAP.match(chr(c))),
}
#: Byte-level vocabularies spell a byte that shows as no mark of its own by the next free character from U+0100 on.
_HIDDEN = [b for b in range(256) if b < 33 or 126 < b < 161 or b == 173]
_SPELLED = {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}


class PrefixEncoder:
    """Byte-pair ids of many words by one walk through the trie of their characters.

    Every prefix of a word has an encoding of its own, and it is known from its
    last token alone: what comes before is the encoding of a shorter prefix. So
    a node of the trie keeps one token, found among those that end there as the only
    one that no merge would join to the token before it. Sorted words visit the
    trie depth first; a node's state is found once for all words below it.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], ending: str):
        self._parts: dict[int, tuple[int, int]] = {}
        self._made: dict[int, int] = {}
        self._rank: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self._rank[pair] = rank
            self._parts.setdefault(whole, pair)
            self._made.setdefault(whole, rank)
        self._apart: dict[tuple[int, int], bool] = {}
        # A token counts only if its own characters come out as that token.
        sound = set(vocabulary.values()) - self._parts.keys()
        for token, (left, right) in self._parts.items():
            if left in sound and right in sound and self._meets(left, right, self._made[token]):
                sound.add(token)
        self._inner = {text: token for text, token in vocabulary.items() if token in sound and not text.endswith(ending)}
        self._final = {text[: -len(ending)]: token for text, token in vocabulary.items() if token in sound and text.endswith(ending)}
        self._length = {token: len(text) for table in (self._inner, self._final) for text, token in table.items()}
        # How long tokens are that end in given characters, longest first: few lengths need a look.
        lengths: dict[str, set[int]] = {}
        for table in (self._inner, self._final):
            for text in table:
                lengths.setdefault(text[-3:], set()).add(len(text))
        self._lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}

    def _meets(self, left: int, right: int, when: int | None = None) -> bool:
        """Whether the border between two neighbouring tokens lasts, or lasts until their merge of rank ``when``.

        Goes back in time, undoing the later of the two tokens' merges, and looks
        for a merge across the border that would have come first. Of equal
        merges the left one comes first.
        """
        made, rank = self._made, self._rank
        end = len(rank)
        left_until, right_until = (end, end) if when is None else (when, when - 1)
        while True:
            across = rank.get((left, right), end)
            if across < left_until and across <= right_until:
                return False
            left_made, right_made = made.get(left, -1), made.get(right, -1)
            if left_made > right_made:
                left_until, left = left_made, self._parts[left][1]
            elif right_made >= 0:
                right_until, right = right_made, self._parts[right][0]
            else:
                return True

    def _last(self, word: str, end: int, table: dict[str, int], path: list[int]) -> int:
        """The last token of the first ``end`` characters, given the last tokens of all shorter prefixes."""
        apart, lengths = self._apart, self._lengths
        for size in (3, 2, 1):
            for length in lengths.get(word[end - size : end], ()) if size <= end else ():
                start = end - length
                if start < 0:
                    continue
                token = table.get(word[start:end])
                if token is None:
                    continue
                if not start:
                    return token
                pair = (path[start - 1], token)
                lasts = apart.get(pair)
                if lasts is None:
                    lasts = apart[pair] = self._meets(*pair)
                if lasts:
                    return token
        raise ValueError(f"the vocabulary has no token for {word[end - 1]!r}")

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word with its ids, in the order of the walk."""
        if len(self._apart) > 2_000_000:
            self._apart.clear()
        before, path, length = "", [], self._length
        for word in sorted(words):
            inner, shared = len(word) - 1, 0
            for a, b in zip(before, word[:inner]):
                if a != b:
                    break
                shared += 1
            del path[shared:]
            for end in range(shared + 1, inner + 1):
                path.append(self._last(word, end, self._inner, path))
            before = word[:inner]
            ids = [self._last(word, len(word), self._final, path)]
            left = len(word) - length[ids[0]]
            while left:
                ids.append(path[left - 1])
                left -= length[ids[-1]]
            ids.reverse()
            yield word, ids


class TextEncoder:
    """Token ids of whole texts, as the tokenizer of a file gives them without special tokens added.

    For byte-pair files that mark word ends and drop white space. Special tokens
    that a text spells out are found in it, as the tokenizer does.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        if not model.get("end_of_word_suffix") or model.get("unk_token") or model.get("dropout") or content["decoder"]:
            raise ValueError(f"{path} holds no byte-pair model with marked word ends and plain decoding")
        self._model = model
        self._tokenizer = Tokenizer.from_file(path)
        self._special = {token["content"]: np.array([token["id"]], dtype="<u4").tobytes() for token in content["added_tokens"]}
        self._specials = re.compile(f"({'|'.join(map(re.escape, self._special)) or '(?!)'})")
        pattern = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name, members in _CLASSES.items():
            pattern = pattern.replace(name, members)
        self._piece = re.compile(pattern.encode("latin-1"))
        names = {i: text for text, i in model["vocab"].items()} | {token["id"]: token["content"] for token in content["added_tokens"]}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())
        self.forget()

    @cached_property
    def walker(self) -> PrefixEncoder:
        """What encodes words not met before."""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in self._model["merges"]]
        return PrefixEncoder(self._model["vocab"], merges, self._model["end_of_word_suffix"])

    def forget(self) -> None:
        """Drop the remembered words."""
        self._pieces: dict[bytes, bytes] = {}
        self._words: dict[str, bytes] = dict(self._special)

    def _ids(self, words: Iterable[str]) -> dict[str, bytes]:
        return {word: array("I", ids).tobytes() for word, ids in self.walker.encode(words)}

    def _learn_pieces(self, new: set[bytes]) -> None:
        """Remember pieces of one-byte characters, in lower case."""
        spelled = {p: p.decode("latin-1") if p.isalpha() else p.decode("latin-1").encode().decode("latin-1").translate(_SPELLED) for p in new}
        ids = self._ids(spelled.values())
        self._pieces |= {piece: ids[text] for piece, text in spelled.items()}

    def _learn_words(self, new: list[str]) -> None:
        """Remember words of any characters; the tokenizer's own rules cut them into pieces."""
        cut: list[list[str]] = [[] for _ in new]
        for first in range(0, len(new), 50):  # its time per call grows faster than the text
            text = self._tokenizer.normalizer.normalize_str(" ".join(new[first : first + 50]))
            ends = np.cumsum([len(word) + 1 for word in text.split(" ")])
            found = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
            for place, (piece, _) in zip(np.searchsorted(ends, [start for _, (start, _) in found], side="right").tolist(), found, strict=True):
                cut[first + place].append(piece)
        ids = self._ids({piece for pieces in cut for piece in pieces})
        self._words |= {word: b"".join([ids[piece] for piece in pieces]) for word, pieces in zip(new, cut, strict=True)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._pieces) + len(self._words) > REMEMBERED_WORDS:
            self.forget()
        split: list[list] = []
        tables: list[dict] = []
        for text in texts:
            try:
                data = None if self._specials.search(text) else text.encode("latin-1")
            except UnicodeEncodeError:
                data = None
            if data is not None:
                split.append(self._piece.findall(data.translate(_LOWER)))
                tables.append(self._pieces)
            else:
                split.append([part for word in _GAP.split(text) for part in self._specials.split(word) if part])
                tables.append(self._words)
        for table, learn in ((self._pieces, self._learn_pieces), (self._words, self._learn_words)):
            new = set().union(*(words for words, held in zip(split, tables, strict=True) if held is table)).difference(table)
            if new:
                learn(list(new))
        return [b"".join(map(table.__getitem__, words)) for words, table in zip(split, tables, strict=True)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        try:
            for part in slices(batches):
                ids = encoder.encode(part.column("text").fill_null("").to_pylist())
                ends = np.cumsum([0, *[len(x) // 4 for x in ids]], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])
        finally:
            encoder.forget()  # Spark keeps the process for other tasks

    return run


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _encoder(path).names
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                ids = part.column("ids")
                ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())]).astype(np.int32)
                spelled = pa.ListArray.from_arrays(pa.array(ends), names.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pc.binary_join(spelled, " ")], ["doc_id", "ids", "text"])

    return run


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of whole texts by the byte-pair file ``tokenizer``, without special tokens added.

    Each task gathers the distinct words of a few megabytes of text and
    encodes those it has not met by one walk through their trie, so a frequent
    word or a shared beginning costs nothing more. Nothing is shuffled.

    ``docs`` needs doc_id and text. Returns, per row, doc_id and ids (array of
    int). A null or empty text, or one of white space, has no ids. Repeated rows
    are encoded as often as they occur; other columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_encode(tokenizer), f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The text that token ids stand for: the vocabulary's spellings, word ends included, joined by spaces.

    ``encoded`` needs doc_id and ids, neither null inside. Returns doc_id, ids and text.
    """
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(_decode(tokenizer), f"doc_id {kind}, ids array<int>, text string")


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = encode_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer)
    return decode_documents(ids, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
