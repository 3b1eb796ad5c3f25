"""Finding credentials in texts by known patterns and by formats learned from them."""

from __future__ import annotations

import random
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from math import log, sqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from maturecast.llm.words import slices

#: Kinds of credentials in the order in which they are listed, their pattern, the group that holds the value and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = [*PATTERNS, "format"]
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_SPANS = "array<struct<start:int,kind:int,end:int>>"


class Found(NamedTuple):
    start: int
    kind: int
    end: int
    value: str


def known_secrets(text: str) -> list[Found]:
    """Matches of the patterns, leftmost and without overlap for each kind."""
    return [
        Found(match.start(), kind, match.end(), match[group])
        for kind, (pattern, group, least) in enumerate(PATTERNS.values())
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]


def candidates(text: str) -> list[Found]:
    """Strings long enough to be a credential that hold both letters and digits."""
    return [
        Found(match.start(), len(PATTERNS), match.end(), match[0])
        for match in _CANDIDATE.finditer(text)
        if any(c.isdigit() for c in match[0]) and any(c.isalpha() for c in match[0])
    ]


def symbols(value: str) -> str:
    """One symbol per character: 0 digit, a to f as a, other small letters as z, capitals as A, signs as they are."""
    return "".join("0" if c.isdigit() else "a" if "a" <= c <= "f" else "z" if c.islower() else "A" if c.isupper() else c for c in value)


class Automaton:
    """A probabilistic automaton inferred from strings by merging compatible states of their prefix tree.

    Two states are compatible if the shares of each next symbol, and of ending,
    differ by no more than chance allows (Hoeffding's bound at ``alpha``), and so do
    the states that these symbols lead to.
    """

    def __init__(self, strings: list[str], alpha: float = 0.05):
        self._next: list[dict[str, int]] = [{}]
        self._counts: list[dict[str, int]] = [defaultdict(int)]
        for string in strings:
            state = 0
            for symbol in [*string, ""]:
                self._counts[state][symbol] += 1
                if symbol and symbol not in self._next[state]:
                    self._next[state][symbol] = len(self._next)
                    self._next.append({})
                    self._counts.append(defaultdict(int))
                state = self._next[state].get(symbol, state)
        self._bound = sqrt(log(2 / alpha) / 2)
        self._merge()

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            one, two = self._counts[a], self._counts[b]
            n, m = sum(one.values()), sum(two.values())
            allowed = self._bound * (1 / sqrt(n) + 1 / sqrt(m))
            if any(abs(one.get(s, 0) / n - two.get(s, 0) / m) > allowed for s in {*one, *two}):
                return False
            todo += [(self._next[a][s], self._next[b][s]) for s in self._next[a].keys() & self._next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            for symbol, count in self._counts[state].items():
                self._counts[into][symbol] += count
            for symbol, target in self._next[state].items():
                if symbol in self._next[into]:
                    todo.append((self._next[into][symbol], target))
                else:
                    self._next[into][symbol] = target

    def _merge(self) -> None:
        settled = [0]
        while True:
            edges = [(s, c, t) for s in settled for c, t in self._next[s].items() if t not in settled]
            if not edges:
                return
            source, symbol, state = min(edges, key=lambda e: (-sum(self._counts[e[2]].values()), e[2]))
            match = next((s for s in settled if self._compatible(s, state)), None)
            if match is None:
                settled.append(state)
            else:
                self._next[source][symbol] = match
                self._fold(match, state)

    def score(self, string: str) -> float:
        """Mean log likelihood per symbol, the end included; unseen symbols count as rare."""
        state, total = 0, 0.0
        for symbol in [*string, ""]:
            counts = self._counts[state]
            total += log((counts.get(symbol, 0) + 0.05) / (sum(counts.values()) + 1))
            state = self._next[state].get(symbol, 0)
        return total / (len(string) + 1)


class Formats(NamedTuple):
    """Automata of credentials and of other strings, and how far the first must be ahead."""

    secret: Automaton
    other: Automaton
    margin: float

    def match(self, value: str) -> bool:
        form = symbols(value)
        return self.secret.score(form) - self.other.score(form) > self.margin


_SMALL, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
_MIXED = _SMALL + _SMALL.upper() + _DIGITS
#: Prefix, characters and length of the random part of common access keys and tokens.
_COMMON = [
    ("", _MIXED + "+/", 40), ("", _MIXED, 32), ("", _MIXED, 24), ("", _SMALL + _DIGITS, 32), ("ghp_", _MIXED, 36),
    ("sk-", _MIXED, 48), ("AIza", _MIXED + "_-", 35), ("sk_live_", _MIXED, 24), ("", _SMALL.upper() + _DIGITS, 32),
]
_WORDS = """account address archive average backup batch branch budget build campaign category chapter config country customer data
default delivery detail document download error event example export feature file final folder forecast global group history image
import index invoice item january language library line local main market message method model month network note number october
order output page payment picture policy product project quality query region release report request result sample schedule
section server service session source stage static status summary system table target test thread total update upload user value
version video window year""".split()


def common_credentials(each: int = 40) -> list[str]:
    """Made-up credentials in common formats, the same in every call."""
    dice = random.Random(1)
    return [prefix + "".join(dice.choices(signs, k=length)) for _ in range(each) for prefix, signs, length in _COMMON]


def ordinary_strings(count: int = 600) -> list[str]:
    """Made-up harmless strings of words and numbers: paths, file names, identifiers, dates and UUIDs; the same in every call."""
    dice = random.Random(2)
    number = lambda: str(dice.randrange(10 ** dice.randint(1, 8)))
    made = []
    while len(made) < count:
        words = dice.choices(_WORDS, k=dice.randint(2, 5))
        day = f"20{dice.randrange(30):02}-{dice.randint(1, 12):02}-{dice.randint(1, 28):02}"
        parts = [*words, dice.choice([number(), day, day.replace("-", "")])]
        made += [
            "/".join(parts), "_".join(parts), "-".join(parts), "_".join(parts).upper(),
            words[0] + "".join(w.capitalize() for w in words[1:]) + number(), str(uuid.UUID(int=dice.getrandbits(128), version=4)),
        ]
    return made[:count]


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        values = {found.value for text in part.column("text").to_pylist() for found in known_secrets(text or "") if len(found.value) >= 16}
        yield pa.RecordBatch.from_arrays([pa.array(sorted(values), pa.string())], ["value"])


def learn_formats(docs: DataFrame, sample: int = 1000) -> Formats:
    """Infer the formats of credentials from common ones and from those that the patterns label in ``docs``.

    At most ``sample`` distinct credentials of ``docs`` are used, the first by
    hash. The other automaton is fitted on strings known to be harmless, never on
    strings of ``docs`` that are still to be judged. Half of the credentials fit
    the automaton and the rest set the margin: one in a hundred of them may fall
    below it, but never under 0.5 a symbol.
    """
    found = docs.select("text").mapInArrow(_labelled, "value string").distinct().orderBy(F.xxhash64("value"), "value").limit(sample)
    secret = [symbols(value) for value in [*common_credentials(), *(row.value for row in found.collect())]]
    model, rest = Automaton(secret[::2]), Automaton([symbols(value) for value in ordinary_strings()])
    ahead = sorted(model.score(s) - rest.score(s) for s in secret[1::2])
    return Formats(model, rest, max(0.5, ahead[len(ahead) // 100]))


def _secrets(text: str | None, formats: Formats) -> list[Found]:
    """All credentials of a text by start and kind: known patterns, and other strings of a credential's format outside them."""
    known = known_secrets(text or "")
    known += [c for c in candidates(text or "") if not any(c.start < k.end and k.start < c.end for k in known) and formats.match(c.value)]
    return sorted(known)


def _scan(formats: Formats, kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            spans = [
                [{"start": f.start, "kind": f.kind, "end": f.end} for f in _secrets(text, formats)] for text in part.column("text").to_pylist()
            ]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(spans, kind)], [*kept, "spans"])

    return run


def find_secrets(docs: DataFrame, sample: int = 1000, keep: list[str] | None = None) -> DataFrame:
    """Find credentials in every text of ``docs``.

    Known patterns label credentials. Their formats and common ones are learned as a probabilistic
    automaton, and every other long string is compared with it and with an automaton
    of ordinary strings; those clearly nearer to the first are added.

    Returns the columns ``keep`` (all by default) and ``spans``: start, kind (index in
    KINDS; the last is for added ones) and end in code points, by start and kind.
    Null and empty texts have none. An existing column ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    keep = [c for c in (keep or docs.columns) if c != "spans"]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    formats = learn_formats(docs, sample)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(_scan(formats, keep), f"{schema}, spans {_SPANS}")


def _blank(text: str, found: list[Found]) -> str:
    at, parts = 0, []
    for span in found:
        if span.start >= at:
            parts += [text[at : span.start], "[REDACTED]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def _redact(formats: Formats):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = pa.array([text and _blank(text, _secrets(text, formats)) for text in part.column("text").to_pylist()], pa.string())
            names = part.schema.names
            yield pa.RecordBatch.from_arrays([texts if name == "text" else part.column(name) for name in names], names)

    return run


def redact_secrets(docs: DataFrame, sample: int = 1000) -> DataFrame:
    """The documents with each credential that ``find_secrets`` finds replaced by ``[REDACTED]``.

    Null texts stay null, and each row is redacted alike. Texts are searched and
    rewritten in one pass, so a task needs one Python process, not two.
    """
    return docs.mapInArrow(_redact(learn_formats(docs, sample)), docs.schema)


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")  # a second parameter would be the position


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials of each document: how many of each known kind, a digest of those, and all spans."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"), keep=["doc_id"])
    known = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    counts = [_count(F.col("spans"), kind).alias(f"n_{name}") for kind, name in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
