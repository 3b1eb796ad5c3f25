"""Collocations against counts of every phrase of every length."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from maturecast.llm import collocations
from maturecast.llm.collocations import _sketch, find_collocations

SCHEMA = "text string, lang string, n long"


def counted(rows, enough, covered=100, top=2000):
    phrases, totals = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            phrases[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in phrases.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= enough}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= covered * found[p[i:j]]}
        scored = []
        for p in often.keys() - inside:
            score, cut = min((1000 * often[p] * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -often[p], " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_rows():
    """Random words with set phrases among them; marks of all kinds; nulls; repeated rows; one long text."""
    dice = random.Random(6)
    words = ["a", "B", "new", "york", "city", "é", "it's", "x y", "No", "\x1c", "the"]
    def text(n):
        return "".join(dice.choice(words + ["New York city hall", "over the top"]) + dice.choice([" ", " ", "  ", "\t", ", ", "\n", ".", "\v"]) for _ in range(n))
    rows = [(text(dice.randint(0, 60)), dice.choice(["en", "en", None, "und", "", "de"]), 1) for _ in range(300)]
    return [*rows, *rows[:20], (None, "en", None), ("", None, 1), (" . ,", "fr", 1), (text(30_000), "en", 1)]


@pytest.mark.parametrize(("enough", "covered", "top"), [(2, 100, 2000), (30, 60, 7), (100, 100, 2000)])
def test_collocations_equal_full_counts(spark, enough, covered, top):
    rows = made_up_rows()
    found = find_collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), enough, covered, top)
    expected = counted(rows, enough, covered, top)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_sample_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r.text, r.lang, 0) for r in docs.collect()]
    assert sorted(map(tuple, find_collocations(docs, 5).collect())) == counted(rows, 5)


def test_tables_without_words(spark):
    for rows in ([], [(None, None, 1), (" ", "en", 1)]):
        assert find_collocations(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_counters_of_few_words_take_little_room(spark):
    texts = pa.RecordBatch.from_pydict({"text": ["a few words, and a few more"], "lang_key": [1]})
    sent = list(_sketch(20, 100, (1, 2), spark.sparkContext.broadcast({}))(iter([texts])))
    assert sent and all(len(counts) < 100 for batch in sent for counts in batch.column("counts").to_pylist())


def test_long_phrases_share_a_pass_over_the_texts(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(collocations, "_sketch", lambda bits, enough, lengths, frequent: passes.append(lengths) or _sketch(bits, enough, lengths, frequent))
    find_collocations(spark.createDataFrame(made_up_rows()[:50], SCHEMA), 2)
    assert passes == [(1, 2), (3,), (4, 5)]
