"""Corpus operators against plain rebuilds, on sample documents and on odd rows built here."""

from __future__ import annotations

import hashlib
import random
import sys
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parent))
import brute

import corpus_pipeline
from maturecast.llm import chat_format, near_copies, near_vectors, packing, quality, repeated_passages, secrets, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string"


def odd_documents() -> list[tuple]:
    """Made-up rows: nulls, blanks, repeated rows and ids, near copies, shared passages, one very long text."""
    dice = random.Random(5)
    word = lambda: "".join(dice.choice("abcdeéßAB.") for _ in range(dice.randint(1, 7)))
    base = [word() for _ in range(400)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "One"), (6, "one two"), (None, "no id here at all " * 12), (7, " ".join(base)), (7, " ".join(base)), (7, "other text, same id")]
    for i in range(10, 40):
        words = list(base)
        for _ in range(dice.choice([0, 3, 6, 20])):
            words[dice.randrange(len(words))] = word()
        rows.append((i, dice.choice([" ", "\n", "  "]).join(words)))
    rows += [(i, " ".join([word() for _ in range(30)] + base[50 : 50 + dice.choice([34, 35, 36, 60])] + [word() for _ in range(9)])) for i in range(40, 60)]
    rows += [(i, "spam " * i) for i in range(60, 64)]
    rows.append((64, " ".join(word() for _ in range(60_000))))
    return [(doc_id, text, dice.choice(["en", None]), dice.choice(["a", "b", "é", None]), None, "clash") for doc_id, text in rows]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def sample(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")


@pytest.fixture(params=["odd", "sample"])
def docs(request):
    return request.getfixturevalue(request.param)


def pairs(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_copies(docs, width, percent):
    docs = docs.filter("doc_id is not null and not (doc_id = 7 and text like 'other%')")
    found = near_copies.near_copy_groups(docs, width, percent, block=8).collect()
    expected = brute.near_copies(pairs(docs), width, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert len(found) == docs.count()


def test_one_document_of_each_group_stays(odd):
    kept = near_copies.drop_near_copies(odd).collect()
    groups = near_copies.near_copy_groups(odd)
    assert len(kept) == groups.filter("group_id is not null").select("group_id").distinct().count() + 3
    assert near_copies.drop_near_copies(odd).columns == odd.columns


def test_large_groups_and_rows_repeated_thousands_of_times(spark):
    """Made-up texts: a family of 300 near copies, a second one that only meets it in a passage, and one row 3,000 times."""
    dice = random.Random(8)
    base, other = [f"w{i}" for i in range(120)], [f"w{i}" for i in range(60)] + [f"v{i}" for i in range(60)]
    texts = []
    for i in range(400):
        words = list(base if i < 300 else other)
        words[dice.randrange(120)] = f"x{i}"
        texts.append(" ".join(words))
    rows = [*enumerate(texts), *[(0, texts[0])] * 3000]
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), block=16).collect()
    expected = brute.near_copies(list(enumerate(texts)))
    assert len(found) == len(rows) and {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_columns_with_names_that_operators_use_keep_their_values(spark):
    words = " ".join(f"w{i % 40}" for i in range(45))
    docs = spark.createDataFrame([(i, words + f" end{i}", "en", "a", "kept", "held", 7) for i in range(60)], "doc_id long, text string, lang string, source string, row_key string, spans string, _copy int")
    for operator in (near_copies.drop_near_copies, quality.keep_quality, secrets.redact_secrets, lambda d: source_mix.take_mix(d, source_mix.mix_sources(d))):
        rows = operator(docs).collect()
        assert rows and {(r.row_key, r.spans, r._copy) for r in rows} == {("kept", "held", 7)}


def test_pipeline_drops_copies_with_two_changed_words(spark):
    """Made-up texts: of 100 words two differ, so 81 % of the five-word shingles agree but only 88 % of the three-word ones."""
    words = [f"w{i}" for i in range(100)]
    changed = ["x" if i in (30, 60) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "another text")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.deduplicate(spark, docs, "").collect()) == [1, 3]


def test_every_turn_of_a_conversation_is_formatted(spark):
    """Made-up turns: two share a number and two have none."""
    rows = [("c", 1, "user", "one"), ("c", 1, "assistant", "two"), ("c", 2, "assistant", "three"), ("c", None, "user", "four"), ("c", None, "user", "five")]
    found = chat_format.chat_digests(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).collect()
    spoken = "user\nfive\nuser\nfour\nassistant\ntwo\nuser\none\nassistant\nthree\n"
    assert [(r.n_turns, r.turns_sha256, r.loss_chars) for r in found] == [(5, hashlib.sha256(spoken.encode()).hexdigest(), 8)]


def test_keys_without_a_keyword_are_found_in_a_small_table(spark):
    """Made-up keys and harmless strings, in a table without any credential that the patterns know."""
    dice = random.Random(11)
    keys = ["".join(dice.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=40)) for _ in range(20)]
    harmless = ["reports/2021/quarterly_summary_3", "customer_address_line_2", "meeting-notes-2023-04-17", "parseHeaderVersion2"]
    docs = spark.createDataFrame([(i, f"see {value} here") for i, value in enumerate([*keys, *harmless])], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert found == {i: [(4, 44)] if i < len(keys) else [] for i in range(len(keys) + len(harmless))}


def test_credentials_are_counted_by_kind_wherever_they_stand(spark, scratch_dir):
    """Made-up credentials: kinds in any order, several of one kind, values that are too short, code points beyond 16 bits."""
    access, digest = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [
        f"\U0001f600 {digest} then {access} then token: abcdef1", "password=abcdef Secret = 'ghijkl' API_KEY:mnopqr", f"{access} {access}",
        f"token={digest}", f"password=short AKIA123 {digest[:23]}", "nothing", "", None,
    ]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = secrets.secret_spans(spark, scratch_dir).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert sorted(map(tuple, found)) == [(i, *brute.known_secrets(text)) for i, text in enumerate(texts)]
    assert [tuple(r)[1:4] for r in sorted(found)][:5] == [(1, 1, 1), (3, 0, 0), (0, 2, 0), (1, 0, 1), (0, 0, 0)]


def test_redaction_blanks_what_is_found_in_one_pass(spark, capsys):
    """Made-up credentials, some inside others; a second pass would keep a second Python process for each running task."""
    key = "Zq3Rk9Lm2Xw7Tb5Vn8Hc4Yd6Gf1Js0PaEuQoWi3B"
    texts = [f"a token='{'0123456789abcdef' * 2}' b", f"key {key} and password: abcdef, end", "AKIA" + "Q7" * 8, "plain", "", None]
    docs = spark.createDataFrame([(i, text, [i]) for i, text in enumerate(texts)], "doc_id long, text string, spans array<int>")
    redacted = secrets.redact_secrets(docs)
    assert sorted(map(tuple, redacted.collect())) == list(zip(
        range(6), ["a [REDACTED]' b", "key [REDACTED] and [REDACTED], end", "[REDACTED]", "plain", "", None], [[i] for i in range(6)],
    ))
    redacted.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_repeated_passages(docs):
    found = repeated_passages.without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256))
    assert sorted(map(tuple, found.collect()), key=str) == brute.repeated_passages(pairs(docs))


def test_base_counts_and_verdicts(docs):
    found = quality.judge_quality(docs).collect()
    counted = sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found), key=str)
    assert counted == sorted(((i, *brute.base_counts(t)) for i, t in pairs(docs)), key=str)
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept is not None and not (r.kept and r.base_failed)


def test_quality_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = quality.judge_quality(spark.read.parquet(f"{sf001}/documents.parquet")).join(labels, "doc_id").filter("not base_failed")
    shares = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.98
    assert shares[0] < 0.3


def test_source_mix(docs):
    mix = source_mix.mix_sources(docs).collect()
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len(brute.WORD.findall(r.text or ""))
    expected, taken = brute.targets(sizes), Counter()
    for r in mix:
        assert r.size * 2 >= r.taken >= 0
        assert r.target == pytest.approx(expected[r.source])
        taken[r.source] += r.taken
    assert len(mix) == docs.count()
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 10
    assert sorted(map(str, mix)) == sorted(map(str, source_mix.mix_sources(docs.repartition(5)).collect()))


def test_packing(docs):
    from tokenizers import Tokenizer
    import os

    docs = docs.withColumn("text", F.concat("text", F.lit(" a\x1cb \x1f\x1d don't É")))  # separators that count as words
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, capacity=256).withColumn("crc", F.crc32("ids")).collect()
    model = Tokenizer.from_file(path)
    expected, total = Counter(), 0
    for doc_id, text in pairs(docs):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start : start + 256]
            expected[(doc_id, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.crc) for r in pieces) == expected
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.03 * total / 256 + 8


def test_near_vectors(spark):
    """Made-up vectors: copies, near copies in a large group, and values that no cosine can use."""
    dice = np.random.default_rng(3)
    centres = dice.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + 0.12 * dice.standard_normal(16)).tolist()) for i in range(400)]
    rows += [(i, (centres[0] + 0.05 * dice.standard_normal(16)).tolist()) for i in range(400, 600)]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16]
    table = spark.createDataFrame([*rows, *((1000 + i, v) for i, v in enumerate(bad)), rows[5]], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vector_groups(table, tables=48, bits=8, block=64).collect()}
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= 0.9
    of = brute.components(range(600), [(int(a), int(b)) for a, b in zip(*np.nonzero(links), strict=True) if a != b])
    assert all(found[i] == (links[i].sum() - 1, of[i], of[i] == i) for i in range(600))
    assert all(found[1000 + i] == (0, 1000 + i, True) for i in range(len(bad)))


@pytest.mark.parametrize(
    "operator",
    [near_copies.near_copy_groups, near_copies.drop_near_copies, repeated_passages.without_repeated_passages, quality.judge_quality, quality.keep_quality, source_mix.mix_sources],
)
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
