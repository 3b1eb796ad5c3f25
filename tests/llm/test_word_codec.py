"""Encoding and decoding by prefix walks against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from maturecast.llm import word_codec

SPELLED_OUT = ["<|startoftext|> one<|endoftext|>two <|endoftext|>", "<|STARTOFTEXT|>", "a\x1cb \x1f c\x85d", "AΣ σΣ İstanbul ΐ", "don't WE'LL x's 1234 ½²", "é" * 3000, "ha" * 5000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts() -> list[str]:
    """Random strings over few letters, where merges overlap, and over all of Unicode."""
    dice = random.Random(4)
    wide = [chr(c) for c in range(0, 0x10FFFF, 41) if not 0xD800 <= c < 0xE000]
    alphabets = ["ahn", "aaabcdeinrst'hlo.0é ß\x1c\t 你Σ́<|>-_\n", "abcdefghijklmnopqrstuvwxyz", wide]
    return ["".join(dice.choices(alphabet, k=dice.randint(0, 50))) for alphabet in alphabets for _ in range(1500)] + SPELLED_OUT


def test_ids_equal_those_of_the_library(path):
    model, texts = Tokenizer.from_file(path), made_up_texts()
    found = word_codec.TextEncoder(path).encode(texts)
    for text, ids in zip(texts, found, strict=True):
        assert memoryview(ids).cast("I").tolist() == model.encode(text, add_special_tokens=False).ids, text[:80]


def test_forgetting_words_changes_nothing(path, monkeypatch):
    monkeypatch.setattr(word_codec, "REMEMBERED_WORDS", 50)
    encoder, texts = word_codec.TextEncoder(path), made_up_texts()
    whole = word_codec.TextEncoder(path).encode(texts)
    assert [ids for start in range(0, len(texts), 100) for ids in encoder.encode(texts[start : start + 100])] == whole


def test_digests_of_documents(spark, sf0001, path):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    model = Tokenizer.from_file(path)
    expected = set()
    for row in documents.collect():
        ids = model.encode(row.text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in (" ".join(map(str, ids)), model.decode(ids, skip_special_tokens=False))]
        expected.add((row.doc_id, len(ids), *digests))
    assert set(map(tuple, word_codec.encoded_documents(spark, sf0001).collect())) == expected


def test_null_empty_and_repeated_rows(spark, path):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "", 5), (None, " \n", 5), (3, "Hi", 5)], "doc_id long, text string, ids int")
    found = word_codec.decode_documents(word_codec.encode_documents(docs, path), path).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == [(1, ""), (2, ""), (2, ""), (3, "hi</w>"), (None, "")]
    assert word_codec.decode_documents(word_codec.encode_documents(docs.limit(0), path), path).count() == 0


def test_other_kinds_of_tokenizers_are_refused(path):
    with pytest.raises(ValueError, match="word ends"):
        word_codec.TextEncoder(path.replace("word_bpe_49k", "byte_bpe_50k"))
