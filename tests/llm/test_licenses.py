"""License notices against a plain search of every window, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from maturecast.llm import licenses

SCHEMA = "doc_id long, text string, license string"


def runs(text: str | None) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def plain_search(docs: list[tuple], templates: list[tuple], percent: int = 80) -> dict:
    """(doc_id, license) -> (best containment, windows that match), over all windows twice a template's size class."""
    found = defaultdict(dict)
    for doc_id, text, _ in docs:
        for license, wording in templates:
            wanted = set(runs(wording))
            if not wanted:
                continue
            size = 1 << (len(wanted) - 1).bit_length()
            held = defaultdict(set)
            for at, run in enumerate(runs(text)):
                if run in wanted:
                    held[at // size].add(run)
                    held[at // size - 1].add(run)
            for window, content in held.items():
                part = 100 * len(content) / len(wanted)
                if part >= percent:
                    key = (size, window)
                    found[doc_id, license][key] = max(part, found[doc_id, license].get(key, 0))
    return {key: (round(max(parts.values()), 6), len(parts)) for key, parts in found.items()}


def made_up_documents() -> list[tuple]:
    dice = random.Random(3)
    filler = lambda n: " ".join(dice.choice(["alpha", "beta", "gamma", "the", "license", "under"]) for _ in range(n))
    rows = [(1, None, "held"), (2, "", None), (3, "MIT License", None), (None, "Licensed under the MIT License.", None), (4, filler(30_000), None)]
    for i, (_, wording) in enumerate(licenses.NOTICES):
        words = wording.split()
        broken = [w for k, w in enumerate(words) if k != len(words) // 2]
        rows += [(10 + i, f"{filler(i)} {wording.upper()} {filler(40)} {wording}", None), (100 + i, f"{filler(9)}\n{' '.join(broken)}", None)]
    return rows + [(200, " ".join(w for _, w in licenses.NOTICES), None), rows[-1], rows[-2]]


@pytest.mark.parametrize("most_sent", [50_000, 0])
def test_notices_equal_a_plain_search(spark, most_sent):
    rows = made_up_documents()
    templates = [*licenses.NOTICES, ("short", "MIT License"), ("none", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = licenses.find_licenses(docs, spark.createDataFrame(templates, "license string, text string"), most_sent=most_sent).collect()
    assert {(r.doc_id, r.license): (round(r.percent_found, 6), r.windows) for r in found} == plain_search(rows, templates)
    assert len(found) > len(licenses.NOTICES)


def test_no_documents_or_no_templates(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    templates = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    assert licenses.find_licenses(docs.limit(0), templates).count() == 0
    assert licenses.find_licenses(docs, templates.limit(0)).count() == 0
