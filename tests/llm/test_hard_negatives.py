"""Hard negatives against a plain ranking of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from maturecast.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, block string"


def ranked(rows, k=5, low=80, high=100):
    """All results for anchors whose vec_id ends in 0, from one sorted list per anchor."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.stack([np.floor(256 * np.array(r[1], dtype=np.float32).astype(float)).astype(int) for r in rows])
    out = []
    for anchor in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[anchor] and ids[j] != ids[anchor]][:k]:
            window = [j for j in order if labels[j] != labels[anchor] and low * scores[p] <= 100 * scores[j] <= high * scores[p]]
            out += [(ids[anchor], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(window[:k], 1)]
    return sorted(tuple(map(int, row)) for row in out)


def made_up_rows(n=700, width=12):
    """Vectors around a few centres, many of them equal, so that scores tie."""
    dice = np.random.default_rng(2)
    centres = np.round(dice.standard_normal((12, width)), 1)
    return [(i, (centres[i % 12] + 0.3 * dice.integers(-1, 2, width) * (i % 3 > 0)).tolist(), int(dice.integers(0, 3)), "clash") for i in range(n)]


def mine(table, **options):
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, **options).collect()))


@pytest.mark.parametrize("options", [{}, {"k": 2, "low": 50}, {"block": 20}])
def test_negatives_equal_a_full_ranking(spark, options, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_CANDIDATES", 64)
    rows = made_up_rows()
    expected = ranked(rows, **{name: value for name, value in options.items() if name != "block"})
    assert len(expected) > 100
    assert mine(spark.createDataFrame(rows, SCHEMA).repartition(5), **options) == expected


def test_rows_that_take_no_part(spark):
    """Nulls and numbers that are not finite; an empty vector; one of another length."""
    rows, nan = made_up_rows(120), float("nan")
    bad = [(200, None, 1, ""), (None, rows[0][1], 1, ""), (210, rows[0][1], None, ""), (220, [nan] * 12, 1, ""), (230, [None] * 12, 1, ""), (240, [], 1, ""), (250, [1.0], 1, "")]
    assert mine(spark.createDataFrame([*rows, *bad], SCHEMA)) == ranked(rows)
    assert mine(spark.createDataFrame(bad[:6], SCHEMA)) == mine(spark.createDataFrame([], SCHEMA)) == []


def test_a_repeated_anchor_counts_once_and_not_as_its_own_positive(spark):
    rows = [(10, [1.0, 0.0], 1, ""), (10, [1.0, 0.0], 1, ""), (3, [0.9, 0.0], 1, ""), (4, [0.8, 0.0], 2, "")]
    assert mine(spark.createDataFrame(rows, SCHEMA)) == [(10, 3, 1, 4, 256 * 230, 256 * 204)]


@pytest.mark.parametrize("shape", [(70, 65, 99), (128, 64, 200), (33, 33, 33), (1, 64, 5)])
def test_products_are_exact(shape):
    dice = np.random.default_rng(sum(shape))
    a, b = dice.integers(-(2**50), 2**50, shape[:2]), dice.integers(-99, 99, shape[1:])
    assert (hard_negatives.multiply(a, b) == a @ b).all()
