"""Hard negatives against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import hard_negatives, vector_groups


@pytest.mark.parametrize(("width", "most"), [(64, 146), (3, 10**6), (1000, 30), (64, 1 << 28), (1, 1)])
def test_remainders_give_exact_scores(width, most):
    rng = np.random.default_rng(width)
    a, b = rng.integers(-most, most + 1, (20, width)), rng.integers(-most, most + 1, (30, width))
    a[0], b[0], b[1] = most, most, -most
    primes = hard_negatives.moduli(width, most)
    got = hard_negatives.ResidueMatrix(a, primes).scores(hard_negatives.ResidueMatrix(b, primes), slice(None))
    assert (got == a @ b.T).all()


def plain_negatives(rows, anchors, positives, negatives):
    scaled = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    label, found = {i: x for i, _, x in rows}, []
    for a in anchors:
        order = sorted((-int(scaled[a] @ v), i) for i, v in scaled.items() if i != a)
        for lost, p in [x for x in order if label[x[1]] == label[a]][:positives]:
            inside = [(s, i) for s, i in order if label[i] != label[a] and 30 * -lost <= 100 * -s <= 90 * -lost][:negatives]
            found += [(a, p, rank, i, -lost, -s) for rank, (s, i) in enumerate(inside, 1)]
    return sorted(found)


def test_negatives_match_all_pairs(spark, monkeypatch):
    # Several groups of rows with several stretches each.
    monkeypatch.setattr(vector_groups, "LEAST_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 16)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=5).round(1) + 0.5).tolist(), i % 3) for i in range(150)]
    # A vector that many rows share, with ties in every score.
    rows += [(i, [0.5] * 5, i % 3) for i in range(150, 230)]
    odd = [(300, None, 1), (301, [1.0, None], 1), (302, [float("nan")] * 5, 1), (303, [float("-inf")] * 5, 2), (304, [1.0] * 5, None), (None, [1.0] * 5, 1), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumns({"v": F.lit(0), "top": F.lit(1), "cell": F.lit(2)})
    got = sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, 3, 4).collect()))
    assert got == plain_negatives(rows, range(0, 230, 10), 3, 4) and len(got) > 100
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    alone = table.where("label = 1")
    assert hard_negatives.hard_negatives(alone, F.col("vec_id") % 10 == 0).count() == 0
