"""Periodic runs against a search by definition."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adpulse.llm import periodic_runs
from adpulse.llm.arrays import numbered_words
from adpulse.llm.suffix_trees import Extensions


def plain_runs(words):
    """All runs by definition: for each period, the longest stretches that keep it."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + q
                if i > start and length >= max(6, 4 * q) and not any(q % d == 0 and s <= start and s + n >= start + length for (s, n), d in found.items()):
                    found[start, length] = q
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def random_texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        while rng.random() < 0.75:
            words += rng.choices("abcd"[: rng.choice([1, 2, 4])], k=rng.randrange(1, 6)) * rng.randrange(1, 8)
        yield words


def test_runs_match_the_definition():
    texts = list(random_texts(3, 1500))
    words, starts, _ = numbered_words(pa.array([" ".join(t) for t in texts]))
    runs = periodic_runs.periodic_runs(words, starts)
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    for i, text in enumerate(texts):
        assert list(map(tuple, (runs[owner == i] - [starts[i], 0, 0]).tolist())) == plain_runs(text)


def test_extensions_match_plain_comparison():
    rng = random.Random(5)
    for size in (1, 2, 9, 60):
        s = rng.choices([0, 1, 2], k=size) + [3]
        tree = Extensions(s)
        assert np.argsort(tree.rank).tolist() == sorted(range(len(s)), key=lambda i: s[i:])
        pairs = [(i, j) for i in range(len(s)) for j in range(len(s)) if i != j]
        want = [next(n for n in range(len(s)) if s[i + n : i + n + 1] != s[j + n : j + n + 1]) for i, j in pairs]
        assert tree.common(*np.array(pairs).T).tolist() == want


def test_documents_keep_the_first_period_of_each_run(spark):
    texts = {1: "x " + "a b " * 4 + "c", 2: "la " * 6, 3: "a\tb\n" * 3 + "a", 4: None, 5: " \n", 6: "", 7: "word " * 60_000 + "end"}
    rows = [*texts.items(), (2, texts[2]), (None, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"runs": F.lit(1), "collapsed": F.lit("x"), "start": F.lit(0)})
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()]
    want = {1: ([(1, 8, 2)], "x a b c"), 2: ([(0, 6, 1)], "la"), 3: ([], "a b a b a b a"), 4: ([], ""), 5: ([], ""), 6: ([], ""), 7: ([(0, 60_000, 1)], "word end"), None: ([(0, 6, 1)], "la")}
    assert sorted(got, key=str) == sorted(((i, *want[i]) for i, _ in rows), key=str)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_summary_names_the_strongest_run(spark):
    # 8/2 is weaker than 9/2 and 6/1 stronger than both; of two equal runs the first counts.
    text = "a b a b a b a b x c d c d c d c d c y z z z z z z w v v v v v v"
    row = periodic_runs.run_summary(spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (4, 19, 6, 1, 6000)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,8,2\n9,9,2\n19,6,1\n26,6,1\n").hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"a b x c d y z w v").hexdigest()
    assert row[1][1:6] == (0, None, None, None, None) and row[1].runs_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("extra", [0, 1])
def test_stretches_never_lose_a_run(extra):
    # A run at the very end of one text, followed by a text that begins alike.
    words = np.array([9, 8, *[1, 2, 3] * 4, *[1, 2, 3] * extra, 7])
    starts = np.array([0, 14, len(words)])
    assert periodic_runs.periodic_runs(words, starts).tolist() == [[2, 12, 3]]
