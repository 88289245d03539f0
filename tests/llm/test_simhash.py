from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from adpulse.llm import simhash
from adpulse.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], bits: int = 2) -> dict[int, int]:
    """Compares every pair and spreads the smallest id until nothing changes."""
    ids = sorted(prints)
    near = {i: [j for j in ids if (prints[i] ^ prints[j]).bit_count() <= bits] for i in ids}
    part = {i: i for i in ids}
    while True:
        new = {i: min(part[j] for j in near[i]) for i in ids}
        if new == part:
            return part
        part = new


def made_texts() -> list[str | None]:
    """Invented texts: copies, long texts with one changed word, empty ones and odd white space."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Äpfel", "ÖL", "x y"]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "two words", "a b c", "A\vb\fc"]
    for _ in range(12):
        body = rng.choices(words, k=rng.choice((5, 60, 900)))
        for _ in range(5):
            changed = list(body)
            changed[rng.randrange(len(changed))] = "CHANGED"
            texts += [" ".join(body), " ".join(changed)]
    return texts


def test_components_match_comparing_all_pairs(spark):
    texts = made_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    got = {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in simhash.near_duplicate_components(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    parts = plain_components(prints)
    assert got == {i: (prints[i], parts[i]) for i in prints}
    assert len(set(parts.values())) < len(set(prints.values()))


def test_large_groups_of_near_copies_lose_no_link(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(3)]
    prints = {b ^ (1 << i) ^ (1 << j) for b in base[:1] for i in range(20) for j in range(i)}
    for b in base:
        for _ in range(30):
            b ^= 1 << rng.randrange(64)
            prints.add(b)
    prints |= {rng.getrandbits(64) for _ in range(50)}
    rows = [(simhash.signed(p),) for p in prints]
    links = simhash.close_links(spark.createDataFrame(rows, "fp long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = plain_components({f: f % (1 << 64) for (f,) in rows})
    assert {f: got.get(f, f) for (f,) in rows} == want


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "quite another text"), (7, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicate_components(docs).collect())
    assert got == [(0, 0), (0, 1), (1, 1), (1, 1), (7, 1)]
    assert simhash.near_duplicate_components(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 400).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    got = connected_components(chain).agg(F.count(F.lit(1)), F.max("component"), F.countDistinct("node")).first()
    assert tuple(got) == (400, 0, 400)
