"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each decided by the majority of a document's word
shingles; documents with few different shingles differ in few bits.  Pairs
within a distance of ``bits`` are found without comparing all: the fingerprint
is cut into ``bits + 2`` blocks, so a close pair agrees in at least two of them.
Fingerprints are joined on every pair of blocks and verified bit by bit.

Equal fingerprints are one class before the join, so copies cost nothing.  Where
many different fingerprints still share two blocks, pairs would grow with the
square of the group.  Such groups are linked through shared neighbours instead:
two fingerprints are at most two bits apart exactly if changing at most one bit
of each can make them equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.arrays import text_slices
from adpulse.llm.components import connected_components
from adpulse.session import scratch_path
from adpulse.sources.tables import load

WORDS = 3
BITS = 2
SEED = 42
#: Different fingerprints that share two blocks and are still compared pair by pair.
PAIRED = 32
#: Shingles whose bits are counted at once.
SHINGLES = 1 << 16


def fingerprint(text: str, words: int = WORDS) -> int:
    """The 64-bit fingerprint of one text: a bit is set if it is set in over half of the shingles' hashes."""
    from xxhash import xxh64_intdigest

    found = text.encode().translate(LOWER).split()
    if not found:
        return 0
    if len(found) < words:
        found, words = [b" ".join(found)], 1
    joined = b" ".join(found)
    # Where words begin and end: a shingle is a slice of the joined text.
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    total, sets = len(found) - words + 1, np.zeros(64, dtype=np.int64)
    last = ends[words - 1 :].tolist()
    for first in range(0, total, SHINGLES):
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begins[first : first + SHINGLES], last[first : first + SHINGLES])]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        sets += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * sets > total, bitorder="little").view("<u8")[0])


#: Lower case for A-Z alone, byte by byte; other letters stay.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Rows ``(doc_id, row_key, fp)``: the fingerprint of each text as a signed long, and a hash of id and text.

    A null text is empty, and has fingerprint 0.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = np.array([fingerprint(t, words) for t in part.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row_key"), pa.array(found.view(np.int64))], names=["doc_id", "row_key", "fp"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), row_key().alias("row_key"))
    return rows.mapInArrow(read, "doc_id long, row_key long, fp long")


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def block_masks(blocks: int) -> list[int]:
    """The bits of each block, as signed longs; together they cover all 64."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [signed(m) for m in masks]


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def close_links(prints: DataFrame, bits: int = BITS) -> DataFrame:
    """Links ``(u, v)`` that join all different fingerprints at most ``bits`` apart, directly or through others so close.

    ``prints`` has one row for each different ``fp``.
    """
    masks = block_masks(bits + 2)
    pairs = [signed((a | b) & ((1 << 64) - 1)) for a, b in combinations(masks, 2)]
    keys = F.explode(F.array([F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(pairs)]))
    keyed = prints.select("fp", keys.alias("k")).select("fp", "k.*")
    sized = keyed.groupBy("pair", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keyed = keyed.join(sized, ["pair", "shared"])
    small = keyed.where(F.col("n") <= PAIRED)
    left, right = small.select("pair", "shared", F.col("fp").alias("u")), small.select("pair", "shared", F.col("fp").alias("v"))
    near = left.join(right, ["pair", "shared"]).where(F.col("u") < F.col("v")).where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= bits)
    return near.select("u", "v").unionByName(neighbour_links(keyed.where(F.col("n") > PAIRED).select("fp").distinct(), bits))


def neighbour_links(prints: DataFrame, bits: int) -> DataFrame:
    """The same links for fingerprints in large groups, in rows that grow with their number alone.

    Each fingerprint names all values that ``bits // 2`` changed bits lead to; it
    is linked to the smallest that named the same value.  For an odd ``bits``,
    both sides may change ``(bits + 1) // 2`` bits, and links are verified.
    """
    if bits != 2:
        raise ValueError("groups of near copies are linked for a distance of 2")
    values = [F.col("fp")] + [F.col("fp").bitwiseXOR(F.lit(signed(1 << i))) for i in range(64)]
    named = prints.select("fp", F.explode(F.array(values)).alias("value"))
    hubs = named.groupBy("value").agg(F.min("fp").alias("u"), F.max("fp").alias("top")).where("u < top").select("value", "u")
    return named.join(hubs, "value").where("u < fp").select("u", F.col("fp").alias("v")).distinct()


def _classes(found: DataFrame, bits: int) -> DataFrame:
    """Rows ``(class, component)`` for each different fingerprint; a class without a link is its own component."""
    classes = found.select(F.col("fp").alias("class")).distinct()
    parts = connected_components(close_links(classes.select(F.col("class").alias("fp")), bits))
    return classes.join(parts, classes["class"] == parts["node"], "left").select("class", F.coalesce("component", "class").alias("component"))


def near_duplicate_components(docs: DataFrame, words: int = WORDS, bits: int = BITS, path: str | None = None) -> DataFrame:
    """Rows ``(doc_id, fp, component_id)``: documents linked by close fingerprints share the smallest ``doc_id`` among them.

    Every row of ``docs`` comes back, repeated rows too.  Texts without words have
    fingerprint 0 and are linked like any other.  A component whose ids are all
    null has a null id.
    """
    spark = docs.sparkSession
    path = path or scratch_path(spark, "fingerprints")
    fingerprints(docs, words).write.parquet(path)
    found = spark.read.parquet(path)
    classes = _classes(found, bits)
    # Ids are compared by class first, so a large group of copies is one row here.
    least = found.groupBy(F.col("fp").alias("class")).agg(F.min("doc_id").alias("least")).join(classes, "class")
    named = classes.join(least.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    return found.join(named, found["fp"] == named["class"]).select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = WORDS, bits: int = BITS, path: str | None = None) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component, the row with the smallest ``doc_id`` stays, with all its columns."""
    spark = docs.sparkSession
    path = path or scratch_path(spark, "fingerprints")
    fingerprints(docs, words).write.parquet(path)
    found = spark.read.parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    of_class = found.groupBy(F.col("fp").alias("class")).agg(first)
    kept = of_class.join(_classes(found, bits), "class").groupBy("component").agg(F.min("first").alias("first"))
    keys = kept.select(F.col("first.row_key").alias("__kept")).distinct()
    # Repeated rows share their key; the join has already brought them together.
    return docs.withColumn("__key", row_key()).join(keys, F.col("__key") == F.col("__kept"), "left_semi").dropDuplicates(["__key"]).drop("__key")


def hex_digits(fp: Column) -> Column:
    return F.lpad(F.lower(F.hex(fp)), 16, "0")


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document under ``base``."""
    found = near_duplicate_components(load(spark, base, "documents"))
    return found.select("doc_id", hex_digits(F.col("fp")).alias("fingerprint"), "component_id")
