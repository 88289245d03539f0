"""Text quality from learned subword embeddings.

A document is the average of the vectors of its words, word pairs and character
trigrams, each found by hashing; a softmax over two classes turns the average into
a score.  Vectors and output weights are trained together by stochastic gradient
descent in numpy on a bounded sample of labelled documents.

The score depends on the average only through one direction, so for scoring each
vector is projected onto it beforehand: a document costs one look-up and one
addition for each feature, whatever the vectors' length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.arrays import text_slices
from adpulse.llm.labelled import held_out, labelled_sample
from adpulse.sources.tables import load

#: Vectors in the table, as a power of two.
TABLE_BITS = 17
WIDTH = 8
#: Labelled documents to train on, at most.
TRAINED = 4_000
#: Text of a batch whose features are computed at once: small arrays stay in the cache.
FEATURE_BYTES = 2 << 20

STEP = np.uint32(0x01000193)
SPREAD = np.uint32(0x9E3779B1)
SPACES = [32, *range(9, 14)]


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    """Rows of the table for 32-bit hashes; each kind of feature is spread in its own way."""
    mixed = (hashes ^ np.uint32(kind * 0x5BD1E995 & 0xFFFFFFFF)) * SPREAD
    return (mixed ^ (mixed >> np.uint32(15))) * SPREAD >> np.uint32(32 - TABLE_BITS)


def features(texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Buckets of trigrams, words and word pairs, and for each kind where every text's begin, with the total."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    n = len(codes)
    # Trigrams, a text's last two characters left out.
    grams = (codes[:-2] * STEP + codes[1:-1]) * STEP + codes[2:] if n > 2 else np.zeros(0, dtype=np.uint32)
    whole = np.ones(len(grams), dtype=bool)
    for back in (1, 2):
        at = starts[1:] - back
        whole[at[(at >= 0) & (at < len(grams))]] = False
    gram_starts = np.concatenate([[0], np.cumsum(whole)])[np.minimum(starts, len(grams))]
    # Words: hashes of code points weighted by powers of an odd number, made independent of the place by its inverse.
    inside = ~np.isin(codes, SPACES)
    edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    # A text's end also ends a word.
    cuts = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < n)]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts - 1]]) if n else cuts[:0]
    begins, ends = np.sort(np.concatenate([edge[0::2], cuts])), np.sort(np.concatenate([edge[1::2], cuts]))
    power = np.multiply.accumulate(np.full(n + 1, STEP), dtype=np.uint32)
    inverse = np.multiply.accumulate(np.full(n + 1, pow(int(STEP), -1, 1 << 32), dtype=np.uint32), dtype=np.uint32)
    sums = np.concatenate([np.zeros(1, dtype=np.uint32), np.cumsum((codes + np.uint32(1)) * power[:n], dtype=np.uint32)])
    words = (sums[ends] - sums[begins]) * inverse[begins]
    word_starts = np.searchsorted(begins, starts)
    # A word that follows itself is the same feature whatever the word: stuttering looks alike in any language.
    pairs = np.where(words[:-1] == words[1:], np.uint32(1), words[:-1] * SPREAD + words[1:])
    paired = np.ones(len(pairs), dtype=bool)
    last = word_starts[1:] - 1
    paired[last[(last >= 0) & (last < len(pairs))]] = False
    pair_starts = np.concatenate([[0], np.cumsum(paired)])[np.minimum(word_starts, len(pairs))]
    return [_bucket(grams[whole], 1), _bucket(words, 2), _bucket(pairs[paired], 3)], [gram_starts, word_starts, pair_starts]


@dataclass(frozen=True)
class TextModel:
    """What scoring needs: each vector's share in the log odds, and the constant part."""

    weights: np.ndarray
    base: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text; a text without features gets the constant part alone."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, starts in zip(*features(texts)):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
            total += np.diff(sums[starts])
            count += np.diff(starts)
        odds = np.clip(total / np.maximum(count, 1) + self.base, -500, 500)
        return 1 / (1 + np.exp(-odds))


def train(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 3, rate: float = 0.2, seed: int = 3) -> TextModel:
    """Trains on documents given as ``(buckets, shares)``; shares add up to 1 for each.

    Both classes weigh the same.  With a single class, or none, every text gets
    that class's smoothed share.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    if not 0 < labels.sum() < len(labels):
        return TextModel(np.zeros(1 << TABLE_BITS, dtype=np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (1 << TABLE_BITS, WIDTH))
    out, bias = rng.uniform(-1 / WIDTH, 1 / WIDTH, (2, WIDTH)), np.zeros(2)
    weigh = len(labels) / 2 / np.array([len(labels) - labels.sum(), labels.sum()])
    steps, done = epochs * len(labels), 0
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            speed = rate * (1 - done / steps)
            done += 1
            buckets, shares = documents[i]
            if not len(buckets):
                continue
            mean = shares @ vectors[buckets]
            odds = out @ mean + bias
            p = np.exp(odds - odds.max())
            error = p / p.sum()
            error[int(labels[i])] -= 1
            error *= speed * min(4.0, weigh[int(labels[i])])
            back = error @ out
            out -= np.outer(error, mean)
            bias -= error * 0.1
            # Vectors move by their shares, scaled so that the average moves by the step whatever the text's length.
            vectors[buckets] -= np.outer(shares / (shares @ shares), back)
    direction = out[1] - out[0]
    return TextModel((vectors @ direction).astype(np.float32), float(bias[1] - bias[0]))


def train_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINED) -> TextModel:
    """A model of ``labels.quality`` from up to ``limit`` labelled documents that aren't held out.

    Tasks turn whole texts into feature counts; only those reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", FEATURE_BYTES):
            found, starts = features(part.column("text").to_pylist())
            rows = [np.unique(np.concatenate([f[s[i] : s[i + 1]] for f, s in zip(found, starts)]), return_counts=True) for i in range(part.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("quality"),
                    pa.array([b.astype("<u4").tobytes() for b, _ in rows], pa.binary()),
                    pa.array([c.astype("<u4").tobytes() for _, c in rows], pa.binary()),
                ],
                names=["doc_id", "quality", "buckets", "counts"],
            )

    sample = labelled_sample(docs, labels, limit).select(F.col("doc_id").cast("long"), "text", F.col("quality").cast("double"))
    found = sample.mapInArrow(count, "doc_id long, quality double, buckets binary, counts binary").orderBy("doc_id").collect()
    documents = []
    for r in found:
        counts = np.frombuffer(r.counts, dtype="<u4").astype(np.float64)
        documents.append((np.frombuffer(r.buckets, dtype="<u4").astype(np.int64), counts / max(1.0, counts.sum())))
    return train(documents, np.array([r.quality for r in found], dtype=np.float64))


def score_documents(docs: DataFrame, model: TextModel) -> DataFrame:
    """Rows ``(doc_id, score)`` for every document: the probability of good quality. Null texts are empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", FEATURE_BYTES):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text").to_pylist()))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def keep_likely_good(docs: DataFrame, model: TextModel) -> DataFrame:
    """The rows of ``docs`` with a score of 0.5 or more, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column("text")], names=["at", "text"])
            for part in text_slices(iter([plain]), "text", FEATURE_BYTES):
                good = model.scores(part.column("text").to_pylist()) >= 0.5
                yield batch.slice(part.column("at")[0].as_py(), part.num_rows).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document under ``base``, learned from its labels; held-out documents take no part in training."""
    docs = load(spark, base, "documents")
    found = score_documents(docs, train_quality(docs, load(spark, base, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
