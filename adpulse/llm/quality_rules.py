"""Quality rules: counts over whole texts, hard limits, and boosted trees for the rest.

The counts are those that web-corpus filters use: symbols, repeated lines and
repeated word sequences.  Two fixed rules reject outright.  Other documents are
judged by gradient-boosted trees trained on labelled ones, with monotonic
constraints: more symbols or more repetition never raises a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.arrays import list_starts, numbered_words, text_slices
from adpulse.llm.labelled import labelled_sample
from adpulse.llm.trees import Trees, fit
from adpulse.sources.tables import load

SYMBOLS = "[#*$%&|<>]"
WORD = r"[^\x20\x09-\x0D]"
LEAST_WORDS = 50
#: Percent of words that may stand in repeated sequences of three.
MOST_REPEATED = 50
#: Labelled documents to train on, at most.
TRAINED = 8_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Features of the trees and the direction in which each may move the score.
FEATURES = {
    "symbols a word": -1,
    "repeated lines a line": -1,
    "words in repeated sequences": -1,
    "different words": 0,
    "letters in upper case": 0,
    "other punctuation a word": 0,
    "digits a character": 0,
    "characters a word": 0,
    "words a line": 0,
}


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each start and the next."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[starts])


def _repeats(keys: np.ndarray) -> np.ndarray:
    """How often each element's value occurs."""
    codes, _ = pd.factorize(keys)
    return np.bincount(codes, minlength=1)[codes] if len(codes) else codes


def document_counts(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of each text by name, and its row of features for the trees."""
    n = len(texts)
    words, starts, vocabulary = numbered_words(texts)
    size, each = max(1, len(vocabulary)), np.diff(starts)
    owner = np.repeat(np.arange(n), each)
    chars = pc.utf8_length(vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)

    # Windows of three words that lie in one text, numbered exactly in two steps.
    repeated = np.zeros(len(words), dtype=bool)
    if len(words) > 2:
        pairs, _ = pd.factorize(words[:-1] * size + words[1:])
        inside = np.flatnonzero(owner[:-2] == owner[2:])
        threes, different = pd.factorize(pairs[inside] * size + words[inside + 2])
        again = inside[_repeats(owner[inside] * max(1, len(different)) + threes) > 1]
        for k in range(3):
            repeated[again + k] = True

    lines = pc.split_pattern(texts, "\n")
    line_starts, coded = list_starts(lines), lines.flatten().dictionary_encode()
    line, kinds = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), max(1, len(coded.dictionary))
    filled = pc.match_substring_regex(coded.dictionary, WORD).to_numpy(zero_copy_only=False)[line]
    same = pd.Series(np.repeat(np.arange(n), np.diff(line_starts)) * kinds + line).duplicated().to_numpy()

    def count(pattern: str) -> np.ndarray:
        found = pc.count_substring_regex(vocabulary, pattern).to_numpy(zero_copy_only=False)
        return _sums(found[words], starts)

    counts = {
        "n_words": each,
        "word_chars": _sums(chars[words], starts),
        "n_symbols": count(SYMBOLS),
        "n_dup_lines": _sums(same & filled, line_starts),
        "n_repeat_words": _sums(repeated, starts),
    }
    least, letters = np.maximum(each, 1), np.maximum(counts["word_chars"], 1)
    different = np.bincount(owner[~pd.Series(owner * size + words).duplicated().to_numpy()], minlength=n)
    rows = np.column_stack(
        [
            counts["n_symbols"] / least,
            counts["n_dup_lines"] / np.maximum(_sums(filled, line_starts), 1),
            counts["n_repeat_words"] / least,
            different / least,
            count(r"\p{Lu}") / letters,
            count(r"[!?;:=_~^@+/\\]") / least,
            count(r"\p{Nd}") / letters,
            letters / least,
            least / np.maximum(_sums(filled, line_starts), 1),
        ]
    )
    return counts, rows


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Documents that the fixed rules reject: very short ones and those that mostly repeat themselves."""
    return (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])


def train_rules(docs: DataFrame, labels: DataFrame, limit: int = TRAINED) -> Trees:
    """Trees fitted to the features of up to ``limit`` labelled documents (a few numbers each reach the driver)."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            _, rows = document_counts(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.array(rows.tolist(), pa.list_(pa.float64()))], names=["doc_id", "quality", "row"])

    sample = labelled_sample(docs, labels, limit).select(F.col("doc_id").cast("long"), "text", F.col("quality").cast("double"))
    found = sample.mapInArrow(features, "doc_id long, quality double, row array<double>").orderBy("doc_id").collect()
    rows = np.array([r.row for r in found], dtype=np.float64).reshape(-1, len(FEATURES))
    return fit(rows, np.array([r.quality for r in found], dtype=np.float64), list(FEATURES.values()))


def judge_documents(docs: DataFrame, model: Trees) -> DataFrame:
    """Rows ``(doc_id, counts..., base_failed, score, kept)`` for every document.

    ``kept`` is false where a fixed rule fails, else whether the trees find label 1
    likelier than not.  Null and empty texts have no words and fail.
    """
    types = ", ".join(f"{c} long" for c in COUNTS)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            counts, rows = document_counts(part.column("text"))
            failed, odds = base_failed(counts), model.log_odds(rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS), pa.array(failed), pa.array(1 / (1 + np.exp(-odds))), pa.array(~failed & (odds >= 0))],
                names=["doc_id", *COUNTS, "base_failed", "score", "kept"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(judge, f"doc_id long, {types}, base_failed boolean, score double, kept boolean")


def keep_good(docs: DataFrame, model: Trees) -> DataFrame:
    """The rows of ``docs`` whose texts pass, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column("text")], names=["at", "text"])
            for part in text_slices(iter([plain]), "text"):
                counts, rows = document_counts(part.column("text"))
                good = ~base_failed(counts) & (model.log_odds(rows) >= 0)
                yield batch.slice(part.column("at")[0].as_py(), part.num_rows).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict for every document under ``base``, by rules trained on its labels."""
    docs = load(spark, base, "documents")
    return judge_documents(docs, train_rules(docs, load(spark, base, "labels")))
