"""Credentials in texts, found by regular expressions behind a trigram index.

Most rules can match only where certain letters stand together: a rule for
``AKIA...`` needs the trigrams ``aki`` and ``kia``.  These needs are derived from
the expressions themselves, as Boolean queries over trigrams.  Each block of
documents gets an inverted index of the trigrams that rules ask for; intersecting
its postings leaves few candidates, and only those are searched by the rule.  A
rule without a mandatory trigram, such as one for long hexadecimal runs, reads
every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.arrays import text_slices
from adpulse.sources.tables import load


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches count if ``group`` of the pattern has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    flags: int = re.ASCII


#: Assigned values, cloud access keys and long hexadecimal runs.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
)
#: Formats that services publish for their own credentials.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"github_pat_[A-Za-z0-9_]{60,}"),
    *(Rule("github", rf"\bgh{use}_[A-Za-z0-9]{{36,}}") for use in "pousr"),
    Rule("slack", r"\bxox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s:/@]*:[^\s/@]{3,}@"),
)
RULES = BASE_RULES + SERVICE_RULES

#: A query: a trigram, or ("and" | "or", queries). An empty "and" holds everywhere.
Query = bytes | tuple


def trigram_query(pattern: str) -> Query:
    """Trigrams of lower-case text that every match must contain, in Boolean form."""
    return _needs(_parser.parse(pattern))


def _needs(parts) -> Query:
    found: list[Query] = []
    run = b""
    for op, value in [*parts, (None, None)]:
        if op is _parser.LITERAL and value < 128:
            run += chr(value).lower().encode()
            continue
        found += [run[i : i + 3] for i in range(len(run) - 2)]
        run = b""
        if op is _parser.SUBPATTERN:
            found.append(_needs(value[-1]))
        elif op is _parser.ATOMIC_GROUP:
            found.append(_needs(value))
        elif op is _parser.BRANCH:
            found.append(("or", [_needs(x) for x in value[1]]))
        elif op in (_parser.MAX_REPEAT, _parser.MIN_REPEAT, _parser.POSSESSIVE_REPEAT) and value[0]:
            found.append(_needs(value[2]))
    return ("and", [q for q in found if not holds_everywhere(q)])


def holds_everywhere(query: Query) -> bool:
    """Whether a query rules nothing out."""
    if isinstance(query, bytes):
        return False
    kind, parts = query
    return not parts if kind == "and" else any(map(holds_everywhere, parts))


def trigrams_of(query: Query) -> set[bytes]:
    return {query} if isinstance(query, bytes) else set().union(*map(trigrams_of, query[1]))


#: Lower case for A-Z alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


class TrigramIndex:
    """Postings of chosen trigrams over one block of texts, as one flag a text."""

    def __init__(self, texts: pa.Array, trigrams: set[bytes]) -> None:
        self.size = len(texts)
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64 if pa.types.is_large_string(texts.type) else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = texts.buffers()[2]
        chars = LOWER[np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]]] if data is not None else np.zeros(0, dtype=np.uint8)
        self.postings = {t: np.zeros(self.size, dtype=bool) for t in trigrams}
        if len(chars) < 3:
            return
        pairs = chars[:-1].astype(np.uint16) << np.uint16(8) | chars[1:]
        wanted = np.zeros(1 << 16, dtype=bool)
        wanted[[t[0] << 8 | t[1] for t in trigrams]] = True
        at = np.flatnonzero(wanted[pairs[:-1]])
        codes = pairs[at].astype(np.uint32) << np.uint32(8) | chars[at + 2]
        for t, held in self.postings.items():
            held[np.searchsorted(ends - ends[0], at[codes == int.from_bytes(t)], side="right") - 1] = True

    def candidates(self, query: Query) -> np.ndarray:
        """Which texts may match."""
        if isinstance(query, bytes):
            return self.postings[query]
        kind, parts = query
        found = np.full(self.size, kind == "and")
        for part in parts:
            found = found & self.candidates(part) if kind == "and" else found | self.candidates(part)
        return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows ``(doc_id, spans)`` for every document, found or not.

    ``spans`` lists ``(start, kind, end)`` by start, then in the order of the rules;
    positions count code points, the end is exclusive.  Each rule's matches are the
    leftmost that don't overlap; those too short are dropped.  Null texts are empty.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    asked = set().union(*map(trigrams_of, queries))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [re.compile(_only_long(r), r.flags) for r in rules]
        span = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])
        for part in text_slices(batches, "text", 4 << 20):
            texts, index = part.column("text"), TrigramIndex(part.column("text"), asked)
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(part.num_rows)]
            for order, (rule, query, search) in enumerate(zip(rules, queries, searches)):
                for i in np.flatnonzero(index.candidates(query)).tolist():
                    for m in search.finditer(texts[i].as_py()):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found[i].append((m.start(), order, m.end()))
            spans = [[(start, rules[order].kind, end) for start, order, end in sorted(f)] for f in found]
            rows = pa.array([[{"start": a, "kind": k, "end": b} for a, k, b in s] for s in spans], type=pa.list_(span))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), rows], names=["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "doc_id long, spans array<struct<start: long, kind: string, end: long>>")


def _only_long(rule: Rule) -> str:
    """The same matches without the short ones, where the pattern is one repeated class: these are found many times faster."""
    parts = _parser.parse(rule.pattern)
    repeated = len(parts) == 1 and parts[0][0] is _parser.MAX_REPEAT and len(parts[0][1][2]) == 1 and rule.pattern.endswith("+")
    return f"{rule.pattern[:-1]}{{{rule.least},}}" if repeated else rule.pattern


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document under ``base``: counts by kind, a digest of the base kinds' spans, and all spans."""
    kinds = [r.kind for r in BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(load(spark, base, "documents"))
    return found.select(
        "doc_id",
        *map(count, kinds),
        F.sha2(joined_spans(F.filter("spans", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )
