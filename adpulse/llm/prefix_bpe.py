"""Byte-pair encoding by dynamic programming over prefixes.

For every prefix of a piece of text, exactly one token can stand last in its
encoding.  Keeping that token for each prefix gives the encoding in one pass from
left to right, without merging pairs over and over: a token fits after a shorter
prefix if it and that prefix's last token stay apart when encoded together.

The table of last tokens also makes changes cheap.  Text added at the end goes on
from the last prefix, and after an edit only the pieces near it are encoded again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.arrays import text_slices
from adpulse.llm.tokens import BATCH_BYTES, WordwiseEncoder
from adpulse.sources.tables import load

#: Pieces that are encoded on their own, as byte-level vocabularies of this kind define them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What a worker remembers before it starts afresh: pairs of tokens, and pieces with their ids.
PAIRS_KEPT, PIECES_KEPT = 1_000_000, 150_000


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; ``path`` defaults to ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


class PrefixEncoder(WordwiseEncoder):
    """Encodes pieces of bytes with a table of last tokens; a token's id is its rank."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        #: Lengths of the tokens of four bytes or more, longest first, by their last four bytes.
        self.long: dict[bytes, list[int]] = {}
        for token in sorted(self.ranks, key=len, reverse=True):
            sizes = self.long.setdefault(token[-4:], [])
            if len(token) > 3 and len(token) not in sizes:
                sizes.append(len(token))
        self.pieces = regex.compile(pattern)
        #: Only for this pattern is it known that a word's end is also a piece's end.
        self.by_word = pattern == PATTERN
        self.apart: dict[int, bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def merged(self, data: bytes) -> list[bytes]:
        """Short ``data`` encoded by the definition: the pair of lowest rank is merged until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stays(self, before: int, token: int) -> bool:
        """Whether two tokens stay as they are when their bytes are encoded together; ``before`` is -1 at the start."""
        if len(self.apart) >= PAIRS_KEPT:
            self.apart.clear()
        parts = [self.tokens[t] for t in (before, token) if t >= 0]
        known = self.apart[before << 32 | token] = self.merged(b"".join(parts)) == parts
        return known

    def extend(self, piece: bytes, last: list[int]) -> list[int]:
        """Continues ``last``, the last token of each prefix of ``piece`` so far, to the piece's end. It begins as ``[-1]``."""
        rank, long, apart = self.ranks.get, self.long.get, self.apart.get
        for end in range(len(last), len(piece) + 1):
            for size in (*long(piece[end - 4 : end], ()), 3, 2, 1) if end > 3 else range(end, 0, -1):
                if size > end or (token := rank(piece[end - size : end])) is None:
                    continue
                fits = apart(last[end - size] << 32 | token)
                if fits or fits is None and self.stays(last[end - size], token):
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks single bytes")
        return last

    def read_back(self, last: list[int]) -> list[int]:
        """The encoding of a piece, from the last tokens of its prefixes."""
        ids, at = [], len(last) - 1
        while at:
            ids.append(last[at])
            at -= len(self.tokens[last[at]])
        return ids[::-1]

    def piece_ids(self, piece: bytes) -> list[int]:
        """Ids of one piece. A piece that is itself a token gets that id, whatever merging would give."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self.read_back(self.extend(piece, [-1]))

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        known = self.known
        if len(known) > PIECES_KEPT:
            known.clear()
        ids: list[int] = []
        sizes = np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            before = len(ids)
            for piece in self.pieces.findall(text):
                found = known.get(piece)
                if found is None:
                    found = known[piece] = tuple(self.piece_ids(piece.encode()))
                ids += found
            sizes[i] = len(ids) - before
        return np.array(ids, dtype=np.uint32), sizes

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def prefix_encoder(ranks: bytes) -> PrefixEncoder:
    """This Python worker's encoder, kept for the tasks that follow."""
    return PrefixEncoder(ranks)


class EditableText:
    """A text whose encoding follows its changes.

    Keeps each piece with its table of last tokens.  A change re-encodes from two
    pieces before it (a piece such as ``'re`` may form from the two before) to the
    first place where old and new pieces begin together again.
    """

    def __init__(self, encoder: PrefixEncoder, text: str = "") -> None:
        self.encoder, self.text = encoder, ""
        self.starts: list[int] = []
        self.tables: list[list[int]] = []
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, stop: int, text: str) -> None:
        """Puts ``text`` in place of the characters from ``start`` to ``stop``."""
        first = max(0, int(np.searchsorted(self.starts, start, side="right")) - 2)
        at = self.starts[first] if self.starts else 0
        moved = len(text) - (stop - start)
        later = {s + moved: i for i, s in enumerate(self.starts[first:], first) if s >= stop}
        new = self.text[:start] + text + self.text[stop:]
        starts, tables, rest = [], [], len(self.starts)
        for m in self.encoder.pieces.finditer(new, at):
            if m.start() >= start + len(text) and m.start() in later:
                rest = later[m.start()]
                break
            piece, old = m[0].encode(), first + len(starts)
            table = [-1]
            if old < len(self.starts) and self.starts[old] == m.start():
                # The same beginning: go on from the longest prefix that didn't change.
                kept = len(new[m.start() : min(max(start, m.start()), m.end())].encode())
                table = self.tables[old][: kept + 1]
            starts.append(m.start())
            tables.append(self.encoder.extend(piece, table))
        self.starts = self.starts[:first] + starts + [s + moved for s in self.starts[rest:]]
        self.tables = self.tables[:first] + tables + self.tables[rest:]
        self.text = new

    def ids(self) -> list[int]:
        found: list[int] = []
        for start, stop, table in zip(self.starts, [*self.starts[1:], len(self.text)], self.tables):
            whole = self.encoder.ranks.get(self.text[start:stop].encode())
            found += [whole] if whole is not None else self.encoder.read_back(table)
        return found


def encode_and_decode(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Rows ``(doc_id, n_tokens, ids, decoded)``: ids as little-endian unsigned 32-bit integers, and the bytes they stand for.

    Whole texts are encoded, without special tokens.  A null text is empty and has no ids.
    """
    content = read_ranks(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = prefix_encoder(content)
        for part in text_slices(batches, "text", BATCH_BYTES):
            ids, starts = encoder.encode(part.column("text"))
            data, edges = ids.astype("<u4").tobytes(), starts.tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(starts)),
                    pa.array([data[4 * a : 4 * b] for a, b in zip(edges, edges[1:])], pa.binary()),
                    pa.array([encoder.decode(ids[a:b].tolist()) for a, b in zip(edges, edges[1:])], pa.binary()),
                ],
                names=["doc_id", "n_tokens", "ids", "decoded"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded binary")


def document_encodings(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document under ``base``, with digests of its ids and of what they decode to."""
    found = encode_and_decode(load(spark, base, "documents"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
