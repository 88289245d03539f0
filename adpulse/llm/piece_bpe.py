"""SentencePiece encoding and decoding for merge-type vocabularies.

A text's characters start as separate symbols.  An agenda holds every adjacent pair
that together is a piece, best score first and leftmost among equals; pairs are
joined in that order until none is left, and characters without a piece become
bytes.  No piece reaches across the start of a word or a line's end, so texts are
encoded word by word, and a worker remembers the words it has met.

Every new word is also encoded by the ``sentencepiece`` library, a whole Arrow batch
at a time.  A difference stops the job: such a vocabulary isn't of the merge type.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from adpulse.llm.arrays import text_slices
from adpulse.llm.tokens import BATCH_BYTES, WordwiseEncoder
from adpulse.sources.tables import load

SPACE = "▁"
#: Words with the spaces before them, and line ends.
WORDS = re.compile(rf"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+")
#: Words to encode or check at once.
WORDS_AT_ONCE = 4000
#: Words of up to so many characters are encoded together; the others keep an agenda each.
SHORT_WORD = 24
#: The place of pairs that are no piece: after all others.
NO_PIECE = 1 << 31
#: Symbols for characters that are in no piece, and for parts that were joined to the one before.
NO_SYMBOL, GAP = 0, 1

#: The library writes one replacement character for each byte that isn't UTF-8.
codecs.register_error("each byte", lambda e: ("�" * (e.end - e.start), e.end))


def read_model(path: str | None = None) -> bytes:
    """The model file's content; ``path`` defaults to ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class PieceEncoder(WordwiseEncoder):
    """Encodes and decodes as the library does with the same model, which must have pieces for single bytes."""

    #: Spaces before a word belong to it.
    whole = rf"(?:^|[ {SPACE}]) "

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.get_piece_size()
        self.bytes = {int(lib.id_to_piece(i)[3:5], 16): i for i in range(size) if lib.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model lacks pieces for single bytes")
        plain = [i for i in range(size) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.pieces = {lib.id_to_piece(i): i for i in plain}
        #: A pair's place in the agenda: pieces with equal scores share one.
        scores = {score: place for place, score in enumerate(sorted({lib.get_score(i) for i in plain}, reverse=True))}
        self.places = {piece: scores[lib.get_score(i)] for piece, i in self.pieces.items()}
        self._number_pairs()
        across = re.compile(rf"[^{SPACE}]{SPACE}|.\n|\n.", re.DOTALL)
        self.by_word = lib.normalize("a \n b") == f"{SPACE}a{SPACE}\n{SPACE}b" and not any(map(across.search, self.pieces))
        self.decoded = [b""] * size
        for byte, i in self.bytes.items():
            self.decoded[i] = bytes([byte])
        for piece, i in self.pieces.items():
            self.decoded[i] = piece.replace(SPACE, " ").encode()
        self.decoded[lib.unk_id()] = " ⁇ ".encode()
        self.opening = {i for piece, i in self.pieces.items() if piece.startswith(SPACE)}

    def _number_pairs(self) -> None:
        """Numbers all symbols and lists the pairs that join to a piece, for many words at once."""
        names = ["", "", *sorted({*self.pieces, *"".join(self.pieces)})]
        self.symbols = {name: i for i, name in enumerate(names) if name}
        self.symbol_ids = np.array([self.pieces.get(name, -1) for name in names])
        number = self.symbols.get
        pairs = sorted(
            (a * len(names) + b, self.places[piece], self.symbols[piece])
            for piece in self.pieces
            for i in range(1, len(piece))
            if (a := number(piece[:i])) and (b := number(piece[i:]))
        )
        self.pairs, self.pair_places, self.joined = np.array(pairs, dtype=np.int64).reshape(-1, 3).T.copy()

    def merged(self, word: str) -> list[str]:
        """The parts of a normalized word, by the agenda of adjacent pairs."""
        parts = list(word)
        places = self.places
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        agenda = [(places[pair], i, pair) for i, pair in enumerate(map("".join, zip(parts, parts[1:]))) if pair in places]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            # A part that was joined to another since is empty or longer now.
            if not parts[left] or right == len(parts) or parts[left] + parts[right] != pair:
                continue
            parts[left], parts[right] = pair, ""
            after[left] = end = after[right]
            if end < len(parts):
                before[end] = left
                if (new := pair + parts[end]) in places:
                    heappush(agenda, (places[new], left, new))
            start = before[left]
            if start >= 0 and (new := parts[start] + pair) in places:
                heappush(agenda, (places[new], start, new))
        return list(filter(None, parts))

    def word_ids(self, word: str) -> array:
        ids = array("I")
        for part in self.merged(word):
            known = self.pieces.get(part)
            if known is None:
                ids.extend(map(self.bytes.__getitem__, part.encode()))
            else:
                ids.append(known)
        return ids

    def _best_first(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the agenda of pairs of symbols, and what they join to."""
        keys = left * len(self.symbol_ids) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        known = self.pairs[at] == keys
        return np.where(known, self.pair_places[at], NO_PIECE), self.joined[at]

    def short_word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of many short words: in each step, every word joins the first pair in its own agenda."""
        count, width = len(words), max(map(len, words)) + 1
        # Every word is a row of symbols; where parts were joined, ``after`` and ``before`` skip the gap.
        sizes = np.fromiter(map(len, words), np.int64, count)
        parts = np.full((count, width), NO_SYMBOL)
        parts[np.arange(width) < sizes[:, None]] = np.fromiter(map(self.symbols.get, "".join(words), repeat(NO_SYMBOL)), np.int64, int(sizes.sum()))
        after, before = np.tile(np.arange(1, width + 1), (count, 1)), np.tile(np.arange(-1, width - 1), (count, 1))
        place, joined = self._best_first(parts[:, :-1], parts[:, 1:])
        rows = np.arange(count)
        while len(rows):
            at = place[rows].argmin(axis=1)
            some = place[rows, at] < NO_PIECE
            rows, at = rows[some], at[some]
            gone = after[rows, at]
            end = after[rows, gone]
            parts[rows, at], parts[rows, gone] = joined[rows, at], GAP
            after[rows, at], before[rows, end] = end, at
            place[rows, np.minimum(gone, width - 2)] = NO_PIECE
            place[rows, at], joined[rows, at] = self._best_first(parts[rows, at], parts[rows, end])
            start = before[rows, at]
            inner = start >= 0
            r, start = rows[inner], start[inner]
            place[r, start], joined[r, start] = self._best_first(parts[r, start], parts[r, at[inner]])
        found = self.symbol_ids[parts].astype("<u4")
        plain = (parts != GAP) & (np.arange(width) < sizes[:, None])
        data, ends = found[plain].tobytes(), (4 * np.cumsum(plain.sum(axis=1))).tolist()
        ids = [data[a:b] for a, b in zip([0, *ends], ends)]
        # Characters without a piece become bytes.
        for i in np.flatnonzero((plain & (self.symbol_ids[parts] < 0)).any(axis=1)).tolist():
            ids[i] = self.word_ids(words[i]).tobytes()
        return ids

    def encoded(self, words: list[str]) -> dict[str, bytes]:
        """Ids of distinct normalized words, compared with the library's."""
        line_end = self.library.encode("\n")
        begin, end = array("I", line_end).tobytes(), array("I", line_end[1:]).tobytes()
        short = [w for w in words if len(w) <= SHORT_WORD]
        new = [(w, self.word_ids(w).tobytes()) for w in words if len(w) > SHORT_WORD]
        for first in range(0, len(short), WORDS_AT_ONCE):
            some = short[first : first + WORDS_AT_ONCE]
            new += zip(some, self.short_word_ids(some))
        for first in range(0, len(new), WORDS_AT_ONCE):
            some, ids = zip(*new[first : first + WORDS_AT_ONCE])
            # At the start of a line a word keeps its form, with or without a space before it.
            want = self.library.encode("\n" + "\n".join(some).replace(SPACE, " "))
            if array("I", want).tobytes() != begin + end.join(ids):
                raise ValueError(f"the library encodes some of {some[:5]} and more in another way; is the model of the merge type?")
        return dict(new)

    def _joined(self, normal: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of normalized texts one after the other, and how many each has."""
        words = [WORDS.findall(t) if self.by_word else [t] for t in normal]
        known = self.encoded(list(set().union(*words)))
        ids = [b"".join(map(known.__getitem__, w)) for w in words]
        return np.frombuffer(b"".join(ids), dtype="<u4"), np.array([len(i) // 4 for i in ids], dtype=np.int64)

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self._joined(self.library.normalize(texts))

    def _after_space(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # A text's first word is encoded as if it followed a space. Only an empty text gets none.
        ids, sizes = self._joined([w or SPACE for w in self.library.normalize(words.to_pylist())])
        return ids, np.cumsum(sizes) - sizes, sizes

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for. The space before the first word is none of the text's."""
        data = b"".join(map(self.decoded.__getitem__, ids))
        first = next((i for i in ids if self.decoded[i]), None)
        return data[first in self.opening :].decode(errors="each byte")


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """This Python worker's encoder, kept for the tasks that follow."""
    return PieceEncoder(model)


def encode_and_decode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Rows ``(doc_id, n_tokens, ids, decoded)``: ids as little-endian unsigned 32-bit integers, with begin and end, and their text.

    Whole texts are encoded.  A null or empty text has the begin and end ids alone and
    decodes to an empty one.  Repeated rows give repeated results, an empty table
    none, and further columns are ignored.
    """
    content = read_model(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(content)
        begin, end = encoder.library.bos_id(), encoder.library.eos_id()
        for part in text_slices(batches, "text", BATCH_BYTES):
            found, starts = encoder.encode(part.column("text"))
            edges = starts.tolist()
            ids = [[begin, *found[a:b].tolist(), end] for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(starts) + 2),
                    pa.array([array("I", i).tobytes() for i in ids], pa.binary()),
                    pa.array(map(encoder.decode, ids), pa.string()),
                ],
                names=["doc_id", "n_tokens", "ids", "decoded"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded string")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document under ``base``, with digests of its ids and of the text they decode to."""
    found = encode_and_decode(load(spark, base, "documents"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
