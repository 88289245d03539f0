"""SentencePiece encoding and decoding against the library."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adpulse.llm import piece_bpe, tokens


@pytest.fixture(scope="module")
def encoder():
    return piece_bpe.piece_encoder(piece_bpe.read_model())


@pytest.mark.parametrize("short_word", [0, 24])
def test_ids_and_texts_match_the_library(monkeypatch, short_word):
    monkeypatch.setattr(tokens, "KNOWN_BYTES", 5000)
    monkeypatch.setattr(piece_bpe, "SHORT_WORD", short_word)
    encoder = piece_bpe.PieceEncoder(piece_bpe.read_model())
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab  ▁\n\r\t é日🙂<>s/x0A1' \x00theing", k=rng.randrange(30))) for _ in range(3000)]
    want = encoder.library.encode(texts)
    for first in range(0, len(texts), 100):
        ids, starts = encoder.encode(pa.array(texts[first : first + 100]))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == want[first : first + 100]
    assert [encoder.decode(ids) for ids in want] == encoder.library.decode(want)


def test_any_ids_decode_as_in_the_library(encoder):
    rng = random.Random(2)
    size = encoder.library.get_piece_size()
    lists = [[rng.choice([rng.randrange(size), rng.randrange(260)]) for _ in range(rng.randrange(8))] for _ in range(3000)]
    assert [encoder.decode(ids) for ids in lists] == encoder.library.decode(lists)


def test_a_difference_from_the_library_stops_the_job():
    encoder = piece_bpe.PieceEncoder(piece_bpe.read_model())
    # A damaged order of pairs, made up for this test.
    encoder.pair_places = -encoder.pair_places
    with pytest.raises(ValueError, match="merge type"):
        encoder.encode(pa.array(["Seventeen unfamiliar woodpeckers hammered overnight, yesterday"]))


def test_documents_with_odd_texts(spark, encoder):
    texts = [None, "", " ", "  two  spaces ", "日本語 🙂", "same", "same", "<s> is text </s>", "long " * 30_000, "x" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"ids": F.lit(0), "n_tokens": F.lit("x")})
    docs = docs.union(docs.where("doc_id = 3"))
    got = Counter((r.doc_id, r.n_tokens, tuple(np.frombuffer(r.ids, dtype="<u4").tolist()), r.decoded) for r in piece_bpe.encode_and_decode(docs).collect())
    want = Counter()
    for i, text in [*enumerate(texts), (3, texts[3])]:
        ids = encoder.library.encode(text or "", add_bos=True, add_eos=True)
        want[i, len(ids), tuple(ids), text or ""] += 1
    assert got == want
    assert piece_bpe.encode_and_decode(docs.limit(0)).count() == 0
