"""Training sequences of documents that lie close together.

Each document gets a vector of hashed token counts, projected to three
dimensions.  A Hilbert curve through that space gives it a key; documents sorted
by key have neighbours with similar tokens, and each stretch of the curve is cut
into sequences of a fixed length.  Sequences therefore mix documents that belong
together, with no search for neighbours: one range sort does the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.arrays import text_slices
from adpulse.llm.tokens import BATCH_BYTES, read_tokenizer, text_encoder
from adpulse.session import scratch_path
from adpulse.sources.tables import load

LENGTH = 1024
SEPARATOR_ID = 0
BUCKETS = 4096
DIMENSIONS = 3
#: Bits a dimension: 3 x 16 fit into a long.
BITS = 16


def projected(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One point of the unit cube for each document: its hashed token counts in ``DIMENSIONS`` random directions.

    Counts go in as square roots, so that a few very common tokens don't decide
    the place.  Documents without tokens lie in the middle.
    """
    directions = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))
    bucket = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    points = np.full((len(starts) - 1, DIMENSIONS), 0.5)
    for i, (a, b) in enumerate(zip(starts.tolist(), starts[1:].tolist())):
        if b > a:
            counts = np.bincount(bucket[a:b], minlength=BUCKETS)
            used = np.flatnonzero(counts)
            weight = np.sqrt(counts[used])
            # A unit vector's projections are close to standard normal: four deviations cover them.
            points[i] = np.clip(0.5 + weight @ directions[used] / np.sqrt(b - a) / 8, 0, 1)
    return points


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place along the Hilbert curve of each point of the unit cube (rows), as int64.

    Works from the highest bit of each coordinate down: the octant a point lies
    in turns or mirrors the curve below it.  The bits that remain, interleaved
    and un-Gray-coded, are the key.
    """
    n = points.shape[1]
    x = np.minimum(points * (1 << bits), (1 << bits) - 1).astype(np.int64).T.copy()
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(n):
            mirrored = (x[i] >> b) & 1 == 1
            swap = np.where(mirrored, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(mirrored, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where((x[n - 1] >> b) & 1 == 1, (1 << b) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def curve_table(docs: DataFrame, path: str, tokenizer: str | None = None, separator: int = SEPARATOR_ID) -> DataFrame:
    """Encodes every text once, stores ids and curve keys as Parquet in ``path`` and returns that table.

    Columns: ``doc_id``, ``curve`` (the key) and ``ids``, little-endian unsigned
    integers of 16 bits (32 for vocabularies of over 65,536 ids) with the separator last.
    """
    spec = read_tokenizer(tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("curve", pa.int64()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(spec)
        kind = "<u2" if encoder.size <= 1 << 16 else "<u4"
        for part in text_slices(batches, "text", BATCH_BYTES):
            ids, starts = encoder.encode(part.column("text"))
            keys = hilbert_keys(projected(ids, starts))
            data = np.insert(ids, starts[1:], separator).astype(kind).tobytes()
            ends = ((starts + np.arange(len(starts))) * int(kind[2])).astype(np.int32)
            held = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(keys), held], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.mapInArrow(encode, "doc_id long, curve long, ids binary").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def cut_lengths(rest: int) -> list[int]:
    """Lengths of the sequences that hold the last ``rest`` tokens of a stretch: its powers of two, which need no padding."""
    return [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, length: int = LENGTH, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Packs all documents along the curve into sequences of ``length`` tokens.

    Returns a row for each piece of a document: ``doc_id``, ``start`` (its first
    token within the document), ``length``, ``doc_tokens`` (with the separator
    that ends each document), ``sequence_id``, ``offset`` (its place in the
    sequence) and ``ids`` (little-endian unsigned 32-bit integers).  Every token
    lies in exactly one piece.

    The sort's partitions are stretches of the curve.  Each is filled without a
    gap; what is left at its end forms sequences whose lengths are powers of two,
    so no padding is needed at all.  Rows with equal keys, such as copies, are
    spread by a hash, so that one large group spans many partitions.  A null text
    holds the separator alone; an empty table gives no rows.
    """
    spark = docs.sparkSession
    table = curve_table(docs, path or scratch_path(spark, "curve"), tokenizer)
    wide = 2 if max_id_bytes(tokenizer) == 2 else 4
    schema = pa.schema([(x, pa.int64()) for x in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The tokens of a stretch are known only at its end, so its last piece of a sequence's length stays open until then.
        sequence = TaskContext.get().partitionId() << 33
        open_pieces: list[tuple] = []
        filled = 0

        def flush(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pieces], type=f.type) for i, f in enumerate(schema)], schema=schema)

        for batch in batches:
            out: list[tuple] = []
            for doc_id, held in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids = np.frombuffer(held.as_buffer(), dtype=f"<u{wide}").astype("<u4")
                start = 0
                while start < len(ids):
                    taken = min(len(ids) - start, length - filled)
                    open_pieces.append((doc_id, start, taken, len(ids), sequence, filled, ids[start : start + taken].tobytes()))
                    start += taken
                    filled += taken
                    if filled == length:
                        out += open_pieces
                        open_pieces, filled, sequence = [], 0, sequence + 1
                if len(out) >= 4096:
                    yield flush(out)
                    out = []
            if out:
                yield flush(out)
        if not filled:
            return
        out, room, at = [], iter(cut_lengths(filled)), 0
        size = next(room)
        for doc_id, start, taken, total, _, _, data in open_pieces:
            done = 0
            while done < taken:
                part = min(taken - done, size - at)
                out.append((doc_id, start + done, part, total, sequence, at, data[4 * done : 4 * (done + part)]))
                done, at = done + part, at + part
                if at == size:
                    sequence, at, size = sequence + 1, 0, next(room, 0)
        yield flush(out)

    along = (
        table.withColumn("tie", F.xxhash64("doc_id", "ids"))
        .repartitionByRange("curve", "tie")
        .sortWithinPartitions("curve", "tie")
        .select("doc_id", "ids")
    )
    return along.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def max_id_bytes(tokenizer: str | None) -> int:
    """Bytes an id takes in the curve table."""
    return 2 if text_encoder(read_tokenizer(tokenizer)).size <= 1 << 16 else 4


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents under ``base`` in sequences of 1024 tokens, with a checksum for each piece's ids."""
    pieces = pack_documents(load(spark, base, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
