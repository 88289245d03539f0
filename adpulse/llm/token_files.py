"""Token ids of documents in packed binary files.

Every id takes the fewest bits that hold the vocabulary (16 for 50,257 ids, 15
for 32,000), so files are half the size of 32-bit ids or less.  A file holds one
range of documents in ascending order of their ids:

    blocks     ids packed in blocks of ``BLOCK_IDS``; each begins on a whole byte
    documents  the number of ids before each document in the file, and the total (int64)
    keys       doc_id of each document (int64), and whether it is null (uint8)
    offsets    the byte at which each block begins, and the end of the last (int64)
    footer     magic, bits an id, documents, ids, blocks (5 int64)

Blocks unpack with a few numpy operations, and any document can be read alone:
its first id and the block offsets say which bytes to fetch.

Files are written by the tasks themselves through ``pyarrow.fs``, under names
that depend only on their place in the order.  A task that runs again replaces
its file with the same bytes, and the list of files is kept only once all are
complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.arrays import text_slices
from adpulse.llm.tokens import BATCH_BYTES, read_tokenizer, text_encoder
from adpulse.session import scratch_path
from adpulse.sources.tables import load

MAGIC = 0x31_4B_43_41_50_4B_4F_54
FOOTER = 5 * 8
#: A multiple of 8, so that a block fills whole bytes at any width.
BLOCK_IDS = 1 << 16
#: The documented token that ends each document.
END_ID = 2


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` with ``bits`` bits each, lowest bits first, padded with zeros to a multiple of 8 ids."""
    eights = np.zeros((-(-len(ids) // 8), 8), dtype=np.uint64)
    eights.reshape(-1)[: len(ids)] = ids
    if bits in (8, 16, 32):
        return eights.astype(f"<u{bits // 8}").tobytes()
    out = np.zeros((len(eights), bits), dtype=np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = eights[:, k] << np.uint64(shift)
        for j in range((shift + bits + 7) // 8):
            out[:, byte + j] |= (value >> np.uint64(8 * j)).astype(np.uint8)
    return out.tobytes()


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of ``packed`` (uint32)."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, dtype=f"<u{bits // 8}", count=count).astype(np.uint32)
    rows = np.frombuffer(packed, dtype=np.uint8).reshape(-1, bits)
    out = np.zeros((len(rows), 8), dtype=np.uint64)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = np.zeros(len(rows), dtype=np.uint64)
        for j in range((shift + bits + 7) // 8):
            value |= rows[:, byte + j].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:count].astype(np.uint32)


class TokenFileWriter:
    """Writes one file front to back; keeps one block and 17 bytes a document in memory."""

    def __init__(self, out, vocabulary: int) -> None:
        self.out, self.bits = out, bits_for(vocabulary)
        self.rest = np.zeros(0, dtype=np.uint32)
        self.ids, self.at = 0, 0
        self.starts: list[np.ndarray] = []
        self.keys: list[np.ndarray] = []
        self.nulls: list[np.ndarray] = []
        self.offsets: list[int] = [0]

    def _blocks(self, least: int) -> None:
        done = 0
        while len(self.rest) - done >= least and done < len(self.rest):
            packed = pack(self.rest[done : done + BLOCK_IDS], self.bits)
            self.out.write(packed)
            self.at += len(packed)
            self.offsets.append(self.at)
            done += BLOCK_IDS
        self.rest = self.rest[done:].copy()

    def add(self, doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray) -> None:
        """Appends documents whose ids stand one after the other, beginning at ``starts`` (and the total)."""
        self.starts.append(starts[:-1] + self.ids)
        self.keys.append(doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        self.nulls.append(doc_ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint8))
        self.ids += len(ids)
        self.rest = np.concatenate([self.rest, ids])
        self._blocks(BLOCK_IDS)

    def close(self) -> None:
        self._blocks(1)
        keys = np.concatenate([np.zeros(0, dtype=np.int64), *self.keys])
        self.out.write(np.concatenate([*self.starts, [self.ids]]).astype("<i8").tobytes())
        self.out.write(keys.astype("<i8").tobytes() + b"".join(x.tobytes() for x in self.nulls))
        self.out.write(np.array([*self.offsets, MAGIC, self.bits, len(keys), self.ids, len(self.offsets) - 1], dtype="<i8").tobytes())
        self.out.close()


class TokenFile:
    """Random access to one file: ``file[i]`` is the ids of its i-th document."""

    def __init__(self, source) -> None:
        self.source = source
        size = source.size()
        magic, self.bits, documents, self.ids, blocks = np.frombuffer(source.read_at(FOOTER, size - FOOTER), dtype="<i8").tolist()
        if magic != MAGIC:
            raise ValueError("not a file of packed token ids")
        tail = 8 * (blocks + 1) + FOOTER
        self.offsets = np.frombuffer(source.read_at(8 * (blocks + 1), size - tail), dtype="<i8")
        at = int(self.offsets[-1])
        self.starts = np.frombuffer(source.read_at(8 * (documents + 1), at), dtype="<i8")
        at += 8 * (documents + 1)
        self.doc_ids = np.frombuffer(source.read_at(8 * documents, at), dtype="<i8")
        self.null = np.frombuffer(source.read_at(documents, at + 8 * documents), dtype=np.uint8).astype(bool)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def span(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, from the blocks that hold them alone."""
        if stop <= start:
            return np.zeros(0, dtype=np.uint32)
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS + 1
        begin, end = int(self.offsets[first]), int(self.offsets[last])
        count = min(last * BLOCK_IDS, self.ids) - first * BLOCK_IDS
        held = unpack(self.source.read_at(end - begin, begin), self.bits, count)
        return held[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]

    def __getitem__(self, i: int) -> np.ndarray:
        return self.span(int(self.starts[i]), int(self.starts[i + 1]))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encodes every text and writes the ids, each document's followed by ``end_id``, to files in ``folder``.

    Returns one row a file: ``file``, ``path``, ``n_documents``, ``n_ids`` and
    ``start`` (the ids in all files before it).  Documents stand in ascending
    order of ``doc_id``; null ids come first, and rows that share an id follow
    the hash of their texts, which also lets a very frequent id span files.
    A null text is empty: it holds the end id alone.  An empty table gives no file.
    """
    spec = read_tokenizer(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(spec)
        number, writer = TaskContext.get().partitionId(), None
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        final = f"{root}/tokens-{number:06d}.bin"
        attempt = f"{root}/.{uuid.uuid4().hex}"
        for part in text_slices(batches, "text", BATCH_BYTES):
            if writer is None:
                store.create_dir(root, recursive=True)
                writer = TokenFileWriter(store.open_output_stream(attempt), max(encoder.size, end_id + 1))
            ids, starts = encoder.encode(part.column("text"))
            writer.add(part.column("doc_id"), np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts)))
        if writer is not None:
            writer.close()
            store.move(attempt, final)
            row = {"file": [number], "path": [final], "n_documents": [sum(map(len, writer.keys))], "n_ids": [writer.ids]}
            yield pa.RecordBatch.from_pydict(row, schema=pa.schema([("file", pa.int64()), ("path", pa.string()), ("n_documents", pa.int64()), ("n_ids", pa.int64())]))

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .drop("tie")
    )
    # One row a file: as many as the sort has partitions.
    files = ordered.mapInArrow(write, "file long, path string, n_documents long, n_ids long").collect()
    rows, start = [], 0
    for f in sorted(files, key=lambda f: f.file):
        rows.append((f.file, f.path, f.n_documents, f.n_ids, start))
        start += f.n_ids
    return docs.sparkSession.createDataFrame(rows, "file long, path string, n_documents long, n_ids long, start long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents read back from the files that ``write_token_files`` listed.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers).
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["path"]) as source:
                    file, first = TokenFile(source), 0
                    while first < len(file):
                        # About 4 million ids at a time, or one longer document.
                        last = max(first + 1, int(np.searchsorted(file.starts, file.starts[first] + (4 << 20), side="right")) - 1)
                        base, starts = int(file.starts[first]), file.starts[first : last + 1]
                        data = file.span(base, int(starts[-1])).astype("<u4").tobytes()
                        ends = ((starts - base) * 4).tolist()
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(file.doc_ids[first:last], mask=file.null[first:last]),
                                pa.array(starts[:-1] + row["start"]),
                                pa.array(np.diff(starts)),
                                pa.array([data[a:b] for a, b in zip(ends, ends[1:])], type=pa.binary()),
                            ],
                            schema=schema,
                        )
                        first = last

    return files.repartition(max(1, files.count()), "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_documents(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Writes all documents under ``base`` to packed files and returns what the files hold for each.

    Columns: ``doc_id``, ``start``, ``n_tokens`` (with the end id) and
    ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers.
    """
    folder = folder or scratch_path(spark, "token-files")
    files = write_token_files(load(spark, base, "documents"), folder)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
