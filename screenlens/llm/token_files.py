"""Token ids in compressed binary files.

A file holds the ids of consecutive documents as 32-bit integers, cut into
blocks of a fixed size.  Each block is transposed into its four byte planes and
each plane is compressed with zstandard: high bytes of ids are nearly constant,
so they shrink to almost nothing.  An index at the end of the file says where
every plane lies and which documents the file holds, so a reader can fetch any
block or document alone.

Layout: the planes of all blocks; then one zstandard frame with the index,
which is the number of blocks and of documents, the end of each plane in the
file, and the id, NULL flag and length of each document, all as little-endian
64-bit integers; then the size of that frame in 8 bytes and ``MAGIC``.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlens.llm.scratch import Scratch, small_arrow_batches
from screenlens.llm.tokens import TokenEncoder, default_tokenizer, text_parts

MAGIC = b"IDPLANE1"
#: Ids in a block.
BLOCK = 1 << 16
PLANES = 4
#: Ids that a reader hands on at once; one longer document goes alone.
BATCH_IDS = 4_000_000

_LONGS = np.dtype("<i8")


def encode_block(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of up to ``BLOCK`` ids, lowest bytes first."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T
    return [zstandard.compress(np.ascontiguousarray(plane), 3) for plane in planes]


def decode_block(planes: list[bytes]) -> np.ndarray:
    """The ids behind ``encode_block``."""
    raw = np.stack([np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes], axis=1)
    return np.ascontiguousarray(raw).view("<u4").ravel()


class TokenFileWriter:
    """Writes documents one after another and the index when closed."""

    def __init__(self, stream):
        self.stream = stream
        self.waiting: list[np.ndarray] = []
        self.held = self.at = self.tokens = 0
        self.ends: list[int] = []
        self.documents: list[np.ndarray] = []

    def add(self, doc_ids: np.ndarray, null: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.documents.append(np.stack((doc_ids, null, lengths), axis=1).astype(_LONGS))
        self.waiting.append(ids)
        self.held += len(ids)
        self.tokens += len(ids)
        if self.held >= BLOCK:
            self._write(whole=True)

    def _write(self, whole: bool) -> None:
        ids = np.concatenate(self.waiting)
        last = len(ids) - len(ids) % BLOCK if whole else len(ids)
        for low in range(0, last, BLOCK):
            for plane in encode_block(ids[low : min(low + BLOCK, last)]):
                self.stream.write(plane)
                self.at += len(plane)
                self.ends.append(self.at)
        self.waiting, self.held = [ids[last:].copy()], len(ids) - last

    def close(self) -> int:
        """Write what is left and the index; the number of documents."""
        if self.held:
            self._write(whole=False)
        documents = np.concatenate([np.zeros((0, 3), _LONGS), *self.documents])
        index = np.concatenate(([len(self.ends) // PLANES, len(documents)], self.ends, documents.ravel()))
        frame = zstandard.compress(index.astype(_LONGS).tobytes())
        self.stream.write(frame + len(frame).to_bytes(8, "little") + MAGIC)
        return len(documents)


class TokenFileReader:
    """Reads the index of an open file, and its blocks on request."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        tail = file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError("not a token file, or cut short")
        frame = int.from_bytes(tail[:8], "little")
        index = np.frombuffer(zstandard.decompress(file.read_at(frame, size - 16 - frame)), _LONGS)
        self.blocks = int(index[0])
        self.ends = np.concatenate(([0], index[2 : 2 + PLANES * self.blocks]))
        documents = index[2 + PLANES * self.blocks :].reshape(-1, 3)
        self.doc_ids, self.null, self.lengths = documents[:, 0], documents[:, 1] != 0, documents[:, 2]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only blocks that hold them are read."""
        first, last = start // BLOCK, -(-stop // BLOCK)
        if first >= last:
            return np.zeros(0, "<u4")
        bounds = self.ends[first * PLANES : last * PLANES + 1]
        raw, bounds = self.file.read_at(int(bounds[-1] - bounds[0]), int(bounds[0])), (bounds - bounds[0]).tolist()
        planes = [raw[a:b] for a, b in zip(bounds, bounds[1:])]
        found = [decode_block(planes[i : i + PLANES]) for i in range(0, len(planes), PLANES)]
        return np.concatenate(found)[start - first * BLOCK : stop - first * BLOCK]


def write_token_files(
    docs: DataFrame, folder: str, text: str = "text", tokenizer: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order; one row per file tells what it holds.

    ``folder`` is a path or address that every executor can write to.  The plan
    returned is lazy: save it, and read only the files it names, since a task
    that was run again leaves a file of its own.  Columns: ``part`` (files in
    order), ``path``, ``documents``, ``tokens``.

    NULL and empty texts hold ``end_id`` alone.  Rows without a ``doc_id`` come
    first.  Repeated ids stay, in the order of their texts' hashes.  ``doc_id``
    must be a whole number; other columns are ignored.
    """
    path, text_hash = tokenizer or default_tokenizer(), F.xxhash64(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        address = f"{folder}/{part:06d}-{uuid.uuid4().hex}.ids"
        store, place = FileSystem.from_uri(address)
        store.create_dir(place.rpartition("/")[0], recursive=True)
        encoder = TokenEncoder.shared(path)
        with store.open_output_stream(place) as stream:
            writer = TokenFileWriter(stream)
            for rows in text_parts(batches, 1):
                ids, ends = encoder.encode(rows.column(1), end_id)
                own = rows.column(0)
                null = own.is_null().to_numpy(zero_copy_only=False)
                writer.add(own.cast(pa.int64()).fill_null(0).to_numpy(), null, ids, np.diff(ends))
            count = writer.close()
        yield pa.RecordBatch.from_pylist([{"part": part, "path": address, "documents": count, "tokens": writer.tokens}])

    # Dealt out by id alone: the texts needn't be read to find the ranges.
    rows = docs.select("doc_id", text).repartitionByRange("doc_id").sortWithinPartitions("doc_id", text_hash)
    return rows.mapInArrow(run, "part long, path string, documents long, tokens long")


def read_token_files(files: DataFrame, checksums: bool = False) -> DataFrame:
    """Every document in ``files`` (the saved result of ``write_token_files``).

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids``, its ids as little-endian unsigned 32-bit integers.  With
    ``checksums`` there is ``ids_crc32`` in place of them, so no id leaves its task.
    """
    last = "ids_crc32 long" if checksums else "ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, place = FileSystem.from_uri(row["path"])
            with store.open_input_file(place) as file:
                reader = TokenFileReader(file)
                ends = np.concatenate(([0], np.cumsum(reader.lengths)))
                low = 0
                while low < len(reader.lengths):
                    high = max(low + 1, int(np.searchsorted(ends, ends[low] + BATCH_IDS, "right")) - 1)
                    raw = reader.ids(int(ends[low]), int(ends[high])).tobytes()
                    offsets = 4 * (ends[low : high + 1] - ends[low])
                    if checksums:
                        view, at = memoryview(raw), offsets.tolist()
                        ids = pa.array([zlib.crc32(view[a:b]) for a, b in zip(at, at[1:])], pa.int64())
                    else:
                        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(raw)]
                        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), high - low, buffers).cast(pa.binary())
                    own = pa.array(reader.doc_ids[low:high], mask=reader.null[low:high])
                    start = pa.array(row["start"] + ends[low:high])
                    columns = [own, start, pa.array(reader.lengths[low:high]), ids]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", last.split()[0]])
                    low = high

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one short row per file
    named = files.where("documents > 0").select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return named.repartition(max(1, files.count())).mapInArrow(run, f"doc_id long, start long, n_tokens long, {last}")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files under the shared scratch folder and read them back."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    with small_arrow_batches(spark):
        files = scratch.save(write_token_files(docs, f"{scratch.folder}/ids"))
    return read_token_files(files, checksums=True)
