"""Token ids as framed binary records with a separate offset index.

Data files ``<part>-<id>.rec`` hold one record per document, in ascending
document order over all files::

    uint64 length of the payload | uint32 masked checksum of those 8 bytes
    payload: token ids, little-endian, 2 or 4 bytes each
    uint32 masked checksum of the payload

The checksum is CRC-32, masked by a rotation by 15 bits and a constant so that
a checksum stored inside data never validates itself.  The file ``.idx`` beside each data
file holds ``int64 doc_id, int64 offset`` per record: a reader that shuffles
picks offsets from the index and seeks, without reading the data in between.
The table ``manifest`` lists the data files that count.  A task that runs
twice leaves a spare file that no manifest row names.

Null texts count as empty, and an empty text still gives a record (its end
id).  Rows that repeat a document id each give a record.  An empty table
gives an empty manifest.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.llm.arrow import batches
from ordercraft.llm.encoding import word_ids

MANIFEST = "part long, path string, id_bytes int, n_docs long, n_tokens long"
READ_BACK = "doc_id long, start long, n_tokens long, ids_crc32 long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def payloads(path: str, offsets: Iterable[int] | None = None) -> Iterator[bytes]:
    """Payloads of a data file: all in order, or those at ``offsets`` in the order asked for."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) if offsets is not None else store.open_input_stream(name, buffer_size=1 << 20) as f:
        wanted = iter(offsets) if offsets is not None else None
        while True:
            if wanted is not None:
                if (at := next(wanted, None)) is None:
                    return
                f.seek(at)
            head = f.read(12)
            if not head:
                return
            length, check = struct.unpack("<QI", head)
            if masked_crc(head[:8]) != check:
                raise ValueError(f"damaged record length in {path}")
            payload = f.read(length)
            if masked_crc(payload) != struct.unpack("<I", f.read(4))[0]:
                raise ValueError(f"damaged record in {path}")
            yield payload


def index(path: str) -> np.ndarray:
    """The offset index of a data file: rows of document id and offset."""
    store, name = fs.FileSystem.from_uri(path.removesuffix(".rec") + ".idx")
    with store.open_input_file(name) as f:
        return np.frombuffer(f.read(), "<i8").reshape(-1, 2)


def write_records(docs: DataFrame, vocabulary: str, folder: str, end_id: int) -> DataFrame:
    """Encode ``text`` of every row and write record files in order of ``doc_id``.

    ``vocabulary`` is the path of a tokenizer file; ``end_id`` is appended to
    each document.  Returns the manifest table.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_ids(shared.value, "<u2")
        end, at, n_docs, n_tokens = np.array([end_id], "<u2").tobytes(), 0, 0, 0
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.rec"
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(os.path.dirname(name), recursive=True)
        with store.open_output_stream(name) as data, store.open_output_stream(name[:-4] + ".idx") as offsets:
            for batch in parts:
                for doc_id, ids in zip(batch.column(0), cache.texts(batch.column(1)), strict=True):
                    record = frame(payload := ids + end)
                    data.write(record)
                    offsets.write(struct.pack("<qq", -1 if (i := doc_id.as_py()) is None else i, at))
                    at, n_docs, n_tokens = at + len(record), n_docs + 1, n_tokens + len(payload) // 2
        if n_docs:
            yield from batches([(part, path, 2, n_docs, n_tokens)], MANIFEST)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record back: one row per document with its place in the token stream."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in parts:
                for file in batch.to_pylist():
                    start = file["start"]
                    ids = index(file["path"])[:, 0].tolist()
                    for doc_id, payload in zip(ids, payloads(file["path"]), strict=True):
                        tokens = np.frombuffer(payload, f"<u{file['id_bytes']}").astype("<u4")
                        yield doc_id, start, len(tokens), zlib.crc32(tokens.tobytes())
                        start += len(tokens)

        yield from batches(rows(), READ_BACK)

    return files.repartitionByRange(max(1, manifest.count()), "part").mapInArrow(read, READ_BACK)
