"""Totals over keys that chunks of a corpus have in common.

Each chunk sends the keys it holds, with amounts.  Equal keys of all chunks
meet in one task and are summed; the totals go back to a table partitioned by
chunk.  A task holds a chunk or a slice of the keys, never all of either, and
a key that fills a third of the corpus is one number per chunk.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.arrow import batches, single

KEYS_PER_TASK = 1_000_000
#: Small totals that are counted one by one in the summary.
LARGEST = 5
_ASK = "chunk long, slice long, keys binary, amounts binary"


def pack(x: np.ndarray) -> bytes:
    """Bytes of an array, first all lowest bytes, then the next: similar bytes compress together."""
    return np.ascontiguousarray(x).view(np.uint8).reshape(x.size, x.itemsize).T.tobytes()


def unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack_amounts(x: np.ndarray) -> bytes:
    """Bytes of non-negative amounts: counts take as few bytes each as the largest needs, other numbers eight."""
    whole = not x.size or bool((x == np.floor(x)).all())
    kind = next((k for k in ("<u1", "<u2", "<u4") if whole and (not x.size or x.max() <= np.iinfo(k).max)), "<f8")
    return kind[2:].encode() + pack(x.astype(kind))


def unpack_amounts(data: bytes) -> np.ndarray:
    size = data[:1].decode()
    return unpack(data[1:], "<f8" if size == "8" else f"<u{size}").astype(float)


def save_chunk(folder: str, content: dict[str, bytes]) -> int:
    """Write a chunk's parts to a file of its own and return its number.

    A repeated task writes new files; only the numbers it returns are used.
    """
    chunk = uuid.uuid4().int >> 65
    store, name = fs.FileSystem.from_uri(f"{folder}/data")
    store.create_dir(name, recursive=True)
    with store.open_output_stream(f"{name}/{chunk}.parquet") as f:
        pq.write_table(pa.table({k: pa.array([v], pa.large_binary()) for k, v in content.items()}), f, compression="zstd")
    return chunk


def load_chunk(folder: str, chunk: int) -> dict[str, bytes]:
    store, name = fs.FileSystem.from_uri(f"{folder}/data/{chunk}.parquet")
    with store.open_input_file(name) as f:
        return pq.ParquetFile(f).read().to_pylist()[0]


def spread(chunks: DataFrame) -> DataFrame:
    """The chunks' numbers, a few to a task: their content never passes through Spark's rows."""
    return chunks.select("chunk").repartitionByRange(max(1, chunks.count()), "chunk")


def totals(chunks: DataFrame, ask: Callable[[dict], tuple[np.ndarray, np.ndarray]], slices: int, folder: str) -> np.ndarray:
    """Sum the amounts that all chunks have for each key, and store them for every chunk.

    ``chunks`` has a ``chunk`` number and whatever ``ask`` reads; ``ask`` gives
    a chunk's distinct keys in order and a row of amounts for each kind.
    Returns, of the first kind: number of keys above zero, their sum, and how
    many have a total of 1, 2, ... ``LARGEST`` + 1.
    """
    edges = np.array([(i << 64) // slices for i in range(slices)], np.uint64)

    def deal(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in parts:
                for row in single(batch):
                    keys, amounts = ask(row)
                    cuts = np.append(np.searchsorted(keys, edges), len(keys)).tolist()
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        if a < b:
                            # Keys stand in order, so the steps between them are shorter.
                            steps = np.diff(keys[a:b], prepend=np.uint64(0))
                            yield row["chunk"], i, pack(steps), pack_amounts(amounts[:, a:b])

        yield from batches(rows(), _ASK, 16)

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_slice: dict[int, list[dict]] = {}
        for batch in parts:
            for row in single(batch):
                by_slice.setdefault(row["slice"], []).append(row)

        def rows():
            for i in list(by_slice):
                asked = by_slice.pop(i)
                keys = [np.cumsum(unpack(r["keys"], "<u8"), dtype=np.uint64) for r in asked]
                amounts = [unpack_amounts(r["amounts"]).reshape(-1, len(k)) for r, k in zip(asked, keys, strict=True)]
                ends = np.cumsum([len(k) for k in keys])
                found, owner, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
                sums = np.array([np.bincount(place, a, len(found)) for a in np.hstack(amounts)])
                owned = np.zeros(len(place))
                owned[owner] = 1  # one chunk of those that hold a key speaks for it
                for r, a, b in zip(asked, ends - [len(k) for k in keys], ends, strict=True):
                    yield r["chunk"], i, b"", pack_amounts(np.vstack((sums[:, place[a:b]], owned[a:b])))
                seen = np.bincount(np.minimum(sums[0], LARGEST + 2).astype(int), minlength=LARGEST + 3)
                yield -1, i, b"", pack_amounts(np.array([seen[1:].sum(), sums[0].sum(), *seen[1 : LARGEST + 2]]))

        yield from batches(rows(), _ASK, 16)

    asked = chunks.mapInArrow(deal, _ASK).repartition(slices, "slice")
    # The table is partitioned by chunk: a task that works on a chunk reads one folder.
    asked.mapInArrow(add, _ASK).drop("keys").repartition(F.col("chunk")).write.partitionBy("chunk").parquet(
        folder, compression="zstd"
    )
    stored = chunks.sparkSession.read.schema("chunk long, slice long, amounts binary").parquet(folder)
    sums = stored.where("chunk = -1").select("amounts").collect()
    return np.sum([unpack_amounts(bytes(r["amounts"])) for r in sums] or [np.zeros(LARGEST + 3)], axis=0)


def answer(folder: str, chunk: int, kinds: int) -> np.ndarray:
    """Totals for the keys of a chunk, in their order: a row per kind, the last tells which it owns."""
    store, name = fs.FileSystem.from_uri(f"{folder}/chunk={chunk}")
    files = [f.path for f in store.get_file_info(fs.FileSelector(name)) if f.path.endswith(".parquet")]
    rows = [r for f in sorted(files) for r in pq.ParquetFile(store.open_input_file(f)).read().to_pylist()]
    return np.hstack([unpack_amounts(r["amounts"]).reshape(kinds + 1, -1) for r in sorted(rows, key=lambda r: r["slice"])])
