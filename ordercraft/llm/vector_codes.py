"""Compress vectors to a few bytes: each part becomes the index of its nearest codebook entry.

The codebooks come from a k-means in whole numbers, so every run and every split
of the table gives the same bytes.  Each round assigns all parts and moves the
entries to the means of their parts.

Most parts keep their entry from round to round.  So each part carries its
``width`` nearest entries with rising lower bounds of their distances, and an
outer bound for all entries that it does not list.  When entries move, bounds
shrink by as much; the few entries that moved farthest are measured instead, so
that they do not spoil the outer bound.  A part whose distance stays below its first bound is done;
otherwise only entries whose bound it reaches are measured, and all of them only
beyond the outer bound.  After each round the lists shrink to what nearly all
parts needed.  Distances are estimated in floating point, and where two are too
close to tell apart, whole numbers decide.

Null and empty vectors and those with null or non-finite components are left
out.  All others must have one length, and components below 131,072 in size,
whose squared distances still fit in a long; the job stops with an error
otherwise.  Null ids come last in order.  Equal vectors get equal codes, and
repeated ids keep a row each.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ordercraft.llm.arrow import batches, discard, stored

SCALE = 1024
LIMIT = 1 << 27
WIDTH = 16
LEAST_WIDTH = 2
MEASURED = 1 / 8
STEP = 4096
_TOTALS = "slot int, total long"


class Lists:
    """For each row its nearest entries, nearest first, and what bounds the distances of those behind.

    ``low[:, j]`` is a lower bound for ``near[:, j + 1]`` and all entries after it, listed or not.
    """

    def __init__(self, near: np.ndarray, low: np.ndarray):
        self.near, self.low = near, low

    def packed(self, width: int) -> np.ndarray:
        """One row of bytes for each row; shorter lists stay valid."""
        # Half precision, rounded down; zero bounds any distance from below.
        low = (np.clip(self.low[:, :width], 0, 65504) * (1 - 2.0**-10)).astype(np.float16)
        return np.hstack((self.near[:, :width], low.view(np.uint8)))

    @staticmethod
    def unpacked(data: np.ndarray, width: int) -> Lists:
        low = np.ascontiguousarray(data[:, width:]).view(np.float16)
        return Lists(data[:, :width].copy(), low.astype(np.float32))


def squares(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances along the last axis."""
    gap = rows - entries
    return np.einsum("...d,...d->...", gap, gap)


def _below(square: np.ndarray) -> np.ndarray:
    """Distances, rounded down, of squared distances."""
    return (np.sqrt(np.maximum(square, 0)) * (1 - 1e-6)).astype(np.float32)


def _estimates(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of all rows to all entries, and how far those of a row may be off."""
    rows, entries = rows.astype(float), entries.astype(float)
    own, norms = (rows**2).sum(1)[:, None], (entries**2).sum(1)
    return own - 2 * (rows @ entries.T) + norms, 0.5 + 1e-12 * (own + norms.max())


def search_all(rows: np.ndarray, entries: np.ndarray, width: int) -> Lists:
    """Lists made from the distances to all entries; of equally near ones, the first is nearest."""
    near = np.empty((len(rows), width), np.uint8)
    low = np.full((len(rows), width), np.inf, np.float32)
    for at in range(0, len(rows), STEP):
        away, error = _estimates(rows[at : at + STEP], entries)
        best = away.argmin(1)
        unsure = np.flatnonzero((away <= away.min(1, keepdims=True) + 2 * error).sum(1) > 1)
        for part in np.array_split(unsure, len(unsure) // 256 + 1):
            best[part] = squares(rows[at + part, None], entries).argmin(1)
        away[np.arange(len(best)), best] = -np.inf
        listed = np.argpartition(away, min(width, len(entries) - 1), 1)[:, : width + 1]
        listed = np.take_along_axis(listed, np.take_along_axis(away, listed, 1).argsort(1), 1)
        near[at : at + STEP, : listed.shape[1]] = listed[:, :width]
        behind = np.take_along_axis(away, listed[:, 1:], 1) - error
        low[at : at + STEP, : behind.shape[1]] = _below(behind)
    return Lists(near, low)


def search_again(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, lists: Lists) -> np.ndarray:
    """Bring ``lists`` up to date after entries moved by at most ``moved``; returns how many bounds each row reached."""
    near, low = lists.near, lists.low
    width = near.shape[1]
    low[:, :-1] -= moved[near[:, 1:]]
    by_move = moved.argsort()
    slow, fast = np.split(by_move, [len(moved) - int(len(moved) * MEASURED)])
    low[:, -1] -= moved[slow].max()
    for at in range(0, len(rows) if len(fast) else 0, STEP):
        estimate, error = _estimates(rows[at : at + STEP], entries[fast])
        estimate[(near[at : at + STEP, :, None] == fast).any(1)] = np.inf  # the list itself has a bound for these
        low[at : at + STEP, -1] = np.minimum(low[at : at + STEP, -1], _below(estimate.min(1) - error[:, 0]))
    low[:] = np.minimum.accumulate(low[:, ::-1], 1)[:, ::-1]
    away = np.sqrt(squares(rows, entries[near[:, 0]]).astype(float)) * (1 + 1e-6)
    reached = (low <= away[:, None]).sum(1)
    for count in np.unique(reached[(reached > 0) & (reached < width)]):
        some = np.flatnonzero(reached == count)
        for part in np.array_split(some, len(some) // STEP + 1):
            listed = near[part, : count + 1]
            exact = squares(rows[part, None], entries[listed])
            order = np.lexsort((listed, exact))
            near[part, : count + 1] = np.take_along_axis(listed, order, 1)
            exact = _below(np.take_along_axis(exact, order, 1)[:, 1:])
            low[part, :count] = np.minimum(exact, low[part, count, None])
    far = np.flatnonzero(reached == width)
    if len(far):
        found = search_all(rows[far], entries, width)
        near[far], low[far] = found.near, found.low
    return reached


def _bytes_of(column: pa.Array, dtype: str) -> np.ndarray:
    """A binary column whose values have one length, as a matrix."""
    flat = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return flat.reshape(len(column), -1)


def _binary(rows: np.ndarray) -> pa.Array:
    """A matrix as a binary column, one value per row."""
    rows = np.ascontiguousarray(rows)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.itemsize * rows.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def _whole(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors in whole numbers."""
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes != dims).any():
        raise ValueError(f"vectors of {dims} and of {sizes[sizes != dims][0]} components cannot share a codebook")
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    if (np.abs(scaled) >= LIMIT).any():
        raise ValueError(f"components must be below {LIMIT // SCALE} in size")
    return scaled.astype(np.int32).reshape(-1, dims)


def _each_batch(work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            if batch.num_rows:
                yield work(batch)

    return run


def _totals(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sums that a task reads, number by number."""
    total = None
    for batch in parts:
        for sums in batch.column(0):
            found = np.frombuffer(sums.as_py(), "<i8")
            total = found if total is None else total + found
    if total is not None:
        used = np.flatnonzero(total)
        yield from batches(zip(used.tolist(), total[used].tolist(), strict=True), _TOTALS)


def compress(
    vectors: DataFrame, folder: str, parts: int = 4, entries: int = 256, rounds: int = 4, carried: tuple[str, ...] = ()
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` and the codebooks that they refer to.

    The codes have ``vec_id``, the ``carried`` columns, ``code`` (an index byte
    for each part) and ``error`` (the squared distance to the entries, in steps
    of 1/1024).  The codebooks are numbered by part, entry and position.  They
    start from the vectors with the smallest ids.  ``folder`` takes the tables of the rounds.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.select("vec_id", *carried, "embedding").where((F.size("embedding") > 0) & usable)
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    columns = [f for f in kept.schema.fields if f.name != "embedding"]
    coded = StructType([*columns, StructField("code", BinaryType()), StructField("error", LongType())])
    if not first.num_rows:
        return vectors.sparkSession.createDataFrame([], coded), np.empty((parts, 0, 0), np.int64)
    start = first.column(0).combine_chunks()
    dims = len(start[0])
    if dims % parts:
        raise ValueError(f"{dims} components cannot be cut into {parts} equal parts")
    size = dims // parts
    books = _whole(start, dims).astype(np.int64).reshape(-1, parts, size).swapaxes(0, 1)
    count = books.shape[1]
    width = min(WIDTH, count)
    state = StructType([*columns, *(StructField(c, BinaryType()) for c in ("whole", "lists", "sums"))])
    names = [f.name for f in columns]

    def assigned(batch: pa.RecordBatch, books: np.ndarray, moved: np.ndarray | None, width: int):
        """Whole numbers of a batch by part, the lists of each part, and how many bounds were reached."""
        if moved is None:
            rows = _whole(batch.column("embedding"), dims)
        else:
            rows = _bytes_of(batch.column("whole"), "<i4")
            packed = np.split(_bytes_of(batch.column("lists"), np.uint8), parts, 1)
        cut = [p.astype(np.int64) for p in np.split(rows, parts, 1)]
        if moved is None:
            return rows, cut, [search_all(p, b, width) for p, b in zip(cut, books, strict=True)], np.zeros(0, np.int64)
        lists = [Lists.unpacked(p, width) for p in packed]
        reached = [search_again(*each) for each in zip(cut, books, moved, lists, strict=True)]
        return rows, cut, lists, np.concatenate(reached)

    def one_round(books: np.ndarray, moved: np.ndarray | None, width: int, keep: int) -> Callable:
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, cut, lists, reached = assigned(batch, books, moved, width)
            sums = np.zeros((parts, count, size + 1), np.int64)
            for part, (values, found) in enumerate(zip(cut, lists, strict=True)):
                own = found.near[:, 0]
                sums[part, :, size] = np.bincount(own, minlength=count)
                for at in range(size):
                    sums[part, :, at] = np.bincount(own, values[:, at], count)  # exact below 2**53
            sums = np.append(sums, np.bincount(reached, minlength=WIDTH + 1)).tobytes()
            packed = np.hstack([found.packed(keep) for found in lists])
            once = pa.array([sums, *[None] * (len(rows) - 1)], pa.binary())
            return pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), _binary(rows), _binary(packed), once], [f.name for f in state.fields]
            )

        return _each_batch(work)

    def last_round(books: np.ndarray, moved: np.ndarray, width: int) -> Callable:
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            _, cut, lists, _ = assigned(batch, books, moved, width)
            codes = np.stack([found.near[:, 0] for found in lists], 1)
            error = sum(squares(p, b[found.near[:, 0]]) for p, b, found in zip(cut, books, lists, strict=True))
            return pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), _binary(codes), pa.array(error)], [f.name for f in coded.fields]
            )

        return _each_batch(work)

    table, moved, keep = kept, None, width
    for turn in range(rounds):
        if turn > 1:  # the round before the last has been read for the last time
            discard(table.sparkSession, f"{folder}/round-{turn - 2}")
        table = stored(table.mapInArrow(one_round(books, moved, width, keep), state), f"{folder}/round-{turn}")
        width = keep
        # At most one row per codebook number, whatever the number of vectors.
        found = table.where("sums is not null").select("sums").mapInArrow(_totals, _TOTALS)
        totals = np.zeros(parts * count * (size + 1) + WIDTH + 1, np.int64)
        for slot, total in found.groupBy("slot").agg(F.sum("total")).collect():
            totals[slot] = total
        sums = totals[: -WIDTH - 1].reshape(parts, count, size + 1)
        used = sums[:, :, size:]
        new = np.where(used > 0, sums[:, :, :size] // np.maximum(used, 1), books)
        moved = (np.sqrt(squares(new, books).astype(float)) * (1 + 1e-6)).astype(np.float32)
        books = new
        reached = totals[-WIDTH - 1 :]
        if reached.any():  # keep what 99 of 100 parts needed
            needed = int(np.searchsorted(np.cumsum(reached), 0.99 * reached.sum())) + 1
            keep = min(width, max(LEAST_WIDTH, needed))
    return table.mapInArrow(last_round(books, moved, width), coded), books
