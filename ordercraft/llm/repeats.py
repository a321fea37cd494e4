"""Remove passages of 100 bytes or more that occur earlier in the corpus.

The corpus is not sorted as a whole.  Every 100-byte window has an anchor: the
32 bytes inside it with the smallest hash.  Equal windows have equal anchors,
so it is enough to compare *fragments*, the stretches whose windows share an
anchor, with fragments of the same anchor.  Anchors that occur once are left
out at the start.

The fragments of an anchor form an enhanced suffix array: their suffixes in
order, with common-prefix lengths between neighbours.  A stack scan over it
gives the tree of common-prefix intervals.  An interval of 100 bytes or more
whose members differ in the byte before is a maximal repeat with all of its
occurrences; every one but the earliest is removed.  Equal suffixes stand at
equal distance from the anchor, so each distance is sorted by itself.  Equal
fragments stand in the array once, for all their occurrences.

Texts are taken whole, as UTF-8 bytes; null counts as empty.  Matches never
cross documents.  Earlier means a smaller document id, then an earlier start.
Rows that repeat an id are the same place: they remove nothing from each other
at the same start.  Null ids come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from ordercraft.llm.arrow import batches, fresh_dir, single, stored
from ordercraft.llm.exchange import KEYS_PER_TASK, answer, load_chunk, pack, save_chunk, spread, totals, unpack
from ordercraft.llm.hashing import from_sums, running_sums, window_hashes

LENGTH = 100
ANCHOR = 32
CHUNK_BYTES = 4_000_000
#: Bytes whose windows are looked at together; positions take 21 bits.
PORTION = 250_000

_CHUNK = "chunk long, n_bytes long"
_FRAGMENTS = (
    "bucket long, chunk long, anchors binary, contents binary, ids binary, rows binary, starts binary,"
    " shifts binary, sizes binary, texts binary"
)
_SPANS = "chunk long, rows binary, starts binary, sizes binary"
_SPAN = StructType().add("start", LongType()).add("size", LongType())
_RESULT = (
    StructType().add("doc_id", LongType()).add("n_bytes", LongType()).add("kept", BinaryType()).add("removed", ArrayType(_SPAN))
)
_FIRST = -(1 << 63)


def _chunks(parts: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Save documents as chunks and list them."""

    def rows():
        ids, texts, held = [], [], 0
        for batch in parts:
            for doc_id, text in zip(*batch.columns, strict=True):
                ids.append(_FIRST if (i := doc_id.as_py()) is None else i)
                texts.append(text.as_py() or b"")
                held += len(texts[-1])
                if held >= CHUNK_BYTES or len(ids) >= 200_000:
                    yield _saved(folder, ids, texts), held
                    ids, texts, held = [], [], 0
        if ids:
            yield _saved(folder, ids, texts), held

    yield from batches(rows(), _CHUNK, 1)


def _saved(folder: str, ids: list[int], texts: list[bytes]) -> int:
    lengths = np.array([len(t) for t in texts], "<i8")
    return save_chunk(folder, {"ids": np.array(ids, "<i8").tobytes(), "lengths": lengths.tobytes(), "text": b"".join(texts)})


def fragments(letters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first byte, size and anchor's place of every fragment of some texts."""
    empty = np.empty(0, np.int64)
    if len(letters) < LENGTH:
        return empty.view(np.uint64), empty.view(np.uint64), empty, empty, empty
    sums = running_sums(letters)
    hashes = window_hashes(sums, ANCHOR)
    # Upper bits order by hash, the lower ones keep the place: the leftmost of equals is the anchor.
    low = np.uint64((1 << 22) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = LENGTH - ANCHOR + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if span > reach:
        least = np.minimum(least[: reach - span], least[span - reach :])
    inside = np.ones(len(letters), bool)
    for end, n in zip(np.cumsum(lengths).tolist(), lengths.tolist(), strict=True):
        inside[end - min(n, LENGTH - 1) : end] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        return empty.view(np.uint64), empty.view(np.uint64), empty, empty, empty
    anchors = (least[starts] & low).astype(np.int64)
    new = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(starts) != 1)))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1] + LENGTH
    return hashes[anchors[new]], from_sums(sums, first, last), first, last - first, anchors[new] - first


class Chunk:
    """Whole texts of a chunk, with the fragments of all of them."""

    def __init__(self, folder: str, chunk: int):
        row = load_chunk(folder, chunk)
        self.chunk, self.text = chunk, row["text"]
        self.ids, self.lengths = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["lengths"], "<i8")
        self.ends = np.cumsum(self.lengths)
        self.begins = self.ends - self.lengths

    def fragments(self) -> list[np.ndarray]:
        letters, found, at = np.frombuffer(self.text, np.uint8), [], 0
        while at < len(self.ids):
            # Whole texts up to a portion; a longer one comes in overlapping parts.
            stop = max(at + 1, int(np.searchsorted(self.ends, self.begins[at] + PORTION, "right")))
            a, b = int(self.begins[at]), int(self.ends[stop - 1])
            lengths = self.lengths[at:stop]
            for x in range(a, max(b - LENGTH + 1, a + 1), PORTION) if stop == at + 1 else [a]:
                y = min(x + PORTION + LENGTH - 1, b) if stop == at + 1 else b
                part = fragments(letters[x:y], lengths if stop > at + 1 else np.array([y - x]))
                found.append([part[0], part[1], part[2] + x, *part[3:]])
            at = stop
        return [np.concatenate(c) for c in zip(*found, strict=True)]


def common_length(a: bytes, b: bytes) -> int:
    """Length of the common prefix, or 0 below ``LENGTH``."""
    if a[:LENGTH] != b[:LENGTH]:
        return 0
    low, high = LENGTH, min(len(a), len(b)) + 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle)
    return low


def maximal_repeats(suffixes: list[tuple[bytes, int, int]]) -> Iterator[tuple[int, list[int]]]:
    """Length and members of each maximal repeat among ``(suffix, byte before or -1, member)``."""
    order = sorted(suffixes)
    stack: list[tuple[int, int]] = []
    for i in range(1, len(order) + 1):
        length = common_length(order[i - 1][0], order[i][0]) if i < len(order) else 0
        start = i - 1
        while stack and stack[-1][0] > length:
            size, start = stack.pop()
            before = {order[j][1] for j in range(start, i)}
            if len(before) > 1 or -1 in before:
                yield size, [order[j][2] for j in range(start, i)]
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, start))


def _compare(texts: list[bytes], shifts: list[int]) -> Iterator[tuple[int, int, int]]:
    """Parts ``(fragment, start, length)`` that an earlier fragment of the same anchor has too."""
    for place in range(ANCHOR - LENGTH, 1):
        suffixes = []
        for k, (text, shift) in enumerate(zip(texts, shifts, strict=True)):
            if 0 <= (at := place + shift) <= len(text) - LENGTH:
                suffixes.append((text[at:], text[at - 1] if at else -1, k))
        if len(suffixes) > 1:
            for length, members in maximal_repeats(suffixes):
                earliest = min(members)
                yield from ((k, place + shifts[k], length) for k in members if k != earliest)


def _repeated(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to remove, from the fragments of a bucket of anchors."""
    buckets: dict[int, list[dict]] = {}
    for batch in parts:
        for row in single(batch):
            buckets.setdefault(row["bucket"], []).append(row)

    def rows():
        for rows in (buckets.pop(b) for b in list(buckets)):
            kinds = {"anchors": "<u8", "contents": "<u8", "ids": "<i8", "rows": "<u4", "starts": "<u4", "shifts": "<u1", "sizes": "<u1"}
            anchor, content, ids, place, start, shift, size = (
                np.concatenate([unpack(r[c], kind) for r in rows]) for c, kind in kinds.items()
            )
            source = np.repeat(np.arange(len(rows)), [len(r["sizes"]) for r in rows])
            texts: dict[int, bytes] = {}
            for r in rows:  # texts of the fragments that this chunk speaks for, each after its content hash
                at, data = 0, r["texts"]
                while at < len(data):
                    n = data[at + 8]
                    texts[int.from_bytes(data[at : at + 8], "little")] = data[at + 9 : at + 9 + n]
                    at += 9 + n
            order = np.lexsort((start, ids, content, anchor))
            anchor, content = anchor[order], content[order]
            lead = np.flatnonzero(np.append(True, (np.diff(content) != 0) | (np.diff(anchor) != 0)))
            first = np.repeat(lead, np.diff(np.append(lead, len(order))))
            later = (ids[order] != ids[order[first]]) | (start[order] != start[order[first]])
            found = [np.column_stack((order[later], start[order[later]], size[order[later]]))]
            groups = np.flatnonzero(np.append(True, np.diff(anchor[lead]) != 0))
            sizes = np.diff(np.append(groups, len(lead)))
            for g, n in zip(groups[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
                own = order[lead[g : g + n]]
                own = own[np.lexsort((start[own], ids[own]))]
                some = [texts[c] for c in _of(content, lead[g : g + n], order, own)]
                parts = [(own[k], start[own[k]] + at, length) for k, at, length in _compare(some, shift[own].tolist())]
                if parts:
                    found.append(np.array(parts, np.int64))
            spans = np.concatenate(found)
            by = np.argsort(source[spans[:, 0]], kind="stable")
            spans = spans[by]
            cuts = np.searchsorted(source[spans[:, 0]], np.arange(len(rows) + 1))
            for r, a, b in zip(rows, cuts, cuts[1:], strict=False):
                if a < b:
                    yield (
                        r["chunk"],
                        pack(place[spans[a:b, 0]]),
                        pack(spans[a:b, 1].astype("<u4")),
                        pack(spans[a:b, 2].astype("<u1")),
                    )

    yield from batches(rows(), _SPANS, 16)


def _of(content: np.ndarray, lead: np.ndarray, order: np.ndarray, own: np.ndarray) -> list[int]:
    """Content hashes of the fragments ``own``, which are those at ``lead`` in another order."""
    known = dict(zip(order[lead].tolist(), content[lead].tolist(), strict=True))
    return [known[k] for k in own.tolist()]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, kept, removed``.

    ``kept`` is the text that is left, in bytes, as a passage may end inside a
    letter; ``removed`` has start and size of every stretch cut from the text.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "repeats")
    rows = docs.select("doc_id", F.col("text").cast("binary"))
    chunks = stored(rows.mapInArrow(lambda parts: _chunks(parts, folder), _CHUNK), f"{folder}/chunks")
    volume = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    # A fragment has about 35 windows of its own.
    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), volume // 35 // KEYS_PER_TASK)
    chunks = spread(chunks)

    def ask_anchors(row: dict) -> tuple[np.ndarray, np.ndarray]:
        found, seen = np.unique(Chunk(folder, row["chunk"]).fragments()[0], return_counts=True)
        return found, seen[None]

    totals(chunks, ask_anchors, slices, f"{folder}/anchors")

    def shared(chunk: Chunk) -> list[np.ndarray]:
        """The fragments whose anchor occurs more than once in the corpus."""
        found = chunk.fragments()
        if not len(found[0]):
            return found
        _, place = np.unique(found[0], return_inverse=True)
        often = answer(f"{folder}/anchors", chunk.chunk, 1)[0][place] > 1
        return [c[often] for c in found]

    def ask_contents(row: dict) -> tuple[np.ndarray, np.ndarray]:
        found, seen = np.unique(shared(Chunk(folder, row["chunk"]))[1], return_counts=True)
        return found, seen[None]

    totals(chunks, ask_contents, slices, f"{folder}/contents")

    def deal(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in parts:
                for row in single(batch):
                    c = Chunk(folder, row["chunk"])
                    anchor, content, first, size, shift = shared(c)
                    if not len(anchor):
                        continue
                    _, one, place = np.unique(content, return_index=True, return_inverse=True)
                    speaks = np.zeros(len(content), bool)
                    speaks[one[answer(f"{folder}/contents", c.chunk, 1)[1] > 0]] = True
                    doc = np.searchsorted(c.ends, first, "right")
                    bucket = (anchor % np.uint64(slices)).astype(np.int64)
                    order = np.argsort(bucket, kind="stable")
                    cuts = np.searchsorted(bucket[order], np.arange(slices + 1))
                    for b, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        if x == y:
                            continue
                        own = order[x:y]
                        told = own[speaks[own]]
                        texts = b"".join(
                            h.to_bytes(8, "little") + bytes((n,)) + c.text[at : at + n]
                            for h, n, at in zip(content[told].tolist(), size[told].tolist(), first[told].tolist(), strict=True)
                        )
                        starts = (first[own] - c.begins[doc[own]]).astype("<u4")
                        yield (
                            b, c.chunk, pack(anchor[own]), pack(content[own]), pack(c.ids[doc[own]]),
                            pack(doc[own].astype("<u4")), pack(starts), pack(shift[own].astype("<u1")),
                            pack(size[own].astype("<u1")), texts,
                        )

        yield from batches(rows(), _FRAGMENTS, 16)

    spans = chunks.mapInArrow(deal, _FRAGMENTS).repartition(slices, "bucket").mapInArrow(_repeated, _SPANS)
    spans.repartition(F.col("chunk")).write.partitionBy("chunk").parquet(f"{folder}/spans")

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for row in single(batch):
                c = Chunk(folder, row["chunk"])
                edges = np.zeros(len(c.text) + 1, np.int32)
                store, name = fs.FileSystem.from_uri(f"{folder}/spans/chunk={c.chunk}")
                for f in store.get_file_info(fs.FileSelector(name, allow_not_found=True)):
                    if f.path.endswith(".parquet"):
                        for r in pq.ParquetFile(store.open_input_file(f.path)).read().to_pylist():
                            first = c.begins[unpack(r["rows"], "<u4")] + unpack(r["starts"], "<u4")
                            np.add.at(edges, first, 1)
                            np.add.at(edges, first + unpack(r["sizes"], "<u1"), -1)
                gone = np.cumsum(edges[:-1]) > 0
                letters = np.frombuffer(c.text, np.uint8)

                def results(c=c, gone=gone, letters=letters):
                    for i, a, b in zip(c.ids.tolist(), c.begins.tolist(), c.ends.tolist(), strict=True):
                        out = gone[a:b]
                        turns = np.flatnonzero(np.diff(out, prepend=False, append=False)).reshape(-1, 2)
                        removed = [(start, end - start) for start, end in turns.tolist()]
                        yield None if i == _FIRST else i, b - a, letters[a:b][~out].tobytes(), removed

                yield from batches(results(), _RESULT)

    return chunks.mapInArrow(cut, _RESULT)
