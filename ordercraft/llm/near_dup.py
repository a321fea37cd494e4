"""Near-duplicate documents: an exact Jaccard join over word shingles.

A document is the set of its distinct 5-word shingles.  Two documents link
when their sets overlap by 80 % of their union.  The join finds candidates
from *prefixes*: in a fixed order of all shingles, similar sets must share
some of their first ones.

Shingles are of two classes.  Rare ones stand first and are indexed singly;
the prefix runs on until it holds enough of them, and two documents must then
share several, which keeps documents with one passage in common apart.
Documents made mostly of frequent shingles lack rare ones; they also index
pairs of frequent shingles.  Which shingles count as frequent decides only how
much work there is, never which links are found.

Small index lists give all their pairs, large ones, such as thousands of
copies with small edits, only those with a few pivots.  Pairs are verified on
the whole sets, in turns: first one for each document, then those whose ends
are still in different components, at last members of a large list that are.
A pair within a component could not change the result.  Members of a list are
compared inside tasks, in blocks, by short marks that give a lower bound on
the difference of two sets: only pairs that may be similar leave the task.

Documents with equal sets are one node all along.  With fewer than five words
the whole sequence is the one shingle.  Null texts and texts without words
have no shingle, link with nothing and are their own component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.arrow import batches, fresh_dir, numbered, release, stored
from ordercraft.llm.hashing import mixed, span_hashes
from ordercraft.operators.components import components

WORDS = 5
PERCENT = 80
#: A list up to this length gives all its pairs; shingles in more documents are frequent.
LARGE = 64
PIVOTS = 4
#: The most frequent shingles that tasks get to know; 8 bytes each.
MOST_FREQUENT = 200_000
#: Frequent shingles pair up within classes.  Sets from PAIRED on have enough shingles for that;
#: those up to SINGLE index them singly, so that sets of similar size always have one way in common.
CLASSES, PAIRED, SINGLE = 64, 90, 128
ENTRIES_PER_TASK = 1_000_000
#: Members of a large list that are compared with as many others at a time.
BLOCK = 4096
#: Bits of a set's mark.
MARK = 1024

_ENTRY = np.dtype([("sig", "<u4"), ("n", "<u4"), ("need", "<u4"), ("node", "<i8")])
_SCAN = "doc_id long, n_shingles long, node long, shingle long, seen long"
_CANDIDATE = "a long, b long, common long, need long"
_SET = "node long, shingles binary, n long, mark binary"


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the 5-word shingles, from running sums over the bytes."""
    data = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not data:
        return np.empty(0, np.uint64)
    letters = np.frombuffer(data, np.uint8)
    gaps = np.flatnonzero(letters == 32)
    first, last = np.append(0, gaps + 1), np.append(gaps, len(data))
    size = min(WORDS, len(first))
    first, last = first[: len(first) - size + 1], last[size - 1 :]
    return np.unique(span_hashes(letters, first, last))


def node_of(found: np.ndarray) -> int | None:
    """The node of a set: equal sets have equal nodes."""
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True) if len(found) else None


def _spare(n: int) -> int:
    """Shingles of a set of ``n`` that a similar set may lack."""
    return n - -(-PERCENT * n // 100)


def mark_of(found: np.ndarray) -> bytes:
    """For each bit, whether an odd number of shingles falls on it.

    Marks of two sets differ in at most as many bits as the sets in shingles.
    """
    seen = np.bincount((found >> np.uint64(24)).astype(np.int64) % MARK, minlength=MARK)
    return np.packbits(seen & 1).tobytes()


def place_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and short form of index keys, as one number: what the index knows of a key."""
    return (keys >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def signatures(found: np.ndarray, frequent: np.ndarray, buckets: int) -> tuple[np.ndarray, int]:
    """Index keys of a set, and how many of them a similar set must share at least.

    ``frequent`` holds the places of frequent shingles in order.
    """
    n, spare = len(found), _spare(len(found))
    if len(frequent):
        places = place_of(found, buckets)
        common = frequent[np.minimum(np.searchsorted(frequent, places), len(frequent) - 1)] == places
        rare, often = found[~common], found[common]
    else:
        rare, often = found, found[:0]
    if len(rare) > spare:
        need = min(1 + n // 20, len(rare) - spare)
        return rare[: spare + need], need
    keys = [rare]
    short = spare + 1 - len(rare)
    if n <= SINGLE:
        keys.append(often[:short])
    if n >= PAIRED:
        kind = (often % np.uint64(CLASSES)).astype(np.int64)
        new = np.zeros(len(often), np.int64)
        new[np.unique(kind, return_index=True)[1]] = 1
        # One shingle of each class may stay without a partner.
        stop = np.searchsorted(np.arange(1, len(often) + 1) - np.cumsum(new), short) + 1
        for c in np.unique(kind[:stop]):
            own = often[:stop][kind[:stop] == c]
            i, j = np.triu_indices(len(own), 1)
            keys.append(mixed(own[i] * np.uint64(3) + own[j]))
    return np.concatenate(keys), 1


def _scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document, and rows of the shingles that several sets of this task start with."""
    release()
    nodes, starts = set(), []

    def repeated():
        if starts:
            found, seen = np.unique(np.concatenate(starts), return_counts=True)
            for s, k in zip(found[seen > 1].view(np.int64).tolist(), seen[seen > 1].tolist(), strict=True):
                yield None, None, None, s, k

    def rows():
        held = 0
        for batch in parts:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                found = shingles(text.as_py())
                node = node_of(found)
                yield doc_id.as_py(), len(found), node, None, None
                if node is not None and node not in nodes:
                    nodes.add(node)
                    starts.append(found[: 2 * (_spare(len(found)) + 1 + len(found) // 20)])  # prefixes run on past frequent ones
                    held += len(starts[-1])
                    if held > 4_000_000:
                        yield from repeated()
                        starts.clear()
                        held = 0
        yield from repeated()

    yield from batches(rows(), _SCAN)


def _index(docs: DataFrame, frequent: np.ndarray, buckets: int) -> DataFrame:
    """Candidate pairs of nodes; rows with ``need`` 0 list the members of large index lists."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def deal(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, entries = set(), []

        def packed():
            if entries:
                every = np.concatenate([e for _, e in entries])
                bucket = np.concatenate([b for b, _ in entries])
                order = np.argsort(bucket, kind="stable")
                borders = np.searchsorted(bucket[order], np.arange(buckets + 1))
                every = every[order]
                for b in range(buckets):
                    if borders[b] < borders[b + 1]:
                        yield b, every[borders[b] : borders[b + 1]].tobytes()

        def rows():
            held = 0
            for batch in parts:
                for text in batch.column(0):
                    found = shingles(text.as_py())
                    node = node_of(found)
                    if node is None or node in nodes:
                        continue
                    nodes.add(node)
                    keys, need = signatures(found, shared.value, buckets)
                    entry = np.empty(len(keys), _ENTRY)
                    # A key cut to 32 bits may bring strangers together; the full sets tell them apart.
                    entry["sig"], entry["n"], entry["need"], entry["node"] = keys & np.uint64(0xFFFFFFFF), len(found), need, node
                    entries.append((((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), entry))
                    held += len(keys)
                    if held > 3_000_000:
                        yield from packed()
                        entries.clear()
                        held = 0
            yield from packed()

        yield from batches(rows(), "bucket long, entries binary", 16)

    def match(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_bucket: dict[int, list[bytes]] = {}
        for batch in parts:
            for bucket, entries in zip(*batch.columns, strict=True):
                by_bucket.setdefault(bucket.as_py(), []).append(entries.as_py())
        for bucket in list(by_bucket):
            yield from batches(_pairs(np.frombuffer(b"".join(by_bucket.pop(bucket)), _ENTRY), bucket), _CANDIDATE)

    dealt = docs.select("text").mapInArrow(deal, "bucket long, entries binary")
    return dealt.repartition(buckets, "bucket").mapInArrow(match, _CANDIDATE)


def _pairs(entries: np.ndarray, bucket: int) -> Iterator[tuple[int, int, int, int]]:
    """Pairs of nodes that share keys of one bucket, with the number of keys shared."""
    entries = entries[np.lexsort((entries["node"], entries["sig"]))]
    fresh = np.append(True, (entries["sig"][1:] != entries["sig"][:-1]) | (entries["node"][1:] != entries["node"][:-1]))
    entries = entries[fresh]
    starts = np.flatnonzero(np.append(True, entries["sig"][1:] != entries["sig"][:-1]))
    sizes = np.diff(np.append(starts, len(entries)))
    left, right, starred = [], [], []
    for size in np.unique(sizes[(sizes > 1) & (sizes <= LARGE)]).tolist():
        i, j = np.triu_indices(size, 1)
        base = starts[sizes == size][:, None]
        left.append((base + i).ravel())
        right.append((base + j).ravel())
    for start, size in zip(starts[sizes > LARGE].tolist(), sizes[sizes > LARGE].tolist(), strict=True):
        own = np.arange(start, start + size)
        sig = int(entries["sig"][start]) << 31 | bucket
        yield from ((sig, node, 0, 0) for node in entries["node"][own].tolist())
        order = mixed(entries["node"][own].view(np.uint64))
        for pivot in own[np.argpartition(order, PIVOTS)[:PIVOTS]].tolist():
            starred.append(np.column_stack((np.full(size, pivot), own)))
    if left:
        a, b = np.concatenate(left), np.concatenate(right)
        yield from _counted(entries, a, b, np.minimum(entries["need"][a], entries["need"][b]))
    if starred:
        a, b = np.concatenate(starred).T
        yield from _counted(entries, a, b, np.ones(len(a), np.int64))


def _counted(entries: np.ndarray, a: np.ndarray, b: np.ndarray, need: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    n, m = entries["n"][a].astype(np.int64), entries["n"][b].astype(np.int64)
    fits = (100 * np.minimum(n, m) >= PERCENT * np.maximum(n, m)) & (entries["node"][a] != entries["node"][b])
    x, y = entries["node"][a[fits]], entries["node"][b[fits]]
    pairs = np.column_stack((np.minimum(x, y), np.maximum(x, y), need[fits]))
    found, common = np.unique(pairs, axis=0, return_counts=True)
    for (p, q, least), k in zip(found.tolist(), common.tolist(), strict=True):
        yield p, q, k, least


def _differ(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """In how many bits marks differ, row by row."""
    return np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)


def _may_link(n: np.ndarray, m: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Whether sets of ``n`` and ``m`` shingles, ``apart`` of which only one has, can be similar."""
    return (100 - PERCENT) * (n + m) >= (100 + PERCENT) * apart


def _marks(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _possible(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts:
        if batch.num_rows:
            apart = _differ(_marks(batch["mark_a"]), _marks(batch["mark_b"]))
            keep = _may_link(batch["n_a"].to_numpy(), batch["n_b"].to_numpy(), apart)
            yield batch.select(["a", "b"]).filter(pa.array(keep))


def _similar(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
            data = np.frombuffer(x.as_py() + y.as_py(), np.uint8).reshape(-1, 5)
            both = np.zeros((len(data), 8), np.uint8)
            both[:, 3:] = data
            both = both.view(np.uint64).ravel()
            both.sort()
            shared = np.count_nonzero(both[1:] == both[:-1])
            keep.append(100 * shared >= PERCENT * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _compare(closest: bool):
    """Pairs of a block of list members that are in different components and may be similar.

    With ``closest`` each member gives its closest partner only.
    """

    def pairs(block: pa.Table) -> pa.Table:
        node, root, n, own, i, j = (block[c].to_numpy() for c in ("node", "root", "n", "own", "i", "j"))
        marks = _marks(block["mark"])
        names, sizes = np.unique(root, return_counts=True)
        main = root == names[sizes.argmax()]  # its members need no comparison with each other
        a, b = [], []

        def search(some: np.ndarray, others: np.ndarray) -> None:
            for x in some.tolist():
                apart = _differ(marks[others], marks[x])
                fit = np.flatnonzero(_may_link(n[others], n[x], apart) & (root[others] != root[x]))
                if closest and len(fit):
                    fit = fit[[np.argmin(apart[fit])]]
                a.append(np.full(len(fit), node[x]))
                b.append(node[others[fit]])

        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        search(left[~main[left]], right)
        if i[0] != j[0]:
            search(right[~main[right]], left[main[left]])
        a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (a, b))
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return pairs


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest document id reachable over links.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near-duplicates")
    docs = docs.select("doc_id", "text")
    scanned = stored(docs.mapInArrow(_scan, _SCAN), f"{folder}/scan")
    members = scanned.where("seen is null").select("doc_id", "n_shingles", "node")
    often = (
        scanned.where("seen is not null").groupBy("shingle").agg(F.sum("seen").alias("seen")).where(F.col("seen") > LARGE)
    )
    frequent = [r["shingle"] for r in often.orderBy(F.desc("seen"), "shingle").limit(MOST_FREQUENT).collect()]
    volume = members.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), volume // 4 // ENTRIES_PER_TASK)
    frequent = np.unique(place_of(np.array(frequent, np.int64).view(np.uint64), buckets))
    # Tasks notice a shingle only if they meet it twice.  The first index shows the frequent ones they missed.
    missed = _index(docs, frequent, buckets).where("need = 0").groupBy("a").count().orderBy(F.desc("count"), "a")
    lists = np.array([r["a"] for r in missed.limit(MOST_FREQUENT).collect()], np.int64).view(np.uint64)
    places = (lists & np.uint64((1 << 31) - 1)) << np.uint64(32) | lists >> np.uint64(31)
    found = stored(_index(docs, np.union1d(frequent, places), buckets), f"{folder}/candidates")
    pairs = found.where("need > 0").groupBy("a", "b").agg(F.sum("common").alias("common"), F.min("need").alias("need"))
    pairs = stored(pairs.where("common >= need").select("a", "b"), f"{folder}/pairs")
    large = found.where("need = 0").select(F.col("a").alias("list"), F.col("b").alias("node"))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(large.select("node")).distinct()
    owners = members.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(wanted, "node")

    def as_set(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in parts:
                for node, text in zip(*batch.columns, strict=True):
                    if node_of(each := shingles(text.as_py())) == node.as_py():  # ids may repeat with other texts
                        # The upper 40 bits of a hash tell the shingles of two texts apart.
                        yield node.as_py(), each.view(np.uint8).reshape(-1, 8)[:, 3:].tobytes(), len(each), mark_of(each)

        yield from batches(rows(), _SET, 512)

    texts = docs.join(owners.hint("shuffle_hash"), "doc_id").select("node", "text")
    sets = stored(texts.mapInArrow(as_set, _SET), f"{folder}/sets")

    x = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    links, roots = spark.createDataFrame([], "a long, b long"), spark.createDataFrame([], "node long, root long")

    def apart(some: DataFrame) -> DataFrame:
        """Pairs whose ends are in different components so far."""
        for end in ("a", "b"):
            found = roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
            some = some.join(found, end, "left").withColumn(f"root_{end}", F.coalesce(f"root_{end}", end))
        return some.where("root_a != root_b").select("a", "b")

    def members_apart(closest: bool) -> DataFrame:
        """Pairs of a large list's members that the turns before left in different components."""
        placed = large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        split = placed.groupBy("list").agg(
            F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.count("*") / BLOCK).alias("blocks")
        )
        split = placed.join(split.where("low < high"), "list").join(sets.select("node", "n", "mark"), "node")
        split = split.withColumn("own", F.expr("pmod(xxhash64(node), blocks)"))
        split = split.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        split = split.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
        found = split.select("list", "i", "j", "own", "node", "root", "n", "mark").groupBy("list", "i", "j")
        return found.applyInArrow(_compare(closest), "a long, b long").distinct().join(pairs, ["a", "b"], "left_anti")

    first = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    closest, rest = (lambda: members_apart(True)), (lambda: members_apart(False))
    for turn, candidates in enumerate((lambda: first, lambda: apart(pairs), closest, closest, rest)):
        some = stored(candidates(), f"{folder}/turn-{turn}")
        if some.isEmpty():
            continue
        for end in ("a", "b"):
            marks = sets.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.col("mark").alias(f"mark_{end}"))
            some = some.join(marks, end)
        some = some.mapInArrow(_possible, "a long, b long")
        verified = some.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_similar, "a long, b long")
        verified = stored(verified, f"{folder}/links-{turn}")
        if verified.isEmpty():
            continue
        links = links.union(verified)
        roots = components(links, f"{folder}/components-{turn}")
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one of each component, with all their columns, whatever these are called.

    It is the row with the smallest id; null ids come last.
    """
    rows, number = numbered(docs, "near-duplicate-rows")
    found = near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"))
    ids = rows.select(F.col(number).alias("row"), F.col("doc_id").alias("id"))
    placed = found.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row"))
    stay = placed.groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(number))
    return rows.join(stay, number, "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))
