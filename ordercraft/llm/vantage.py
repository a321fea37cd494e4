"""Nearest neighbours by Euclidean distance with a vantage-point tree per shard.

Vectors are dealt into shards by their id, so copies of one vector spread out.
A shard's tree splits its vectors at the median distance from a vantage point.
A search leaves out the far side when the triangle inequality rules out any
closer vector there.  ``factor`` relaxes this: above 1 a side is left out
although it might hold a neighbour, which costs recall and saves time; 1 is
exact search.

Queries come in blocks.  Each meets every shard of vectors of its own length,
and the best of all shards are ranked together.  Distances are computed in
double precision from the original vectors; of equal ones, the smaller id is
nearer.  Null, empty and zero vectors, and those with null or non-finite
components, take no part; neither do rows without an id.  A query never finds
rows of its own id.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.llm.arrow import batches, stored

SHARD_ROWS = 8192
BLOCK_ROWS = 2048
LEAF = 128
FOUND = "query_id long, vec_id long, score double"


class VantageTree:
    """Tree over the rows of ``vectors``: ``(vantage row, radius, inner, outer)`` or an array of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._grow(np.random.default_rng(len(ids)).permutation(len(ids)))

    def _grow(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        vantage, rest = rows[0], rows[1:]
        away = np.sqrt(((self.vectors[rest] - self.vectors[vantage]) ** 2).sum(1))
        radius = np.median(away)
        inner = away <= radius
        if inner.all():  # more than half are equally far: nothing to split by
            return rows
        return vantage, radius, self._grow(rest[inner]), self._grow(rest[~inner])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0):
        """Distances and ids of the ``k`` nearest of each query; infinite where there are fewer."""
        best = np.full((len(queries), k), np.inf)
        names = np.full((len(queries), k), np.iinfo(np.int64).max)

        def offer(active: np.ndarray, rows: np.ndarray) -> np.ndarray:
            away = np.empty((len(active), len(rows)))
            for at in range(0, len(active), 256):
                gap = queries[active[at : at + 256], None] - self.vectors[rows]
                away[at : at + 256] = np.sqrt(np.einsum("qrd,qrd->qr", gap, gap))
            ids = np.broadcast_to(self.ids[rows], away.shape)
            all_away = np.hstack((best[active], np.where(ids == query_ids[active, None], np.inf, away)))
            all_ids = np.hstack((names[active], ids))
            order = np.lexsort((all_ids, all_away))[:, :k]
            best[active] = np.take_along_axis(all_away, order, 1)
            names[active] = np.take_along_axis(all_ids, order, 1)
            return away

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                offer(active, node)
                return
            vantage, radius, inner, outer = node
            border = offer(active, np.array([vantage]))[:, 0] - radius
            visit(inner, active[border <= 0])
            visit(outer, active[border > 0])
            reach = best[active, -1] / factor * (1 + 1e-9)  # rounding must not hide an equal distance
            visit(inner, active[(border > 0) & (border <= reach)])
            visit(outer, active[(border <= 0) & (-border <= reach)])

        visit(self.root, np.arange(len(queries)))
        return best, names


def _packed(vectors: DataFrame, group: str) -> DataFrame:
    """One row per group and vector length with its ids and vectors as bytes."""
    schema = f"{group} long, dims int, ids binary, vectors binary"

    def pack(table: pa.Table) -> pa.Table:
        flat = table.column("_vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype("<f8")
        ids = table.column("vec_id").to_numpy().astype("<i8")
        row = table.column(group)[0].as_py(), table.column("_dims")[0].as_py(), ids.tobytes(), flat.tobytes()
        return pa.Table.from_batches(batches([row], schema))

    return vectors.groupBy(group, "_dims").applyInArrow(pack, schema)


def nearest(vectors: DataFrame, is_query: Column, folder: str, k: int = 10, factor: float = 1.0) -> DataFrame:
    """The ``k`` nearest rows of each query row: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``folder`` takes the packed shards.
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("_vector")).where(
        "vec_id is not null and size(_vector) > 0 and exists(_vector, x -> x != 0)"
        " and forall(_vector, x -> x is not null and abs(x) < double('infinity'))"
    )
    usable = usable.withColumn("_dims", F.size("_vector"))
    counts = usable.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    n_shards, n_blocks = counts["rows"] // SHARD_ROWS + 1, counts["queries"] // BLOCK_ROWS + 1

    def dealt(rows: DataFrame, name: str, n: int) -> DataFrame:
        return _packed(rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(n))), name)

    shards = stored(dealt(usable, "shard", n_shards), f"{folder}/shards")
    blocks = stored(dealt(usable.where(is_query), "block", n_blocks), f"{folder}/blocks")
    pairs = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<long>"))).join(
        blocks.select(
            "block",
            "dims",
            F.col("ids").alias("query_ids"),
            F.col("vectors").alias("queries"),
            F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)).cast("array<long>")).alias("shard"),
        ),
        ["shard", "block", "dims"],
    )

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for dims, *data in zip(*[batch.column(c) for c in ("dims", "ids", "vectors", "query_ids", "queries")], strict=True):
                ids, points, query_ids, queries = (
                    np.frombuffer(d.as_py(), t) for d, t in zip(data, ("<i8", "<f8") * 2, strict=True)
                )
                shape = -1, dims.as_py()
                tree = VantageTree(ids, points.reshape(shape))
                away, found = tree.search(query_ids, queries.reshape(shape), k, factor)
                some = np.isfinite(away)
                asked = np.broadcast_to(query_ids[:, None], away.shape)
                yield from batches(zip(asked[some].tolist(), found[some].tolist(), away[some].tolist(), strict=True), FOUND)

    found = pairs.mapInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
