"""Mix sources to target weights over a whole corpus, in DataFrame operations only.

Every source gets a share of all words by its weight, at most ``MAX_EPOCHS``
times its own size; what a full source leaves over goes to the others by
weight.  Each document has a random key made from its id.  Within its source,
documents stand in order of that key; running sums of their sizes tell where
the source's budget ends.  A budget beyond the source's size takes whole
passes first and cuts the last one.

The order is dealt out in ranges of the key, so that a source holding a third
of the corpus is spread over many tasks: range totals are summed first, and a
document adds the total of the ranges before its own.

Null texts have size 0 and are never taken.  Null is a source like the others
and comes last in order.  Rows that repeat an id are neighbours in the order.
An empty table gives an empty mix.  Equal input gives equal output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.llm.arrow import fresh_dir, stored

WORDS = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
ROWS_PER_RANGE = 20_000


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word budget per source from one row per source: ``source, source_size``.

    Sources that reach their limit are those with the smallest limit per
    weight.  In that order, the level at which the rest fill up follows from
    running sums; every budget is the smaller of limit and weight times level.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ranked = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * float(epochs))
        .withColumn("all", F.sum("source_size").over(everything).cast("double"))
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("all") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    # The first source whose limit is above its level sets the level for all after it; it is the highest of these.
    levels = ranked.withColumn("own", level)
    open_level = F.max(F.when(F.col("limit") >= F.col("weight") * F.col("own"), F.col("own"))).over(everything)
    return levels.select(
        "source", "source_size", F.least("limit", F.col("weight") * F.coalesce(open_level, F.lit(0.0))).alias("target")
    )


def _size(text: str | F.Column = "text") -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def _key(seed: int, doc_id: str | F.Column = "doc_id") -> F.Column:
    """The place of a document in its source's order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 2)


def mix(docs: DataFrame, seed: int = 7, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, source`` and the ``carried`` columns.

    ``taken`` counts the words that the mix takes of a document over all
    passes; the document at the end of a budget is taken in part.
    """
    sized = docs.select(
        "doc_id",
        "source",
        _size().alias("size"),
        _key(seed).alias("_key"),
        *carried,
    )
    # Key ranges: as many as keep one range of the largest source to a task's worth of rows.
    ranges = max(1, docs.count() // ROWS_PER_RANGE)
    sized = sized.withColumn("_range", F.floor(F.col("_key") / ((1 << 62) / ranges)))
    totals = sized.groupBy("source", "_range").agg(F.sum("size").alias("_total"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    budgets = targets(totals.groupBy("source").agg(F.sum("_total").alias("source_size")))

    def with_source(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
        right = right.select(*[F.col(c).alias(f"_r_{c}") if c in ("source", *more) else F.col(c) for c in right.columns])
        same = left["source"].eqNullSafe(right["_r_source"])
        for c in more:
            same &= left[c] == right[f"_r_{c}"]
        return left.join(right, same).drop("_r_source", *[f"_r_{c}" for c in more])

    placed = with_source(sized, with_source(offsets.drop("_total"), budgets), "_range")
    order = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size", *carried)
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("_offset") + F.sum("size").over(running) - F.col("size")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    last = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), last - start))
    return placed.withColumn("taken", (passes * F.col("size") + part).cast("long")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", *carried
    )


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The documents of the mix with all their columns, whatever these are called, once for every pass that takes them.

    The document at the end of a budget is kept whole, and so are rows that
    equal it in id and text; a source overshoots its target by no more than these.

    What a source takes depends on one place in its order: documents up to it
    are taken once more than those behind.  So texts are neither sorted nor
    shuffled, only compared with the place of their source.
    """
    same = F.xxhash64("text").alias("same")
    taken = mix(docs.select("doc_id", "source", "text", same), seed, ("same",)).where("taken > 0")
    passes = F.floor(F.col("target") / F.col("source_size"))
    place = F.struct(_key(seed).alias("key"), "doc_id", "size", "same")
    once_more = F.max(F.when(F.col("taken") > F.col("passes") * F.col("size"), place))
    ends = taken.withColumn("passes", passes).groupBy(F.col("source").alias("of"), "passes").agg(once_more.alias("last"))
    # Stored, so that Spark knows their size: a few sources are sent to the texts, not the texts to them.
    ends = stored(ends, fresh_dir(docs.sparkSession, "mix-ends"))
    # All columns travel in one, so their names cannot clash with those used here.
    placed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.col("source").alias("from"),
        F.struct(_key(seed).alias("key"), "doc_id", _size().alias("size"), same).alias("place"),
    ).where("place.size > 0")
    times = F.col("passes") + F.when(F.col("place") <= F.col("last"), 1).otherwise(0)
    found = placed.join(ends, F.col("from").eqNullSafe(F.col("of"))).select("row", times.cast("int").alias("times"))
    return found.where("times > 0").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
