"""A table laid out for filters on order date and on customer alike.

Dates and customers are each cut into ranges that hold about as many orders.
The bits of both range numbers, taken in turn, give the place of a row: rows
that are close in date and in customer stand together.  Each file then covers
a short span of dates and a short span of customers, which Parquet notes in
its statistics, and a filter on either column skips the other files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.dates import period_predicate
from ordercraft.sources.stages import write_stage

COLUMNS = ("order_date", "customer_id")
#: Bits of a range number: this many halvings of each column.
BITS = 4
#: Orders looked at to find the ranges; they only guide the layout.
SAMPLE = 20_000
ROWS_PER_FILE = 2_000_000


def _edges(values: list) -> list:
    """Up to 15 distinct values that cut ``values`` into ranges of similar size."""
    known = sorted(v for v in values if v is not None)
    return sorted({known[len(known) * i // (1 << BITS)] for i in range(1, 1 << BITS)}) if known else []


def _range(column: str, edges: list) -> Column:
    """Number of the range that a value falls into; nulls count to the first."""
    kind = "timestamp_ntz" if column == "order_date" else "string"
    number = F.lit(0)
    for edge in edges:
        number = number + F.when(F.col(column) >= F.lit(edge).cast(kind), 1).otherwise(0)
    return number


def _place(edges: dict[str, list]) -> Column:
    place = F.lit(0)
    for i, column in enumerate(COLUMNS):
        number = _range(column, edges[column])
        for bit in range(BITS):
            place = place + F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), 2 * bit + i)
    return place


def publish_for_two_filters(clean_orders: DataFrame, table: str) -> str:
    """Write the clean orders as a new version of ``table``, in at least as many files as there are places.

    The orders are read three times, so they should come from a stored table.
    """
    # The smallest hashes are a random choice that every run repeats.
    some = clean_orders.orderBy(F.xxhash64("order_id")).limit(SAMPLE).select(*COLUMNS).collect()
    edges = {c: _edges([row[c] for row in some]) for c in COLUMNS}
    files = max(1 << 2 * BITS, clean_orders.count() // ROWS_PER_FILE)
    laid_out = clean_orders.withColumn("_place", _place(edges)).repartitionByRange(files, "_place", *COLUMNS)
    return write_stage(laid_out.sortWithinPartitions("_place", *COLUMNS).drop("_place"), table)


def share_read(published: DataFrame, start: dt.date | str, end: dt.date | str, customer: str) -> DataFrame:
    """``filter, files, files_read, share_read``: how much of a published table each filter has to read.

    ``published`` must come straight from its files.  The filters are the
    period from ``start`` to ``end``, one ``customer``, and both.
    """
    spans = published.groupBy(F.col("_metadata.file_path")).agg(
        F.count(F.lit(1)).alias("n"),
        *(f(c).alias(f"{name}_{c}") for c in COLUMNS for name, f in (("min", F.min), ("max", F.max))),
    )
    dated = period_predicate("max_order_date", start) & period_predicate("min_order_date", end=end)
    named = (F.col("min_customer_id") <= customer) & (F.col("max_customer_id") >= customer)
    needed = F.array(*(F.struct(F.lit(k).alias("filter"), F.coalesce(v, F.lit(False)).alias("needed")) for k, v in (
        ("order_date", dated), ("customer_id", named), ("both", dated & named))))
    return spans.select("n", F.inline(needed)).groupBy("filter").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("needed").alias("files_read"),
        (F.sum(F.when(F.col("needed"), F.col("n")).otherwise(0)) / F.sum("n")).alias("share_read"),
    )
