"""Bounded-memory estimates: distinct customers per month and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.dates import month_end


def approx_distinct_customers_monthly(final: DataFrame, log_buckets: int = 15) -> DataFrame:
    """HyperLogLog estimate of distinct customer keys per month.

    With ``2 ** 15`` buckets the relative standard error is below 1%, so a 5%
    tolerance is over five standard errors.  Small months are as good as exact:
    until a sketch fills up it keeps a list of long hashes.
    """
    return (
        final.where(F.col("customer_id").isNotNull())
        .groupBy(month_end("order_date").alias("month_end"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_buckets)).cast("double").alias("est_customers"))
    )


def approx_top_customers(
    final: DataFrame,
    support: float = 0.01,
    max_items_tracked: int = 16384,
    k: int = 1000,
) -> DataFrame:
    """Names holding at least ``support`` of all orders, with estimated counts.

    One pass of a mergeable frequent-items sketch (``approx_top_k``), whose
    count error is about ``3.5 / max_items_tracked`` of all rows.  Names are
    reported when their estimate reaches ``0.75 * support`` of the rows, so
    every name at ``support`` is reported and none below ``support / 2`` is.
    """
    threshold = 0.75 * support
    sketch = final.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(company_name, {int(k)}, {int(max_items_tracked)})").alias("top"),
    )
    items = sketch.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("n") * threshold).select(
        F.col("t.item").alias("company_name"), F.col("t.count").cast("bigint").alias("est_volume")
    )
