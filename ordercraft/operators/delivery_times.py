"""How long deliveries take, from small tables of counts that answer later questions alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions.dates import day_of, month_end


def monthly_delivery_times(final: DataFrame) -> DataFrame:
    """``month_end, days, orders``: how many orders of a month took how many days.

    Delivery times are whole days, so a month has as many rows as different
    times, however many orders it has.  Adding up months loses nothing.
    """
    days = F.datediff(day_of("shipped_date"), day_of("order_date"))
    shipped = final.where(F.col("shipped_date").isNotNull())
    return shipped.groupBy(month_end("order_date").alias("month_end"), days.alias("days")).agg(F.count(F.lit(1)).alias("orders"))


def delivery_percentiles(times: DataFrame, period: Column, percentiles: Sequence[int] = (50, 90, 99)) -> DataFrame:
    """Percentiles of delivery days for ranges of stored months.

    ``period`` gives an array of the names of all ranges that a month belongs to.
    A percentile is the smallest time that at least so many percent of the orders took at most.
    """
    summed = times.select(F.explode(period).alias("period"), "days", "orders").groupBy("period", "days").agg(F.sum("orders").alias("n"))
    whole = Window.partitionBy("period")
    reached = summed.withColumns(
        {"upto": F.sum("n").over(whole.orderBy("days")), "orders": F.sum("n").over(whole)}
    ).withColumn("percentile", F.explode(F.array(*map(F.lit, percentiles))))
    return (
        reached.where(F.col("upto") * 100 >= F.col("orders") * F.col("percentile"))
        .groupBy("period", "percentile", "orders")
        .agg(F.min("days").cast("double").alias("delivery_days"))
        .select("period", "percentile", "orders", "delivery_days")
        .orderBy("period", "percentile")
    )


def shipping_time_curve(final: DataFrame) -> DataFrame:
    """Share of orders still waiting after each number of days (Kaplan-Meier).

    Seen from the evening of the latest order day: orders not shipped by then
    have waited up to that day and count as long as they did.
    """
    placed = final.groupBy(day_of("order_date").alias("placed"), day_of("shipped_date").alias("shipped")).agg(F.count(F.lit(1)).alias("n"))
    today = final.agg(F.to_date(F.max("order_date"))).scalar()
    known = placed.where(F.col("shipped").isNull() | (F.col("shipped") >= F.col("placed"))).withColumn("today", today)
    done = F.coalesce(F.col("shipped") <= F.col("today"), F.lit(False))
    waits = (
        known.select(F.datediff(F.when(done, F.col("shipped")).otherwise(F.col("today")), "placed").alias("days"), done.alias("done"), "n")
        .groupBy("days")
        .agg(F.sum("n").alias("ended"), F.sum(F.when(F.col("done"), F.col("n")).otherwise(0)).alias("shipped"))
    )
    # One row per number of days from here on.
    at_risk = waits.withColumn("at_risk", F.sum("ended").over(Window.orderBy(F.desc("days")))).where("shipped > 0")
    left = 1 - F.col("shipped") / F.col("at_risk")
    upto = Window.orderBy("days")
    return at_risk.select(
        "days",
        "at_risk",
        "shipped",
        # Once nobody is left waiting, the product stays zero.
        F.when(F.min(left).over(upto) <= 0, 0.0).otherwise(100 * F.exp(F.sum(F.ln(F.greatest(left, F.lit(1e-300)))).over(upto))).alias("open_pct"),
    ).orderBy("days")
