"""What was known at a past date: the database as changed up to then, and the workbooks landed by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions.dates import day_of
from ordercraft.operators.reports import open_at_month_ends
from ordercraft.plans.changes import DELETE
from ordercraft.plans.consolidate import sheet_winners
from ordercraft.sources.tables import OrderFeeds

_STAY = ("order_id", "order_date", "shipped_date", "since", "until")


def database_versions(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Each state of each database order, with the time from which and up to which it was in force.

    A change holds until one with a larger ID is committed.  ``since`` is null
    for what the history held from the start, ``until`` for what is in force now.
    """
    log = changes.dropDuplicates(["change_id"])
    newer = Window.partitionBy("order_id").orderBy(F.desc("change_id")).rowsBetween(Window.unboundedPreceding, -1)
    changed = log.withColumn("until", F.min("changed_at").over(newer)).where(F.col("op") != DELETE)
    replaced = log.groupBy("order_id").agg(F.min("changed_at").alias("until"))
    original = history.join(replaced, "order_id", "left").withColumn("since", F.lit(None).cast("timestamp_ntz"))
    return original.select(*_STAY).unionByName(changed.withColumn("since", F.col("changed_at")).select(*_STAY))


def backlog_as_known(feeds: OrderFeeds, changes: DataFrame) -> DataFrame:
    """Orders open at each month end of the change log, as they were known on that day.

    Every state of an order is open from the day it is known and placed to the
    day it is replaced or shipped, so only month counts of these two days are
    added up.  A workbook row counts from its landing; while the database holds
    the same order, the row is counted once more, negatively.
    """
    held = database_versions(feeds.history, changes).withColumn("order_id", F.col("order_id").cast("string"))
    sheets = sheet_winners(feeds).select("order_id", "order_date", "shipped_date", F.col("loaded_at").alias("since"))
    hidden = sheets.join(held.select("order_id", F.col("since").alias("held_since"), "until"), "order_id").withColumn(
        "since", F.greatest("since", "held_since")
    )
    states = (
        held.withColumn("n", F.lit(1))
        .unionByName(sheets.withColumns({"until": F.lit(None).cast("timestamp_ntz"), "n": F.lit(1)}))
        .unionByName(hidden.drop("held_since").withColumn("n", F.lit(-1)))
    )
    days = states.where(F.col("order_date").isNotNull()).select(
        F.greatest(day_of("since"), day_of("order_date")).alias("first"),
        F.least(day_of("until"), day_of("shipped_date")).alias("end"),
        "n",
    )
    cells = (
        days.where(F.col("end").isNull() | (F.col("end") > F.col("first")))
        .groupBy(F.last_day("first").alias("placed"), F.last_day("end").alias("shipped"))
        .agg(F.sum("n").alias("n"))
    )
    span = changes.agg(F.to_date(F.min("changed_at")).alias("first"), F.to_date(F.max("changed_at")).alias("last"))
    return open_at_month_ends(cells, span)


def order_versions(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each database order: ``order_id, version, valid_from, valid_to`` and its values.

    A change that alters nothing starts no version.  Orders that the log does
    not name have one version and are not sorted.
    """
    values = [c for c in history.columns if c != "order_id"]
    log = changes.dropDuplicates(["change_id"])
    named = log.select("order_id").distinct()
    first = history.withColumns(
        {"change_id": F.lit(None).cast("bigint"), "changed_at": F.lit(None).cast("timestamp_ntz"), "op": F.lit("insert")}
    )
    order = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("change_id"))
    was_live = F.coalesce(F.lag("op").over(order) != DELETE, F.lit(False))
    row = F.struct(*values)
    events = (
        first.join(named, "order_id", "left_semi")
        .unionByName(log)
        .withColumns({"live": F.col("op") != DELETE, "was_live": was_live, "same": row.eqNullSafe(F.lag(row).over(order))})
        .where((F.col("live") & ~(F.col("was_live") & F.col("same"))) | (~F.col("live") & F.col("was_live")))
        .withColumns({"valid_to": F.lead("changed_at").over(order), "version": F.count_if("live").over(order).cast("int")})
        .where("live")
    )
    untouched = first.join(named, "order_id", "left_anti").withColumns(
        {"valid_to": F.lit(None).cast("timestamp_ntz"), "version": F.lit(1)}
    )
    columns = ["order_id", "version", F.col("changed_at").alias("valid_from"), "valid_to", *values]
    return untouched.select(*columns).unionByName(events.select(*columns))
