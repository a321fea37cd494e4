"""Monthly delivery counts kept current with the stored consolidated table.

All orders are counted once.  After that, only orders in change sets not yet
counted matter: each takes one from the month and status of its row so far and
adds one to those of its best row now, so orders whose row stays cancel out.
Per update the stored table is scanned for the columns behind rank, month and
status, and only rows of changed orders are ranked.

The counts name the state of the table that they stand for: its base and the
change sets beside it.  Both are written together, so a run stopped at any
point counts nothing twice and leaves nothing out, and a compaction in between
does not matter.  A table built anew under the same path needs new counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.config import DEFAULT_LABELS, Labels
from ordercraft.functions.status import delivery_status, percent
from ordercraft.plans import incremental as I
from ordercraft.sources.stages import current_version, read_stage, write_stage
from ordercraft.streaming.consolidation import Hook

COUNTS_SCHEMA = "month_end date, status string, volume bigint"


def _cells(rows: DataFrame, labels: Labels, weight: int = 1) -> DataFrame:
    """One weighted month and status per dated order."""
    return rows.where(F.col("order_date").isNotNull()).select(
        F.last_day("order_date").alias("month_end"),
        delivery_status("shipped_date", labels).alias("status"),
        F.lit(weight).cast("bigint").alias("volume"),
    )


def update_counts(spark: SparkSession, table: str, counts_table: str, labels: Labels = DEFAULT_LABELS) -> None:
    """Bring ``counts_table`` in step with the consolidated ``table``; does nothing if it is."""
    base, changes = I.state(spark, table)
    counted = read_stage(spark, counts_table) if current_version(spark, counts_table) else None
    before = counted.select("base", "changes").first() if counted else None
    if before is None:
        cells = _cells(I.rows_at(spark, base, changes), labels)
    else:
        fresh = I.changes_between(spark, table, (before["base"], before["changes"]), (base, changes))
        if not fresh:
            return
        new = spark.read.schema(I.STORED).parquet(*fresh)
        changed = new.select(F.col("order_id").alias("changed_id")).distinct()
        stored = I.rows_at(spark, before["base"], before["changes"])
        old = stored.join(changed, F.col("order_id").eqNullSafe(F.col("changed_id")), "left_semi")
        cells = (
            counted.select("month_end", "status", "volume")
            .unionByName(_cells(old, labels, -1))
            .unionByName(_cells(I.merge_rows(old, new), labels))
        )
    # Counts of zero stay: they carry the state counted.
    sums = cells.groupBy("month_end", "status").agg(F.sum("volume").alias("volume"))
    state = {"base": F.lit(base), "changes": F.array(*map(F.lit, changes)).cast("array<string>")}
    write_stage(sums.withColumns(state), counts_table)


def counts_hook(table: str, counts_table: str, labels: Labels = DEFAULT_LABELS) -> Hook:
    """A hook of the consolidation stream that updates ``counts_table`` after each micro-batch."""

    def hook(spark: SparkSession, merged: DataFrame, batch_id: int) -> None:
        update_counts(spark, table, counts_table, labels)

    return hook


def read_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    """Current monthly volume per status (months and statuses with orders only)."""
    if current_version(spark, counts_table) is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return read_stage(spark, counts_table).where(F.col("volume") != 0).select("month_end", "status", "volume")


def kpis_from_counts(counts: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Headline KPIs from monthly counts: the last year is that of the latest month with orders."""
    delivered = F.sum(F.when(F.col("status") == F.lit(labels.delivered), F.col("volume")))
    g = counts.agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(delivered, F.lit(0)).cast("bigint").alias("delivered"),
        F.max("month_end").alias("_last"),
    )
    return g.select(
        "total_orders",
        "delivered",
        (F.col("total_orders") - F.col("delivered")).alias("undelivered"),
        percent("delivered", "total_orders").alias("delivered_pct"),
        F.year("_last").alias("last_year"),
    )
