"""Order counts kept current from the change log, without counting unchanged orders again.

The counts of the final table are stored once, beside the table that
``plans.changes`` keeps.  Each batch of changes then adds signed differences:
one less for what a changed order was, one more for what it is now.  Readers
add up the stored counts and differences.

A batch is compared with the batches counted before it, by the change that
each order stands at.  So it does not matter in which order batches come, and
a stopped run repeats only the batch that it had not finished counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.functions.dates import month_end
from ordercraft.plans import changes
from ordercraft.sources.tables import FINAL, OrderFeeds

_KEYS = ("report", "label", "status")
_COUNTS = "report string, label string, status string, volume bigint"


def _counted(orders: DataFrame, weight: str = "1") -> DataFrame:
    """Sums of ``weight`` over the orders of each month, customer name and employee name, by status."""
    labels = {
        "month": F.date_format(month_end("order_date"), "yyyy-MM-dd"),
        "customer": F.col("company_name"),
        "employee": F.col("employee_name"),
    }
    listed = F.array(*(F.struct(F.lit(report).alias("report"), label.alias("label")) for report, label in labels.items()))
    rows = orders.select("status", F.expr(weight).cast("bigint").alias("n"), F.inline(listed))
    return rows.groupBy(*_KEYS).agg(F.sum("n").alias("volume"))


def _base_counts(spark: SparkSession, table: str) -> None:
    """Count the stored final table, once."""
    base = changes.current_base(spark, table)
    if "base" not in changes.stored_batches(spark, table, "counts"):
        changes.write_batch(_counted(spark.read.schema(FINAL).parquet(base)), table, "base", "counts")


def merge(spark: SparkSession, feeds: OrderFeeds, table: str, log: DataFrame, batch: str) -> bool:
    """Merge a batch of changes into the table and its counts; False if it was counted before."""
    _base_counts(spark, table)
    changes.merge(spark, feeds, table, log, batch)
    counted = changes.stored_batches(spark, table, "counts")
    if batch in counted:
        return False
    stored = changes.stored_batches(spark, table)
    new = spark.read.schema(changes.CHANGED).parquet(stored[batch])
    named = new.select("order_id", F.col("change_id").alias("new_id"))
    original = spark.read.schema(FINAL).parquet(changes.current_base(spark, table)).withColumn("change_id", F.lit(-1).cast("bigint"))
    earlier = [path for name, path in stored.items() if name in counted]
    if earlier:
        original = original.unionByName(spark.read.schema(changes.CHANGED).parquet(*earlier))
    # Only rows of the orders that the batch names are ranked.
    old = changes.latest_changes(original.join(named, "order_id"))
    superseded = old.where(F.col("change_id") >= F.col("new_id")).select("order_id")
    differences = (
        old.where(F.col("change_id") < F.col("new_id"))
        .select(*FINAL.fieldNames(), F.lit(-1).alias("n"))
        .unionByName(new.join(superseded, "order_id", "left_anti").select(*FINAL.fieldNames(), F.lit(1).alias("n")))
        .where(F.col("source").isNotNull())  # orders that are gone have no values
    )
    changes.write_batch(_counted(differences, "n").where("volume != 0"), table, batch, "counts")
    return True


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """``report, label, status, volume`` with all counted changes; counts of zero leave no row."""
    _base_counts(spark, table)
    stored = spark.read.schema(_COUNTS).parquet(*changes.stored_batches(spark, table, "counts").values())
    return stored.groupBy(*_KEYS).agg(F.sum("volume").alias("volume")).where("volume != 0").orderBy(*_KEYS)
