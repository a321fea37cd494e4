"""Bring the final table up to date from the database's change log.

``build`` stores the final table as a base, with the best workbook row of
every order beside it.  ``merge`` turns a batch of changes into the final rows
of the orders they name and stores only those, with the change each comes from.
Readers take the latest change of an order, and the base for all others.

So the order and number of batches do not matter, nor does a batch merged
twice.  Each batch has a name, and one that is already stored is skipped: a
stopped run starts again from the first batch and does only what is missing.
A new ``build`` starts a new base without changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordercraft.functions.status import delivery_status
from ordercraft.operators.dedupe import keep_first
from ordercraft.plans.clean import clean
from ordercraft.plans.consolidate import (
    add_names_to_winners,
    conform_history,
    consolidate,
    sheet_candidates,
    sheet_winners,
    winners,
)
from ordercraft.sources.stages import committed_versions, current_version, new_version_path, write_stage
from ordercraft.sources.tables import FINAL, OrderFeeds
from ordercraft.sources.workbooks import conformed_sheet

DELETE = "delete"
CHANGED = StructType([*FINAL.fields, StructField("change_id", LongType())])


def latest_changes(changes: DataFrame) -> DataFrame:
    """The last change of each order; repeated rows count once."""
    return keep_first(changes, ["order_id"], [F.desc("change_id")])


def build(spark: SparkSession, feeds: OrderFeeds, table: str) -> None:
    """Store the final table of ``feeds`` as the base that changes are merged into."""
    base = new_version_path(f"{table}/base")
    sheet_winners(feeds).write.parquet(beside(base, "sheets"))
    write_stage(clean(consolidate(feeds)), f"{table}/base", path=base)


def beside(base: str, kind: str) -> str:
    """Folder of what belongs to one version of the base."""
    root, version = base.rsplit("/base/", 1)
    return f"{root}/{kind}/{version}"


def current_base(spark: SparkSession, table: str) -> str:
    if (base := current_version(spark, f"{table}/base")) is None:
        raise FileNotFoundError(f"no final table was built in {table}")
    return base


def stored_batches(spark: SparkSession, table: str, kind: str = "changes") -> dict[str, str]:
    """What is stored of each batch beside the current base: its folder by the batch's name."""
    stored = committed_versions(spark, beside(current_base(spark, table), kind))
    return {path.rsplit("/v-", 1)[1].rsplit("-", 1)[0]: path for path in stored}


def write_batch(df: DataFrame, table: str, batch: str, kind: str = "changes") -> None:
    """Store what belongs to ``batch`` beside the current base."""
    folder = beside(current_base(df.sparkSession, table), kind)
    write_stage(df, folder, path=f"{folder}/v-{batch}-{uuid.uuid4().hex}")


def merged_batches(spark: SparkSession, table: str) -> set[str]:
    """Names of the batches merged into the current base."""
    return set(stored_batches(spark, table))


def is_built(spark: SparkSession, table: str) -> bool:
    return current_version(spark, f"{table}/base") is not None


def merge(spark: SparkSession, feeds: OrderFeeds, table: str, changes: DataFrame, batch: str) -> bool:
    """Merge ``changes`` under the name ``batch``; False if that batch was merged before."""
    if batch in merged_batches(spark, table):
        return False
    base = current_base(spark, table)
    latest = latest_changes(changes)
    deleted = latest.where(F.col("op") == DELETE).select(F.col("order_id").cast("string"))
    sheets = spark.read.parquet(beside(base, "sheets")).join(deleted, "order_id", "left_semi")
    rows = conform_history(latest.where(F.col("op") != DELETE)).unionByName(sheets)
    final = clean(add_names_to_winners(rows, feeds))
    # An order that is gone keeps a row without values, which hides that of the base.
    changed = latest.select(F.col("order_id").cast("string"), "change_id").join(final, "order_id", "left")
    write_batch(changed.select(*CHANGED.fieldNames()), table, batch)
    return True


def read_changed(spark: SparkSession, table: str) -> DataFrame:
    """The final table with all merged changes."""
    path = current_base(spark, table)
    base = spark.read.schema(FINAL).parquet(path)
    batches = committed_versions(spark, beside(path, "changes"))
    if not batches:
        return base
    latest = latest_changes(spark.read.schema(CHANGED).parquet(*batches))
    live = latest.where(F.col("source").isNotNull()).select(*FINAL.fieldNames())
    return base.join(latest.select("order_id"), "order_id", "left_anti").unionByName(live)


def status_changes(feeds: OrderFeeds, changes: DataFrame) -> DataFrame:
    """Orders whose status or winning source differs before and after ``changes``.

    Only orders that the log names can differ, so all other rows are left out
    before anything is ranked, and no names are looked up.
    """
    latest = latest_changes(changes)
    named = latest.select(F.col("order_id").cast("string"))
    sheets = sheet_candidates(conformed_sheet(feeds.sheet_files, feeds.sheet_rows, distinct=False))
    sheets = winners(sheets.join(named, "order_id", "left_semi"))

    def outcome(history: DataFrame, prefix: str) -> DataFrame:
        stored = conform_history(history)
        rows = stored.unionByName(sheets.join(stored.select("order_id"), "order_id", "left_anti"))
        return rows.where(F.col("order_date").isNotNull()).select(
            "order_id", delivery_status("shipped_date").alias(f"{prefix}_status"), F.col("source").alias(f"{prefix}_source")
        )

    before = outcome(feeds.history.join(latest.select("order_id"), "order_id", "left_semi"), "old")
    after = outcome(latest.where(F.col("op") != DELETE), "new")
    differs = (F.col("old_status") != F.col("new_status")) | (F.col("old_source") != F.col("new_source"))
    return (
        before.join(after, "order_id")
        .where(differs)
        .select("order_id", "old_status", "new_status", "old_source", "new_source")
        .orderBy("order_id")
    )
