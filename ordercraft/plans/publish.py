"""Publishing: stage tables, the final table, year partitions and CSV exports.

``refresh`` runs consolidation, cleaning and publishing end to end.  Each
stage is written as a new committed version (see ``sources.stages``), so a
stopped run leaves the previous tables in force and a rerun over the same
inputs produces identical tables.  Each later stage reads the committed
previous stage back, which also cuts the plan lineage between stages.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.config import DEFAULT_LABELS, Labels
from ordercraft.plans.clean import clean, newest_first
from ordercraft.plans.consolidate import consolidate
from ordercraft.sources.csv import EXPORT_TIMESTAMP, read_csv
from ordercraft.sources.stages import read_stage, write_stage
from ordercraft.sources.tables import FINAL, MERGED, OrderFeeds

log = logging.getLogger(__name__)

MERGED_STAGE = "merged"
CLEAN_STAGE = "clean"
FINAL_STAGE = "final"


def publish(clean_orders: DataFrame, table: str) -> str:
    """Write the final table sorted newest first as a new committed version."""
    return write_stage(newest_first(clean_orders), table)


def read_final(spark: SparkSession, table: str) -> DataFrame:
    """The committed final table, in publishing order (stored order is not kept)."""
    return newest_first(read_stage(spark, table, schema=FINAL))


@dataclass
class RefreshReport:
    rows_per_source: dict[str, int]
    rows_in: int
    rows_kept: int
    rows_dropped: int
    versions: dict[str, str]


def refresh(
    spark: SparkSession,
    feeds: OrderFeeds,
    stage_root: str,
    labels: Labels = DEFAULT_LABELS,
) -> RefreshReport:
    """Consolidate, clean and publish into ``stage_root/{merged,clean,final}``.

    Every stage is replaced whole; readers never see a half-written table.
    Returns the counts a run reports (rows per source, rows kept, dropped).
    """
    root = stage_root.rstrip("/")
    versions = {MERGED_STAGE: write_stage(consolidate(feeds), f"{root}/{MERGED_STAGE}")}
    merged = read_stage(spark, f"{root}/{MERGED_STAGE}", schema=MERGED)
    versions[CLEAN_STAGE] = write_stage(clean(merged, labels), f"{root}/{CLEAN_STAGE}")
    cleaned = read_stage(spark, f"{root}/{CLEAN_STAGE}", schema=FINAL)
    versions[FINAL_STAGE] = publish(cleaned, f"{root}/{FINAL_STAGE}")
    # Cleaning keeps the dated rows, so one scan of two columns tells all counts.
    counts = merged.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.count("order_date").alias("dated")).collect()
    rows_in, rows_kept = sum(r["n"] for r in counts), sum(r["dated"] for r in counts)
    per_source = {r["source"]: r["n"] for r in counts}
    report = RefreshReport(per_source, rows_in, rows_kept, rows_in - rows_kept, versions)
    log.info("refresh: rows per source %s, kept %d of %d, dropped %d", per_source, report.rows_kept, report.rows_in, report.rows_dropped)
    return report


def publish_by_year(clean_orders: DataFrame, table: str) -> str:
    """Write the clean orders partitioned by ``order_year`` as a new version.

    The rows of a year come together first, in as many tasks as their size
    asks for, so a year has few files.
    """
    with_year = clean_orders.withColumn("order_year", F.year("order_date")).hint("rebalance", "order_year")
    return write_stage(with_year, table, partition_by=["order_year"])


def read_by_year(spark: SparkSession, table: str, start=None, end=None) -> DataFrame:
    """Read the year-partitioned table; a period also prunes year partitions.

    A filter on ``order_date`` alone cannot prune the derived year folders,
    so the matching year range is added explicitly.
    """
    from ordercraft.operators.reports import filter_orders

    df = read_stage(spark, table)
    if start is not None:
        df = df.where(F.col("order_year") >= F.year(F.lit(str(start)).cast("date")))
    if end is not None:
        df = df.where(F.col("order_year") <= F.year(F.lit(str(end)).cast("date")))
    return filter_orders(df, start, end)


def export_csv(filtered: DataFrame, table: str) -> str:
    """Write filtered final rows as UTF-8 CSV with a header, newest first.

    The export is a new version folder of ``table``; part files are written
    by the executors in sorted range order, timestamps as
    ``yyyy-MM-dd HH:mm:ss``.  Returns the folder written.
    """
    from ordercraft.sources.csv import csv_options

    return write_stage(newest_first(filtered), table, fmt="csv", options=csv_options(EXPORT_TIMESTAMP))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with the nine declared column types."""
    return read_csv(spark, path, FINAL, timestamp_format=EXPORT_TIMESTAMP)


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back as text columns (every value as written)."""
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField(c, StringType()) for c in FINAL.fieldNames()])
    return read_csv(spark, path, schema, timestamp_format=EXPORT_TIMESTAMP)


def csv_stage_roundtrip(spark: SparkSession, clean_orders: DataFrame, table: str) -> DataFrame:
    """Write the clean orders as a CSV stage version and read it back typed."""
    from ordercraft.sources.csv import csv_options

    path = write_stage(clean_orders, table, fmt="csv", options=csv_options())
    return read_csv(spark, path, FINAL)
