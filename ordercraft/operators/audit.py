"""Data-quality audits of a consolidation run.

Each audit is a plain aggregation or a join against the winners, so it
scales like the consolidation itself.  Joins on order IDs are null-safe,
because rows without an order ID compete as one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.config import DEFAULT_LABELS, SOURCE_DB, SOURCE_SHEET, Labels
from ordercraft.functions.dates import parse_timestamp
from ordercraft.functions.keys import normalize_key

COMPARED_COLUMNS = ("customer_id", "employee_id", "order_date", "shipped_date")


def source_counts(spark: SparkSession, history: DataFrame | None, sheet_rows_read: DataFrame | None, merged: DataFrame) -> DataFrame:
    """Rows read and rows kept per source; both sources always listed.

    ``sheet_rows_read`` are the distinct workbook rows of accepted files.
    """
    reads = []
    if history is not None:
        reads.append(history.agg(F.count(F.lit(1)).alias("n")).select(F.lit(SOURCE_DB).alias("source"), "n"))
    if sheet_rows_read is not None:
        reads.append(sheet_rows_read.agg(F.count(F.lit(1)).alias("n")).select(F.lit(SOURCE_SHEET).alias("source"), "n"))
    sources = spark.createDataFrame([(SOURCE_DB,), (SOURCE_SHEET,)], "source string")
    out = sources
    if reads:
        read = reads[0]
        for r in reads[1:]:
            read = read.unionByName(r)
        out = out.join(F.broadcast(read.withColumnRenamed("n", "rows_read")), "source", "left")
    else:
        out = out.withColumn("rows_read", F.lit(None).cast("bigint"))
    kept = merged.groupBy("source").agg(F.count(F.lit(1)).alias("rows_kept"))
    out = out.join(F.broadcast(kept), "source", "left")
    return out.select(
        "source",
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
    )


def cleaning_audit(merged: DataFrame) -> DataFrame:
    """Rows in, kept (dated) and dropped (undated), each row counted once."""
    g = merged.agg(F.count(F.lit(1)).alias("rows_in"), F.count("order_date").alias("rows_kept"))
    return g.select(
        F.col("rows_in").cast("bigint"),
        F.col("rows_kept").cast("bigint"),
        (F.col("rows_in") - F.col("rows_kept")).cast("bigint").alias("rows_dropped"),
    )


def file_ingest_counts(sheet_files: DataFrame, sheet_rows: DataFrame, rejected: DataFrame, merged_ranked: DataFrame) -> DataFrame:
    """Per landed file: stored rows, distinct rows, accepted flag and rows kept."""
    stored = sheet_rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.count_distinct("row_no").alias("data_rows")
    )
    kept = (
        merged_ranked.where(F.col("source") == SOURCE_SHEET)
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("rows_kept"))
    )
    rej = rejected.select("file_id", F.lit(True).alias("_rejected"))
    out = (
        sheet_files.select("file_id", "file_name", "loaded_at")
        .join(stored, "file_id", "left")
        .join(kept, "file_id", "left")
        .join(rej, "file_id", "left")
    )
    return out.select(
        "file_id",
        "file_name",
        "loaded_at",
        F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.col("_rejected").isNull().alias("accepted"),
        F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
    )


def duplicate_order_report(cands: DataFrame) -> DataFrame:
    """Order IDs with two or more competing rows, per-source counts and the winner.

    ``cands`` are the ranked candidates with exact repeats removed.  The
    winner is the smallest rank in the group, found in the same aggregation.
    """
    rank = F.struct("_priority", "loaded_at", "file_id", "row_no", "source")
    g = cands.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("source") == SOURCE_DB).cast("bigint").alias("db_rows"),
        F.count_if(F.col("source") == SOURCE_SHEET).cast("bigint").alias("sheet_rows"),
        F.count_distinct("file_id").alias("files"),
        F.min(rank).alias("_win"),
    )
    return g.where(F.col("_n") >= 2).select(
        "order_id",
        "db_rows",
        "sheet_rows",
        "files",
        F.col("_win.source").alias("winner_source"),
        F.col("_win.file_id").alias("winner_file_id"),
    )


def overridden_sheet_rows(sheet_cands: DataFrame, winners: DataFrame) -> DataFrame:
    """Distinct workbook rows that lost to a row with different content.

    ``changed`` lists the differing columns among customer_id, employee_id,
    order_date and shipped_date (null equals null).  Rows without an order ID
    may be a large share of all and have a single winner, so that one row is
    sent to them instead of gathering them in one task.
    """
    w = winners.select(
        F.col("order_id").alias("w_order_id"),
        F.col("source").alias("winner_source"),
        F.col("file_id").alias("winner_file_id"),
        F.col("row_no").alias("w_row_no"),
        *[F.col(c).alias(f"w_{c}") for c in COMPARED_COLUMNS],
    )
    unnamed = sheet_cands.where(F.col("order_id").isNull()).join(F.broadcast(w.where("w_order_id is null")))
    joined = sheet_cands.join(w, F.col("order_id") == F.col("w_order_id")).unionByName(unnamed)
    is_winner = F.coalesce(
        (F.col("file_id") == F.col("winner_file_id")) & (F.col("row_no") == F.col("w_row_no")), F.lit(False)
    )
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"w_{c}")), F.lit(c)) for c in COMPARED_COLUMNS]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    return (
        joined.where(~is_winner)
        .select("file_id", "row_no", "order_id", changed.alias("changed"), "winner_source", "winner_file_id")
        .where(F.size("changed") > 0)
    )


def unmatched_customer_keys(merged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Customer keys of merged orders that match no dimension key."""
    keyed = merged.where(F.col("customer_id").isNotNull())
    missing = keyed.join(lookup.select("customer_id"), "customer_id", "left_anti")
    return missing.groupBy("source", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count("company_name").alias("with_ship_name")
    )


def late_workbooks(accepted: DataFrame, conformed: DataFrame, presence: DataFrame) -> DataFrame:
    """Per sales desk, workbooks whose orders the database all held when they landed.

    ``accepted`` has one row per workbook (``file_id, file_name``), ``presence``
    one per stay of an order in the database.  Only IDs made of digits name an order.
    """
    orders = conformed.where(F.col("order_id").rlike("^[0-9]+$")).select("file_id", "order_id", "loaded_at")
    stays = presence.select(F.col("order_id").cast("string").alias("order_id"), "entered_at", "removed_at")
    landed = F.col("loaded_at")
    held = (F.col("entered_at") <= landed) & (F.col("removed_at").isNull() | (F.col("removed_at") > landed))
    by_order = (
        orders.join(stays, "order_id", "left")
        .groupBy("file_id", "order_id")
        .agg(F.max(F.coalesce(held, F.lit(False))).alias("held"))
    )
    by_file = by_order.groupBy("file_id").agg(F.count(F.lit(1)).alias("orders"), F.count_if("held").alias("held_orders"))
    desk = F.regexp_extract("file_name", "desk[0-9]+", 0)
    return (
        accepted.join(by_file, "file_id", "left")
        .groupBy(F.when(desk != "", desk).alias("desk"))
        .agg(
            F.count(F.lit(1)).alias("workbooks"),
            F.count_if(F.col("orders") == F.col("held_orders")).alias("late_workbooks"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
            F.coalesce(F.sum("held_orders"), F.lit(0)).alias("held_orders"),
        )
        .orderBy("desk")
    )


def unmatched_employee_keys(merged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Employee keys of merged orders that match no employee."""
    keyed = merged.where(F.col("employee_id").isNotNull())
    missing = keyed.join(lookup.select("employee_id"), "employee_id", "left_anti")
    return missing.groupBy("source", "employee_id").agg(F.count(F.lit(1)).alias("orders"))


def _date_cells(rows: DataFrame) -> DataFrame:
    return rows.select(
        "file_id",
        F.explode(
            F.array(
                F.struct(F.lit("order_date").alias("column"), F.col("order_date").alias("raw_text")),
                F.struct(F.lit("shipped_date").alias("column"), F.col("shipped_date").alias("raw_text")),
            )
        ).alias("c"),
    ).select("file_id", "c.column", "c.raw_text").where(F.col("raw_text").isNotNull())


def unparseable_dates(rows: DataFrame) -> DataFrame:
    """Date texts (as stored) that do not parse, counted per file and column."""
    cells = _date_cells(rows)
    return (
        cells.where(parse_timestamp("raw_text").isNull())
        .groupBy("file_id", "column", "raw_text")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def parsed_dates(rows: DataFrame) -> DataFrame:
    """Each distinct date text of the workbooks with the timestamp it parses to."""
    texts = _date_cells(rows).select("raw_text").distinct()
    return texts.select("raw_text", parse_timestamp("raw_text").alias("parsed"))


def ship_name_fallback_rows(final: DataFrame, lookup: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Workbook orders whose customer name came from the ship name."""
    sheet = final.where(F.col("source") == SOURCE_SHEET)
    names = lookup.select("customer_id", F.col("company_name").alias("_looked_up"))
    joined = sheet.join(names, "customer_id", "left")
    return joined.where(
        F.col("_looked_up").isNull() & (F.col("company_name") != F.lit(labels.unknown_customer))
    ).select(*final.columns)


def normalized_keys(
    history: DataFrame | None,
    customers: DataFrame,
    staff: DataFrame,
    sheet_named: DataFrame | None,
) -> DataFrame:
    """Each distinct raw key text per kind with its normalised form."""
    parts = [
        customers.select(F.lit("customer").alias("kind"), F.col("customer_id").alias("raw_key")),
        staff.select(F.lit("employee").alias("kind"), F.col("employee_id").cast("string").alias("raw_key")),
    ]
    if history is not None:
        parts += [
            history.select(F.lit("order").alias("kind"), F.col("order_id").cast("string").alias("raw_key")),
            history.select(F.lit("customer").alias("kind"), F.col("customer_id").alias("raw_key")),
            history.select(F.lit("employee").alias("kind"), F.col("employee_id").cast("string").alias("raw_key")),
        ]
    if sheet_named is not None:
        parts.append(
            sheet_named.select(
                F.explode(
                    F.array(
                        F.struct(F.lit("order").alias("kind"), F.col("order_id").alias("raw_key")),
                        F.struct(F.lit("customer").alias("kind"), F.col("customer_id").alias("raw_key")),
                        F.struct(F.lit("employee").alias("kind"), F.col("employee_id").alias("raw_key")),
                    )
                ).alias("k")
            ).select("k.kind", "k.raw_key")
        )
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    keys = keys.where(F.col("raw_key").isNotNull()).distinct()
    return keys.select("kind", "raw_key", normalize_key("raw_key").alias("norm_key"))


def data_quality_summary(counts: dict[str, DataFrame]) -> DataFrame:
    """One row per issue with its count.

    ``counts`` maps an issue name to a one-row, one-column DataFrame holding
    the count; all issues are computed in one job.
    """
    parts = [df.select(F.lit(name).alias("issue"), F.coalesce(F.col(df.columns[0]), F.lit(0)).cast("bigint").alias("cases")) for name, df in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
