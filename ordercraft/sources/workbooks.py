"""Workbook feed: header mapping, quarantine, named rows and the conformed schema.

A landed workbook is one ``sheet_files`` record (its header row) plus one
``sheet_rows`` record per data row (cell texts aligned with the headers).
Header spellings differ by desk, so each file is mapped on its own.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.config import HEADER_ALIASES, REQUIRED_SHEET_COLUMNS, SECONDARY_HEADERS, SHEET_COLUMNS
from ordercraft.functions.dates import parse_timestamp
from ordercraft.functions.keys import clean_cell, normalize_key


def _alias_map(aliases: dict[str, str]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in aliases.items()))


def header_map(sheet_files: DataFrame, aliases: dict[str, str] = HEADER_ALIASES) -> DataFrame:
    """One row per header cell: ``file_id, position, header, target, used``.

    ``target`` is the canonical column a header fills (exact match), null for
    other headers.  When a file has two headers for one target, the ``... ID``
    spelling is used and the short one (``Customer``, ``Employee``) is not;
    otherwise the first one in sheet order is used.
    """
    cells = sheet_files.select("file_id", F.posexplode("headers").alias("pos0", "header"))
    mapped = cells.select(
        "file_id",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "header",
        F.try_element_at(_alias_map(aliases), F.col("header")).alias("target"),
    )
    preference = Window.partitionBy("file_id", "target").orderBy(
        F.when(F.col("header").isin(*SECONDARY_HEADERS), 1).otherwise(0), "position"
    )
    return mapped.withColumn(
        "used", F.col("target").isNotNull() & (F.row_number().over(preference) == 1)
    )


def file_layouts(sheet_files: DataFrame, aliases: dict[str, str] = HEADER_ALIASES) -> DataFrame:
    """One row per file: ``file_id, file_name, headers, loaded_at`` plus the
    1-based position used for each canonical column (``<column>_pos``, null
    when the file has no such header) and ``reason`` (null when accepted)."""
    used = header_map(sheet_files, aliases).where("used")
    positions = used.groupBy("file_id").agg(
        *[F.max(F.when(F.col("target") == c, F.col("position"))).alias(f"{c}_pos") for c in SHEET_COLUMNS]
    )
    layouts = sheet_files.select("file_id", "file_name", "headers", "loaded_at").join(positions, "file_id", "left")
    missing_customer = F.col("customer_id_pos").isNull()
    missing_order = F.col("order_id_pos").isNull()
    return layouts.withColumn(
        "reason",
        F.when(missing_customer, F.lit("missing customer column")).when(missing_order, F.lit("missing order column")),
    )


def rejected_files(sheet_files: DataFrame, sheet_rows: DataFrame, aliases: dict[str, str] = HEADER_ALIASES) -> DataFrame:
    """Files without an order-ID or customer column, with the headers found.

    ``data_rows`` counts the file's stored rows, repeats included.
    """
    rejected = file_layouts(sheet_files, aliases).where(F.col("reason").isNotNull())
    # Only the rows of rejected files are counted: a semi join on their IDs
    # (at most one per landed file) runs before the aggregation.
    rows = sheet_rows.select("file_id").join(rejected.select("file_id"), "file_id", "left_semi")
    counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("data_rows"))
    return (
        rejected.join(counts, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            "reason",
            "headers",
            F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
        )
    )


def accepted_layouts(sheet_files: DataFrame, aliases: dict[str, str] = HEADER_ALIASES) -> DataFrame:
    """Layouts of the files that carry both required columns."""
    cond = F.lit(True)
    for c in REQUIRED_SHEET_COLUMNS:
        cond = cond & F.col(f"{c}_pos").isNotNull()
    return file_layouts(sheet_files, aliases).where(cond).drop("reason", "file_name", "headers")


def _cell(position: str) -> Column:
    # get() is 0-based and gives null past the end of a short row.
    return F.when(F.col(position).isNotNull(), F.get(F.col("cells"), F.col(position) - 1))


def named_rows(
    sheet_files: DataFrame,
    sheet_rows: DataFrame,
    aliases: dict[str, str] = HEADER_ALIASES,
    distinct: bool = True,
) -> DataFrame:
    """Workbook rows as named raw text columns, per each file's own headers.

    Rows of rejected files are left out.  With ``distinct`` exact repeats of a
    (file_id, row_no) appear once; consolidation passes ``distinct=False``
    because its per-order ranking already collapses identical copies, which
    saves a shuffle.
    """
    layouts = accepted_layouts(sheet_files, aliases)
    rows = sheet_rows.dropDuplicates(["file_id", "row_no"]) if distinct else sheet_rows
    joined = rows.join(layouts, "file_id")
    return joined.select(
        "file_id",
        "row_no",
        "loaded_at",
        *[_cell(f"{c}_pos").alias(c) for c in SHEET_COLUMNS],
    )


def conform_rows(rows: DataFrame) -> DataFrame:
    """Named workbook rows in the canonical order schema.

    Keys are normalised, dates parsed leniently and the ship name kept (null
    tokens and empty text as null) for the customer-name fallback.
    """
    return rows.select(
        "file_id",
        "row_no",
        "loaded_at",
        normalize_key("order_id").alias("order_id"),
        normalize_key("customer_id").alias("customer_id"),
        normalize_key("employee_id").alias("employee_id"),
        parse_timestamp("order_date").alias("order_date"),
        parse_timestamp("shipped_date").alias("shipped_date"),
        clean_cell("ship_name").alias("ship_name"),
    )


def conformed_sheet(
    sheet_files: DataFrame, sheet_rows: DataFrame, aliases: dict[str, str] = HEADER_ALIASES, distinct: bool = True
) -> DataFrame:
    """Workbook rows of accepted files conformed to the canonical schema."""
    return conform_rows(named_rows(sheet_files, sheet_rows, aliases, distinct=distinct))


def conform_named_sheet(df: DataFrame, aliases: dict[str, str] = HEADER_ALIASES) -> DataFrame:
    """A sheet whose columns are named by its header row, as named raw text columns.

    Alias spellings are renamed to the canonical columns; when two aliases
    fill one column the ``... ID`` spelling wins and the short one fills its
    nulls; absent optional columns are null; other columns are dropped.  A
    sheet without an order-ID or customer column raises, listing the columns
    found, before any job runs.
    """
    by_target: dict[str, list[str]] = {}
    for name in df.columns:
        target = aliases.get(name)
        if target is not None:
            by_target.setdefault(target, []).append(name)
    missing = [c for c in REQUIRED_SHEET_COLUMNS if c not in by_target]
    if missing:
        raise ValueError(f"sheet lacks required column(s) {missing}; columns found: {df.columns}")
    cols = []
    for target in SHEET_COLUMNS:
        names = sorted(by_target.get(target, []), key=lambda n: (n in SECONDARY_HEADERS, df.columns.index(n)))
        if not names:
            cols.append(F.lit(None).cast("string").alias(target))
        else:
            cols.append(F.coalesce(*[F.col(f"`{n}`").cast("string") for n in names]).alias(target))
    return df.select(*cols)
