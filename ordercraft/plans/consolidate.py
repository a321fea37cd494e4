"""Consolidation: database history plus landed workbooks, one row per order ID.

Ranking (lower wins, whole rows only): a database row beats any workbook
row; among workbook rows the file landed first wins, then the smaller
file_id, then the smaller row_no.  Identical repeated rows tie completely and
collapse into one.  Names are looked up after deduplication, on the winners
only, since a row's names depend on that row alone.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ordercraft.config import HEADER_ALIASES, SOURCE_DB, SOURCE_PRIORITY, SOURCE_SHEET
from ordercraft.functions.keys import normalize_key
from ordercraft.operators.dedupe import keep_first
from ordercraft.operators.lookup import add_names
from ordercraft.sources.tables import MERGED_COLUMNS, OrderFeeds, read_raw
from ordercraft.sources.workbooks import conformed_sheet

log = logging.getLogger(__name__)

RANK_COLUMNS = ("_priority", "loaded_at", "file_id", "row_no")
_CANDIDATE_COLUMNS = (
    "order_id",
    "customer_id",
    "employee_id",
    "order_date",
    "shipped_date",
    "ship_name",
    "source",
    *RANK_COLUMNS,
)


def conform_history(history: DataFrame, ship_names: bool = False) -> DataFrame:
    """History rows as ranked candidates: keys as text.

    Ship names are left out unless asked for, since those of the history never
    stand in for a customer name.
    """
    return history.select(
        F.col("order_id").cast("string").alias("order_id"),
        normalize_key("customer_id").alias("customer_id"),
        F.col("employee_id").cast("string").alias("employee_id"),
        "order_date",
        "shipped_date",
        (F.col("ship_name") if ship_names else F.lit(None).cast("string")).alias("ship_name"),
        F.lit(SOURCE_DB).alias("source"),
        F.lit(SOURCE_PRIORITY[SOURCE_DB]).alias("_priority"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
        F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("int").alias("row_no"),
    )


def sheet_candidates(conformed: DataFrame) -> DataFrame:
    """Conformed workbook rows as ranked candidates."""
    return conformed.select(
        "order_id",
        "customer_id",
        "employee_id",
        "order_date",
        "shipped_date",
        "ship_name",
        F.lit(SOURCE_SHEET).alias("source"),
        F.lit(SOURCE_PRIORITY[SOURCE_SHEET]).alias("_priority"),
        "loaded_at",
        "file_id",
        "row_no",
    )


def candidates(feeds: OrderFeeds, aliases: dict[str, str] = HEADER_ALIASES, distinct: bool = False) -> DataFrame:
    """Every order row of every available feed, with its ranking columns."""
    parts = []
    if feeds.history is not None:
        parts.append(conform_history(feeds.history))
    if feeds.has_sheets:
        parts.append(sheet_candidates(conformed_sheet(feeds.sheet_files, feeds.sheet_rows, aliases, distinct=distinct)))
    if not parts:
        raise ValueError("no order feed is available: at least one of history or workbooks is required")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*_CANDIDATE_COLUMNS)


def rank_order() -> list:
    return [F.asc(c) for c in RANK_COLUMNS]


def winners(cands: DataFrame) -> DataFrame:
    """The surviving candidate of each order ID (null IDs count as one)."""
    return keep_first(cands, ["order_id"], rank_order())


def enriched_history(feeds: OrderFeeds) -> DataFrame:
    """History rows with customer and employee names (no fallback)."""
    rows = add_names(conform_history(feeds.history), feeds.customers, feeds.staff)
    return rows.select(*MERGED_COLUMNS)


def enriched_sheet(feeds: OrderFeeds, aliases: dict[str, str] = HEADER_ALIASES) -> DataFrame:
    """Distinct workbook rows with names, the ship name filling unknown customers."""
    rows = sheet_candidates(conformed_sheet(feeds.sheet_files, feeds.sheet_rows, aliases, distinct=True))
    named = add_names(rows, feeds.customers, feeds.staff, fallback="ship_name")
    return named.select("file_id", "row_no", "loaded_at", *MERGED_COLUMNS)


def add_names_to_winners(best: DataFrame, feeds: OrderFeeds) -> DataFrame:
    """Names for the surviving rows; workbook rows fall back to their ship name."""
    return add_names(best, feeds.customers, feeds.staff, fallback="ship_name")


def sheet_winners(feeds: OrderFeeds, aliases: dict[str, str] = HEADER_ALIASES) -> DataFrame:
    """The workbook row that stands for each order ID, as if there were no history."""
    return winners(sheet_candidates(conformed_sheet(feeds.sheet_files, feeds.sheet_rows, aliases, distinct=False)))


def surviving_rows(
    feeds: OrderFeeds, aliases: dict[str, str] = HEADER_ALIASES, ship_names: bool = False
) -> DataFrame:
    """The row that stands for each order ID, without names.

    The history holds each order ID once, never null, and always wins.  So its
    rows pass through as they are, workbook rows are ranked among themselves,
    and those whose order ID the history has are dropped: of the history only
    the IDs are shuffled.
    """
    if feeds.history is None or not feeds.has_sheets:
        return winners(candidates(feeds, aliases))
    history = conform_history(feeds.history, ship_names)
    new = sheet_winners(feeds, aliases).join(history.select("order_id"), "order_id", "left_anti")
    return history.unionByName(new)


def consolidate_ranked(feeds: OrderFeeds, aliases: dict[str, str] = HEADER_ALIASES) -> DataFrame:
    """Merged orders with names and their ranking columns (file_id, row_no, loaded_at)."""
    return add_names_to_winners(surviving_rows(feeds, aliases), feeds)


def consolidate(feeds: OrderFeeds, aliases: dict[str, str] = HEADER_ALIASES) -> DataFrame:
    """One row per order ID over history and workbooks, names looked up."""
    return consolidate_ranked(feeds, aliases).select(*MERGED_COLUMNS)


@dataclass
class FeedReport:
    """Which feeds a run read and which optional ones it skipped."""

    read: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)


def open_feeds(
    spark: SparkSession,
    folder: str,
    sheets_folder: str | None = None,
    history_folder: str | None = None,
) -> tuple[OrderFeeds, FeedReport]:
    """Open the dimensions (required) and the order feeds (each optional).

    The workbook feed is read from ``sheets_folder`` (default ``folder``) and
    the history from ``history_folder`` (default ``folder``).  A feed whose
    tables cannot be opened is skipped and reported; missing dimensions, or
    no order feed at all, raise.
    """
    report = FeedReport()
    customers = read_raw(spark, folder, "customer_ref")
    staff = read_raw(spark, folder, "staff_ref")
    report.read += ["customer_ref", "staff_ref"]

    def _try(name_folder: str, names: tuple[str, ...], feed: str):
        try:
            frames = tuple(read_raw(spark, name_folder, n) for n in names)
            report.read.append(feed)
            return frames
        except AnalysisException as exc:
            log.warning("order feed %s is unavailable and is skipped: %s", feed, exc)
            report.skipped.append(feed)
            return None

    hist = _try(history_folder or folder, ("order_history",), "history")
    sheets = _try(sheets_folder or folder, ("sheet_files", "sheet_rows"), "workbooks")
    if hist is None and sheets is None:
        raise ValueError("every order feed is unavailable; nothing to consolidate")
    feeds = OrderFeeds(
        customers=customers,
        staff=staff,
        history=hist[0] if hist else None,
        sheet_files=sheets[0] if sheets else None,
        sheet_rows=sheets[1] if sheets else None,
    )
    return feeds, report
