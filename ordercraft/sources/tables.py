"""Declared schemas of the raw inputs and a loader for a folder of tables.

Every input is read with its declared schema, so a column's type never
depends on what a file happens to contain.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.utils import AnalysisException

CUSTOMER_REF = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("company_name", StringType()),
    ]
)
STAFF_REF = StructType(
    [
        StructField("employee_id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("title", StringType()),
        StructField("hire_date", TimestampNTZType()),
    ]
)
ORDER_HISTORY = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", StringType()),
        StructField("employee_id", LongType()),
        StructField("order_date", TimestampNTZType()),
        StructField("required_date", TimestampNTZType()),
        StructField("shipped_date", TimestampNTZType()),
        StructField("ship_name", StringType()),
    ]
)
SHEET_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("sheet_name", StringType()),
        StructField("headers", ArrayType(StringType())),
        StructField("loaded_at", TimestampNTZType()),
    ]
)
SHEET_ROWS = StructType(
    [
        StructField("file_id", LongType()),
        StructField("row_no", IntegerType()),
        StructField("cells", ArrayType(StringType())),
    ]
)

ORDER_CHANGES = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("op", StringType()),
        *ORDER_HISTORY.fields,
    ]
)
WORKBOOK_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("content", BinaryType()),
    ]
)
ORDER_PRESENCE = StructType(
    [
        StructField("order_id", LongType()),
        StructField("entered_at", TimestampNTZType()),
        StructField("removed_at", TimestampNTZType()),
    ]
)

# Stage schemas: the merged stage has the first eight columns, the clean and
# final stages all nine.
MERGED = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("company_name", StringType()),
        StructField("employee_id", StringType()),
        StructField("employee_name", StringType()),
        StructField("order_date", TimestampNTZType()),
        StructField("shipped_date", TimestampNTZType()),
        StructField("source", StringType()),
    ]
)
FINAL = StructType(MERGED.fields + [StructField("status", StringType())])
MERGED_COLUMNS = tuple(MERGED.fieldNames())
FINAL_COLUMNS = tuple(FINAL.fieldNames())

SCHEMAS = {
    "customer_ref": CUSTOMER_REF,
    "staff_ref": STAFF_REF,
    "order_history": ORDER_HISTORY,
    "sheet_files": SHEET_FILES,
    "sheet_rows": SHEET_ROWS,
    "order_changes": ORDER_CHANGES,
    "workbook_files": WORKBOOK_FILES,
    "order_presence": ORDER_PRESENCE,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def source_files(table: DataFrame) -> DataFrame:
    """The files behind a table just read, with size and time of change; of other tables, their rows."""
    try:
        files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    except AnalysisException:
        return table
    return files.distinct()


def input_mark(*tables: DataFrame) -> str:
    """A short text that differs once any of the tables has other files."""
    marks = [source_files(t).agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first() for t in tables]
    return hashlib.sha256(repr([tuple(m) for m in marks]).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class OrderFeeds:
    """The raw inputs of a consolidation run.

    ``sheet_files``/``sheet_rows`` are None when the workbook feed is
    unavailable; ``history`` is None when the database feed is.
    """

    customers: DataFrame
    staff: DataFrame
    history: DataFrame | None
    sheet_files: DataFrame | None
    sheet_rows: DataFrame | None

    def tables(self) -> list[DataFrame]:
        """All tables that are there."""
        found = (self.customers, self.staff, self.history, self.sheet_files, self.sheet_rows)
        return [t for t in found if t is not None]

    @property
    def has_sheets(self) -> bool:
        return self.sheet_files is not None and self.sheet_rows is not None


def load_feeds(spark: SparkSession, folder: str, with_history: bool = True, with_sheets: bool = True) -> OrderFeeds:
    """Read the five raw tables of ``folder`` (lazily; nothing runs yet)."""
    return OrderFeeds(
        customers=read_raw(spark, folder, "customer_ref"),
        staff=read_raw(spark, folder, "staff_ref"),
        history=read_raw(spark, folder, "order_history") if with_history else None,
        sheet_files=read_raw(spark, folder, "sheet_files") if with_sheets else None,
        sheet_rows=read_raw(spark, folder, "sheet_rows") if with_sheets else None,
    )
