"""Hot groups: a flood of rows without an order ID and one dominant customer."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import ordercraft.job_sql as S
from ordercraft import jobs
from ordercraft.sources.tables import SHEET_FILES, read_raw
from tests.oracle import diff, duck, rows_of_duck, rows_of_spark

NAMES = ["consolidate_orders", "clean_orders", "duplicate_order_report", "overridden_sheet_rows", "top_customers",
         "employee_volume", "unmatched_customer_keys", "customer_activity_span", "file_ingest_counts"]


@pytest.fixture(scope="module")
def skewed(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    src = f"{data_dir}/odd"
    for t in ("customer_ref", "staff_ref", "order_history", "order_changes", "order_presence"):
        read_raw(spark, src, t).write.parquet(f"{folder}/{t}.parquet")
    rows = read_raw(spark, src, "sheet_rows")
    n = rows.count()
    # A made-up workbook as large as all others together: half of its rows
    # carry no order ID, and every row names the same customer.
    hot_file = spark.createDataFrame(
        [(999_999, "orders_flood.xlsx", "Sheet1", ["Order ID", "Customer ID", "Order Date", "Shipped Date"], dt.datetime(2026, 12, 1))],
        SHEET_FILES,
    )
    order = F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise((F.col("id") % 500 + 10_000).cast("string"))
    hot_rows = spark.range(n).select(
        F.lit(999_999).cast("bigint").alias("file_id"),
        (F.col("id") + 1).cast("int").alias("row_no"),
        F.array(order, F.lit(" HOT01 "), F.lit("2026-11-30"), F.when(F.col("id") % 3 == 0, F.lit("12/1/2026"))).alias("cells"),
    )
    read_raw(spark, src, "sheet_files").unionByName(hot_file).write.parquet(f"{folder}/sheet_files.parquet")
    rows.unionByName(hot_rows).write.parquet(f"{folder}/sheet_rows.parquet")
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_hot_groups_match_duckdb(spark, skewed, name):
    got = rows_of_spark(getattr(jobs, name)(spark, skewed))
    want = rows_of_duck(duck(skewed), getattr(S, name.upper() + "_SQL"))
    assert got == want, diff(got, want)
