"""Workbooks read on the executors give the rows of the equivalent table."""

import os

from ordercraft.plans.clean import clean
from ordercraft.plans.consolidate import consolidate
from ordercraft.sources.tables import OrderFeeds
from ordercraft.sources.xlsx import landed_files, unreadable_files, workbook_records, workbook_tables
from tests.golden import CUSTOMERS, FINAL, HEADERS, HISTORY, SHEET, STAFF
from tests.xlsx_writer import write_xlsx


def test_cells_strings_dates_and_gaps(spark, scratch_dir):
    # Made-up workbooks: shared and inline strings, a skipped cell, an empty
    # row, date serials in both date systems and a file that is not a workbook.
    land = f"{scratch_dir}/landing"
    os.makedirs(land)
    write_xlsx(
        f"{land}/orders_a.xlsx",
        [
            ["Order ID", "Customer", "Order Date", "Notes"],
            [("num", "10250"), " ALPHA ", ("date", "45883"), ("inline", 'say "hi", then\nleave')],
            [("num", "10251.5"), None, ("datetime", "45883.4375")],
            [],
            ["N/A", "BRAVO", "8/14/2025", None],
        ],
        sheet_name="Orders",
    )
    write_xlsx(f"{land}/orders_b.xlsx", [["OrderID", "CustomerID"], [("num", "7"), "CAFE"]], date1904=True)
    for name in ("notes.txt", "damaged.xlsx"):
        with open(f"{land}/{name}", "w") as fh:
            fh.write("not a workbook")
    landed = landed_files(spark, land)
    records = workbook_records(landed)
    assert [r.file_name for r in unreadable_files(landed, records).collect()] == ["damaged.xlsx"]
    files, rows = workbook_tables(landed, records)
    f = {r.file_name: r for r in files.collect()}
    assert set(f) == {"orders_a.xlsx", "orders_b.xlsx"}
    assert f["orders_a.xlsx"].headers == ["Order ID", "Customer", "Order Date", "Notes"]
    assert f["orders_a.xlsx"].sheet_name == "Orders"
    got = {(r.file_id, r.row_no): r.cells for r in rows.collect()}
    a = f["orders_a.xlsx"].file_id
    assert got[(a, 1)] == ["10250", " ALPHA ", "2025-08-14 00:00:00", 'say "hi", then\nleave']
    assert got[(a, 2)] == ["10251.5", None, "2025-08-14 10:30:00", None]
    assert (a, 3) not in got
    assert got[(a, 4)] == ["N/A", "BRAVO", "8/14/2025", None]
    assert got[(f["orders_b.xlsx"].file_id, 1)] == ["7", "CAFE"]


def test_golden_workbook_consolidates_like_the_table(spark, scratch_dir):
    land = f"{scratch_dir}/golden"
    os.makedirs(land)
    write_xlsx(f"{land}/orders.xlsx", [HEADERS] + [[c for c in cells] for _, cells in SHEET])
    landed = landed_files(spark, land)
    files, rows = workbook_tables(landed, workbook_records(landed))
    from ordercraft.sources.tables import CUSTOMER_REF, ORDER_HISTORY, STAFF_REF

    feeds = OrderFeeds(
        customers=spark.createDataFrame(CUSTOMERS, CUSTOMER_REF),
        staff=spark.createDataFrame(STAFF, STAFF_REF),
        history=spark.createDataFrame(HISTORY, ORDER_HISTORY),
        sheet_files=files,
        sheet_rows=rows,
    )
    got = sorted(map(tuple, clean(consolidate(feeds)).collect()), key=repr)
    assert got == sorted(FINAL, key=repr)
