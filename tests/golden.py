"""The twelve hand-written orders of the golden case, in the raw table formats.

All names, keys and dates here are made up for the tests.
"""

import datetime as dt

from ordercraft.sources.tables import CUSTOMER_REF, ORDER_HISTORY, SHEET_FILES, SHEET_ROWS, STAFF_REF, OrderFeeds

D = dt.datetime
HEADERS = ["Order ID", "Customer", "Employee", "Order Date", "Shipped Date", "Ship Name"]

CUSTOMERS = [("ALPHA", "Alpha Foods"), ("BRAVO", "Bravo Trading"), ("CAFE", "Café, Ltd")]
STAFF = [(1, "Ada", "Stone", None, None), (2, "Ben", None, None, None), (3, "Cy", "Marsh", None, None)]
HISTORY = [
    (101, "ALPHA", 1, D(2024, 1, 5), None, D(2024, 1, 9), None),
    (102, "BRAVO", 2, D(2024, 1, 31, 23, 30), None, None, None),
    (103, "GHOST", None, D(2024, 3, 1), None, D(2024, 2, 28), None),
    (104, "ALPHA", 1, None, None, D(2024, 1, 10), None),
]
SHEET = [
    (1, ["101.0", "BRAVO", "3.0", "2024-03-02", None, "Dup Co"]),
    (2, ["104", "ALPHA", "1", "2024-01-08", None, None]),
    (3, ["201.0", " CAFE ", "3.0", "2024-03-10", "2024-03-12", "Ignored"]),
    (4, ["201", "ALPHA", "1", "2024-03-11", None, None]),
    (5, ["202", "NEW", "9", "2024-03-10", "pending", "Dock Nine"]),
    (6, ["203", None, None, "2024-03-31", None, None]),
    (7, ["204", "ALPHA", "1", "not a date", None, None]),
    (8, ["205", "ALPHA", "1", "2024-01-05", "2024-01-06", None]),
]

FINAL = [
    ("203", None, "Client Inconnu", None, "Non Assigné", D(2024, 3, 31), None, "sheet", "Non Livré"),
    ("201", "CAFE", "Café, Ltd", "3", "Cy Marsh", D(2024, 3, 10), D(2024, 3, 12), "sheet", "Livré"),
    ("202", "NEW", "Dock Nine", "9", "Non Assigné", D(2024, 3, 10), None, "sheet", "Non Livré"),
    ("103", "GHOST", "Client Inconnu", None, "Non Assigné", D(2024, 3, 1), D(2024, 2, 28), "db", "Livré"),
    ("102", "BRAVO", "Bravo Trading", "2", "Non Assigné", D(2024, 1, 31, 23, 30), None, "db", "Non Livré"),
    ("101", "ALPHA", "Alpha Foods", "1", "Ada Stone", D(2024, 1, 5), D(2024, 1, 9), "db", "Livré"),
    ("205", "ALPHA", "Alpha Foods", "1", "Ada Stone", D(2024, 1, 5), D(2024, 1, 6), "sheet", "Livré"),
]


def golden_feeds(spark, sheet=SHEET, headers=HEADERS, loaded_at=D(2024, 4, 1)) -> OrderFeeds:
    return OrderFeeds(
        customers=spark.createDataFrame(CUSTOMERS, CUSTOMER_REF),
        staff=spark.createDataFrame(STAFF, STAFF_REF),
        history=spark.createDataFrame(HISTORY, ORDER_HISTORY),
        sheet_files=spark.createDataFrame([(1, "orders.xlsx", "Sheet1", headers, loaded_at)], SHEET_FILES),
        sheet_rows=spark.createDataFrame([(1, n, cells) for n, cells in SHEET], SHEET_ROWS),
    )
