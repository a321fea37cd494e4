"""Backlogs, versions, bursts and delivery times on small made-up orders, with rows worked out by hand."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ordercraft.operators import as_known, delivery_times, reports
from ordercraft.sources.tables import FINAL, ORDER_CHANGES, ORDER_HISTORY, SHEET_FILES, SHEET_ROWS
from tests.golden import golden_feeds

D = dt.datetime


def _order(order_id, placed, shipped=None, name=None):
    return order_id, "ALPHA", 1, placed, None, shipped, name


@pytest.fixture(scope="module")
def feeds(spark):
    history = [
        _order(1, D(2026, 6, 1)),
        _order(2, D(2026, 6, 2), D(2026, 8, 3)),  # shipped on a later day than the first month end
        _order(3, None),
    ]
    rows = [
        (1, 1, ["1", "ALPHA", "2026-06-01", None]),  # hidden while the database has order 1
        (1, 2, ["9", "ALPHA", "2026-06-05", None]),
        (2, 1, ["8", "ALPHA", "2026-07-01", "2026-09-01"]),
    ]
    headers = ["Order ID", "Customer", "Order Date", "Shipped Date"]
    files = [(1, "a", "s", headers, D(2026, 7, 31, 23)), (2, "b", "s", headers, D(2026, 8, 1))]
    return replace(
        golden_feeds(spark),
        history=spark.createDataFrame(history, ORDER_HISTORY),
        sheet_files=spark.createDataFrame(files, SHEET_FILES),
        sheet_rows=spark.createDataFrame(rows, SHEET_ROWS),
    )


@pytest.fixture(scope="module")
def changes(spark):
    gone = (None,) * 6
    log = [
        (1, D(2026, 7, 5), "update", *_order(1, D(2026, 6, 1), D(2026, 7, 4))),
        (2, D(2026, 8, 5), "delete", 1, *gone),  # the workbook row of order 1 comes into force
        (3, D(2026, 9, 30, 23, 59), "insert", *_order(1, D(2026, 6, 1), D(2026, 7, 4))),
        (4, D(2026, 10, 2), "update", *_order(1, D(2026, 6, 1), D(2026, 7, 4))),  # alters nothing
    ]
    return spark.createDataFrame([*log, log[1]], ORDER_CHANGES)


def test_backlog_as_known(feeds, changes):
    got = [(r.month_end.month, r.open_orders) for r in as_known.backlog_as_known(feeds, changes).collect()]
    # July: orders 2 and 9. August: 1 (workbook), 8 and 9. September: 9 alone, as in October.
    assert got == [(7, 2), (8, 3), (9, 1), (10, 1)]


def test_a_change_committed_later_with_a_smaller_id_is_void(feeds, changes):
    swapped = changes.withColumn("change_id", F.when(F.col("change_id") == 1, 5).otherwise(F.col("change_id")))
    late = swapped.withColumn("changed_at", F.when(F.col("change_id") == 5, F.lit(D(2026, 7, 1)).cast("timestamp_ntz")).otherwise(F.col("changed_at")))
    # Order 1 counts as shipped throughout.
    assert [r.open_orders for r in as_known.backlog_as_known(feeds, late).collect()] == [2, 2, 1, 1]


def test_no_changes_no_months(feeds, changes):
    assert as_known.backlog_as_known(feeds, changes.where("false")).count() == 0


def test_versions(feeds, changes):
    rows = as_known.order_versions(feeds.history, changes).orderBy("order_id", "version").collect()
    assert [(r.order_id, r.version, r.valid_from, r.valid_to, r.shipped_date) for r in rows] == [
        (1, 1, None, D(2026, 7, 5), None),
        (1, 2, D(2026, 7, 5), D(2026, 8, 5), D(2026, 7, 4)),
        (1, 3, D(2026, 9, 30, 23, 59), None, D(2026, 7, 4)),
        (2, 1, None, None, D(2026, 8, 3)),
        (3, 1, None, None, None),
    ]


def _final(spark, orders):
    """Final rows from (customer, placed, shipped)."""
    rows = [(str(i), c, c or "Nobody", "1", "Ada", p, s, "db", "Livré" if s else "Non Livré") for i, (c, p, s) in enumerate(orders)]
    return spark.createDataFrame(rows, FINAL)


def test_bursts(spark):
    days = [D(2025, 1, 1) + dt.timedelta(days=6 * i) for i in range(60)]  # nearly a year without a gap of a week
    orders = [("A", d, None) for d in days] + [("A", days[-1] + dt.timedelta(days=7), None)] * 2
    orders += [("B", D(2025, 1, 1), None), ("B", D(2025, 1, 7, 23, 59, 59), None), ("a", D(2025, 1, 2), None), (None, D(2025, 1, 2), None)]
    got = {tuple(r) for r in reports.customer_order_bursts(_final(spark, orders)).collect()}
    assert got == {
        ("A", days[0], days[-1], 60),
        ("A", days[-1] + dt.timedelta(days=7), days[-1] + dt.timedelta(days=7), 2),
        ("B", D(2025, 1, 1), D(2025, 1, 7, 23, 59, 59), 2),
        ("a", D(2025, 1, 2), D(2025, 1, 2), 1),
    }


def test_delivery_times_and_waits(spark):
    waits = [0, 1, 1, 2, 10]
    orders = [("A", D(2025, 1, 31), D(2025, 1, 31) + dt.timedelta(days=w)) for w in waits]
    orders += [("A", D(2025, 2, 1), D(2025, 1, 30)), ("A", D(2025, 2, 8), None), ("A", D(2025, 2, 5), None)]
    final = _final(spark, orders)
    times = delivery_times.monthly_delivery_times(final)
    got = delivery_times.delivery_percentiles(times, F.array(F.date_format("month_end", "yyyy-MM"), F.lit("all")), (50, 80, 99))
    assert [tuple(r) for r in got.collect()] == [
        ("2025-01", 50, 5, 1.0), ("2025-01", 80, 5, 2.0), ("2025-01", 99, 5, 10.0),
        ("2025-02", 50, 1, -2.0), ("2025-02", 80, 1, -2.0), ("2025-02", 99, 1, -2.0),
        ("all", 50, 6, 1.0), ("all", 80, 6, 2.0), ("all", 99, 6, 10.0),
    ]
    # The latest order day is 8 February: the last shipment is not yet known, so that order has waited 8 days.
    curve = [tuple(r) for r in delivery_times.shipping_time_curve(final).collect()]
    assert [r[:3] for r in curve] == [(0, 7, 1), (1, 5, 2), (2, 3, 1)]
    assert [r[3] for r in curve] == pytest.approx([600 / 7, 600 / 7 * 3 / 5, 600 / 7 * 3 / 5 * 2 / 3])


def test_totals_repeat_orders_only_for_coarser_levels(spark):
    totals = reports.volume_totals(_final(spark, [("A", D(2025, 1, 3), None)]))
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    # Each line ends with the list of columns, after the lists of the levels.
    repeated = [line.count("], [") for line in plan.splitlines() if "Expand" in line]
    assert repeated == [7]


def test_totals_tell_a_total_from_a_value(spark):
    totals = reports.volume_totals(_final(spark, [("A", D(2025, 1, 3), None), ("B", D(2025, 1, 9), D(2025, 1, 9))]))
    by_level = {}
    for r in totals.collect():
        by_level.setdefault(r.level, []).append(r.volume)
    assert len(by_level) == 16 and all(sum(v) == 2 for v in by_level.values())
    assert by_level[""] == [2] and by_level["month_end"] == [2] and by_level["company_name,status"] == [1, 1]
    assert reports.volume_totals(_final(spark, [])).count() == 0
