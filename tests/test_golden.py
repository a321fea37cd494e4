import datetime as dt

import pytest

from ordercraft.operators import reports as R
from ordercraft.plans.clean import clean, newest_first
from ordercraft.plans.consolidate import consolidate
from tests.golden import FINAL, golden_feeds

D = dt.datetime


@pytest.fixture(scope="module")
def final(spark):
    return clean(consolidate(golden_feeds(spark))).cache()


def test_merged_counts(spark):
    merged = consolidate(golden_feeds(spark))
    by_source = {r["source"]: r["count"] for r in merged.groupBy("source").count().collect()}
    assert by_source == {"db": 4, "sheet": 5}


def test_final_table_in_order(final):
    assert [tuple(r) for r in newest_first(final).collect()] == FINAL


def test_kpis(final):
    row = R.kpis(final).first()
    assert (row.total_orders, row.delivered, row.undelivered, row.last_year) == (7, 4, 3, 2024)
    assert round(row.delivered_pct, 4) == 57.1429


def test_date_bounds(final):
    row = R.date_bounds(final).first()
    assert (row.min_date, row.max_date) == (dt.date(2024, 1, 5), dt.date(2024, 3, 31))
    assert (row.min_label, row.max_label) == ("05/01/2024", "31/03/2024")


def test_monthly_volume(final):
    got = sorted(tuple(r) for r in R.monthly_volume(final).collect())
    assert got == [
        (dt.date(2024, 1, 31), "Livré", 2),
        (dt.date(2024, 1, 31), "Non Livré", 1),
        (dt.date(2024, 3, 31), "Livré", 2),
        (dt.date(2024, 3, 31), "Non Livré", 2),
    ]


def test_top_customers(final):
    got = [tuple(r) for r in R.top_customers(final).collect()]
    assert got == [
        ("Alpha Foods", 2),
        ("Client Inconnu", 2),
        ("Bravo Trading", 1),
        ("Café, Ltd", 1),
        ("Dock Nine", 1),
    ]
    assert [r[0] for r in R.top_customers(final, 3).collect()] == ["Alpha Foods", "Client Inconnu", "Bravo Trading"]


def test_top_customers_by_status(final):
    got = R.top_customers_by_status(final).collect()
    assert len(got) == 6
    both = {r.company_name for r in got if r.company_name == "Client Inconnu"}
    assert both == {"Client Inconnu"} and sum(1 for r in got if r.company_name == "Client Inconnu") == 2


def test_employee_volume(final):
    got = sorted(tuple(r) for r in R.employee_volume(final).collect())
    assert got == [
        ("Ada Stone", "Livré", 2),
        ("Cy Marsh", "Livré", 1),
        ("Non Assigné", "Livré", 1),
        ("Non Assigné", "Non Livré", 3),
    ]


def test_volume_cells(final):
    got = R.volume_cells(final).collect()
    assert len(got) == 6
    big = [r for r in got if r.volume == 2]
    assert [(r.order_date, r.company_name, r.employee_name, r.status) for r in big] == [
        (D(2024, 1, 5), "Alpha Foods", "Ada Stone", "Livré")
    ]


def test_single_day_period(final):
    rows = R.filter_orders(final, "2024-01-31", "2024-01-31").collect()
    assert [r.order_id for r in rows] == ["102"]


def test_empty_selection(final):
    feb = R.filter_orders(final, "2024-02-01", "2024-02-29")
    assert tuple(R.kpis(feb).first()) == (0, 0, 0, 0.0, None)
    assert R.monthly_volume(feb).count() == 0
    assert R.status_share(feb).count() == 0
    assert R.top_customers(feb).count() == 0
    assert R.volume_cells(feb).count() == 0


def test_status_filter(final):
    rows = R.filter_orders(final, status="Non Livré").collect()
    assert sorted(r.order_id for r in rows) == ["102", "202", "203"]
    assert R.filter_orders(final, status="all").count() == 7


def test_status_share_and_values(final):
    share = {r.status: (r.volume, round(r.share_pct, 4)) for r in R.status_share(final).collect()}
    assert share == {"Livré": (4, 57.1429), "Non Livré": (3, 42.8571)}
    assert [r.status for r in R.status_values(final).collect()] == ["Livré", "Non Livré"]


def test_clean_is_idempotent(final):
    again = clean(final)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, final.collect()), key=repr)


def test_report_set(final):
    out = R.report(final, "2024-03-01", "2024-03-31", persist=True)
    assert out["kpis"].first().total_orders == 4
    assert out["rows"].count() == 4
    assert out["top_customers"].count() == 3
    out["rows"].unpersist()


DAY = dt.date
JAN, MAR = DAY(2024, 1, 31), DAY(2024, 3, 31)
EXPECTED = {
    R.monthly_kpis: [(JAN, 3, 2, 1, 66.6667), (MAR, 4, 2, 2, 50.0)],
    R.yearly_kpis: [(2024, 7, 4, 57.1429, 5)],
    R.monthly_status_pivot: [(JAN, 2, 1, 3), (MAR, 2, 2, 4)],
    R.kpis_by_source: [("db", 3, 2, 66.6667, DAY(2024, 1, 5), DAY(2024, 3, 1)), ("sheet", 4, 2, 50.0, DAY(2024, 1, 5), MAR)],
    R.employee_kpis: [
        ("Ada Stone", 2, 2, 100.0, 1, D(2024, 1, 5)),
        ("Cy Marsh", 1, 1, 100.0, 1, D(2024, 3, 10)),
        ("Non Assigné", 4, 1, 25.0, 3, D(2024, 3, 31)),
    ],
    R.customer_delivery_rates: [
        ("Alpha Foods", 2, 2, 100.0, D(2024, 1, 5), D(2024, 1, 5)),
        ("Bravo Trading", 1, 0, 0.0, D(2024, 1, 31, 23, 30), D(2024, 1, 31, 23, 30)),
        ("Café, Ltd", 1, 1, 100.0, D(2024, 3, 10), D(2024, 3, 10)),
        ("Client Inconnu", 2, 1, 50.0, D(2024, 3, 1), D(2024, 3, 31)),
        ("Dock Nine", 1, 0, 0.0, D(2024, 3, 10), D(2024, 3, 10)),
    ],
    R.customer_activity_span: [
        ("ALPHA", "Alpha Foods", 2, DAY(2024, 1, 5), DAY(2024, 1, 5), 1),
        ("BRAVO", "Bravo Trading", 1, JAN, JAN, 1),
        ("CAFE", "Café, Ltd", 1, DAY(2024, 3, 10), DAY(2024, 3, 10), 1),
        ("GHOST", "Client Inconnu", 1, DAY(2024, 3, 1), DAY(2024, 3, 1), 1),
        ("NEW", "Dock Nine", 1, DAY(2024, 3, 10), DAY(2024, 3, 10), 1),
    ],
    R.shipped_before_ordered: [("103", "db", "Client Inconnu", D(2024, 3, 1), D(2024, 2, 28), 2)],
    R.late_shipments: [(JAN, 2, 0, 0.0, 2.5, 4), (MAR, 2, 0, 0.0, 0.0, 2)],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda r: r.__name__)
def test_reports_by_hand(final, report):
    rows = [tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in report(final).collect()]
    assert sorted(rows) == EXPECTED[report]
