"""Laws that hold for any input: uniqueness, conservation of rows, sums."""

import pytest
from pyspark.sql import functions as F

from ordercraft.operators import audit
from ordercraft.operators import reports as R
from ordercraft.plans.clean import clean
from ordercraft.plans.consolidate import consolidate
from ordercraft.sources.tables import OrderFeeds, load_feeds


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    return load_feeds(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def merged(feeds):
    return consolidate(feeds).cache()


def test_order_ids_unique(merged):
    assert merged.groupBy("order_id").count().where("count > 1").count() == 0
    assert merged.where(F.col("order_id").isNull()).count() <= 1


def test_rows_in_equal_kept_plus_dropped(merged):
    a = audit.cleaning_audit(merged).first()
    assert a.rows_in == a.rows_kept + a.rows_dropped
    assert a.rows_kept == clean(merged).count()


def test_breakdowns_sum_to_total(merged):
    final = clean(merged)
    total = R.kpis(final).first().total_orders
    for df in (R.status_share(final), R.monthly_volume(final), R.employee_volume(final), R.volume_cells(final)):
        assert df.agg(F.sum("volume")).first()[0] == total
    share = R.status_share(final).agg(F.sum("share_pct")).first()[0]
    assert abs(share - 100.0) < 1e-9


def test_top_by_status_sums_to_top(merged):
    final = clean(merged)
    top = {r.company_name: r.volume for r in R.top_customers(final).collect()}
    split = R.top_customers_by_status(final).groupBy("company_name").agg(F.sum("volume").alias("v"))
    assert {r.company_name: r.v for r in split.collect()} == top


def test_repartitioning_input_changes_nothing(spark, feeds, merged):
    shuffled = OrderFeeds(
        customers=feeds.customers.repartition(5),
        staff=feeds.staff.repartition(3),
        history=feeds.history.repartition(7),
        sheet_files=feeds.sheet_files.repartition(2),
        sheet_rows=feeds.sheet_rows.repartition(11, "row_no"),
    )
    again = consolidate(shuffled)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_exact_repeats_change_nothing(spark, feeds, merged):
    doubled = OrderFeeds(
        customers=feeds.customers,
        staff=feeds.staff,
        history=feeds.history,
        sheet_files=feeds.sheet_files,
        sheet_rows=feeds.sheet_rows.unionByName(feeds.sheet_rows),
    )
    again = consolidate(doubled)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_landing_order_beyond_loaded_at_is_irrelevant(spark, feeds, merged):
    # Renumbering files without changing their landing times keeps the winners'
    # content, except where two files landed at the same instant.
    ties = feeds.sheet_files.groupBy("loaded_at").count().where("count > 1").count()
    if ties:
        pytest.skip("files share a landing time")
    shifted = OrderFeeds(
        customers=feeds.customers,
        staff=feeds.staff,
        history=feeds.history,
        sheet_files=feeds.sheet_files.withColumn("file_id", F.col("file_id") + 1000),
        sheet_rows=feeds.sheet_rows.withColumn("file_id", F.col("file_id") + 1000),
    )
    again = consolidate(shifted)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)
