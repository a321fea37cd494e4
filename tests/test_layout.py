"""Filters on either column read a small part of a table laid out for both."""

import datetime as dt

from pyspark.sql import functions as F

from ordercraft import jobs
from ordercraft.plans import layout
from ordercraft.sources.stages import read_stage
from ordercraft.sources.tables import FINAL
from tests.oracle import rows_of_spark


def test_either_filter_skips_most_files(spark, scratch_dir):
    # Made-up orders over ten years; one customer has a third of them, some have none.
    i = F.col("id")
    customer = F.when(i % 3 == 0, "HOT").when(i % 100 != 1, F.format_string("C%04d", F.pmod(F.hash("id"), F.lit(2000))))
    date = F.lit(dt.datetime(2016, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(F.pmod(F.xxhash64("id"), F.lit(3650)).cast("int"))
    values = {"order_id": i.cast("string"), "customer_id": customer, "order_date": date}
    orders = spark.range(60_000).select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FINAL))
    layout.publish_for_two_filters(orders, scratch_dir)
    published = read_stage(spark, scratch_dir, schema=FINAL)
    assert rows_of_spark(published) == rows_of_spark(orders)
    share = {r.filter: r.share_read for r in layout.share_read(published, "2020-03-01", "2020-03-31", "C1234").collect()}
    assert share["order_date"] < 0.2 and share["customer_id"] < 0.2 and share["both"] < 0.05
    layout.publish_for_two_filters(orders.limit(0), f"{scratch_dir}/none")
    assert read_stage(spark, f"{scratch_dir}/none", schema=FINAL).count() == 0


def test_the_job_publishes_the_clean_orders(spark, data_dir):
    folder = f"{data_dir}/odd"
    assert rows_of_spark(jobs.publish_for_two_filters(spark, folder)) == rows_of_spark(jobs.clean_orders(spark, folder))
