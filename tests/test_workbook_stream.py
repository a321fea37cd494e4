"""Workbooks landing in any order, twice or damaged give the table of one refresh."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from ordercraft import jobs
from ordercraft.plans import incremental as I
from ordercraft.sources.stages import committed_versions, read_stage
from ordercraft.sources.tables import CUSTOMER_REF, ORDER_HISTORY, STAFF_REF, OrderFeeds, load_feeds, read_raw
from ordercraft.sources.xlsx import landing_stream
from ordercraft.streaming import workbooks as SW
from tests.golden import CUSTOMERS, HISTORY, STAFF
from tests.xlsx_writer import write_xlsx


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_any_arrival_gives_the_one_off_refresh(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/odd"
    feeds, files = load_feeds(spark, folder, with_sheets=False), read_raw(spark, folder, "workbook_files")
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    # The files landed last arrive first, and the last delivery repeats some of the first.
    median = files.agg(F.median(F.unix_micros(F.col("loaded_at").cast("timestamp")))).first()[0]
    late = F.unix_micros(F.col("loaded_at").cast("timestamp")) > median
    for i, part in enumerate((files.where(late), files.where(~late | late.isNull()).unionByName(files.where(late).limit(4)))):
        part.write.parquet(f"{landing}/part={i}")
        stream = SW.read_workbooks_stream(spark, landing, max_files=1)
        SW.start_workbook_refresh(spark, feeds, stream, table, f"{scratch_dir}/progress").awaitTermination()
    assert _sorted(SW.current_orders(spark, table)) == _sorted(jobs.refresh_from_workbook_files(spark, folder))


def test_earlier_workbook_takes_over_and_finished_ones_stay_closed(spark, scratch_dir):
    land, table = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    os.makedirs(land)
    feeds = OrderFeeds(
        customers=spark.createDataFrame(CUSTOMERS, CUSTOMER_REF),
        staff=spark.createDataFrame(STAFF, STAFF_REF),
        history=spark.createDataFrame(HISTORY, ORDER_HISTORY),
        sheet_files=None,
        sheet_rows=None,
    )

    def deliver(name: str, day: int, rows: list | None) -> None:
        # Made-up workbooks, written aside and moved in whole.
        path = f"{scratch_dir}/{name}"
        if rows is None:
            with open(path, "w") as fh:
                fh.write("not a workbook")
        else:
            write_xlsx(path, rows)
        os.utime(path, (stamp := dt.datetime(2026, 1, day).timestamp(), stamp))
        shutil.move(path, f"{land}/{name}")

    def refresh() -> dict:
        stream = landing_stream(spark, land)
        SW.start_workbook_refresh(spark, feeds, stream, table, f"{scratch_dir}/progress").awaitTermination()
        rows = SW.current_orders(spark, table).where("order_id in ('900001', '900002')").collect()
        return {r.order_id: r.order_date.date().isoformat() for r in rows}

    head = ["Order ID", "Customer", "Order Date"]
    deliver("second.xlsx", 20, [head, ["900001", "X1", "2025-03-02"], ["900002", "X1", "2025-03-03"]])
    deliver("damaged.xlsx", 20, None)
    assert refresh() == {"900001": "2025-03-02", "900002": "2025-03-03"}
    deliver("first.xlsx", 10, [head, ["900001", "X2", "2025-03-01"]])
    deliver("plain.xlsx", 10, [["Customer", "Notes"], ["X1", "no order"]])
    assert refresh() == {"900001": "2025-03-01", "900002": "2025-03-03"}
    assert refresh() == {"900001": "2025-03-01", "900002": "2025-03-03"}
    opened = [spark.read.parquet(v).select("file_name").distinct() for v in committed_versions(spark, f"{table}/records")]
    assert sorted(r.file_name for part in opened for r in part.collect()) == ["damaged.xlsx", "first.xlsx", "plain.xlsx", "second.xlsx"]
    assert [r.file_name for r in read_stage(spark, f"{table}/unreadable").collect()] == ["damaged.xlsx"]
    rejected = read_stage(spark, f"{table}/rejected").collect()
    assert [(r.file_name, r.reason, r.headers) for r in rejected] == [("plain.xlsx", "missing order column", ["Customer", "Notes"])]
    assert I.exists(spark, table)
