"""The change log gives the same table in any order, in any batches, merged again or not."""

import pytest
from pyspark.sql import functions as F

from ordercraft import jobs
from ordercraft.job_sql import APPLY_HISTORY_CHANGES_SQL, REPORTS_AFTER_CHANGES_SQL
from ordercraft.plans import change_counts, changes
from ordercraft.sources.tables import load_feeds, read_raw
from tests.oracle import diff, duck, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def test_batches_in_any_order_and_repeated(spark, folder, scratch_dir):
    feeds, log, table = load_feeds(spark, folder), read_raw(spark, folder, "order_changes"), f"{scratch_dir}/changed"
    want = rows_of_duck(duck(folder), APPLY_HISTORY_CHANGES_SQL)
    changes.build(spark, feeds, table)
    for part in (2, 0, 1):
        assert changes.merge(spark, feeds, table, log.where(log.change_id % 3 == part), f"part-{part}")
    assert changes.merged_batches(spark, table) == {"part-0", "part-1", "part-2"}
    assert not changes.merge(spark, feeds, table, log, "part-0")
    got = rows_of_spark(changes.read_changed(spark, table))
    assert got == want, diff(got, want)
    # Old changes merged under another name come after later ones and alter nothing.
    assert changes.merge(spark, feeds, table, log.where(log.change_id % 3 == 2), "again")
    assert rows_of_spark(changes.read_changed(spark, table)) == want


def test_counts_follow_the_changes(spark, folder, scratch_dir):
    """Batches in any order, a repeated one, and one whose counting was cut off after its merge."""
    feeds, log, table = load_feeds(spark, folder), read_raw(spark, folder, "order_changes"), f"{scratch_dir}/counted"
    want = rows_of_duck(duck(folder), REPORTS_AFTER_CHANGES_SQL)
    changes.build(spark, feeds, table)
    parts = {f"part-{i}": log.where(log.change_id % 3 == i) for i in range(3)}
    changes.merge(spark, feeds, table, parts["part-1"], "part-1")
    for name in ("part-2", "part-0", "part-1"):
        assert change_counts.merge(spark, feeds, table, parts[name], name)
        assert not change_counts.merge(spark, feeds, table, parts[name], name)
    got = rows_of_spark(change_counts.read_counts(spark, table))
    assert got == want, diff(got, want)
    assert change_counts.merge(spark, feeds, table, parts["part-2"], "old changes again")
    assert rows_of_spark(change_counts.read_counts(spark, table)) == want


def test_jobs_notice_changed_inputs(spark, folder, scratch_dir):
    """The same folder with other tables in it gives the result of the new tables; the same tables build nothing anew."""
    for name in ("customer_ref", "staff_ref", "order_history", "sheet_files", "sheet_rows", "order_changes"):
        read_raw(spark, folder, name).write.parquet(f"{scratch_dir}/{name}.parquet")

    def check():
        want = rows_of_spark(jobs.consolidate_orders(spark, scratch_dir))
        assert rows_of_spark(jobs.stream_sheet_consolidation(spark, scratch_dir)) == want
        changed = rows_of_spark(jobs.apply_history_changes(spark, scratch_dir))
        return want, changed

    first = check()
    with_fewer = read_raw(spark, folder, "order_history").where("order_id % 7 != 0")
    with_fewer.write.mode("overwrite").parquet(f"{scratch_dir}/order_history.parquet")
    second = check()
    renamed = read_raw(spark, folder, "customer_ref").withColumn("company_name", F.lit("A new name"))
    renamed.write.mode("overwrite").parquet(f"{scratch_dir}/customer_ref.parquet")
    read_raw(spark, folder, "sheet_rows").where("row_no % 5 != 0").write.mode("overwrite").parquet(f"{scratch_dir}/sheet_rows.parquet")
    third = check()
    assert first[0] != second[0] != third[0] and first[1] != second[1] != third[1]
