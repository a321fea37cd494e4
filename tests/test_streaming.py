"""Streams over rows landing in chunks, out of order and twice, with restarts."""

from dataclasses import replace

from pyspark.sql import functions as F

from ordercraft import jobs
from ordercraft.operators import reports as R
from ordercraft.plans import incremental as I
from ordercraft.plans.clean import clean
from ordercraft.plans.consolidate import consolidate
from ordercraft.sources.stages import current_version, read_stage
from ordercraft.sources.tables import SHEET_FILES, load_feeds
from ordercraft.streaming import consolidation as S


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _land_in_chunks(feeds, landing, chunks=3):
    # Chunks split by a hash of the row, so later files' rows arrive first too;
    # the last chunk repeats some rows of the first one.
    rows = feeds.sheet_rows.withColumn("_c", F.abs(F.hash("file_id", "row_no")) % chunks)
    paths = []
    for c in range(chunks):
        part = rows.where(F.col("_c") == c).drop("_c")
        if c == chunks - 1:
            part = part.unionByName(rows.where(F.col("_c") == 0).drop("_c").limit(50))
        path = f"{landing}/chunk={c}"
        paths.append((path, part))
    return paths


def test_stream_consolidation_survives_restarts(spark, data_dir, scratch_dir):
    feeds = load_feeds(spark, f"{data_dir}/odd")
    landing = f"{scratch_dir}/landing"
    table, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    monthly = f"{scratch_dir}/monthly"
    hooks = [S.report_hook(monthly, R.monthly_volume)]
    for path, part in _land_in_chunks(feeds, landing):
        part.write.parquet(path)
        # Each chunk is a separate start: a stop and restart from the checkpoint.
        rows = S.read_rows_stream(spark, landing)
        S.start_consolidation(spark, feeds, rows, table, checkpoint, hooks=hooks).awaitTermination()
    # A restart with nothing new changes nothing.
    S.start_consolidation(spark, feeds, S.read_rows_stream(spark, landing), table, checkpoint, hooks=hooks).awaitTermination()
    want = consolidate(feeds)
    assert _sorted(I.read_consolidated(spark, table)) == _sorted(want)
    assert _sorted(read_stage(spark, monthly)) == _sorted(R.monthly_volume(clean(want)))


def test_stream_quarantine(spark, data_dir, scratch_dir):
    feeds = load_feeds(spark, f"{data_dir}/odd")
    # Made-up landed files: one without an order-ID column, one whose customer
    # column is spelled "Client", and one accepted file with no rows.
    bad = spark.createDataFrame(
        [
            (900, "orders_no_id.xlsx", "Sheet1", ["Customer", "Order Date"], None),
            (901, "orders_client.xlsx", "Sheet1", ["Order ID", "Client"], None),
            (902, "orders_empty.xlsx", "Sheet1", ["Order ID", "Customer"], None),
        ],
        SHEET_FILES,
    ).withColumn("loaded_at", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    files = feeds.sheet_files.unionByName(bad)
    extra_rows = spark.createDataFrame([(900, 1, ["A", "2025-01-01"]), (900, 1, ["A", "2025-01-01"]), (901, 1, ["1", "x"])], "file_id bigint, row_no int, cells array<string>")
    rows = feeds.sheet_rows.unionByName(extra_rows)
    files.write.parquet(f"{scratch_dir}/files/part=1")
    rows.write.parquet(f"{scratch_dir}/rows/part=1")
    qs = S.start_quarantine(
        spark,
        S.read_files_stream(spark, f"{scratch_dir}/files"),
        S.read_rows_stream(spark, f"{scratch_dir}/rows"),
        f"{scratch_dir}/q",
        f"{scratch_dir}/c",
        f"{scratch_dir}/cp",
    )
    for q in qs:
        q.awaitTermination()
    got = {r.file_id: (r.reason, r.data_rows) for r in S.read_quarantine(spark, f"{scratch_dir}/q", f"{scratch_dir}/c").collect()}
    assert got == {
        900: ("missing order column", 2),
        901: ("missing customer column", 1),
    }


def test_cell_counts_follow_winners_across_restarts(spark, data_dir, scratch_dir):
    from ordercraft.streaming import cells as CE

    feeds = load_feeds(spark, f"{data_dir}/odd")
    landing, table, counts = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/counts"
    hooks = [CE.counts_hook(table, counts)]
    I.build(spark, feeds, table, with_files=False)
    CE.update_counts(spark, table, counts)
    history = clean(consolidate(replace(feeds, sheet_files=None, sheet_rows=None)))
    assert _sorted(CE.read_counts(spark, counts)) == _sorted(R.monthly_volume(history))
    for i, (path, part) in enumerate(_land_in_chunks(feeds, landing)):
        part.write.parquet(path)
        # One batch ends before it is counted; the next one counts both, with a compaction in between.
        some = [] if i == 1 else hooks
        S.start_consolidation(spark, feeds, S.read_rows_stream(spark, landing), table, f"{scratch_dir}/cp", some).awaitTermination()
        if i == 1:
            I.compact(spark, table)
    before = current_version(spark, counts)
    CE.update_counts(spark, table, counts)
    assert current_version(spark, counts) == before  # nothing new, nothing written
    final = clean(consolidate(feeds))
    assert _sorted(CE.read_counts(spark, counts)) == _sorted(R.monthly_volume(final))
    assert _sorted(CE.kpis_from_counts(CE.read_counts(spark, counts))) == _sorted(R.kpis(final))


def test_streams_read_a_table_of_part_files(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001"
    for table in ("customer_ref", "staff_ref", "order_history", "sheet_files", "sheet_rows"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    got = jobs.stream_sheet_consolidation(spark, scratch_dir)
    want = jobs.consolidate_orders(spark, source)
    assert got.groupBy("source").count().orderBy("source").collect() == want.groupBy("source").count().orderBy("source").collect()
