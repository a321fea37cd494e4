"""Round trips through CSV and stage tables keep every value."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ordercraft.operators import reports as R
from ordercraft.plans import publish as P
from ordercraft.plans.clean import clean
from ordercraft.plans.consolidate import consolidate
from ordercraft.sources import csv
from ordercraft.sources.csv import read_csv, write_csv
from ordercraft.sources.stages import committed_versions, read_stage, stored_bytes, write_stage
from ordercraft.sources.tables import FINAL
from tests.golden import golden_feeds

D = dt.datetime

# Made-up names that stress CSV quoting: commas, quotes, line breaks,
# accents, outer blanks, empty text, and texts that look like numbers or nulls.
AWKWARD = [
    ("007", "K1", "Café, Ltd", "1", " Ada  ", D(2024, 1, 5, 10, 0, 0, 123456), None, "db", "Non Livré"),
    ("TOTAL", "K2", 'Say "hi"', None, "", D(2024, 1, 6), D(2024, 1, 7), "sheet", "Livré"),
    ("3", None, "two\nlines", "2", "null", D(2024, 1, 8), None, "sheet", "Non Livré"),
    ("4", "K4", None, "3", "N/A", D(2024, 1, 9), None, "db", "Non Livré"),
    ("5", "  K5", "trail ", "4", "Ünïcødé", D(2024, 1, 9), None, "db", "Non Livré"),
]


def test_csv_stage_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, FINAL)
    write_csv(df, f"{scratch_dir}/stage")
    back = read_csv(spark, f"{scratch_dir}/stage", FINAL)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(AWKWARD, key=repr)


def test_csv_files_stay_small_as_one_task_reads_each(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10, raising=False)
    write_csv(spark.range(35).coalesce(1), f"{scratch_dir}/many")
    back = spark.read.options(**csv.read_options()).csv(f"{scratch_dir}/many")
    counts = back.groupBy(F.col("_metadata.file_path")).count().collect()
    assert sorted(r["count"] for r in counts) == [5, 10, 10, 10]


def test_stages_take_less_space_than_plain_parquet(spark, scratch_dir):
    df = spark.range(0, 200_000, 1, 1).select((F.col("id") * 7919 % 100_003).cast("string").alias("order_id"))
    df.write.parquet(f"{scratch_dir}/plain")
    stage = write_stage(df, f"{scratch_dir}/stage")
    assert stored_bytes(spark, stage) < 0.9 * stored_bytes(spark, f"{scratch_dir}/plain")
    assert read_stage(spark, f"{scratch_dir}/stage").exceptAll(df).isEmpty()


def test_csv_stage_job_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, FINAL)
    back = P.csv_stage_roundtrip(spark, df, f"{scratch_dir}/csv-stage")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(AWKWARD, key=repr)


def test_export_reads_back_as_text(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, FINAL)
    path = P.export_csv(df, f"{scratch_dir}/export")
    back = {r.order_id: r for r in P.read_export_text(spark, path).collect()}
    assert back["007"].order_date == "2024-01-05 10:00:00"
    assert back["TOTAL"].employee_name == "" and back["4"].company_name is None
    assert back["3"].company_name == "two\nlines" and back["TOTAL"].company_name == 'Say "hi"'
    first_line = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0], encoding="utf-8").readline()
    assert first_line.startswith("order_id,customer_id,company_name")


def test_stage_versions_replace_whole_tables(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    write_stage(spark.range(3), table)
    write_stage(spark.range(5), table)
    assert read_stage(spark, table).count() == 5
    # A version folder without the commit marker (a stopped run) is ignored.
    os.makedirs(f"{table}/v-99999999T999999999999-deadbeef")
    assert read_stage(spark, table).count() == 5
    assert len(committed_versions(spark, table)) == 2


def test_refresh_is_rerunnable(spark, scratch_dir):
    feeds = golden_feeds(spark)
    root = f"{scratch_dir}/refresh"
    first = P.refresh(spark, feeds, root)
    rows1 = [tuple(r) for r in P.read_final(spark, f"{root}/final").collect()]
    second = P.refresh(spark, feeds, root)
    rows2 = [tuple(r) for r in P.read_final(spark, f"{root}/final").collect()]
    assert rows1 == rows2 and len(rows1) == 7
    assert (first.rows_in, first.rows_kept, first.rows_dropped) == (9, 7, 2)
    assert first.rows_per_source == second.rows_per_source == {"db": 4, "sheet": 5}


def test_publish_by_year_prunes_years(spark, scratch_dir):
    final = clean(consolidate(golden_feeds(spark)))
    table = f"{scratch_dir}/by-year"
    P.publish_by_year(final, table)
    df = P.read_by_year(spark, table, "2024-01-31", "2024-01-31")
    assert [r.order_id for r in df.collect()] == ["102"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_year" in plan
    full = read_stage(spark, table)
    assert full.count() == final.count()
    assert sorted(r.order_id for r in R.filter_orders(final, "2024-03-01", "2024-03-31").collect()) == sorted(
        r.order_id for r in P.read_by_year(spark, table, "2024-03-01", "2024-03-31").collect()
    )
    assert full.where(F.col("order_year") == 2024).count() == 7


def test_export_reads_back_typed(spark, scratch_dir):
    rows = [r for r in AWKWARD if r[5].microsecond == 0]
    df = spark.createDataFrame(rows, FINAL)
    back = P.read_export(spark, P.export_csv(df, f"{scratch_dir}/typed"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
