"""Any landing cut-off and batching gives the full consolidation."""

import pytest
from pyspark.sql import functions as F

from ordercraft.plans import incremental as I
from ordercraft.plans.consolidate import consolidate
from ordercraft.sources.tables import load_feeds
from tests.golden import golden_feeds


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("cutoff,splits", [(None, []), ("2025-01-01", ["2026-03-01"]), ("2030-01-01", []), ("2000-01-01", ["2025-09-01", "2026-06-01"])])
def test_upsert_matches_consolidation(spark, data_dir, scratch_dir, cutoff, splits):
    feeds = load_feeds(spark, f"{data_dir}/odd")
    table = f"{scratch_dir}/table"
    I.build(spark, feeds, table, cutoff=cutoff)
    if cutoff is not None:
        bounds = [cutoff, *splits, None]
        landed = F.col("loaded_at")
        for lo, hi in zip(bounds, bounds[1:]):
            cond = landed > F.lit(lo).cast("timestamp_ntz")
            if hi is not None:
                cond = cond & (landed <= F.lit(hi).cast("timestamp_ntz"))
            batch = feeds.sheet_files.where(cond)
            I.upsert_files(spark, feeds, table, batch)
            assert I.upsert_files(spark, feeds, table, batch) is None
    assert _sorted(I.read_consolidated(spark, table)) == _sorted(consolidate(feeds))


def test_compaction_and_replayed_changes(spark, data_dir, scratch_dir):
    feeds = load_feeds(spark, f"{data_dir}/odd")
    table = f"{scratch_dir}/t"
    I.build(spark, feeds, table, cutoff="2000-01-01")
    files = feeds.sheet_files.orderBy("file_id").collect()
    for i, f in enumerate(files):
        batch = feeds.sheet_files.where(F.col("file_id") == f.file_id)
        I.upsert_files(spark, feeds, table, batch)
        # A change set written twice (a replayed micro-batch) changes nothing.
        I.upsert_rows(spark, table, I.ranked_sheet_rows(feeds, batch))
        if i == 1:
            I.compact(spark, table)
            assert I.upsert_files(spark, feeds, table, batch) is None
    assert _sorted(I.read_consolidated(spark, table)) == _sorted(consolidate(feeds))
    I.compact(spark, table)
    assert _sorted(I.read_consolidated(spark, table)) == _sorted(consolidate(feeds))


def test_changes_committed_during_a_compaction_are_read(spark, data_dir, scratch_dir):
    feeds = load_feeds(spark, f"{data_dir}/odd")
    table = f"{scratch_dir}/t"
    I.build(spark, feeds, table, cutoff="2000-01-01")
    late = I.new_version_path(I.changes_path(table))  # begun before the compaction, committed after it
    I.compact(spark, table)
    I.write_stage(I.ranked_sheet_rows(feeds, feeds.sheet_files), I.changes_path(table), path=late)
    assert _sorted(I.read_consolidated(spark, table)) == _sorted(consolidate(feeds))


def test_stored_database_orders_are_not_ranked_again(spark, scratch_dir, monkeypatch):
    feeds, table, ranked = golden_feeds(spark), f"{scratch_dir}/unranked", []
    plain = I.keep_first
    monkeypatch.setattr(I, "keep_first", lambda rows, *rest: ranked.extend(rows.select("source").collect()) or plain(rows, *rest))
    I.build(spark, feeds, table, cutoff="1990-01-01")
    I.upsert_files(spark, feeds, table, feeds.sheet_files)
    got = I.read_consolidated(spark, table).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, consolidate(feeds).collect()), key=repr)
    assert {r.source for r in ranked} == {"sheet"}
