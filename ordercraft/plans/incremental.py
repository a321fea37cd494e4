"""Incremental consolidation: merge newly landed workbooks into a stored table.

The stored table is a base version plus change sets.  Every merge (a batch of
files, or a streaming micro-batch) writes only its own best-ranked rows as a
new change set, so its cost follows the batch, not the table.  Readers merge
the base with the change sets it does not contain, keeping per order ID the
best row under the consolidation ranking; ``compact`` folds the change sets
into a new base.  Each base comes with a list of the change sets in it, so one
that another writer commits during a compaction is still read.

The ranking is a total order on rows, so merging is associative and
idempotent: any cut-off, any batching, a replayed batch, or a change set
left half-written by a stopped run (every row in it is a valid candidate)
all read back as the table a full consolidation gives.

Layout under the table folder (each a versioned stage, see
``sources.stages``): ``base``, ``changes``, ``folded`` (which change sets a
base contains) and ``files`` (the IDs of merged workbooks).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType

from ordercraft.config import HEADER_ALIASES, SOURCE_DB, SOURCE_PRIORITY
from ordercraft.operators.dedupe import keep_first
from ordercraft.plans.consolidate import (
    RANK_COLUMNS,
    add_names_to_winners,
    conform_history,
    rank_order,
    sheet_candidates,
)
from ordercraft.sources.stages import (
    committed_versions,
    current_version,
    new_version_path,
    read_stage,
    stored_bytes,
    write_stage,
)
from ordercraft.sources.tables import MERGED, MERGED_COLUMNS, OrderFeeds
from ordercraft.sources.workbooks import conformed_sheet

STORED_COLUMNS = (*MERGED_COLUMNS, *RANK_COLUMNS)
STORED = StructType(
    MERGED.fields
    + [
        StructField("_priority", IntegerType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("file_id", LongType()),
        StructField("row_no", IntegerType()),
    ]
)
FOLDED = "base string, change_set string"
FILE_LOG = StructType([StructField("file_id", LongType())])


def _part(table: str, name: str) -> str:
    return f"{table.rstrip('/')}/{name}"


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _stored(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in STORED.fields])


def ranked_sheet_rows(feeds: OrderFeeds, files: DataFrame, aliases: dict[str, str] = HEADER_ALIASES) -> DataFrame:
    """Named, ranked candidate rows of the workbook ``files`` (best per order)."""
    cands = sheet_candidates(conformed_sheet(files, feeds.sheet_rows, aliases, distinct=False))
    best = keep_first(cands, ["order_id"], rank_order())
    return _stored(add_names_to_winners(best, feeds))


def merge_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep, per order ID, the better ranked of the stored and incoming rows.

    Stored database rows, one per order ID, always win.  They pass through as
    they are, and of them only the IDs are shuffled; all other rows are ranked.
    """
    stored, of_database = _stored(stored), F.col("_priority") == SOURCE_PRIORITY[SOURCE_DB]
    others = keep_first(stored.where(~of_database).unionByName(_stored(incoming)), ["order_id"], rank_order())
    return _with_new(stored.where(of_database), others, stored.where(of_database))


def _with_new(winning: DataFrame, others: DataFrame, known: DataFrame) -> DataFrame:
    """``winning`` and those of ``others`` whose order ID is not among the ``known`` ones."""
    return winning.unionByName(others.join(known.select("order_id"), "order_id", "left_anti"))


def _versions_after(spark: SparkSession, table: str, part: str, base_version: str) -> list[str]:
    return [p for p in committed_versions(spark, _part(table, part)) if _name(p) > _name(base_version)]


def changes_path(table: str) -> str:
    """Folder holding the change sets of ``table``."""
    return _part(table, "changes")


def _write_base(spark: SparkSession, rows: DataFrame, table: str, contained: list[str]) -> str:
    """Write a new base that stands for the change sets ``contained``; their list is there before the base is."""
    path = new_version_path(_part(table, "base"))
    names = [(_name(path), _name(c)) for c in contained]
    write_stage(spark.createDataFrame(names, FOLDED), _part(table, "folded"))
    return write_stage(rows, _part(table, "base"), path=path)


def _contained(spark: SparkSession, table: str, base: str) -> set[str]:
    """Names of the change sets that a base contains."""
    lists = spark.read.schema(FOLDED).parquet(*committed_versions(spark, _part(table, "folded")))
    return {r["change_set"] for r in lists.where(F.col("base") == _name(base)).collect()}


def _state(spark: SparkSession, table: str) -> tuple[str, list[str], set[str]]:
    """The current base, the change sets it does not contain, and the names of those it does."""
    changes = committed_versions(spark, changes_path(table))
    base = current_version(spark, _part(table, "base"))
    if base is None:
        raise FileNotFoundError(f"no stored consolidated table at {table}")
    contained = _contained(spark, table, base)
    return base, [c for c in changes if _name(c) not in contained], contained


def state(spark: SparkSession, table: str) -> tuple[str, list[str]]:
    """What the table consists of now: its base and the change sets that the base does not contain."""
    return _state(spark, table)[:2]


def rows_at(spark: SparkSession, base: str, changes: list[str]) -> DataFrame:
    """The stored rows, one per order ID, as of an earlier or the present ``state``."""
    rows = spark.read.schema(STORED).parquet(base)
    return merge_rows(rows, spark.read.schema(STORED).parquet(*changes)) if changes else rows


def changes_between(
    spark: SparkSession, table: str, earlier: tuple[str, list[str]], later: tuple[str, list[str]]
) -> list[str]:
    """Change sets that came in between two states, those folded into the later base included."""
    known, now = (_contained(spark, table, base) | {_name(c) for c in changes} for base, changes in (earlier, later))
    return [_part(changes_path(table), name) for name in sorted(now - known)]


def read_rows(spark: SparkSession, table: str) -> DataFrame:
    """The stored rows with their ranking columns, one per order ID."""
    return rows_at(spark, *state(spark, table))


def read_consolidated(spark: SparkSession, table: str) -> DataFrame:
    """The stored table with the consolidation's eight columns."""
    return read_rows(spark, table).select(*MERGED_COLUMNS)


def exists(spark: SparkSession, table: str) -> bool:
    """Whether ``build`` has finished: the file log is the last thing it writes."""
    return all(current_version(spark, _part(table, part)) is not None for part in ("base", "files"))


def build(spark: SparkSession, feeds: OrderFeeds, table: str, cutoff=None, with_files: bool = True) -> str:
    """Create the stored table from the history and files landed up to ``cutoff``.

    With ``with_files=False`` only the history is stored (a streaming start).
    A new base hides every earlier change set.
    """
    # order_history holds one row per order ID, so it needs no ranking of its own.
    history = conform_history(feeds.history)
    rows = _stored(add_names_to_winners(history, feeds))
    log = spark.createDataFrame([], FILE_LOG)
    if with_files:
        files = feeds.sheet_files
        if cutoff is not None:
            files = files.where(F.col("loaded_at") <= F.lit(str(cutoff)).cast("timestamp_ntz"))
        rows, log = _with_new(rows, ranked_sheet_rows(feeds, files), history), files.select("file_id")
    version = _write_base(spark, rows, table, committed_versions(spark, changes_path(table)))
    write_stage(log, _part(table, "files"))
    return version


def merged_files(spark: SparkSession, table: str) -> DataFrame:
    """File IDs merged into ``table`` since its base was built or compacted."""
    base_version = current_version(spark, _part(table, "base"))
    logs = _versions_after(spark, table, "files", base_version) if base_version else []
    if not logs:
        return spark.createDataFrame([], FILE_LOG)
    return spark.read.schema(FILE_LOG).parquet(*logs)


def upsert_files(spark: SparkSession, feeds: OrderFeeds, table: str, files: DataFrame) -> str | None:
    """Merge the workbook ``files``; files merged before are skipped.

    Writes one change set holding the batch's best row per order ID, and
    logs the batch's file IDs.  Returns the change set folder, or None when
    every file was merged before.
    """
    fresh = files.join(merged_files(spark, table), "file_id", "left_anti")
    if fresh.isEmpty():
        return None
    # IDs of one batch lie close together: the range lets the scan skip the rows of all other workbooks.
    low, high = fresh.agg(F.min("file_id"), F.max("file_id")).first()
    feeds = replace(feeds, sheet_rows=feeds.sheet_rows.where(F.col("file_id").between(low, high)))
    version = write_stage(ranked_sheet_rows(feeds, fresh), _part(table, "changes"))
    write_stage(fresh.select("file_id"), _part(table, "files"))
    return version


def upsert_rows(spark: SparkSession, table: str, incoming: DataFrame) -> str:
    """Write already ranked and named rows as a change set (idempotent)."""
    return write_stage(_stored(incoming), _part(table, "changes"))


def compact(spark: SparkSession, table: str) -> str:
    """Fold the change sets into a new base (and carry the file log over)."""
    base, changes, contained = _state(spark, table)
    files = merged_files(spark, table)
    folded = sorted(contained | {_name(c) for c in changes})
    version = _write_base(spark, rows_at(spark, base, changes), table, folded)
    write_stage(files, _part(table, "files"))
    return version


def compact_if_grown(spark: SparkSession, table: str, share: float = 0.25, most: int = 500) -> str | None:
    """Compact once the change sets hold ``share`` of the base's bytes, or are more than ``most``.

    So a row is rewritten a few times while the table doubles, however many
    batches that takes, and a reader never opens more than ``most`` change sets.
    """
    base, changes = state(spark, table)
    grown = sum(stored_bytes(spark, c) for c in changes) >= share * stored_bytes(spark, base)
    return compact(spark, table) if changes and (grown or len(changes) > most) else None


def replace_by_key(spark: SparkSession, table: str, incoming: DataFrame, keys: list[str], prefer) -> str:
    """Upsert ``incoming`` into a small keyed table, keeping per key the row first under ``prefer``."""
    current = read_stage(spark, table) if current_version(spark, table) else incoming.limit(0)
    return write_stage(keep_first(current.unionByName(incoming), keys, prefer), table)
