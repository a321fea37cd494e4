"""Continuous consolidation of workbook rows as they land.

Workbook rows are read as a stream; the history, the landed-file records and
the dimensions are static.  A streaming aggregation keeps, per order ID, the
best ranked workbook row seen so far (state in the state store), and each
micro-batch upserts the orders whose best row changed into the stored
consolidated table (see ``plans.incremental``).  The upsert is idempotent and
the ranking total, so rows arriving late, twice or in any order, and a batch
replayed after a restart, all leave the table a one-off consolidation gives.

Monthly counts and KPIs follow the change sets incrementally (see
``streaming.cells``).  Report hooks can also recompute any small report from
the stored table after each upsert, at the cost of reading the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordercraft.config import HEADER_ALIASES, REQUIRED_SHEET_COLUMNS, SOURCE_PRIORITY, SOURCE_SHEET
from ordercraft.plans import incremental as I
from ordercraft.plans.clean import clean
from ordercraft.plans.consolidate import add_names_to_winners
from ordercraft.sources.stages import current_version, read_stage, write_stage
from ordercraft.sources.tables import SHEET_FILES, SHEET_ROWS, OrderFeeds
from ordercraft.sources.workbooks import conform_rows, named_rows

_PAYLOAD = ("loaded_at", "file_id", "row_no", "customer_id", "employee_id", "order_date", "shipped_date", "ship_name")

Hook = Callable[[SparkSession, DataFrame, int], None]


def read_rows_stream(spark: SparkSession, path: str, file_filter: str | None = None, max_files: int | None = None) -> DataFrame:
    """Workbook row records landing under ``path`` (Parquet), as a stream.

    A pattern such as ``sheet_rows.parquet*`` takes the table as one file or as a folder of part files.
    """
    reader = spark.readStream.schema(SHEET_ROWS)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def read_files_stream(spark: SparkSession, path: str, file_filter: str | None = None) -> DataFrame:
    """Landed-file records under ``path`` (Parquet), as a stream."""
    reader = spark.readStream.schema(SHEET_FILES)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(path)


def best_rows(rows: DataFrame, sheet_files: DataFrame, aliases: dict[str, str] = HEADER_ALIASES) -> DataFrame:
    """Streaming best-ranked workbook row per order ID (update mode).

    Rows of files without an order-ID or customer column are dropped by the
    join with the accepted file layouts.
    """
    conformed = conform_rows(named_rows(sheet_files, rows, aliases, distinct=False))
    return conformed.groupBy("order_id").agg(F.min(F.struct(*_PAYLOAD)).alias("best"))


def _as_stored(batch: DataFrame, feeds: OrderFeeds) -> DataFrame:
    rows = batch.select(
        "order_id",
        *[F.col(f"best.{c}").alias(c) for c in _PAYLOAD],
        F.lit(SOURCE_SHEET).alias("source"),
        F.lit(SOURCE_PRIORITY[SOURCE_SHEET]).alias("_priority"),
    )
    return add_names_to_winners(rows, feeds).select(*I.STORED_COLUMNS)


def start_consolidation(
    spark: SparkSession,
    feeds: OrderFeeds,
    rows: DataFrame,
    table: str,
    checkpoint: str,
    hooks: list[Hook] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps ``table`` consolidated as rows land.

    ``feeds`` supplies the static history, file records and dimensions.  The
    table is created from the history on the first start only; restarts
    resume from ``checkpoint``.  Each micro-batch writes only the orders whose
    best row changed; once these change sets hold a quarter of the table, they
    are folded into a new base.  With ``available_now`` the query processes what
    has landed and stops.
    """
    if not I.exists(spark, table):
        I.build(spark, feeds, table, with_files=False)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        I.upsert_rows(spark, table, _as_stored(batch, feeds))
        I.compact_if_grown(spark, table)
        if not hooks:
            return
        current = I.read_consolidated(spark, table)
        for hook in hooks:
            hook(spark, current, batch_id)

    writer = (
        best_rows(rows, feeds.sheet_files)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def report_hook(table: str, report: Callable[[DataFrame], DataFrame]) -> Hook:
    """A hook writing ``report`` of the clean current orders to ``table``."""

    def hook(spark: SparkSession, merged: DataFrame, batch_id: int) -> None:
        write_stage(report(clean(merged)), table)

    return hook


def rejected_from_headers(files: DataFrame, aliases: dict[str, str] = HEADER_ALIASES) -> DataFrame:
    """Files lacking an order-ID or customer header, found row by row (no state)."""
    def has(target: str):
        names = [h for h, t in aliases.items() if t == target]
        return F.exists("headers", lambda h: h.isin(*names))

    has_order, has_customer = has(REQUIRED_SHEET_COLUMNS[0]), has(REQUIRED_SHEET_COLUMNS[1])
    return files.where(~has_order | ~has_customer).select(
        "file_id",
        "file_name",
        F.when(~has_customer, F.lit("missing customer column")).otherwise(F.lit("missing order column")).alias("reason"),
        "headers",
    )


def start_quarantine(
    spark: SparkSession,
    files: DataFrame,
    rows: DataFrame,
    quarantine_table: str,
    counts_table: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the two streams that quarantine files and count their rows.

    Each upsert keeps one row per file ID, so replays change nothing; the
    row counts only grow, so the larger count wins.
    """

    def keep_files(batch: DataFrame, batch_id: int) -> None:
        I.replace_by_key(spark, quarantine_table, batch, ["file_id"], [F.asc("file_id")])

    def keep_counts(batch: DataFrame, batch_id: int) -> None:
        I.replace_by_key(spark, counts_table, batch, ["file_id"], [F.desc("data_rows")])

    def run(df: DataFrame, fn, name: str, mode: str) -> StreamingQuery:
        w = df.writeStream.outputMode(mode).option("checkpointLocation", f"{checkpoint}/{name}").foreachBatch(fn)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("data_rows"))
    return [
        run(rejected_from_headers(files), keep_files, "files", "append"),
        run(counts, keep_counts, "counts", "update"),
    ]


def read_quarantine(spark: SparkSession, quarantine_table: str, counts_table: str) -> DataFrame:
    """Quarantined files with their stored row counts."""
    if current_version(spark, quarantine_table) is None:
        return spark.createDataFrame([], "file_id bigint, file_name string, reason string, headers array<string>, data_rows bigint")
    q = read_stage(spark, quarantine_table)
    counts = read_stage(spark, counts_table) if current_version(spark, counts_table) else None
    if counts is not None:
        q = q.join(counts, "file_id", "left")
    else:
        q = q.withColumn("data_rows", F.lit(None).cast("bigint"))
    return q.select("file_id", "file_name", "reason", "headers", F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"))
