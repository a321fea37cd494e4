"""The order table kept current while whole .xlsx workbooks land.

Each micro-batch opens its workbooks once and stores their sheet rows; all
else works on these.  The best row of each order ID in the batch goes into the
stored consolidated table as a change set (see ``plans.incremental``).  The
ranking there is a total order on rows, so workbooks may arrive late, twice or
in any batches, and a batch may be replayed: the table is always the one that
a single refresh over the same workbooks gives.

Under the table's folder, ``records`` holds the sheet rows as read, one
version per micro-batch, ``unreadable`` the files that are no complete
workbook, and ``rejected`` those without an order-ID or customer column.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordercraft.plans import incremental as I
from ordercraft.plans.clean import clean
from ordercraft.sources import xlsx as X
from ordercraft.sources.stages import write_stage
from ordercraft.sources.tables import WORKBOOK_FILES, OrderFeeds
from ordercraft.sources.workbooks import rejected_files

_FILE = ("file_id", "file_name", "loaded_at")


def read_workbooks_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Landed workbooks kept as Parquet records (``file_id, file_name, loaded_at, content``), as a stream.

    ``sources.xlsx.landing_stream`` gives the same for a folder of .xlsx files.
    """
    reader = spark.readStream.schema(WORKBOOK_FILES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _merge_workbooks(spark: SparkSession, feeds: OrderFeeds, table: str, landed: DataFrame) -> None:
    # Workbooks are dealt out by ID: a batch may hold all of them in one part of one file.
    once = landed.dropDuplicates(["file_id", "loaded_at"])
    stored = spark.read.parquet(write_stage(X.workbook_records(once, "file_name", "loaded_at"), f"{table}/records"))
    files = stored.where("row_no = 0").select(*_FILE).distinct()
    records = stored.drop("file_name", "loaded_at").distinct()
    by_id = ["file_id"], [F.asc("loaded_at")]
    I.replace_by_key(spark, f"{table}/unreadable", X.unreadable_files(files, records), *by_id)
    sheet_files, sheet_rows = X.workbook_tables(files, records)
    I.replace_by_key(spark, f"{table}/rejected", rejected_files(sheet_files, sheet_rows), ["file_id"], [F.asc("file_name")])
    landed_feeds = replace(feeds, sheet_files=sheet_files, sheet_rows=sheet_rows)
    I.upsert_rows(spark, table, I.ranked_sheet_rows(landed_feeds, sheet_files))
    I.compact_if_grown(spark, table)


def start_workbook_refresh(
    spark: SparkSession,
    feeds: OrderFeeds,
    workbooks: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that merges landing ``workbooks`` into ``table``.

    ``feeds`` supplies the history and the dimensions.  The table is created
    from the history on the first start; restarts resume from ``checkpoint``
    and open no workbook of a finished micro-batch again.  With
    ``available_now`` the query processes what has landed and stops.
    """
    if not I.exists(spark, table):
        I.build(spark, feeds, table, with_files=False)

    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_workbooks(spark, feeds, table, batch)

    writer = workbooks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_orders(spark: SparkSession, table: str) -> DataFrame:
    """The final orders as of the last finished micro-batch."""
    return clean(I.read_consolidated(spark, table))
