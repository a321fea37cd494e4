"""Ready-to-run jobs over a folder of raw tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the raw
Parquet tables ``customer_ref``, ``staff_ref``, ``order_history``,
``sheet_files`` and ``sheet_rows`` (and, for the jobs that read them,
``order_changes`` and ``workbook_files``), and returns a DataFrame.  Jobs that write
(stages, exports, upserts, streams) put their tables under the session's
shared ``spark.checkpoint.dir``.

Report jobs use the default dashboard filter (the whole period, all
statuses) unless their docstring names other parameters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.config import DEFAULT_LABELS
from ordercraft.operators import as_known, audit, delivery_times, mistyped, reports, sketches
from ordercraft.operators.clusters import identity_clusters
from ordercraft.operators.lookup import customer_key_collisions as _collisions
from ordercraft.operators.lookup import customer_lookup as _customer_lookup
from ordercraft.operators.lookup import employee_lookup as _employee_lookup
from ordercraft.plans import change_counts, changes, layout
from ordercraft.plans import consolidate as C
from ordercraft.plans import publish as P
from ordercraft.plans.clean import clean, newest_first
from ordercraft.session import checkpoint_dir, work_dir
from ordercraft.sources import workbooks as W
from ordercraft.sources import xlsx as X
from ordercraft.sources.history import read_history
from ordercraft.sources.stages import current_version, new_version_path, read_stage, write_stage
from ordercraft.sources.tables import FINAL, MERGED, MERGED_COLUMNS, input_mark, load_feeds, read_raw, source_files

# Parameters of the parameterised jobs.
FILTER_START, FILTER_END, FILTER_STATUS = "2025-01-01", "2025-12-31", DEFAULT_LABELS.delivered
EMPTY_START, EMPTY_END = "2030-01-01", "2030-12-31"
PERIOD_A = ("2025-01-01", "2025-06-30")
PERIOD_B = ("2025-07-01", "2025-12-31")
LAYOUT_PERIOD = ("2025-01-01", "2025-01-31")


def _merged(spark: SparkSession, folder: str) -> DataFrame:
    return C.consolidate(load_feeds(spark, folder))


def _final(spark: SparkSession, folder: str) -> DataFrame:
    return clean(_merged(spark, folder))


def _sheet_named(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    return W.named_rows(read_raw(spark, folder, "sheet_files"), read_raw(spark, folder, "sheet_rows"), distinct=distinct)


# --- extraction and conforming -------------------------------------------


def history_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Every order_history row once, as stored, with the declared schema.

    The Parquet export is split across tasks by file and row group; a database
    source is read in parallel key ranges by ``sources.history.read_history_jdbc``.
    """
    return read_history(spark, folder)


def sheet_header_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each workbook header cell mapped to its canonical column."""
    return W.header_map(read_raw(spark, folder, "sheet_files")).select("file_id", "position", "header", "target", "used")


def rejected_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks without an order-ID or customer column, written to a quarantine table."""
    rejected = W.rejected_files(read_raw(spark, folder, "sheet_files"), read_raw(spark, folder, "sheet_rows"))
    table = work_dir(spark, "quarantine", folder)
    write_stage(rejected, table)
    return read_stage(spark, table)


def workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct workbook rows of accepted files as named raw text columns."""
    return _sheet_named(spark, folder)


def conformed_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook rows in the canonical schema (keys normalised, dates parsed)."""
    return W.conform_rows(_sheet_named(spark, folder))


def normalized_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw key text of every feed with its normalised form."""
    feeds = load_feeds(spark, folder)
    return audit.normalized_keys(feeds.history, feeds.customers, feeds.staff, _sheet_named(spark, folder, distinct=False))


def parsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct workbook date text with the timestamp it parses to."""
    return audit.parsed_dates(_sheet_named(spark, folder, distinct=False))


def customer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names by normalised key; colliding legacy keys keep the smallest raw key's name."""
    return _customer_lookup(read_raw(spark, folder, "customer_ref"))


def employee_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Employee full names by ID text."""
    return _employee_lookup(read_raw(spark, folder, "staff_ref"))


def enriched_history(spark: SparkSession, folder: str) -> DataFrame:
    """Database order history with customer and employee names looked up (no fallback)."""
    return C.enriched_history(load_feeds(spark, folder, with_sheets=False))


def enriched_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct workbook rows with names; the ship name stands in for unknown customers."""
    return C.enriched_sheet(load_feeds(spark, folder))


# --- consolidation, cleaning, publishing ---------------------------------


def consolidate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """History and workbooks merged to one row per order ID, written as the merged stage.

    Beside it go the stages ``merged-sources``, rows read and kept per source,
    and ``merged-rejected``, the workbooks left out with their headers.
    """
    feeds = load_feeds(spark, folder)
    merged = _write_and_read(spark, C.consolidate(feeds), "merged", folder)
    read = W.named_rows(feeds.sheet_files, feeds.sheet_rows)
    _write_and_read(spark, audit.source_counts(spark, feeds.history, read, merged), "merged-sources", folder)
    _write_and_read(spark, W.rejected_files(feeds.sheet_files, feeds.sheet_rows), "merged-rejected", folder)
    return merged


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Merged orders with status and default names, undated orders dropped.

    Rows in, kept and dropped go to the stage ``clean-counts``.
    """
    merged = _write_and_read(spark, _merged(spark, folder), "clean-input", folder)
    _write_and_read(spark, audit.cleaning_audit(merged), "clean-counts", folder)
    return _write_and_read(spark, clean(merged), "clean", folder)


def _write_and_read(spark: SparkSession, df: DataFrame, stage: str, folder: str) -> DataFrame:
    table = work_dir(spark, stage, folder)
    write_stage(df, table)
    return read_stage(spark, table, schema=df.schema)


def publish_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The final table written newest first and read back in that order."""
    table = work_dir(spark, "final", folder)
    P.publish(_final(spark, folder), table)
    return P.read_final(spark, table)


def refresh_final_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate, clean and publish the three stage tables; return the final one."""
    root = work_dir(spark, "refresh", folder)
    P.refresh(spark, load_feeds(spark, folder), root)
    return P.read_final(spark, f"{root}/{P.FINAL_STAGE}")


def optional_feed_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidation with the workbook feed unavailable: history alone, reported."""
    missing = work_dir(spark, "absent-feed", folder)
    feeds, report = C.open_feeds(spark, folder, sheets_folder=missing)
    if "workbooks" not in report.skipped:
        raise RuntimeError("the workbook feed was expected to be unavailable")
    return C.consolidate(feeds)


def publish_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders written partitioned by order year, read back."""
    table = work_dir(spark, "by-year", folder)
    P.publish_by_year(_final(spark, folder), table)
    df = read_stage(spark, table)
    return df.select(*MERGED_COLUMNS, "status", F.col("order_year").cast("int"))


def publish_for_two_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders laid out so that a filter on date or on customer skips most of them, read back.

    The stage ``two-filters-read`` tells what share of the table is read for
    January 2025, for one customer, and for both.
    """
    table = work_dir(spark, "two-filters", folder)
    layout.publish_for_two_filters(_write_and_read(spark, _final(spark, folder), "two-filters-input", folder), table)
    published = read_stage(spark, table, schema=FINAL)
    customer = published.agg(F.max("customer_id")).first()[0] or ""
    _write_and_read(spark, layout.share_read(published, *LAYOUT_PERIOD, customer), "two-filters-read", folder)
    return published


def export_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered 2025 orders exported as CSV, newest first, and read back with the declared types."""
    table = work_dir(spark, "export", folder)
    filtered = reports.filter_orders(_final(spark, folder), FILTER_START, FILTER_END, FILTER_STATUS)
    path = P.export_csv(filtered, table)
    return P.read_export(spark, path)


def stage_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders through a CSV stage and back with the declared schema."""
    return P.csv_stage_roundtrip(spark, _final(spark, folder), work_dir(spark, "csv-stage", folder))


def latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 newest final orders in publishing order, with their rank."""
    return reports.latest_orders(_final(spark, folder), 100)


def workbook_file_reader(spark: SparkSession, folder: str) -> DataFrame:
    """Landed .xlsx workbooks as one record per sheet row."""
    return X.workbook_records(read_raw(spark, folder, "workbook_files"))


def refresh_from_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """The whole refresh with the landed .xlsx workbooks themselves as workbook feed.

    Beside the merged, clean and final stages go ``workbooks-unreadable`` and
    ``workbooks-rejected``, the files left out, ``workbooks-sources``, rows read
    and kept per source, and ``workbooks-counts``, rows kept and dropped by cleaning.
    """
    files = read_raw(spark, folder, "workbook_files")
    records = _write_and_read(spark, X.workbook_records(files), "workbooks-records", folder)
    _write_and_read(spark, X.unreadable_files(files, records), "workbooks-unreadable", folder)
    sheet_files, sheet_rows = X.workbook_tables(files, records)
    _write_and_read(spark, W.rejected_files(sheet_files, sheet_rows), "workbooks-rejected", folder)
    feeds = replace(load_feeds(spark, folder, with_sheets=False), sheet_files=sheet_files, sheet_rows=sheet_rows)
    root = work_dir(spark, "workbooks-refresh", folder)
    P.refresh(spark, feeds, root)
    merged = read_stage(spark, f"{root}/{P.MERGED_STAGE}", schema=MERGED)
    read = W.named_rows(sheet_files, sheet_rows)
    _write_and_read(spark, audit.source_counts(spark, feeds.history, read, merged), "workbooks-sources", folder)
    _write_and_read(spark, audit.cleaning_audit(merged), "workbooks-counts", folder)
    return P.read_final(spark, f"{root}/{P.FINAL_STAGE}")


# The log is merged in two batches, cut at this commit time; the result does not depend on it.
CHANGES_SPLIT = "2026-10-01 00:00:00"


def apply_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The final table, brought up to date from the database's change log in two batches."""
    return newest_first(changes.read_changed(spark, _merge_changes(spark, folder, "changed", changes.merge)))


def _merge_changes(spark: SparkSession, folder: str, job: str, merge: Callable) -> str:
    """Merge the change log in two batches and return the table's folder.

    The base is built once for its inputs; a later or restarted run goes on
    from it and merges only what it has not merged yet.
    """
    feeds, log = load_feeds(spark, folder), read_raw(spark, folder, "order_changes")
    table, logged = work_dir(spark, job, folder, input_mark(*feeds.tables())), input_mark(log)
    early = F.col("changed_at") < F.lit(CHANGES_SPLIT).cast("timestamp_ntz")
    if not changes.is_built(spark, table):
        changes.build(spark, feeds, table)
    merge(spark, feeds, table, log.where(early), f"early-{logged}")
    merge(spark, feeds, table, log.where(~early), f"late-{logged}")
    return table


def reports_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Order counts per month, customer and employee, kept current from the change log."""
    table = _merge_changes(spark, folder, "changed-counts", change_counts.merge)
    return change_counts.read_counts(spark, table)


def order_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose delivery status or winning source the change log alters."""
    return changes.status_changes(load_feeds(spark, folder), read_raw(spark, folder, "order_changes"))


# --- reports ---------------------------------------------------------------


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order day of the final table, with dd/MM/yyyy labels."""
    return reports.date_bounds(_final(spark, folder))


def status_values(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery statuses present in the final table, sorted."""
    return reports.status_values(_final(spark, folder))


def filtered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Final rows of 2025 with status delivered."""
    return reports.filter_orders(_final(spark, folder), FILTER_START, FILTER_END, FILTER_STATUS)


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs over the whole period: total, delivered, undelivered, rate, last year."""
    return reports.kpis(_final(spark, folder))


def kpis_empty(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs of a period after every order: one row of zeros and a null year."""
    return reports.kpis(reports.filter_orders(_final(spark, folder), EMPTY_START, EMPTY_END))


def status_share(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per delivery status and each status's share of the total."""
    return reports.status_share(_final(spark, folder))


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per month (labelled by its last day) and delivery status."""
    return reports.monthly_volume(_final(spark, folder))


def orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per customer name, the full ranking behind the top ten."""
    return reports.orders_per_customer(_final(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customer names with most orders, ties by name."""
    return reports.top_customers(_final(spark, folder), 10)


def top_customers_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of the ten top customer names split by delivery status."""
    return reports.top_customers_by_status(_final(spark, folder), 10)


def employee_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per employee name and delivery status."""
    return reports.employee_volume(_final(spark, folder))


def volume_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per exact order time, customer name, employee name and status."""
    return reports.volume_cells(_final(spark, folder))


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, delivered, undelivered and delivery rate per month."""
    return reports.monthly_kpis(_final(spark, folder))


def yearly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, delivered, delivery rate and distinct customer names per order year."""
    return reports.yearly_kpis(_final(spark, folder))


def monthly_status_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered, undelivered and total orders side by side per month."""
    return reports.monthly_status_pivot(_final(spark, folder))


def period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per name in the first and second half of 2025."""
    return reports.period_comparison(_final(spark, folder), *PERIOD_A, *PERIOD_B)


def top_customers_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customer names with most orders in each order year, with their place."""
    return reports.top_customers_per_year(_final(spark, folder), 10)


def employee_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per month, employee name and delivery status."""
    return reports.employee_monthly_volume(_final(spark, folder))


def top_customers_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders of the ten top customer names, for trend lines."""
    return reports.top_customers_monthly_volume(_final(spark, folder), 10)


def kpis_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, deliveries, rate and first and last day per source (database or workbook)."""
    return reports.kpis_by_source(_final(spark, folder))


def customer_delivery_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, deliveries, rate and first and last order per customer name."""
    return reports.customer_delivery_rates(_final(spark, folder))


def employee_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, deliveries, rate, customers served and latest order per employee name."""
    return reports.employee_kpis(_final(spark, folder))


def customer_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer key: orders, first and last day, active months, latest name."""
    return reports.customer_activity_span(_final(spark, folder))


def namesake_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Names shared by several customer keys, whose orders name-based reports merge."""
    return reports.namesake_customers(_final(spark, folder))


def shipped_before_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders shipped before they were ordered, with the day gap."""
    return reports.shipped_before_ordered(_final(spark, folder))


def late_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders per month and those shipped more than 7 days after ordering."""
    return reports.late_shipments(_final(spark, folder), 7)


def employee_customer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and delivery rate per employee name and customer name pair."""
    return reports.employee_customer_pairs(_final(spark, folder))


def kpis_filter_grid(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs for every order year and status choice, precomputed for dashboards."""
    return reports.kpis_filter_grid(_final(spark, folder))


def open_orders_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Orders still waiting to be shipped at the end of each month."""
    return reports.open_orders_monthly(_final(spark, folder))


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by month of first order, with the share that orders in each later month."""
    return reports.customer_retention_cohorts(_final(spark, folder))


def backlog_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Open orders at each month end as they were known then, before later changes and workbooks."""
    return as_known.backlog_as_known(load_feeds(spark, folder), read_raw(spark, folder, "order_changes"))


def order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each database order with the time it was valid."""
    return as_known.order_versions(read_raw(spark, folder, "order_history"), read_raw(spark, folder, "order_changes"))


def volume_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Order counts with totals at every level of month, customer, employee and status."""
    return reports.volume_totals(_final(spark, folder))


def customer_order_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of a customer less than seven days apart, as one burst each."""
    return reports.customer_order_bursts(_final(spark, folder), 7)


def delivery_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Days that deliveries take, per year and overall, from the stored monthly counts alone."""
    times = _write_and_read(spark, delivery_times.monthly_delivery_times(_final(spark, folder)), "delivery-times", folder)
    periods = F.array(F.year("month_end").cast("string"), F.lit("all"))
    return delivery_times.delivery_percentiles(times, periods)


def shipping_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders still waiting after each number of days, open orders included."""
    return delivery_times.shipping_time_curve(_final(spark, folder))


# --- audits ------------------------------------------------------------------


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and rows kept per source."""
    feeds = load_feeds(spark, folder)
    read_sheet = W.named_rows(feeds.sheet_files, feeds.sheet_rows)
    return audit.source_counts(spark, feeds.history, read_sheet, C.consolidate(feeds))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows into cleaning, rows kept and rows dropped for lack of an order date."""
    return audit.cleaning_audit(_merged(spark, folder))


def file_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed workbook: stored rows, distinct rows, accepted flag and rows kept."""
    feeds = load_feeds(spark, folder)
    rejected = W.rejected_files(feeds.sheet_files, feeds.sheet_rows)
    return audit.file_ingest_counts(feeds.sheet_files, feeds.sheet_rows, rejected, C.consolidate_ranked(feeds))


def _distinct_candidates(feeds) -> DataFrame:
    return C.candidates(feeds, distinct=True)


def duplicate_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Order IDs with competing rows, the rows per source and the winner."""
    return audit.duplicate_order_report(_distinct_candidates(load_feeds(spark, folder)))


def overridden_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook rows that lost to a row with different content, and what differs."""
    feeds = load_feeds(spark, folder)
    rows = C.sheet_candidates(W.conform_rows(_sheet_named(spark, folder)))
    return audit.overridden_sheet_rows(rows, C.surviving_rows(feeds))


def unmatched_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys of merged orders that match no customer, with order counts."""
    feeds = load_feeds(spark, folder)
    return audit.unmatched_customer_keys(C.consolidate(feeds), _customer_lookup(feeds.customers))


def unmatched_employee_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Employee keys of merged orders that match no employee, with order counts."""
    feeds = load_feeds(spark, folder)
    return audit.unmatched_employee_keys(C.consolidate(feeds), _employee_lookup(feeds.staff))


def customer_key_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Known customers that each unknown customer key may stand for, at most one edit away."""
    return mistyped.customer_key_suggestions(unmatched_customer_keys(spark, folder), customer_lookup(spark, folder))


def probable_double_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that probably repeat an earlier one under another ID, and which."""
    return mistyped.probable_double_orders(C.surviving_rows(load_feeds(spark, folder), ship_names=True))


def late_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales desk, workbooks that held only orders which the database already had."""
    files = read_raw(spark, folder, "sheet_files")
    accepted = W.accepted_layouts(files).select("file_id").join(files.select("file_id", "file_name"), "file_id")
    return audit.late_workbooks(accepted, conformed_sheet(spark, folder), read_raw(spark, folder, "order_presence"))


def customer_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension customer keys that collide once normalised, and which row the lookup keeps."""
    return _collisions(read_raw(spark, folder, "customer_ref"))


def unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook date texts that do not parse, counted per file and column."""
    return audit.unparseable_dates(_sheet_named(spark, folder))


def ship_name_fallback_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Final workbook orders whose customer name came from the ship name."""
    feeds = load_feeds(spark, folder)
    final = clean(C.consolidate(feeds))
    return audit.ship_name_fallback_rows(final, _customer_lookup(feeds.customers))


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every data-quality issue of one consolidation, one row per issue."""
    feeds = load_feeds(spark, folder)
    cands = _write_and_read(spark, _distinct_candidates(feeds), "quality-candidates", folder)
    merged = _write_and_read(spark, C.add_names_to_winners(C.winners(cands), feeds), "quality-merged", folder)
    final = clean(merged.select(*MERGED_COLUMNS))
    lookup = _customer_lookup(feeds.customers)

    def n(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n"))

    labels = DEFAULT_LABELS
    counts = {
        "rejected_files": n(W.rejected_files(feeds.sheet_files, feeds.sheet_rows)),
        "repeated_sheet_rows": feeds.sheet_rows.agg(
            (F.count(F.lit(1)) - F.count_distinct("file_id", "row_no")).alias("n")
        ),
        "null_order_id": n(cands.where(F.col("order_id").isNull())),
        "duplicate_order_ids": n(audit.duplicate_order_report(cands)),
        "unknown_customer": n(final.where(F.col("company_name") == labels.unknown_customer)),
        "unassigned_employee": n(final.where(F.col("employee_name") == labels.unassigned_employee)),
        "ship_name_fallback": n(audit.ship_name_fallback_rows(final, lookup)),
        "undated_dropped": n(merged.where(F.col("order_date").isNull())),
        "shipped_before_ordered": n(reports.shipped_before_ordered(final)),
        "customer_key_collisions": _collisions(feeds.customers).agg(F.count_distinct("norm_key").alias("n")),
    }
    return audit.data_quality_summary(counts)


# --- estimates and identity -------------------------------------------------


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customer keys per month (HyperLogLog++)."""
    return sketches.approx_distinct_customers_monthly(_final(spark, folder))


def approx_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names with at least 1% of orders and estimated counts, in one sketch pass."""
    return sketches.approx_top_customers(_final(spark, folder))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys grouped transitively by shared normalised key or trimmed name."""
    checkpoint_dir(spark)
    return identity_clusters(read_raw(spark, folder, "customer_ref"))


# --- incremental and streaming -----------------------------------------------

# Landing cut-off of the initial build and the boundary between the two
# merged batches; the result does not depend on them.
UPSERT_CUTOFF = "2026-01-01 00:00:00"
UPSERT_SPLIT = "2026-07-01 00:00:00"


def incremental_sheet_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build from files landed up to a cut-off, then merge later files in two batches.

    The second batch is merged twice to show that replays change nothing.
    """
    from ordercraft.plans import incremental as I

    feeds = load_feeds(spark, folder)
    table = work_dir(spark, "upsert", folder)
    I.build(spark, feeds, table, cutoff=UPSERT_CUTOFF)
    landed = F.col("loaded_at")
    cut, split = F.lit(UPSERT_CUTOFF).cast("timestamp_ntz"), F.lit(UPSERT_SPLIT).cast("timestamp_ntz")
    first = feeds.sheet_files.where((landed > cut) & (landed <= split))
    second = feeds.sheet_files.where(landed > split)
    I.upsert_files(spark, feeds, table, first)
    I.upsert_files(spark, feeds, table, second)
    I.upsert_files(spark, feeds, table, second)
    return I.read_consolidated(spark, table)


def _stream_dir(spark: SparkSession, folder: str, job: str, static: list[DataFrame], rows: DataFrame) -> str:
    """Where a stream keeps its table and progress.

    A run goes on from an earlier one if all static tables and all files of
    streamed rows that the earlier run found are as they were; new files do not
    matter.  Otherwise it starts afresh in a new folder.
    """
    base = work_dir(spark, job, folder, input_mark(*static))
    seen, files = f"{base}/seen", source_files(rows)
    if current_version(spark, seen):
        before = read_stage(spark, seen)
        run = before.select("run").first()
        if run and before.join(files, files.columns, "left_anti").isEmpty():
            return run["run"]
    run = new_version_path(f"{base}/run")
    write_stage(files.withColumn("run", F.lit(run)), seen)
    return run


def _stream_consolidation(spark: SparkSession, folder: str, job: str, hooks_for=None):
    from ordercraft.plans import incremental as I
    from ordercraft.streaming import consolidation as S

    feeds = load_feeds(spark, folder)
    root = _stream_dir(spark, folder, job, [t for t in feeds.tables() if t is not feeds.sheet_rows], feeds.sheet_rows)
    hooks = hooks_for(root) if hooks_for else []
    rows = S.read_rows_stream(spark, f"{folder}/sheet_rows.parquet*")
    S.start_consolidation(spark, feeds, rows, f"{root}/table", f"{root}/checkpoint", hooks=hooks).awaitTermination()
    return root, I.read_consolidated(spark, f"{root}/table")


def stream_sheet_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate while workbook rows stream in; restarts resume from the checkpoint."""
    return _stream_consolidation(spark, folder, "stream-consolidation")[1]


def _stream_cells(spark: SparkSession, folder: str, job: str) -> DataFrame:
    from ordercraft.streaming import cells as CE

    root, _ = _stream_consolidation(spark, folder, job, lambda root: [CE.counts_hook(f"{root}/table", f"{root}/counts")])
    # Does nothing unless no workbook row has come yet: then the history alone is counted.
    CE.update_counts(spark, f"{root}/table", f"{root}/counts")
    return CE.read_counts(spark, f"{root}/counts")


def stream_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volume per status kept current, per changed order, while workbook rows stream in."""
    return _stream_cells(spark, folder, "stream-monthly-volume")


def stream_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs kept current from the streaming monthly counts."""
    from ordercraft.streaming import cells as CE

    return CE.kpis_from_counts(_stream_cells(spark, folder, "stream-kpis"))


def stream_sheet_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine landing files without order-ID or customer column, as they stream in."""
    from ordercraft.streaming import consolidation as S

    root = work_dir(spark, "stream-quarantine", folder)
    files = S.read_files_stream(spark, f"{folder}/sheet_files.parquet*")
    rows = S.read_rows_stream(spark, f"{folder}/sheet_rows.parquet*")
    for q in S.start_quarantine(spark, files, rows, f"{root}/quarantine", f"{root}/counts", f"{root}/checkpoint"):
        q.awaitTermination()
    return S.read_quarantine(spark, f"{root}/quarantine", f"{root}/counts")


def stream_workbook_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The final table kept current while .xlsx workbooks land, each read once, restarts included.

    Workbooks that cannot be used are listed beside the table, under
    ``unreadable`` and ``rejected``.
    """
    from ordercraft.streaming import workbooks as SW

    feeds, files = load_feeds(spark, folder, with_sheets=False), read_raw(spark, folder, "workbook_files")
    root = _stream_dir(spark, folder, "stream-workbooks", feeds.tables(), files)
    landing = SW.read_workbooks_stream(spark, f"{folder}/workbook_files.parquet*")
    SW.start_workbook_refresh(spark, feeds, landing, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return newest_first(SW.current_orders(spark, f"{root}/table"))
