"""Dashboard reports over the final (clean) orders.

Every report takes the filtered detail rows (``filter_orders``) and returns a
small aggregate, ordered by its group keys (rankings by count, descending)
where the output stays small; per-order and per-customer outputs are left
unordered, since a global sort of them would be a shuffle of their own.  All of them are single aggregations with map-side partial
aggregation, so a hot customer or employee name costs one row per task in
the shuffle.  Top-k selections use ``orderBy().limit()``, which Spark runs as
a per-task top-k followed by one small merge.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.config import DEFAULT_LABELS, Labels
from ordercraft.functions.dates import day_of, epoch_micros, month_end, period_predicate
from ordercraft.functions.status import percent
from ordercraft.plans.clean import newest_first, publish_order

ALL = "all"


def filter_orders(
    final: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Rows whose order day lies in [start, end] (inclusive) with the given status.

    ``None`` bounds are open (the default period is the whole table) and a
    status of ``None`` or ``'all'`` keeps every status.  The period becomes a
    timestamp range that Spark pushes into the Parquet scan.
    """
    out = final
    cond = period_predicate("order_date", start, end)
    if cond is not None:
        out = out.where(cond)
    if status is not None and status != ALL:
        out = out.where(F.col("status") == F.lit(status))
    return out


def _delivered(labels: Labels):
    return F.count_if(F.col("status") == F.lit(labels.delivered))


def kpis(filtered: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Exactly one row: total, delivered, undelivered, delivery rate, last year.

    On an empty selection: ``(0, 0, 0, 0.0, null)``.
    """
    agg = filtered.agg(
        F.count(F.lit(1)).alias("total_orders"),
        _delivered(labels).alias("delivered"),
        F.max("order_date").alias("_last"),
    )
    return agg.select(
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("delivered").cast("bigint").alias("delivered"),
        (F.col("total_orders") - F.col("delivered")).cast("bigint").alias("undelivered"),
        percent("delivered", "total_orders").alias("delivered_pct"),
        F.year("_last").alias("last_year"),
    )


def status_share(filtered: DataFrame) -> DataFrame:
    """Orders per status and each status's share of the selection (percent)."""
    counts = filtered.groupBy("status").agg(F.count(F.lit(1)).alias("volume"))
    # At most one row per status label: the window runs over a handful of rows.
    total = F.sum("volume").over(Window.partitionBy(F.lit(1)))
    return counts.select("status", "volume", (F.col("volume") * 100.0 / total).alias("share_pct")).orderBy("status")


def monthly_volume(filtered: DataFrame) -> DataFrame:
    """Orders per (month, status), months labelled by their last day; no zero rows."""
    return (
        filtered.groupBy(month_end("order_date").alias("month_end"), "status")
        .agg(F.count(F.lit(1)).alias("volume"))
        .orderBy("month_end", "status")
    )


def count_by(filtered: DataFrame, *keys: str) -> DataFrame:
    """Rows per distinct key combination, as stored (namesakes merge)."""
    return filtered.groupBy(*keys).agg(F.count(F.lit(1)).alias("volume"))


def orders_per_customer(filtered: DataFrame) -> DataFrame:
    """Orders per customer name, most orders first, ties by name."""
    return count_by(filtered, "company_name").orderBy(F.desc("volume"), F.asc("company_name"))


def top_customers(filtered: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` names with most orders; ties broken by name, never extra rows."""
    return orders_per_customer(filtered).orderBy(F.desc("volume"), F.asc("company_name")).limit(n)


def _top_cells(filtered: DataFrame, part: Column, name: str, n: int) -> DataFrame:
    """Orders of the top ``n`` customer names by ``part``, from one pass over the orders.

    The top names are chosen from the counted cells, which a name brings along
    as a list: one entry per status or month.
    """
    cells = filtered.groupBy("company_name", part.alias(name)).agg(F.count(F.lit(1)).alias("volume"))
    names = cells.groupBy("company_name").agg(
        F.sum("volume").alias("total"), F.collect_list(F.struct(name, "volume")).alias("cells")
    )
    top = names.orderBy(F.desc("total"), F.asc("company_name")).limit(n)
    return top.select("company_name", F.inline("cells")).orderBy("company_name", name)


def top_customers_by_status(filtered: DataFrame, n: int = 10) -> DataFrame:
    return _top_cells(filtered, F.col("status"), "status", n)


def top_customers_monthly_volume(filtered: DataFrame, n: int = 10) -> DataFrame:
    return _top_cells(filtered, month_end("order_date"), "month_end", n)


def employee_volume(filtered: DataFrame) -> DataFrame:
    return count_by(filtered, "employee_name", "status").orderBy("employee_name", "status")


def employee_monthly_volume(filtered: DataFrame) -> DataFrame:
    return (
        filtered.groupBy(month_end("order_date").alias("month_end"), "employee_name", "status")
        .agg(F.count(F.lit(1)).alias("volume"))
        .orderBy("month_end", "employee_name", "status")
    )


def volume_cells(filtered: DataFrame) -> DataFrame:
    """Orders per exact timestamp, customer name, employee name and status."""
    return count_by(filtered, "order_date", "company_name", "employee_name", "status")


def date_bounds(final: DataFrame) -> DataFrame:
    """First and last order day, with ``dd/MM/yyyy`` labels; nulls when empty."""
    b = final.agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    lo, hi = day_of("_lo"), day_of("_hi")
    return b.select(
        lo.alias("min_date"),
        hi.alias("max_date"),
        F.date_format(lo, "dd/MM/yyyy").alias("min_label"),
        F.date_format(hi, "dd/MM/yyyy").alias("max_label"),
    )


def status_values(final: DataFrame) -> DataFrame:
    """Distinct statuses present, in ascending binary order."""
    return final.select("status").distinct().orderBy("status")


def latest_orders(final: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest orders in publishing order with their 1-based rank."""
    top = newest_first(final).limit(n)
    # The window sees at most n rows: the limit has already gathered them.
    w = Window.partitionBy(F.lit(1)).orderBy(*publish_order())
    return top.select(F.row_number().over(w).cast("int").alias("row_rank"), *final.columns)


def _rate_columns(labels: Labels):
    return [
        F.count(F.lit(1)).alias("orders"),
        _delivered(labels).cast("bigint").alias("delivered"),
    ]


def monthly_kpis(filtered: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    g = filtered.groupBy(month_end("order_date").alias("month_end")).agg(*_rate_columns(labels))
    return g.select(
        "month_end",
        "orders",
        "delivered",
        (F.col("orders") - F.col("delivered")).alias("undelivered"),
        percent("delivered", "orders").alias("delivered_pct"),
    ).orderBy("month_end")


def yearly_kpis(filtered: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    g = filtered.groupBy(F.year("order_date").alias("year")).agg(
        *_rate_columns(labels), F.count_distinct("company_name").alias("customers")
    )
    return g.select("year", "orders", "delivered", percent("delivered", "orders").alias("delivered_pct"), "customers").orderBy("year")


def monthly_status_pivot(filtered: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """One row per month with delivered and undelivered counts side by side."""
    g = filtered.groupBy(month_end("order_date").alias("month_end")).agg(
        _delivered(labels).cast("bigint").alias("delivered"),
        F.count_if(F.col("status") == F.lit(labels.undelivered)).cast("bigint").alias("undelivered"),
    )
    return g.select("month_end", "delivered", "undelivered", (F.col("delivered") + F.col("undelivered")).alias("total")).orderBy("month_end")


def kpis_by_source(filtered: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    g = filtered.groupBy("source").agg(
        *_rate_columns(labels), F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi")
    )
    return g.select(
        "source",
        "orders",
        "delivered",
        percent("delivered", "orders").alias("delivered_pct"),
        day_of("_lo").alias("first_day"),
        day_of("_hi").alias("last_day"),
    ).orderBy("source")


def customer_delivery_rates(filtered: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    g = filtered.groupBy("company_name").agg(
        *_rate_columns(labels), F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")
    )
    return g.select(
        "company_name",
        "orders",
        "delivered",
        percent("delivered", "orders").alias("delivered_pct"),
        "first_order",
        "last_order",
    )


def employee_kpis(filtered: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    g = filtered.groupBy("employee_name").agg(
        *_rate_columns(labels),
        F.count_distinct("company_name").alias("customers"),
        F.max("order_date").alias("last_order"),
    )
    return g.select(
        "employee_name",
        "orders",
        "delivered",
        percent("delivered", "orders").alias("delivered_pct"),
        "customers",
        "last_order",
    )


def customer_activity_span(final: DataFrame) -> DataFrame:
    """Per customer key: order count, first and last day, active months, latest name.

    The name comes from the most recent order, ties by the smaller order ID;
    the ranking key is (order time descending, order ID ascending).  Only the
    orders at a customer's last order time are compared by it, since Spark sorts
    all rows to find the first of several texts, but not to count or find dates.
    """
    keyed = final.where(F.col("customer_id").isNotNull())
    months = keyed.groupBy("customer_id", month_end("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi")
    )
    spans = months.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("order_date"),
        F.count(F.lit(1)).alias("active_months"),
    )
    last = keyed.select("customer_id", "order_date", "order_id", "company_name").join(
        spans.hint("shuffle_hash"), ["customer_id", "order_date"]
    )
    g = last.groupBy("customer_id", "orders", "_lo", F.col("order_date").alias("_hi"), "active_months").agg(
        F.min_by("company_name", F.struct("order_id")).alias("company_name")
    )
    return g.select(
        "customer_id",
        "company_name",
        "orders",
        day_of("_lo").alias("first_day"),
        day_of("_hi").alias("last_day"),
        "active_months",
    )


def namesake_customers(final: DataFrame) -> DataFrame:
    """Names carried by two or more distinct customer keys, with all their orders."""
    g = final.groupBy("company_name").agg(
        F.count_distinct("customer_id").alias("keys"), F.count(F.lit(1)).alias("orders")
    )
    return g.where(F.col("keys") >= 2)


def shipped_before_ordered(final: DataFrame) -> DataFrame:
    """Delivered orders shipped before they were ordered, with the day gap."""
    rows = final.where(F.col("shipped_date").isNotNull() & (F.col("shipped_date") < F.col("order_date")))
    return rows.select(
        "order_id",
        "source",
        "company_name",
        "order_date",
        "shipped_date",
        F.datediff(day_of("order_date"), day_of("shipped_date")).cast("int").alias("days_early"),
    )


def period_comparison(
    final: DataFrame,
    a_start: dt.date | str,
    a_end: dt.date | str,
    b_start: dt.date | str,
    b_end: dt.date | str,
) -> DataFrame:
    """Orders per customer name in period A and period B, and the change."""
    in_a = period_predicate("order_date", a_start, a_end)
    in_b = period_predicate("order_date", b_start, b_end)
    g = final.where(in_a | in_b).groupBy("company_name").agg(
        F.count_if(in_a).cast("bigint").alias("orders_a"), F.count_if(in_b).cast("bigint").alias("orders_b")
    )
    return g.select("company_name", "orders_a", "orders_b", (F.col("orders_b") - F.col("orders_a")).alias("change"))


def top_customers_per_year(filtered: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` names with most orders in each order year, with their place.

    The ``place <= n`` filter lets Spark keep only the per-task top ``n`` of
    each year before the year shuffle.
    """
    counts = filtered.groupBy(F.year("order_date").alias("year"), "company_name").agg(
        F.count(F.lit(1)).alias("volume")
    )
    w = Window.partitionBy("year").orderBy(F.desc("volume"), F.asc("company_name"))
    ranked = counts.withColumn("place", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("place") <= n).select("year", "place", "company_name", "volume").orderBy("year", "place")


def kpis_filter_grid(final: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """KPIs for every (order year, status choice) with choices all/delivered/undelivered.

    One pass per year computes the three filters side by side, which are then
    unpivoted; a status without orders in a year gives ``(0, 0, 0, 0.0, null)``.
    """
    is_d = F.col("status") == F.lit(labels.delivered)
    is_u = F.col("status") == F.lit(labels.undelivered)
    g = final.groupBy(F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(is_d).alias("n_d"),
        F.count_if(is_u).alias("n_u"),
        F.max("order_date").alias("t_all"),
        F.max(F.when(is_d, F.col("order_date"))).alias("t_d"),
        F.max(F.when(is_u, F.col("order_date"))).alias("t_u"),
    )

    def choice(name: str, total: str, delivered, last: str):
        return F.struct(
            F.lit(name).alias("status_choice"),
            F.col(total).cast("bigint").alias("total_orders"),
            delivered.cast("bigint").alias("delivered"),
            F.year(last).alias("last_year"),
        )

    grid = g.select(
        "year",
        F.explode(
            F.array(
                choice(ALL, "n_all", F.col("n_d"), "t_all"),
                choice(labels.delivered, "n_d", F.col("n_d"), "t_d"),
                choice(labels.undelivered, "n_u", F.lit(0), "t_u"),
            )
        ).alias("c"),
    )
    return grid.select(
        "year",
        "c.status_choice",
        "c.total_orders",
        "c.delivered",
        (F.col("c.total_orders") - F.col("c.delivered")).alias("undelivered"),
        percent("c.delivered", "c.total_orders").alias("delivered_pct"),
        "c.last_year",
    ).orderBy("year", "status_choice")


def report(
    final: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    status: str | None = None,
    n: int = 10,
    persist: bool = False,
) -> dict[str, DataFrame]:
    """Every dashboard dataset for one filter choice, sharing one filtered input.

    With ``persist`` the filtered rows are kept in executor memory (spilling
    to disk) while the caller reads several of the datasets.
    """
    from pyspark import StorageLevel

    filtered = filter_orders(final, start, end, status)
    if persist:
        filtered = filtered.persist(StorageLevel.MEMORY_AND_DISK)
    return {
        "rows": filtered,
        "kpis": kpis(filtered),
        "status_share": status_share(filtered),
        "monthly_volume": monthly_volume(filtered),
        "top_customers": top_customers(filtered, n),
        "top_customers_by_status": top_customers_by_status(filtered, n),
        "employee_volume": employee_volume(filtered),
        "volume_cells": volume_cells(filtered),
    }


def late_shipments(filtered: DataFrame, days: int = 7, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Per order month, delivered orders and those shipped more than ``days`` days late.

    The delay is whole calendar days from the order day to the shipped day;
    shipments dated before the order count as not late, and enter the average
    with their negative delay.
    """
    delay = F.datediff(day_of("shipped_date"), day_of("order_date"))
    g = (
        filtered.where(F.col("status") == F.lit(labels.delivered))
        .groupBy(month_end("order_date").alias("month_end"))
        .agg(
            F.count(F.lit(1)).alias("delivered"),
            F.count_if(delay > days).cast("bigint").alias("late"),
            F.avg(delay).alias("avg_days"),
            F.max(delay).cast("int").alias("max_days"),
        )
    )
    return g.select("month_end", "delivered", "late", percent("late", "delivered").alias("late_pct"), "avg_days", "max_days")


def employee_customer_pairs(filtered: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Orders and deliveries per (employee name, customer name) pair that occurs."""
    g = filtered.groupBy("employee_name", "company_name").agg(*_rate_columns(labels))
    return g.select("employee_name", "company_name", "orders", "delivered", percent("delivered", "orders").alias("delivered_pct"))


def open_orders_monthly(final: DataFrame) -> DataFrame:
    """Orders placed but not yet shipped at the end of each month.

    Orders are first counted per month placed and month shipped.  Each of
    these few cells opens in one month and closes in a later one, so a running
    sum over the months gives the backlog without repeating an order per month.
    """
    cells = final.groupBy(month_end("order_date").alias("placed"), month_end("shipped_date").alias("shipped")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return open_at_month_ends(cells, cells.agg(F.min("placed").alias("first"), F.max("placed").alias("last")))


def open_at_month_ends(cells: DataFrame, span: DataFrame) -> DataFrame:
    """Running sums of ``cells`` (``placed, shipped, n``) at each month end of a ``span`` (``first, last``).

    ``placed`` and ``shipped`` are the month ends from which and up to which
    ``n`` orders are open; a null ``shipped`` leaves them open.
    """
    months = span.select(
        F.explode(F.sequence(F.trunc("first", "MM"), F.col("last"), F.expr("interval 1 month"))).alias("day")
    ).select(F.last_day("day").alias("month_end"), F.lit(0).cast("bigint").alias("change"), F.lit(True).alias("listed"))
    waiting = cells.where(F.col("shipped").isNull() | (F.col("shipped") > F.col("placed")))
    changes = waiting.select(
        F.inline(
            F.array(
                F.struct(F.col("placed").alias("month_end"), F.col("n").alias("change")),
                F.struct(F.col("shipped").alias("month_end"), (-F.col("n")).alias("change")),
            )
        )
    ).where(F.col("month_end").isNotNull())
    monthly = (
        months.unionByName(changes.withColumn("listed", F.lit(False)))
        .groupBy("month_end")
        .agg(F.sum("change").alias("change"), F.max("listed").alias("listed"))
    )
    so_far = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly.withColumn("open_orders", F.sum("change").over(so_far))
        .where("listed")
        .select("month_end", "open_orders")
        .orderBy("month_end")
    )


def customer_retention_cohorts(final: DataFrame) -> DataFrame:
    """Customers by month of their first order, and how many order again in each later month.

    A customer is a key, so namesakes stay apart.  Orders collapse to one row
    per customer and month before customers are compared.
    """
    active = final.where(F.col("customer_id").isNotNull()).select("customer_id", month_end("order_date").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = (
        active.withColumn("cohort_month", first)
        .groupBy("cohort_month", months.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # Everyone orders in the first month, so no later month has more customers.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (
        counts.withColumn("cohort_size", size)
        .withColumn("retained_pct", F.col("customers") * F.lit(100.0) / F.col("cohort_size"))
        .select("cohort_month", "months_since", "cohort_size", "customers", "retained_pct")
        .orderBy("cohort_month", "months_since")
    )


VOLUME_LEVELS = ("month_end", "company_name", "employee_name", "status")


def volume_totals(final: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Order counts for every selection of month, customer, employee and status.

    ``level`` names the columns that a row counts by, so a total is told apart
    from a missing value.  Orders first collapse to one row per month, customer
    and employee, with both statuses side by side.  These rows already are the
    finest level; they are repeated for the seven coarser ones, and each total
    becomes rows per status only at the end.
    """
    names = VOLUME_LEVELS[:-1]
    cells = final.groupBy(month_end("order_date").alias("month_end"), *names[1:]).agg(
        _delivered(labels).alias("delivered"), F.count_if(F.col("status") == F.lit(labels.undelivered)).alias("undelivered")
    )
    coarser = [chosen for n in range(len(names)) for chosen in combinations(names, n)]
    counted_by = [F.when(F.grouping(c) == 0, F.lit(c)) for c in names]
    totals = cells.groupingSets(coarser, *names).agg(
        F.concat_ws(",", *counted_by).alias("level"), *(F.sum(c).alias(c) for c in ("delivered", "undelivered"))
    )
    levels = totals.unionByName(cells.withColumn("level", F.lit(",".join(names))))
    with_status = F.concat_ws(",", F.nullif("level", F.lit("")), F.lit("status"))

    def total(level: Column, status: str | None, volume: Column) -> Column:
        return F.struct(level.alias("level"), F.lit(status).cast("string").alias("status"), volume.alias("volume"))

    rows = F.array(
        total(F.col("level"), None, F.col("delivered") + F.col("undelivered")),
        total(with_status, labels.delivered, F.col("delivered")),
        total(with_status, labels.undelivered, F.col("undelivered")),
    )
    # Without orders there still is a grand total; it counts nothing.
    return levels.select(*names, F.inline(rows)).where(F.col("volume") > 0).select("level", *VOLUME_LEVELS, "volume")


def customer_order_bursts(final: DataFrame, gap_days: int = 7) -> DataFrame:
    """Orders of one customer less than ``gap_days`` apart, from first to last, as one row.

    Bursts are first found within stretches of sixteen gaps, then those of
    neighbouring stretches are joined.  So a very large customer is spread over
    many tasks, and the second step sees at most seventeen rows per stretch.
    """
    gap = gap_days * 86_400_000_000
    orders = final.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("orders"))
    stretch = F.floor(epoch_micros("order_date") / F.lit(16 * gap))
    parts = orders.select(
        "customer_id", stretch.alias("stretch"), F.col("order_date").alias("burst_start"), F.col("order_date").alias("burst_end"), "orders"
    )

    def joined(parts: DataFrame, *within: str) -> DataFrame:
        order = Window.partitionBy("customer_id", *within).orderBy("burst_start")
        away = epoch_micros("burst_start") - epoch_micros(F.lag("burst_end").over(order))
        starts = F.when(away < gap, 0).otherwise(1)
        return (
            parts.withColumn("starts", starts)
            .withColumn("burst", F.sum("starts").over(order))
            .groupBy("customer_id", *within, "burst")
            .agg(F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("orders").alias("orders"))
        )

    return joined(joined(parts, "stretch")).select("customer_id", "burst_start", "burst_end", "orders")
