"""Cleaning: delivery status, default names, undated orders dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.config import DEFAULT_LABELS, Labels
from ordercraft.functions.status import delivery_status
from ordercraft.sources.tables import FINAL_COLUMNS


def clean(merged: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Derive ``status``, fill missing names with labels, drop undated orders.

    Runs after deduplication, so an undated winning row still hides a dated
    losing one.  Applying it to its own output changes nothing.  No shuffle.
    """
    return merged.where(F.col("order_date").isNotNull()).select(
        "order_id",
        "customer_id",
        F.coalesce(F.col("company_name"), F.lit(labels.unknown_customer)).alias("company_name"),
        "employee_id",
        F.coalesce(F.col("employee_name"), F.lit(labels.unassigned_employee)).alias("employee_name"),
        "order_date",
        "shipped_date",
        "source",
        delivery_status("shipped_date", labels).alias("status"),
    ).select(*FINAL_COLUMNS)


def newest_first(df: DataFrame) -> DataFrame:
    """Publishing order: order_date descending, ties by order_id ascending.

    The one order without an ID (null) sorts after every text ID.
    """
    return df.orderBy(*publish_order())


def publish_order() -> list:
    """Sort keys of the publishing order."""
    return [F.desc_nulls_last("order_date"), F.asc_nulls_last("order_id")]
