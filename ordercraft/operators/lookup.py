"""Customer and employee name lookups on normalised keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.keys import normalize_key
from ordercraft.functions.names import full_name


def customer_lookup(customers: DataFrame) -> DataFrame:
    """One row per normalised customer key: ``customer_id, company_name``.

    Legacy copies of a key (a trailing blank, ``.0``) collide once normalised;
    the name of the row with the smallest raw key (binary order) is kept, so
    ``'ABC'`` beats ``'ABC '``.  Case is kept, so ``'abc'`` stays its own key.
    """
    keyed = customers.select(
        normalize_key("customer_id").alias("norm_key"), "customer_id", "company_name"
    ).where(F.col("norm_key").isNotNull())
    return keyed.groupBy("norm_key").agg(
        F.min_by("company_name", "customer_id").alias("company_name")
    ).withColumnRenamed("norm_key", "customer_id")


def customer_key_collisions(customers: DataFrame) -> DataFrame:
    """Dimension rows whose normalised key is shared with another row.

    ``kept`` marks the row whose name the lookup uses.
    """
    keyed = customers.select(
        normalize_key("customer_id").alias("norm_key"),
        F.col("customer_id").alias("raw_key"),
        "company_name",
    ).where(F.col("norm_key").isNotNull())
    shared = (
        keyed.groupBy("norm_key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("raw_key").alias("kept_key"))
        .where("n > 1")
    )
    return keyed.join(shared, "norm_key").select(
        "norm_key", "raw_key", "company_name", (F.col("raw_key") == F.col("kept_key")).alias("kept")
    )


def employee_lookup(staff: DataFrame) -> DataFrame:
    """One row per employee: ID as decimal text and ``first last`` full name."""
    return staff.select(
        F.col("employee_id").cast("string").alias("employee_id"),
        full_name("first_name", "last_name").alias("employee_name"),
    )


def add_names(
    orders: DataFrame,
    customers: DataFrame,
    staff: DataFrame,
    fallback: str | None = None,
) -> DataFrame:
    """Add ``company_name`` and ``employee_name`` by left joins on normalised keys.

    With ``fallback`` the named column fills a missing customer name (the
    workbook ship name).  Spark broadcasts a dimension below its size threshold;
    otherwise both sides shuffle and adaptive execution splits the hot
    customer's partition.
    """
    names = orders.join(customer_lookup(customers), "customer_id", "left")
    names = names.join(employee_lookup(staff), "employee_id", "left")
    if fallback is not None:
        names = names.withColumn("company_name", F.coalesce(F.col("company_name"), F.col(fallback)))
    return names
