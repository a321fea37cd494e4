"""Orders entered twice and customer keys mistyped, found by texts that are nearly equal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions.dates import day_of
from ordercraft.functions.keys import strip_space
from ordercraft.operators.edits import fold_case, one_edit_apart, within_one_edit


def customer_key_suggestions(unmatched: DataFrame, lookup: DataFrame) -> DataFrame:
    """Known customers at most one edit away from each unknown key; A-Z count as a-z."""
    unknown = unmatched.groupBy("customer_id").agg(F.sum("orders").alias("orders")).withColumn("typed", fold_case("customer_id"))
    known = lookup.select(F.col("customer_id").alias("suggested_id"), "company_name", fold_case("customer_id").alias("stored"))
    edits = F.when(F.col("typed") == F.col("stored"), 0).otherwise(1)
    return within_one_edit(unknown, known, "typed", "stored").select(
        "customer_id", "suggested_id", edits.alias("edits"), "company_name", "orders"
    )


def _with_others_near(orders: DataFrame, days: int) -> DataFrame:
    """The orders whose customer has another one at most ``days`` apart.

    Days are cut into stretches, so a very large customer is spread over many
    tasks.  An order near the edge of a stretch is looked at in both.
    """
    number, length = F.datediff("order_date", F.lit("1970-01-01")), 32 * (days + 1)
    touched = F.sequence(*(F.floor((number + away) / length) for away in (-days, days)))
    near = Window.partitionBy("customer", "stretch").orderBy(number).rangeBetween(-days, days)
    counted = orders.withColumn("stretch", F.explode(touched)).withColumn("near", F.count(F.lit(1)).over(near))
    return counted.where((F.col("near") > 1) & (F.col("stretch") == F.floor(number / length))).drop("stretch", "near")


def probable_double_orders(surviving: DataFrame, days: int = 3) -> DataFrame:
    """Orders that probably repeat an earlier one of the same customer under another ID.

    Customer keys must be equal but for the case of A-Z, order days at most
    ``days`` apart and ship names at most one edit apart.  Each order names the
    earlier one that it resembles most: equal name first, then fewest days,
    then smallest ID.

    Most orders have no other of their customer within these days and are left
    out first.  Names of the rest are compared once per customer and spelling.
    Orders are never paired: each stands under its own name and under the names close to it,
    and running minima over these lists give the earlier order to name.
    """
    orders = surviving.select(
        "order_id",
        fold_case("customer_id").alias("customer"),
        strip_space(F.col("ship_name")).alias("name"),
        "order_date",
    ).where("customer is not null and name != '' and order_date is not null")
    # Asking for the order ID only now lets all later steps read the same shuffled orders.
    orders = _with_others_near(orders, days).where("order_id is not null").withColumn("day", day_of("order_date"))
    close = one_edit_apart(orders.select("customer", "name").distinct(), "name", "listed", "customer")
    listed = orders.withColumns({"listed": F.col("name"), "own": F.lit(True)}).unionByName(
        orders.join(close, ["customer", "name"]).withColumn("own", F.lit(False))
    )
    own_id, other_id = F.when(F.col("own"), F.col("order_id")), F.when(~F.col("own"), F.col("order_id"))
    place = ["customer", "listed", "day"]
    # The same day: only orders before this one count.
    earlier = Window.partitionBy(*place).orderBy("order_date", "order_id").rowsBetween(Window.unboundedPreceding, -1)
    today = listed.withColumns({"same_0": F.min(own_id).over(earlier), "close_0": F.min(other_id).over(earlier)}).where("own")
    # Earlier days: the nearest one with an order counts, and there the smallest ID.
    by_day = listed.groupBy(*place).agg(F.min(own_id).alias("same_id"), F.min(other_id).alias("close_id"))
    number = F.datediff("day", F.lit("1970-01-01"))
    before = Window.partitionBy("customer", "listed").orderBy(number).rangeBetween(-days, -1)
    found = {}
    for kind in ("same", "close"):
        there = F.when(F.col(f"{kind}_id").isNotNull(), F.struct("day", F.col(f"{kind}_id").alias("id")))
        found[f"{kind}_before"] = F.last(there, ignorenulls=True).over(before)
    matched = today.join(by_day.withColumns(found).select(*place, *found), place)

    def choice(kind: str, same: bool):
        now, then = F.col(f"{kind}_0"), F.col(f"{kind}_before")
        return F.when(now.isNotNull(), F.struct(now.alias("id"), F.lit(0).alias("days"), F.lit(same).alias("same"))).when(
            then.isNotNull(), F.struct(then["id"].alias("id"), F.datediff("day", then["day"]).alias("days"), F.lit(same).alias("same"))
        )

    best = matched.select("order_id", F.coalesce(choice("same", True), choice("close", False)).alias("best"))
    return best.where("best is not null").select(
        "order_id", F.col("best.id").alias("repeats"), F.col("best.days").alias("days_apart"), F.col("best.same").alias("same_name")
    )
