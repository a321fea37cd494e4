import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ordercraft.functions import full_name, normalize_key, parse_timestamp, percent
from ordercraft.operators.reports import customer_activity_span
from ordercraft.sources.tables import FINAL


def _one_col(spark, values, dtype=StringType()):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("v", dtype)]))


def test_normalize_key_text(spark):
    cases = {
        "42.0": "42",
        " 42 ": "42",
        "\t42 ": "42",
        "1.05": "1.05",
        "10.00": "10",
        "007": "007",
        "abc ": "abc",
        "ABC": "ABC",
        "N/A": None,
        " #N/A ": None,
        "nan": None,
        "": None,
        "   ": None,
        ".0": None,
        "TOTAL": "TOTAL",
        "42.0 ": "42",
        None: None,
    }
    df = _one_col(spark, list(cases))
    got = {r["v"]: r["k"] for r in df.select("v", normalize_key("v").alias("k")).collect()}
    assert got == cases


def test_normalize_key_anywhere(spark):
    df = _one_col(spark, ["1.05", "10.00", " 42.0 "])
    got = [r[0] for r in df.select(normalize_key("v", anywhere=True)).collect()]
    assert got == ["15", "100", "42"]


def test_normalize_key_doubles(spark):
    df = _one_col(spark, [1e7, float("nan"), 42.0, None], DoubleType())
    got = [r[0] for r in df.select(normalize_key("v", DoubleType())).collect()]
    assert got == ["10000000", None, "42", None]


def test_parse_timestamp(spark):
    cases = {
        "2024-01-05": dt.datetime(2024, 1, 5),
        "2024-01-05 10:00:00": dt.datetime(2024, 1, 5, 10),
        "2024-01-05T10:32:07": dt.datetime(2024, 1, 5, 10, 32, 7),
        " 2024-01-05 ": dt.datetime(2024, 1, 5),
        "1/5/2024": dt.datetime(2024, 1, 5),
        "8/14/2025": dt.datetime(2025, 8, 14),
        "12/31/2025": dt.datetime(2025, 12, 31),
        "2024-02-30": None,
        "2026-02-29": None,
        "2024-02-29": dt.datetime(2024, 2, 29),
        "31/12/2025": None,
        "38732": None,
        "45883": None,
        "now": None,
        "pending": None,
        "TBD": None,
        "N/A": None,
        "": None,
        "2024-1-5": None,
        "2024-01-05 25:00:00": None,
        "2024-01-05 10:00": None,
        None: None,
    }
    df = _one_col(spark, list(cases))
    got = {r["v"]: r["t"] for r in df.select("v", parse_timestamp("v").alias("t")).collect()}
    assert got == cases
    assert df.select(parse_timestamp("v")).schema[0].dataType.typeName() == "timestamp_ntz"


def test_parse_timestamp_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        # 02:30 on this day does not exist in Paris; the wall clock must stay.
        df = _one_col(spark, ["2025-03-30 02:30:00"])
        assert df.select(parse_timestamp("v")).first()[0] == dt.datetime(2025, 3, 30, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_full_name_and_percent(spark):
    df = spark.createDataFrame([(" Ada", "Stone", 1, 4), ("Ben", None, 0, 0)], "f string, l string, a int, b int")
    rows = df.select(full_name("f", "l").alias("n"), percent("a", "b").alias("p")).collect()
    assert rows[0]["n"] == " Ada Stone" and rows[0]["p"] == 25.0
    assert rows[1]["n"] is None and rows[1]["p"] == 0.0
    assert df.select(F.lit(1)).count() == 2


def test_latest_name_does_not_depend_on_summer_time(spark):
    # Made-up orders in the hour that Paris clocks skip.
    rows = [("1", "C", "Early", "2025-03-30 02:45:00"), ("2", "C", "Late", "2025-03-30 03:15:00")]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, company_name string, t string")
    orders = orders.withColumn("order_date", F.col("t").cast("timestamp_ntz"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        assert customer_activity_span(orders).first().company_name == "Late"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_customer_spans_are_counted_without_sorting_all_orders(spark):
    orders = spark.createDataFrame([], FINAL)
    plan = customer_activity_span(orders)._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and not any("SortAggregate" in line and "count" in line for line in plan.splitlines())
