from pyspark.sql import functions as F

from ordercraft.sources.history import history_statement, key_range_predicates, read_history
from ordercraft.sources.tables import read_raw


def test_key_ranges_cover_every_key_once(spark):
    df = spark.createDataFrame([(k,) for k in [None, -5, 0, 1, 2, 9, 10, 11, 99, 100, 101, 10**12]], "order_id bigint")
    for lo, hi, n in [(0, 100, 4), (1, 2, 8), (5, 5, 3), (None, None, 4), (0, 100, 1)]:
        preds = key_range_predicates("order_id", lo, hi, n)
        hits = [df.where(p).collect() for p in preds]
        keys = sorted((r.order_id for part in hits for r in part), key=lambda k: (k is None, k))
        assert keys == sorted((r.order_id for r in df.collect()), key=lambda k: (k is None, k))


def test_history_extract_reads_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = read_history(spark, folder)
    want = read_raw(spark, folder, "order_history").select(got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.agg(F.count_distinct("order_id")).first()[0] == got.count()


def test_statement_renames_the_database_columns(spark, data_dir):
    names = {"order_id": "OrderID", "customer_id": "CustomerID"}
    orders = read_history(spark, f"{data_dir}/sf0.001")
    orders.withColumnsRenamed(names).createOrReplaceTempView("database_orders")
    got = spark.sql(history_statement("database_orders", names))
    assert "OrderID AS order_id" in history_statement("database_orders", names)
    assert got.columns == orders.columns and got.exceptAll(orders).count() == 0
