"""Order history extraction with the declared schema.

A database table is read as ``n`` contiguous ranges of its integer key, one
task per range.  The first range is open below (and takes null keys), the
last is open above, so no row is lost or read twice whatever the bounds.
A Parquet export of the table needs no ranges: Spark already splits the scan
by file and row group, and one scan reads every byte once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.sources.tables import ORDER_HISTORY, read_raw

HISTORY_COLUMNS = ("order_id", "customer_id", "employee_id", "order_date", "shipped_date")


def key_range_predicates(column: str, lo: int | None, hi: int | None, n: int) -> list[str]:
    """SQL predicates splitting ``column`` into at most ``n`` contiguous ranges."""
    if lo is None or hi is None or n <= 1 or hi <= lo:
        return ["1 = 1"]
    span = hi - lo + 1
    cuts = sorted({lo + (span * i) // n for i in range(1, n)} - {lo})
    if not cuts:
        return ["1 = 1"]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def history_statement(table: str, columns: dict[str, str] | None = None) -> str:
    """The statement that reads the order table, its columns renamed to ours.

    ``columns`` maps our names to the database's, for example
    ``{"order_id": "OrderID"}``; the others are taken to be the same.
    """
    names = columns or {}
    return f"SELECT {', '.join(f'{names.get(c, c)} AS {c}' for c in HISTORY_COLUMNS)} FROM {table}"


def read_history_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_ranges: int = 8,
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Read the order table of a database in ``num_ranges`` parallel key ranges.

    Timestamps are read without zone (``preferTimestampNTZ``) and columns are
    cast to the declared schema.  ``columns`` is that of ``history_statement``.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    statement = history_statement(table, columns)
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN(order_id) AS lo, MAX(order_id) AS hi FROM ({statement}) t", **props)
        .load()
        .first()
    )
    preds = key_range_predicates("order_id", bounds["lo"], bounds["hi"], num_ranges)
    df = spark.read.jdbc(url, f"({statement}) t", predicates=preds, properties=props)
    return _declared(df)


def _declared(df: DataFrame) -> DataFrame:
    types = {f.name: f.dataType for f in ORDER_HISTORY.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in HISTORY_COLUMNS])


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Parquet export of the order table: one parallel scan, declared types."""
    return _declared(read_raw(spark, folder, "order_history").select(*HISTORY_COLUMNS))
