"""Database tables read through Spark's JDBC source.

Dimensions are small tables read whole; large tables are read in parallel
key ranges (see ``sources.history``).  Timestamps are read without time
zone, so wall-clock values are never shifted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordercraft.sources.tables import CUSTOMER_REF, STAFF_REF


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    properties: dict[str, str] | None = None,
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` and cast it to ``schema``.

    ``columns`` maps schema column names to database column names when they
    differ (for example ``{"customer_id": "CustomerID"}``); absent schema
    columns are null.
    """
    names = columns or {}
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    df = spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()
    present = set(df.columns)
    out = []
    for f in schema.fields:
        src = names.get(f.name, f.name)
        col = F.col(src) if src in present else F.lit(None)
        out.append(col.cast(f.dataType).alias(f.name))
    return df.select(*out)


def read_customers(spark: SparkSession, url: str, table: str = "Customers", properties=None) -> DataFrame:
    return read_table(spark, url, table, CUSTOMER_REF, properties, {"customer_id": "CustomerID", "company_name": "CompanyName"})


def read_staff(spark: SparkSession, url: str, table: str = "Employees", properties=None) -> DataFrame:
    return read_table(
        spark, url, table, STAFF_REF, properties,
        {"employee_id": "EmployeeID", "first_name": "FirstName", "last_name": "LastName", "title": "Title", "hire_date": "HireDate"},
    )
