import pytest

from ordercraft.sources.workbooks import conform_named_sheet


def test_named_sheet_aliases_and_clashes(spark):
    # Made-up sheet with both customer spellings and an unused column.
    df = spark.createDataFrame(
        [("1", "A", None, "x", "2024-01-01"), ("2", None, "B", "y", None)],
        "`Order ID` string, `Customer ID` string, Customer string, Notes string, `Order Date` string",
    )
    out = conform_named_sheet(df)
    assert out.columns == ["order_id", "customer_id", "employee_id", "order_date", "shipped_date", "ship_name"]
    rows = [tuple(r) for r in out.orderBy("order_id").collect()]
    assert rows == [("1", "A", None, "2024-01-01", None, None), ("2", "B", None, None, None, None)]


def test_named_sheet_without_customer_raises(spark):
    df = spark.createDataFrame([("1", "z")], "`Order ID` string, Client string")
    with pytest.raises(ValueError, match="Client"):
        conform_named_sheet(df)
