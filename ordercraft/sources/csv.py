"""CSV stages and exports whose text values survive a round trip.

Quotes are escaped by doubling, no value is trimmed, null is an empty field
and an empty text is a quoted empty field, and fields may hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

STAGE_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Spark reads a quoted empty field as its empty value, and an empty value equal
# to the null value becomes null; reading quoted empties as this control
# character and mapping it back keeps empty text apart from null.
_EMPTY_MARK = "\u0001"
EXPORT_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"
#: Fields may hold line breaks, so one task reads a whole file; this keeps files small.
ROWS_PER_FILE = 250_000


def csv_options(timestamp_format: str = STAGE_TIMESTAMP) -> dict[str, str]:
    return {
        "header": "true",
        "encoding": "UTF-8",
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": timestamp_format,
        "timestampFormat": timestamp_format,
        "dateFormat": "yyyy-MM-dd",
        "multiLine": "true",
        "lineSep": "\n",
        "maxRecordsPerFile": str(ROWS_PER_FILE),
    }


def read_options(timestamp_format: str = STAGE_TIMESTAMP) -> dict[str, str]:
    opts = csv_options(timestamp_format)
    opts["emptyValue"] = _EMPTY_MARK
    del opts["lineSep"], opts["maxRecordsPerFile"]
    return opts


def restore_empty_text(df: DataFrame) -> DataFrame:
    """Turn the quoted-empty marker of ``read_options`` back into empty text."""
    cols = [
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, timestamp_format: str = STAGE_TIMESTAMP, mode: str = "overwrite") -> None:
    """Write ``df`` as UTF-8 CSV with a header row (a folder of part files)."""
    df.write.mode(mode).options(**csv_options(timestamp_format)).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, timestamp_format: str = STAGE_TIMESTAMP
) -> DataFrame:
    """Read CSV written by ``write_csv`` with a declared schema (keys stay text)."""
    return restore_empty_text(spark.read.schema(schema).options(**read_options(timestamp_format)).csv(path))
