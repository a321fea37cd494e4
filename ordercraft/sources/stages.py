"""Stage tables replaced as a whole: readers see the old table or the new one.

Each write goes to a new version folder ``<table>/v-<stamp>-<id>``; Spark's
job commit writes ``_SUCCESS`` there last.  Readers take the newest version
holding ``_SUCCESS``, so a run stopped half-way leaves the previous table in
force and a rerun simply commits a new version.  Old versions are kept;
removing them is left to the table's owner.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "v-"
_MARKER = "_SUCCESS"
#: Stages are written once and read a few times; Spark's default leaves them larger.
STAGE_COMPRESSION = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Committed version folders of ``table``, oldest first."""
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)):
                out.append(status.getPath().toString())
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def current_version(spark: SparkSession, table: str) -> str | None:
    versions = committed_versions(spark, table)
    return versions[-1] if versions else None


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``."""
    fs, p, _ = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def new_version_path(table: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{table.rstrip('/')}/{_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def write_stage(
    df: DataFrame,
    table: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
    path: str | None = None,
) -> str:
    """Write ``df`` as the new version of ``table``; returns the version folder.

    ``path`` is that folder if its name was needed before (see ``new_version_path``).
    """
    path = path or new_version_path(table)
    writer = df.write.format(fmt).mode("errorifexists")
    if fmt == "parquet":
        writer = writer.option("compression", STAGE_COMPRESSION)
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_stage(
    spark: SparkSession,
    table: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read the newest committed version of ``table``."""
    path = current_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed version of stage table {table}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(path)
