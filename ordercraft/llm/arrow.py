"""Small helpers shared by the corpus jobs that run Python on Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordercraft.session import checkpoint_dir


def batches(rows: Iterable[tuple], schema: str | StructType, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Pack row tuples into Arrow batches of at most ``size`` rows of a ``schema``, as DDL if its types are simple."""
    arrow = to_arrow_schema(_struct(schema) if isinstance(schema, str) else schema)
    buffer: list[tuple] = []
    for row in rows:
        buffer.append(row)
        if len(buffer) >= size:
            yield _pack(buffer, arrow)
            buffer = []
    if buffer:
        yield _pack(buffer, arrow)
    pa.default_memory_pool().release_unused()  # workers live on between tasks


def _struct(ddl: str) -> StructType:
    """Parse ``name type, ...`` without a JVM, so that tasks can call it too."""
    simple = {"long": "bigint", "bigint": "bigint"}
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append({"name": name, "type": _JSON_TYPES[simple.get(kind, kind)], "nullable": True, "metadata": {}})
    return StructType.fromJson({"type": "struct", "fields": fields})


_JSON_TYPES = {
    "bigint": "long", "int": "integer", "double": "double", "string": "string", "binary": "binary",
    "boolean": "boolean",
}


def _pack(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
    )


_held: dict = {}


def held(key: Hashable, make: Callable[[], Any]) -> Any:
    """What a Python worker keeps between tasks, such as a model; it holds one such thing at a time."""
    if key not in _held:
        release()
        _held[key] = make()
    return _held[key]


def release() -> None:
    """Free what tasks of an earlier job left in this worker, which lives on."""
    _held.clear()


def single(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows of a batch one at a time, for rows so large that a list of them would double the memory."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the table read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its own tasks and not the steps before.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def discard(spark: SparkSession, folder: str) -> None:
    """Remove a table that this run has stored and no longer needs."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def numbered(docs: DataFrame, job: str) -> tuple[DataFrame, str]:
    """The rows of ``docs``, stored with a number of their own, as ids may be null or repeat, and its column's name.

    The name is one that ``docs`` does not have.
    """
    taken, name = {c.lower() for c in docs.columns}, "_row"
    while name in taken:
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), fresh_dir(docs.sparkSession, job)), name
