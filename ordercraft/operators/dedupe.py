"""Priority deduplication: one whole row per key, chosen by an explicit ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], rank_col: str = "_rank") -> DataFrame:
    """Keep the first row of each key group under ``order_by``; null keys form one group.

    The surviving row is taken whole.  Spark plans the ``rank == 1`` filter
    with a partial group limit before the shuffle, so a hot key (for example
    every row without an order ID) is cut to one row per map task before it
    is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)
