"""Texts that differ by at most one typed character."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Groups of up to this many texts are compared pair by pair, larger ones through shortened forms.
FEW = 256


def fold_case(column: str) -> Column:
    """``column`` with A-Z in lower case and all other characters as they are."""
    return F.translate(column, CAPITALS, SMALL)


def _shortened(text: str) -> Column:
    """Hashes of a text and of what is left when any one of its characters is removed."""
    left, right = F.substring(text, F.lit(1), F.col("_at")), F.substring(text, F.col("_at") + 2, F.length(text))
    return F.xxhash64(F.concat(left, right))


def _signatures(texts: DataFrame, text: str) -> DataFrame:
    places = texts.withColumn("_at", F.explode(F.sequence(F.lit(0), F.length(text))))
    return places.withColumn("_signature", _shortened(text)).drop("_at")


def within_one_edit(left: DataFrame, right: DataFrame, text: str, other: str, within: Sequence[str] = ()) -> DataFrame:
    """All pairs of ``left`` and ``right`` rows whose texts are equal or one edit apart.

    An edit inserts, removes or replaces one character.  Two such texts are
    equal once a character is removed from one or both, so rows meet only on
    these shortened forms, and on the columns ``within`` which both have.  Both
    tables must be free of repeated rows; their columns must differ otherwise.
    """
    columns = [*within, *(c for c in left.columns if c not in within), *(c for c in right.columns if c not in within)]
    met = _signatures(left, text).join(_signatures(right, other), [*within, "_signature"])
    return met.where(F.levenshtein(text, other, 1) >= 0).select(*columns).distinct()


def one_edit_apart(texts: DataFrame, text: str, other: str, group: str) -> DataFrame:
    """All pairs of different texts of one group that are one edit apart, each in both orders.

    ``texts`` holds ``group`` and ``text`` without repeated rows.  A shortened
    form per character is many times the text itself, so only large groups,
    where comparing all pairs would take longer, are matched by them.
    """
    sized = texts.withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy(group)))
    few, many = (sized.where(kept).drop("_size") for kept in (F.col("_size") <= FEW, F.col("_size") > FEW))
    pairs = few.join(few.withColumnRenamed(text, other), group).where(F.levenshtein(text, other, 1) == 1)
    shortened = within_one_edit(many, many.withColumnRenamed(text, other), text, other, [group])
    return pairs.select(group, text, other).unionByName(shortened.where(F.col(text) != F.col(other)))
