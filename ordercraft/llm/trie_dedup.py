"""Exact duplicates: compressed radix tries decide which copy of a text stays.

Texts are compared byte for byte after dropping white space.  Rows are dealt
out by length and content hash, and each partition inserts whole byte strings
into a Patricia trie whose terminal nodes keep the best owner: the row with
the most code points in its original text, then the smallest document id.  Rows
arrive sorted by length and hash, so the subtree of a key is complete, handed
on and released when the key changes: memory holds one subtree, not a
partition.  Copies within an Arrow batch are merged before the shuffle, which
turns a text that fills a third of the table into a few rows per task.

Null and empty texts are equal to each other and to texts of white space only.
Of rows that repeat both the id and the text, one counts as kept.  Null ids
come after all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.llm.arrow import batches, release

SPACE = b" \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]"
_LAST = 1 << 62
_PARTIAL = "size long, hash long, body binary, chars long, owner long, copies long"
_OWNERS = "text_sha256 string, keep_id long, group_size long"


class Trie:
    """Patricia trie over byte strings; a terminal keeps ``(rank, copies)``."""

    __slots__ = ("best", "children", "copies", "label")

    def __init__(self, label: bytes = b""):
        self.label, self.children, self.best, self.copies = label, {}, None, 0

    def insert(self, body: bytes, rank: tuple[int, int], copies: int) -> None:
        node, rest = self, body
        while rest:
            child = node.children.get(rest[0])
            if child is None:
                node.children[rest[0]] = child = Trie(rest)
            elif not rest.startswith(child.label):
                shared = len(commonprefix((rest, child.label)))
                upper = Trie(rest[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                node.children[rest[0]] = child = upper
            node, rest = child, rest[len(child.label) :]
        node.best = rank if node.best is None else min(node.best, rank)
        node.copies += copies

    def terminals(self) -> Iterator[tuple[bytes, tuple[int, int], int]]:
        """Every string held, with the rank of its owner and its number of copies."""
        stack = [(self, b"")]
        while stack:
            node, above = stack.pop()
            body = above + node.label
            if node.best is not None:
                yield body, node.best, node.copies
            stack += [(child, body) for child in node.children.values()]


def _merge_batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release()
    for batch in parts:
        best: dict[bytes, list] = {}
        for doc_id, chars, body in zip(*batch.columns, strict=True):
            rank = -(chars.as_py() or 0), _LAST if (i := doc_id.as_py()) is None else i
            bare = (body.as_py() or b"").translate(None, SPACE)
            if found := best.get(bare):
                found[:] = min(found[0], rank), found[1] + 1
            else:
                best[bare] = [rank, 1]
        yield from batches(
            (
                (len(b), int.from_bytes(hashlib.blake2b(b, digest_size=8).digest(), "little", signed=True), b, *rank, n)
                for b, (rank, n) in best.items()
            ),
            _PARTIAL,
            512,
        )


def _owners(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        key, subtree = None, Trie()
        for batch in parts:
            for size, content, body, chars, owner, copies in zip(*batch.columns, strict=True):
                if (now := (size.as_py(), content.as_py())) != key:
                    yield from subtree.terminals()
                    key, subtree = now, Trie()
                subtree.insert(body.as_py(), (chars.as_py(), owner.as_py()), copies.as_py())
        yield from subtree.terminals()

    yield from batches(
        ((hashlib.sha256(b).hexdigest(), None if rank[1] == _LAST else rank[1], n) for b, rank, n in rows()), _OWNERS
    )


def text_digest(text) -> F.Column:
    """SHA-256 of a text without its white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_PATTERN, "").cast("binary"), 256)


def owners(docs: DataFrame) -> DataFrame:
    """One row per distinct text: digest, id of the row that stays, number of copies."""
    partial = docs.select("doc_id", F.length("text").alias("chars"), F.col("text").cast("binary").alias("body"))
    dealt = partial.mapInArrow(_merge_batches, _PARTIAL).repartition("size", "hash")
    return dealt.sortWithinPartitions("size", "hash").mapInArrow(_owners, _OWNERS)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    rows = docs.select("doc_id", F.length("text").alias("_chars"), text_digest(F.col("text")).alias("text_sha256"))
    joined = rows.join(owners(docs), "text_sha256")
    # Rows that repeat an id within a group: the longest of them is the one that stays.  As one key, text and id are
    # dealt out anew; as two, the rows of a frequent text would all stay in the task where the join gathered them.
    turn = Window.partitionBy(F.struct("text_sha256", "doc_id")).orderBy(F.desc_nulls_last("_chars"))
    return joined.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(turn) == 1)).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns, whatever these are called."""
    kept = owners(docs).select(F.col("text_sha256").alias("of"), "keep_id")
    # All columns travel in one, so their names cannot clash with those used here.
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        text_digest(F.col("text")).alias("digest"),
        F.col("doc_id").alias("id"),
    )
    same = (F.col("digest") == F.col("of")) & F.col("id").eqNullSafe(F.col("keep_id"))
    turn = Window.partitionBy("digest", "id").orderBy(F.desc_nulls_last(F.length("row.text")))
    stay = rows.join(kept, same, "left_semi").withColumn("turn", F.row_number().over(turn))
    return stay.where("turn = 1").select("row.*")
