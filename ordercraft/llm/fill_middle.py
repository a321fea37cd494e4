"""Rearrange texts so that a model learns to fill in the middle.

A text is cut at two line ends, drawn from a digest of its id, into prefix,
middle and suffix.  The middle moves to the end, behind a marker, after the
prefix and suffix (``psm``) or the suffix and prefix (``spm``).  ``restored``
undoes it.

The places where lines end are kept as a compressed set of byte offsets.  It has
a container per 65,536 offsets: an array of offsets, a bitmap, or runs of
neighbouring offsets, whichever is smallest.  Running totals tell which
container holds the end of a given line; the container finds it.

Null and empty texts, and those that contain a marker, stay as they are
(``plain``).  A null id is drawn for like an empty one; rows that repeat an id
are cut at the same draws.  An empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.arrow import batches

MARKERS = ("<P>", "<S>", "<M>")
_RESULT = "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, output string"


class ArrayContainer:
    """Up to a few thousand offsets, one by one."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class BitmapContainer:
    """One bit per possible offset."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << 16, np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")

    def select(self, rank: int) -> int:
        upto = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        word = int(np.searchsorted(upto, rank, "right"))
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        before = int(upto[word - 1]) if word else 0
        return word * 64 + int(np.flatnonzero(bits)[rank - before])


class RunContainer:
    """First offsets of runs, and how many offsets the runs before each hold."""

    def __init__(self, low: np.ndarray, firsts: np.ndarray):
        self.starts, self.before = low[firsts].astype(np.uint16), firsts.astype(np.uint16)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for rising offsets below 65,536."""
    firsts = np.concatenate(([0], np.flatnonzero(np.diff(low) != 1) + 1))
    if 4 * len(firsts) < min(2 * len(low), 8192):
        return RunContainer(low, firsts)
    return ArrayContainer(low) if 2 * len(low) <= 8192 else BitmapContainer(low)


class BoundarySet:
    """A set of offsets that finds its n-th smallest without listing the others."""

    def __init__(self, offsets: np.ndarray):
        self.blocks, starts = np.unique(offsets >> 16, return_index=True)
        self.before = np.append(starts, len(offsets))
        self.containers = [
            container(offsets[a:b] & 0xFFFF) for a, b in zip(self.before[:-1], self.before[1:], strict=True)
        ]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, rank: int) -> int:
        """The offset with ``rank`` smaller ones before it."""
        at = int(np.searchsorted(self.before, rank, "right")) - 1
        return (int(self.blocks[at]) << 16) + self.containers[at].select(rank - int(self.before[at]))


def line_ends(text: bytes) -> BoundarySet:
    """Where the lines of a UTF-8 text end; the last line may lack a line feed."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    if text and not text.endswith(b"\n"):
        ends = np.append(ends, len(text))
    return BoundarySet(ends)


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that depend on seed and id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest, ">u4", 4).tolist()


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, markers: tuple[str, str, str] = MARKERS
) -> DataFrame:
    """``doc_id, n_lines, form, prefix_chars, middle_chars, output`` of every row of ``docs``.

    ``percent`` of the texts are rearranged, and of these ``spm_percent`` with
    the suffix first.  ``markers`` stand before prefix, suffix and middle.
    Lengths are in characters, and null where ``form`` is ``plain``.
    """
    before_prefix, before_suffix, before_middle = signs = [m.encode() for m in markers]

    def arrange(doc_id: int | None, text: bytes) -> tuple:
        ends = line_ends(text)
        first, second, use, order = _draws(seed, doc_id)
        if not text or use % 100 >= percent or any(m in text for m in signs):
            return doc_id, len(ends), "plain", None, None, text
        ranks = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
        a, b = (ends.select(r - 1) if r else 0 for r in ranks)
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < spm_percent:
            form, parts = "spm", (before_suffix, suffix, before_prefix, prefix, before_middle, middle)
        else:
            form, parts = "psm", (before_prefix, prefix, before_suffix, suffix, before_middle, middle)
        return doc_id, len(ends), form, len(prefix.decode()), len(middle.decode()), b"".join(parts)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            arrange(doc_id.as_py(), text.as_py() or b"")
            for batch in parts
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True)
        )
        yield from batches(rows, _RESULT, 64)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, _RESULT)


def restored(output: Column | str, form: Column | str, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text of an ``output``, given its ``form``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(map(re.escape, markers)), -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(first, middle, second))
        .otherwise(F.concat(second, middle, first))
    )
