"""Cuts for fill-in-the-middle: the set of line ends, the parts and the way back."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordercraft.llm import fill_middle as M


@pytest.mark.parametrize(
    ("offsets", "kind"),
    [
        (np.array([3, 70, 65_535, 65_536, 400_000]), M.ArrayContainer),
        (np.arange(5, 50_000), M.RunContainer),
        (np.flatnonzero(np.random.default_rng(1).random(200_000) < 0.4), M.BitmapContainer),
    ],
)
def test_every_member_is_found_by_rank(offsets, kind):
    found = M.BoundarySet(offsets)
    assert isinstance(found.containers[0], kind) and len(found) == len(offsets)
    some = range(0, len(offsets), max(1, len(offsets) // 500))
    assert [found.select(i) for i in some] == offsets[list(some)].tolist()
    assert found.select(len(offsets) - 1) == offsets[-1]


def _plain(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in M.MARKERS):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_at_line_ends_and_restored(spark):
    texts = ["a\nbé\n日本\n", "no line feed", "\n\n\n", "end\n\nx", None, "", "has <S> inside", "almost <S\n<P\n>", "\r\n \x1c\n", "y" * 70_000 + "\nz\n"]
    texts = [*texts * 6, "line\n" * 40_000, "\n" * 70_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, output string")
    found = M.fill_in_middle(docs).withColumn("back", M.restored("output", "form"))
    got = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert got == {i: (*_plain(i, t), t or "") for i, t in enumerate(texts)}
    assert {form for _, form, *_ in got.values()} == {"plain", "psm", "spm"}


def test_null_ids_shares_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nb"), (1, "c\nd")], "doc_id long, text string")
    first, second, _ = M.fill_in_middle(docs).collect()
    assert first == second and first.form != "plain"
    assert {r.form for r in M.fill_in_middle(docs, percent=0).collect()} == {"plain"}
    assert M.fill_in_middle(docs.where(F.lit(False))).count() == 0
