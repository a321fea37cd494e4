"""Vector codes against a plain k-means in whole numbers."""

import hashlib

import numpy as np

from ordercraft.llm import queries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _plain(data, entries, rounds):
    """Codes, errors and codebooks by measuring every part against every entry."""
    kept = sorted((i, v) for i, v in data if v and all(x is not None and np.isfinite(x) for x in v))
    parts = np.split(np.floor(np.array([v for _, v in kept], np.float32).astype(float) * 1024).astype(int), 4, 1)
    books = [p[:entries].copy() for p in parts]
    for turn in range(rounds + 1):
        away = [((p[:, None] - b) ** 2).sum(2) for p, b in zip(parts, books, strict=True)]
        nearest = [a.argmin(1) for a in away]
        for part, book, own in zip(parts, books, nearest, strict=True):
            for j in set(own) if turn < rounds else ():
                members = part[own == j]
                book[j] = members.sum(0) // len(members)
    error = sum(a.min(1) for a in away)
    return {i: (bytes(c), int(e)) for (i, _), c, e in zip(kept, np.stack(nearest, 1).tolist(), error, strict=True)}, books


def _vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 12))
    data = [(i, (centres[i % 40] + rng.normal(scale=0.2, size=12)).tolist()) for i in range(900)]
    data += [(900 + i, [0.5] * 12) for i in range(60)]  # equal vectors, so equal entries too
    return data + [(2000, None), (2001, []), (2002, [None, *[1.0] * 11]), (2003, [float("nan")] * 12), (2004, [float("inf")] * 12)]


def test_codes_equal_plain_search(spark, scratch_dir):
    data = _vectors()
    for entries, rounds in ((256, 4), (30, 7), (5, 2)):
        frame = spark.createDataFrame([(i, v, i % 3, "x") for i, v in data], SCHEMA).repartition(3)
        codes, books = vector_codes.compress(frame, f"{scratch_dir}/{entries}", entries=entries, rounds=rounds)
        want, plain = _plain(data, entries, rounds)
        assert np.array_equal(books, np.stack(plain))
        assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == want


def test_report_sums_errors_by_label(spark, scratch_dir):
    data = _vectors()
    labels = {i: None if i % 5 == 0 else i % 3 for i, _ in data}
    spark.createDataFrame([(i, v, labels[i], "x") for i, v in data], SCHEMA).write.parquet(f"{scratch_dir}/embeddings.parquet")
    want, books = _plain(data, 256, 4)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    by_label = {}
    for i, (_, error) in want.items():
        by_label[labels[i]] = by_label.get(labels[i], 0) + error
    got = {tuple(r) for r in queries.vector_codebook(spark, scratch_dir).collect()}
    assert got == {(i, c.hex(), e, by_label[labels[i]], digest) for i, (c, e) in want.items()}


def test_no_vectors(spark, scratch_dir):
    empty = spark.createDataFrame([(1, None, 1, "x")], SCHEMA)
    codes, _ = vector_codes.compress(empty, scratch_dir)
    assert codes.count() == 0


def test_few_bounds_suffice_once_entries_settle():
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(3000, 8)) * 1000).astype(np.int64)
    entries = rows[:200].copy()
    lists = vector_codes.search_all(rows, entries, 16)
    moved = np.ones(200, np.float32) * 2
    moved[:9] = 5000  # a few entries jump far away
    entries[:9] += 5000
    entries[9:, 0] += 1
    reached = vector_codes.search_again(rows, entries, moved * 2, lists)
    assert np.array_equal(lists.near[:, 0], ((rows[:, None] - entries) ** 2).sum(2).argmin(1))
    assert (reached < 16).mean() > 0.9
