"""Nearly equal texts against plain comparison of all pairs, on made-up names and keys."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ordercraft import jobs
from ordercraft.operators import edits, mistyped
from ordercraft.operators.mistyped import customer_key_suggestions, probable_double_orders
from ordercraft.plans import consolidate as C
from ordercraft.sources.tables import load_feeds

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _near(a, b):
    """Whether one edit at most turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[at:] == b[at + 1 :] or len(a) == len(b) and a[at + 1 :] == b[at + 1 :])


def _doubles(orders):
    orders = [(i, c.translate(SMALL), n.strip(), p) for i, c, n, p in orders if i and c and n and n.strip() and p]
    found = {}
    for i, c, n, p in orders:
        options = [
            (n != m, (p.date() - q.date()).days, j)
            for j, d, m, q in orders
            if c == d and (q, j) < (p, i) and (p.date() - q.date()).days <= 3 and _near(n, m)
        ]
        if options:
            other, days, j = min(options)
            found[i] = j, days, not other
    return found


def _check(surviving):
    rows = surviving.select("order_id", "customer_id", "ship_name", "order_date").collect()
    got = {r.order_id: (r.repeats, r.days_apart, r.same_name) for r in probable_double_orders(surviving).collect()}
    assert got == _doubles(map(tuple, rows))
    return got


def test_double_orders_equal_all_pairs(spark):
    rng = random.Random(6)
    names = ["Dock Nine", "Dock Nin", "Dock Nime", "dock Nine", "Quai Été", "Quai Ete", "X", "Y", " Dock Nine ", "", None, "Dokc Nine"]
    orders = [
        (str(i) if i % 40 else None, rng.choice(["K1", "k1", "K2", "É", "é", None]), rng.choice(names),
         dt.datetime(2026, 1, rng.randint(1, 28), rng.choice([0, 0, 0, 13])) if i % 30 else None)
        for i in range(1, 500)
    ]
    got = _check(spark.createDataFrame(orders, "order_id string, customer_id string, ship_name string, order_date timestamp_ntz"))
    assert {same for _, _, same in got.values()} == {True, False} and len(got) > 100


def test_small_and_large_groups_of_names_are_matched_alike(spark, monkeypatch):
    rng = random.Random(3)
    # Made-up names: one group is larger than the number compared pair by pair.
    groups = {"few": 9, "many": 60}
    texts = {(g, "".join(rng.choices("abé", k=rng.randint(1, 5)))) for g, n in groups.items() for _ in range(n)}
    monkeypatch.setattr(edits, "FEW", 12)
    shortened, plain = [], edits.within_one_edit
    monkeypatch.setattr(edits, "within_one_edit", lambda left, *rest: shortened.extend(left.collect()) or plain(left, *rest))
    got = edits.one_edit_apart(spark.createDataFrame(sorted(texts), "g string, a string"), "a", "b", "g").collect()
    assert sorted(map(tuple, got)) == sorted((g, a, b) for g, a in texts for h, b in texts if g == h and a != b and _near(a, b))
    assert {g for g, _ in shortened} == {"many"}


def test_only_names_of_orders_close_in_time_are_compared(spark, monkeypatch):
    # Made-up orders: one customer orders every fourth day, the other twice around each new month.
    start, compared = dt.datetime(2025, 1, 1), []
    orders = [(f"a{i}", "K1", f"Dock {i}", start + dt.timedelta(days=4 * i)) for i in range(200)]
    orders += [(f"b{i}{j}", "K2", f"Quai {i}", start + dt.timedelta(days=31 * i + 3 * j)) for i in range(40) for j in (0, 1)]

    def one_edit_apart(texts, *columns):
        compared.extend(texts.collect())
        return edits.one_edit_apart(texts, *columns)

    monkeypatch.setattr(mistyped, "one_edit_apart", one_edit_apart)
    got = _check(spark.createDataFrame(orders, "order_id string, customer_id string, ship_name string, order_date timestamp_ntz"))
    assert got == {f"b{i}1": (f"b{i}0", 3, True) for i in range(40)}
    assert sorted(map(tuple, compared)) == sorted(("k2", f"Quai {i}") for i in range(40))


@pytest.mark.parametrize("folder", ["odd"])
def test_double_orders_of_stored_tables(spark, data_dir, folder):
    surviving = C.surviving_rows(load_feeds(spark, f"{data_dir}/{folder}"), ship_names=True)
    _check(surviving.where(F.col("order_date") >= F.lit("2026-01-01").cast("timestamp_ntz")))
    assert jobs.probable_double_orders(spark, f"{data_dir}/{folder}").columns == ["order_id", "repeats", "days_apart", "same_name"]


def test_suggestions_equal_all_pairs(spark):
    known = ["ABC12", "abc12", "ABC1", "ABD12", "BAC12", "XABC12", "ÉBC12", "A", "B", "日本1", "aaa"]
    unknown = ["ABC2", "ABC12 x", "AbC12", "ébc12", "C", "日1", "aa", "aaaa", "ZZZZ"]
    lookup = spark.createDataFrame([(k, None if k == "A" else f"name of {k}") for k in known], "customer_id string, company_name string")
    unmatched = spark.createDataFrame([(s, k, n + 1) for n, k in enumerate(unknown) for s in ("db", "sheet")], "source string, customer_id string, orders long")
    got = {tuple(r) for r in customer_key_suggestions(unmatched, lookup).collect()}
    assert got == {
        (u, k, int(u.translate(SMALL) != k.translate(SMALL)), None if k == "A" else f"name of {k}", 2 * n + 2)
        for n, u in enumerate(unknown)
        for k in known
        if _near(u.translate(SMALL), k.translate(SMALL))
    }
