"""Identity clusters against a brute-force union-find; sketches within bounds."""

import os
from collections import Counter

from pyspark.sql import functions as F

from ordercraft.operators.clusters import identity_clusters
from ordercraft.operators.components import components
from ordercraft.operators.sketches import approx_distinct_customers_monthly, approx_top_customers
from ordercraft.plans.clean import clean
from ordercraft.plans.consolidate import consolidate
from ordercraft.sources.tables import CUSTOMER_REF, load_feeds, read_raw


def _brute_clusters(rows, norm):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for i, (ka, na) in enumerate(rows):
        for kb, nb in rows[i + 1 :]:
            if (norm[ka] is not None and norm[ka] == norm[kb]) or (na is not None and na.strip() == (nb or "").strip() and nb is not None):
                union(ka, kb)
    labels = {k: find(k) for k, _ in rows}
    sizes = Counter(labels.values())
    return {k: (labels[k], sizes[labels[k]]) for k in labels}


def test_identity_clusters_match_brute_force(spark):
    # Made-up dimension rows: collisions by key, by name, and a chain of both.
    rows = [
        ("A1", "Acme"), ("A1 ", "Old Acme"), ("B2", "Old Acme"), ("C3", " Old Acme "), ("D4", None),
        ("E5", None), ("F6", "Solo"), ("G7.0", "Gee"), ("G7", "Other"), ("H8", "Other"), ("i9", "Acme"),
    ]
    df = spark.createDataFrame(rows, CUSTOMER_REF)
    got = {r.raw_key: (r.cluster_id, r.cluster_size) for r in identity_clusters(df).collect()}
    norm = {r.raw_key: r.norm_key for r in identity_clusters(df).collect()}
    assert got == _brute_clusters(rows, norm)
    assert got["D4"] == ("D4", 1) and got["A1"] == ("A1", 5)


def test_identity_clusters_on_dimension(spark, data_dir):
    df = read_raw(spark, f"{data_dir}/odd", "customer_ref")
    rows = [(r.customer_id, r.company_name) for r in df.collect()]
    out = identity_clusters(df).collect()
    norm = {r.raw_key: r.norm_key for r in out}
    assert {r.raw_key: (r.cluster_id, r.cluster_size) for r in out} == _brute_clusters(rows, norm)


def test_sketches_within_bounds(spark, data_dir):
    final = clean(consolidate(load_feeds(spark, f"{data_dir}/sf0.01"))).cache()
    exact = {
        r.m: r.n
        for r in final.where(F.col("customer_id").isNotNull())
        .groupBy(F.last_day("order_date").alias("m"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    est = {r.month_end: r.est_customers for r in approx_distinct_customers_monthly(final).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    n = final.count()
    counts = {r.company_name: r["count"] for r in final.groupBy("company_name").count().collect()}
    heavy = {r.company_name: r.est_volume for r in approx_top_customers(final).collect()}
    assert all(name in heavy for name, c in counts.items() if c >= 0.01 * n)
    assert all(counts[name] >= 0.005 * n for name in heavy)
    assert all(abs(heavy[name] - counts[name]) <= 0.005 * n for name in heavy)


def test_long_chain_is_one_component(spark, scratch_dir):
    links = spark.createDataFrame([(i, i + 1) for i in range(400)], "a long, b long")
    rows = components(links, f"{scratch_dir}/rounds").collect()
    assert len(rows) == 401 and {r.root for r in rows} == {0}
    assert len(os.listdir(f"{scratch_dir}/rounds")) <= 16


def test_small_months_are_estimated_exactly(spark):
    made_up = spark.range(3000).select(
        F.expr("cast(id as string)").alias("customer_id"),
        F.expr("timestamp_ntz'1900-01-15 00:00:00' + make_ym_interval(0, cast(id % 200 as int))").alias("order_date"),
    )
    assert {r.est_customers for r in approx_distinct_customers_monthly(made_up).collect()} == {15.0}
