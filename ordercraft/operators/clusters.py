"""Customer identity clusters: connected components of the customer dimension.

Two dimension rows are linked when their normalised keys are equal or their
trimmed company names are equal (and not null).  Every row is linked to a node
for its key and one for its name, so a name shared by many rows costs a link
per row and no pairs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.keys import normalize_key, strip_space
from ordercraft.operators.components import components
from ordercraft.session import checkpoint_dir


def identity_clusters(customers: DataFrame) -> DataFrame:
    """One row per dimension row: ``raw_key, norm_key, cluster_id, cluster_size``.

    ``cluster_id`` is the smallest raw key (binary order) of the component.
    """
    rows = customers.select(
        F.col("customer_id").alias("raw_key"),
        normalize_key("customer_id").alias("norm_key"),
        strip_space(F.col("company_name")).alias("_name"),
    )
    row = F.concat(F.lit("row "), "raw_key").alias("a")
    links = (
        rows.select(row, F.concat(F.lit("key "), "norm_key").alias("b"))
        .union(rows.select(row, F.concat(F.lit("name "), "_name").alias("b")))
        .union(rows.select(row, row.alias("b")))
    )
    folder = f"{checkpoint_dir(customers.sparkSession).rstrip('/')}/identity-clusters-{uuid.uuid4().hex}"
    roots = components(links, folder).where("node like 'row %'")
    placed = rows.join(roots, F.concat(F.lit("row "), "raw_key") == F.col("node"))
    clusters = placed.groupBy("root").agg(F.min("raw_key").alias("cluster_id"), F.count("*").alias("cluster_size"))
    return placed.join(clusters, "root").select("raw_key", "norm_key", "cluster_id", "cluster_size")
