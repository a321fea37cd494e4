"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions of about 256 MB after coalescing, and scan splits of
    # the same size, keep tasks few enough on very large inputs.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It is the configured folder itself: Spark's own checkpoint path is a new
    random subfolder for every application, where a later session would not
    find saved tables and progress.  When the session names none and runs in
    local mode (tests, a laptop), a fresh folder is created for it; on a
    cluster the setting is required, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordercraft-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder for ``job``'s stage tables under the shared checkpoint folder.

    ``parts`` (for example the input folder) are hashed into the name so runs
    over different inputs never share tables while reruns over the same
    inputs do.
    """
    base = checkpoint_dir(spark).rstrip("/")
    tag = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12] if parts else "default"
    return f"{base}/ordercraft/{job}/{tag}"
