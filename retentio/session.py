"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings every job here relies on (UTC days, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is the shared, fault-tolerant folder the deployment
    names.  Only when the session has none (a local test run) is a fresh
    local folder created and registered.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rsplit("/", 1)[0] if _is_spark_uuid_leaf(root) else root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = tempfile.mkdtemp(prefix="retentio-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def _is_spark_uuid_leaf(path: str) -> bool:
    leaf = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(leaf)
        return True
    except ValueError:
        return False


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "retentio", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder for one run."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
