"""Session settings and the shared work folder.

Jobs that persist intermediate tables, stream checkpoints or sink output
place them under the folder the cluster names in ``spark.checkpoint.dir``.
Only in a local session without that setting is a fresh temporary folder taken
and registered as the checkpoint folder; a cluster must name one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on: adaptive execution re-plans joins and partition
# counts from measured sizes, and UTC keeps timestamp arithmetic stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "plover") -> SparkSession:
    """A session for local runs and tests; clusters bring their own."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, set up locally when it is unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="plover-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job's outputs, under the shared folder."""
    return f"{shared_folder(spark)}/plover-runs/{job}-{uuid.uuid4().hex[:12]}"


__all__ = ["RECOMMENDED_CONF", "build_session", "shared_folder", "run_folder"]
