"""Where a job run puts its outputs, and how results are handed back.

A job writes its required outputs (text reports, tables, rejected rows)
under one folder per run. The result DataFrame it returns is checkpointed
to the shared folder first, so the writes and the caller reuse one
computation instead of re-running the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plover.session import run_folder, shared_folder


class RunOutputs:
    """Output folder of one job run: ``<shared>/plover-runs/<job>-<id>`` unless given."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = (root or run_folder(spark, job)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute once into the shared checkpoint folder and cut the lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
