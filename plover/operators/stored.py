"""Tables between the steps of an iterative job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plover.session import run_folder


def stored(frame: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps neither repeat the work before it nor carry its plan along, and joins know
    its size.
    """
    path = run_folder(frame.sparkSession, "steps")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
