"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.operators.stored import stored


def running_totals(df: DataFrame, group: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Replace each of ``columns`` by its total over the group's rows up to this one in ``order``.

    Rows of one group must differ in ``order``. They are cut into ranges, so that one huge
    group spreads over many tasks; each range adds the totals of the group's ranges before
    it, one row per group and range.
    """
    laid_out = df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id())
    laid_out = stored(laid_out)
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = laid_out.groupBy(*group, "_range").agg(*[F.sum(c).alias(c) for c in columns])
    totals = totals.select(*group, "_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in columns])
    here = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = laid_out.withColumns({c: F.sum(c).over(here) for c in columns}).join(totals, [*group, "_range"])
    return running.withColumns({c: F.col(c) + F.col(f"_{c}") for c in columns}).select(df.columns)
