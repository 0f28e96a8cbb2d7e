"""Top-k, per-group limits, dense numbering and one-row-per-key reduction.

All keep the ranking inside Spark: a global top-k plans as
``TakeOrderedAndProject`` (each task keeps only its k best rows), a
per-group limit as ``WindowGroupLimit`` before the window, and the
one-row-per-key pick as a hash aggregate of ``max(struct)`` with partial
aggregation, so a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.session import shared_folder


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (ties must be broken by ``order``)."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*order).limit(k)


def first_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                      rank_col: str | None = None) -> DataFrame:
    """Up to ``n`` rows per group, the first by ``order``; optionally numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def greatest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest, then the rest.

    Strings compare by code point (UTF-8 byte order) and nulls sort lowest,
    so the pick is deterministic whatever the row order.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in [*order, *rest]])
    return (
        df.groupBy(*key)
        .agg(F.max(packed).alias("_best"))
        .select(*key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c not in key])
    )


def dense_index(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Number every row from 0 in ``order`` without gathering rows in one task.

    Rows are range-partitioned and sorted, materialised once into the
    checkpoint folder so the partitioning is fixed, counted per partition,
    and given the running offset of the partitions before them. Only one
    count per partition reaches a window, so the numbering scales with the
    cluster rather than with one executor.
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_folder(df.sparkSession)
    laid_out = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    laid_out = laid_out.withColumn("_part", F.spark_partition_id())
    laid_out = laid_out.checkpoint(eager=True)
    local = Window.partitionBy("_part").orderBy(*order)
    numbered = laid_out.withColumn("_local", F.row_number().over(local) - 1)
    sizes = laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn("idx", (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
