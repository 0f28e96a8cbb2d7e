"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.session import run_folder


def stored(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table and read it back, so that later steps don't repeat the work before it."""
    path = f"{folder}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


# A graph with no more links than this fits one task, which saves all shuffles.
TASK_LINKS = 100_000


def components(links: DataFrame, folder: str | None = None) -> DataFrame:
    """(id, component) of every id in ``links`` (left, right); a component is named by its smallest id.

    Each round points every id to its smallest neighbour, follows the pointers to their
    ends by doubling, and goes on with the links between those ends. Hubs need no special
    care: neighbours are only ever reduced to a minimum.
    """
    folder = folder or run_folder(links.sparkSession, "components")
    high, low = F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low")
    links = stored(links.select(high, low).where("high > low").distinct(), folder, "links-0")
    small = links.count() <= TASK_LINKS
    kept = lambda frame, name: stored(frame, folder, name).coalesce(1) if small else stored(frame, folder, name)
    links = links.coalesce(1) if small else links
    steps: list[DataFrame] = []
    while not links.isEmpty():
        number = len(steps)
        points = kept(links.groupBy("high").agg(F.min("low").alias("low")), f"points-{number}-0")
        doubled = 0
        while True:
            doubled += 1
            onward = points.select(F.col("high").alias("low"), F.col("low").alias("end"))
            followed = points.join(onward, "low", "left").select("high", F.coalesce("end", "low").alias("low"), F.col("end").isNotNull().alias("moved"))
            followed = kept(followed, f"points-{number}-{doubled}")
            points = followed.drop("moved")
            if followed.where("moved").isEmpty():
                break
        steps.append(points)
        for side in ("high", "low"):
            ends = points.select(F.col("high").alias(side), F.col("low").alias("end"))
            links = links.join(ends, side, "left").withColumn(side, F.coalesce("end", side)).drop("end")
        links = links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
        links = kept(links.where("high > low").distinct(), f"links-{number + 1}")
    if not steps:
        return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
    # An id that a round pointed to its end moves on with that end in later rounds.
    named = steps[0]
    for points in steps[1:]:
        onward = points.select(F.col("high").alias("low"), F.col("low").alias("end"))
        named = named.join(onward, "low", "left").select("high", F.coalesce("end", "low").alias("low")).unionByName(points)
    named = named.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return named.unionByName(named.select(F.col("component").alias("id"), "component").distinct())
