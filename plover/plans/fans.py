"""Rules of the form: who likes these movies mostly likes that one too."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.stored import stored
from plover.plans.ratings import validate_ratings
from plover.sources.tables import read_table


def movie_fan_rules(
    raw: DataFrame, least_rating: float = 4.0, confidence: float = 0.5, least_users: int = 15, least_share: float = 0.05
) -> DataFrame:
    """(liked, item_id, n_users, confidence, lift) of every rule from a set of items to one more.

    A user likes an item with any valid rating of at least ``least_rating``. A rule needs
    ``least_users`` users, and ``least_share`` of all users with a valid rating, who like all
    of its items; ``confidence`` is the least share of the set's fans who like the further
    item. ``liked`` joins the set's ids in ascending order by commas.

    Frequent sets come from FP-growth, which deals the items to tasks. One user's row holds
    distinct items only, at most the whole catalogue.
    """
    best = validate_ratings(raw).good.groupBy("user_id", "item_id").agg(F.max("rating").alias("rating"))
    baskets = stored(best.groupBy("user_id").agg(F.collect_set(F.when(F.col("rating") >= least_rating, F.col("item_id"))).alias("items")))
    n_users = baskets.count()
    # The tolerance keeps a share such as 0.05 * 300 from being rounded up to 16.
    least = max(least_users, math.ceil(least_share * n_users - 1e-9))
    # Half a user below the least count, so that no rounding of the share moves the limit.
    support = min(1.0, (least - 0.5) / max(n_users, 1))
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    return rules.select(
        F.array_join(F.array_sort("antecedent").cast("array<string>"), ",").alias("liked"),
        F.col("consequent")[0].alias("item_id"),
        F.round(F.col("support") * n_users).cast("bigint").alias("n_users"),
        "confidence",
        "lift",
    ).where(F.col("n_users") >= least)


def movie_fan_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_fan_rules(read_table(spark, folder, "ratings"))
