"""Business ratings that allow for lenient and harsh reviewers and for few reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.stored import stored
from plover.plans.reviews import valid_reviews
from plover.sources.tables import read_table


def fair_business_ratings(raw: DataFrame, pull: float = 5.0, tolerance: float = 1e-5) -> DataFrame:
    """(business_id, n_reviews, avg_stars, fair_stars) of every business with a valid review.

    Stars are explained as the overall mean plus a score of the business plus a leniency of
    the reviewer. Both are pulled towards 0 as if by ``pull`` further reviews, so that few
    reviews move a business less. The scores minimise the squared errors plus ``pull`` times
    the squared scores and leniencies.

    Given the business scores the best leniencies are plain means, which leaves one linear
    system over the businesses. It is solved by conjugate gradients: a step sends the scores
    to the reviewers and back, two joins with partial aggregation. Each row of the system
    exceeds its other entries by ``slack``, so no score is off by more than the largest
    residual / slack; the steps end once that is within ``tolerance`` stars.
    """
    reviews = valid_reviews(raw)
    mean = reviews.agg(F.avg("stars")).first()[0] or 0.0
    links = reviews.groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars"))
    links = stored(links)

    above = F.sum("stars") - mean * F.sum("n")
    weight = F.sum("n") + pull
    users = links.groupBy("user_id").agg((above / weight).alias("lenient"), (F.sum("n") / weight).alias("trust"))
    start = links.join(users, "user_id").groupBy("business_id").agg(
        F.sum("n").alias("n_reviews"),
        F.sum("stars").alias("stars"),
        weight.alias("weight"),
        (above - F.sum(F.col("n") * F.col("lenient"))).alias("residual"),
        (weight - F.sum(F.col("n") * F.col("trust"))).alias("slack"),
    )
    state = stored(start.withColumns({"score": F.lit(0.0), "direction": F.col("residual") / F.col("weight")}))

    size = F.sum(F.col("residual") * F.col("residual") / F.col("weight")).alias("size")
    worst = F.max(F.abs("residual") / F.col("slack")).alias("worst")
    now = state.agg(size, worst).first()
    while now.worst is not None and now.worst > tolerance:
        sent = links.join(state.select("business_id", "direction"), "business_id")
        sent = sent.groupBy("user_id").agg((F.sum(F.col("n") * F.col("direction")) / weight).alias("part"))
        back = links.join(sent, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("part")).alias("back"))
        image = F.col("weight") * F.col("direction") - F.col("back")
        state = stored(state.join(back, "business_id").withColumn("image", image).drop("back"))
        length = now.size / state.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        state = state.withColumns({
            "score": F.col("score") + length * F.col("direction"),
            "residual": F.col("residual") - length * F.col("image"),
        }).drop("image")
        before, now = now, state.agg(size, worst).first()
        turn = F.col("residual") / F.col("weight") + now.size / before.size * F.col("direction")
        state = state.withColumn("direction", turn)
    return state.select(
        "business_id", "n_reviews", (F.col("stars") / F.col("n_reviews")).alias("avg_stars"), (mean + F.col("score")).alias("fair_stars")
    )


def fair_business_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return fair_business_ratings(read_table(spark, folder, "reviews"))
