"""Choosing the recommender's settings by their error on ratings kept for validation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.ranking import dense_index
from plover.operators.stored import stored
from plover.plans.ratings import split_bucket, validate_ratings
from plover.sources.tables import read_table

RESULT = "rank int, reg double, n_scored bigint, validation_mse double, chosen boolean, test_mse double"


def recommender_tuning(
    raw: DataFrame, ranks: Sequence[int] = (5, 10, 20), regs: Sequence[float] = (0.01, 0.1, 0.3), max_iter: int = 10, seed: int = 11
) -> DataFrame:
    """One row per rank and regularisation with its validation error; the best one also has its test error.

    60 % of the ratings train, 20 % choose, and 20 % are only used to report the chosen
    setting's error. A rating's part depends on its user and item alone. Ratings of users or
    items that the training part lacks aren't scored. Of equal errors the first setting wins.
    """
    bucket = split_bucket(seed)
    part = F.when(bucket < 60, "train").when(bucket < 80, "validation").otherwise("test")
    ratings = validate_ratings(raw).good.select("user_id", "item_id", "rating", part.alias("part"))
    train = ratings.where("part = 'train'")
    numbered = ratings
    for name, short in (("user_id", "u"), ("item_id", "i")):
        ids = dense_index(train.select(name).distinct(), [F.asc(name)])
        numbered = numbered.join(ids.select(name, F.col("idx").cast("int").alias(short)), name)
    numbered = stored(numbered.select("u", "i", "rating", "part"))
    train, validation, test = (numbered.where(F.col("part") == p) for p in ("train", "validation", "test"))

    def error(model, rows: DataFrame):
        wrong = F.col("rating") - F.col("prediction").cast("double")
        return model.transform(rows).agg(F.count(F.lit(1)).alias("n"), F.avg(wrong * wrong).alias("mse")).first()

    found, best = [], None
    for rank, reg in product(ranks, regs):
        als = ALS(rank=rank, regParam=reg, maxIter=max_iter, seed=seed, userCol="u", itemCol="i", ratingCol="rating", coldStartStrategy="drop")
        model = als.fit(train)
        n, mse = error(model, validation)
        found.append([rank, reg, n, mse, False, None])
        if best is None or (mse is not None and (best[0] is None or mse < best[0])):
            best = mse, model, found[-1]
    best[2][4:] = True, error(best[1], test).mse
    return raw.sparkSession.createDataFrame([tuple(row) for row in found], RESULT)


def recommender_tuning_job(spark: SparkSession, folder: str) -> DataFrame:
    return recommender_tuning(read_table(spark, folder, "ratings"))
