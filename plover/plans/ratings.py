"""Ratings jobs: validation, a reproducible split, ALS factorisation, held-out
error, recommendations, an item-mean baseline and movie statistics.

The split hashes ``seed:user:item`` with MD5, so a row's side depends only on
its pair and never on partitioning. ALS needs 32-bit ids, so users and items
are renumbered densely (a distributed numbering, no single-task window) and
mapped back after prediction.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.validation import rating_ok
from plover.operators.products import best_products
from plover.operators.quarantine import Checked, split_valid
from plover.operators.ranking import dense_index, top_k
from plover.plans.output import RunOutputs
from plover.sources.tables import read_table

RATING_COLS = ["user_id", "item_id", "rating", "rated_at"]


def validate_ratings(raw: DataFrame) -> Checked:
    """Rows with a rating from 1 to 5; others set aside."""
    return split_valid(raw, rating_ok(F.col("rating")), good_cols=RATING_COLS, bad_cols=RATING_COLS,
                       reason=F.lit("rating missing or outside 1-5"))


def split_bucket(seed: int = 11):
    """The first 8 hex digits of md5('seed:user:item') mod 100."""
    key = F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"), F.col("item_id").cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") % 100


def split_side(seed: int = 11, train_pct: int = 60):
    """``'train'`` for the buckets below ``train_pct``."""
    return F.when(split_bucket(seed) < train_pct, F.lit("train")).otherwise(F.lit("test"))


def ratings_split(raw: DataFrame, seed: int = 11) -> DataFrame:
    return validate_ratings(raw).good.withColumn("side", split_side(seed))


class FittedRatings:
    """ALS fitted on the training side, with the dense id maps it needs."""

    def __init__(self, raw: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.01, seed: int = 11):
        split = ratings_split(raw, seed)
        self.train = split.where(F.col("side") == "train").drop("side")
        self.test = split.where(F.col("side") == "test").drop("side")
        self.users = dense_index(self.train.select("user_id").distinct(), [F.asc("user_id")]).select(
            "user_id", F.col("idx").cast("int").alias("u"))
        self.items = dense_index(self.train.select("item_id").distinct(), [F.asc("item_id")]).select(
            "item_id", F.col("idx").cast("int").alias("i"))
        indexed = self.train.join(self.users, "user_id").join(self.items, "item_id")
        als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="u", itemCol="i",
                  ratingCol="rating", coldStartStrategy="drop", nonnegative=False)
        self.model: ALSModel = als.fit(indexed)

    def scorable_test(self) -> DataFrame:
        """Test rows whose user and item both occur in train, with dense ids."""
        return self.test.join(self.users, "user_id").join(self.items, "item_id")

    def predictions(self) -> DataFrame:
        scored = self.model.transform(self.scorable_test())
        return scored.select("user_id", "item_id", "rating", F.col("prediction").cast("double").alias("prediction"))

    def factors(self) -> DataFrame:
        uf = self.model.userFactors.join(self.users, F.col("id") == F.col("u")).select(
            F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")
        itf = self.model.itemFactors.join(self.items, F.col("id") == F.col("i")).select(
            F.lit("item").alias("side"), F.col("item_id").alias("id"), "features")
        return uf.unionByName(itf).select("side", "id", F.col("features").cast("array<double>").alias("factors"))


def als_holdout_mse(raw: DataFrame) -> DataFrame:
    """Mean squared error on scorable test rows, with scored and dropped counts (one row)."""
    fitted = FittedRatings(raw)
    errors = fitted.predictions().select(((F.col("rating") - F.col("prediction")) ** 2).alias("se"))
    unseen = fitted.test.join(fitted.users, "user_id", "left").join(fitted.items, "item_id", "left").where(
        F.col("u").isNull() | F.col("i").isNull()
    ).select(F.lit(None).cast("double").alias("se"))
    return errors.unionByName(unseen).agg(
        F.avg("se").alias("mse"),
        F.count("se").cast("bigint").alias("n_scored"),
        F.count_if(F.col("se").isNull()).cast("bigint").alias("n_dropped"),
    )


def als_factors(raw: DataFrame) -> DataFrame:
    return FittedRatings(raw).factors()


def als_test_predictions(raw: DataFrame) -> DataFrame:
    return FittedRatings(raw).predictions()


def als_top_recommendations(raw: DataFrame, n: int = 10) -> DataFrame:
    """Per training user, the ``n`` best-predicted train items the user has no train row for.

    All users are compared with all items, in tiles; rated items are left out there, before
    the ranking, see ``operators.products``.
    """
    fitted = FittedRatings(raw)
    rated = fitted.train.select("user_id", "item_id").distinct().join(fitted.users, "user_id").join(fitted.items, "item_id")
    rated = rated.select(F.col("u").alias("left"), F.col("i").alias("right"))
    # Items are numbered in the order of their ids, so ties go to the smaller item_id.
    best = best_products(fitted.model.userFactors, fitted.model.itemFactors, rated, n)
    named = best.withColumnsRenamed({"left": "u", "right": "i"}).join(fitted.users, "u").join(fitted.items, "i")
    return named.select("user_id", "item_id", F.col("rank").cast("int"), F.col("score").cast("double").alias("prediction"))


def item_mean_baseline_mse(raw: DataFrame, seed: int = 11) -> DataFrame:
    """Error of predicting each item's mean training rating on the test side."""
    split = ratings_split(raw, seed)
    means = split.where(F.col("side") == "train").groupBy("item_id").agg(F.avg("rating").alias("prediction"))
    test = split.where(F.col("side") == "test").join(means, "item_id", "left")
    return test.agg(
        F.avg(F.when(F.col("prediction").isNotNull(), (F.col("rating") - F.col("prediction")) ** 2)).alias("mse"),
        F.count("prediction").cast("bigint").alias("n_scored"),
        F.count_if(F.col("prediction").isNull()).cast("bigint").alias("n_dropped"),
    )


def _item_stats(raw: DataFrame) -> DataFrame:
    return validate_ratings(raw).good.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))


def most_rated_movies(raw: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Items with the most valid ratings, their mean, title and genres (null without a movie)."""
    stats = _item_stats(raw).withColumn("avg_rating", F.col("sum_rating") / F.col("n_ratings"))
    ranked = top_k(stats, [F.desc("n_ratings"), F.asc("item_id")], k)
    titles = movies.join(F.broadcast(ranked.select("item_id")), "item_id", "left_semi")
    return ranked.join(F.broadcast(titles), "item_id", "left").select(
        "item_id", "title", "genres", F.col("n_ratings").cast("bigint"), "avg_rating"
    ).orderBy(F.desc("n_ratings"), F.asc("item_id"))


def genre_names(genres):
    """Pipe-separated genres; ``(no genres listed)`` means none."""
    return F.filter(F.split(genres, r"\|"), lambda g: (g != "(no genres listed)") & (g != ""))


def genre_rating_stats(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid ratings and their mean per genre, counting an item in each of its genres.

    Ratings are reduced to one row per item before meeting the movies, so the
    popular items never skew the join.
    """
    per_item = _item_stats(raw)
    genres = movies.select("item_id", F.explode(genre_names(F.col("genres"))).alias("genre"))
    joined = per_item.join(genres, "item_id")
    return joined.groupBy("genre").agg(
        F.sum("n_ratings").cast("bigint").alias("n_ratings"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"),
    )


# Jobs over a folder of raw tables.


def validate_ratings_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid ratings; rejects and their count are stored for inspection."""
    outputs = RunOutputs(spark, "validate_ratings", out)
    checked = validate_ratings(read_table(spark, folder, "ratings"))
    checked.write_rejects(outputs.path("rejected_ratings"))
    rejected = spark.read.parquet(outputs.path("rejected_ratings"))
    rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).write.parquet(outputs.path("reject_counts"))
    return checked.good


def ratings_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_split(read_table(spark, folder, "ratings"))


def als_holdout_mse_job(spark: SparkSession, folder: str) -> DataFrame:
    return als_holdout_mse(read_table(spark, folder, "ratings"))


def als_factors_job(spark: SparkSession, folder: str) -> DataFrame:
    return als_factors(read_table(spark, folder, "ratings"))


def als_test_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    return als_test_predictions(read_table(spark, folder, "ratings"))


def als_top_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    return als_top_recommendations(read_table(spark, folder, "ratings"))


def item_mean_baseline_mse_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_mean_baseline_mse(read_table(spark, folder, "ratings"))


def most_rated_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    return most_rated_movies(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"))


def genre_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_rating_stats(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"))


# Reference SQL (DuckDB) over views ``ratings`` and ``movies``.
RATINGS_CTE = """
valid AS (SELECT user_id, item_id, rating, rated_at FROM ratings WHERE rating BETWEEN 1 AND 5),
split AS (
  SELECT *, CASE WHEN (('0x' || substr(md5('11:' || user_id::VARCHAR || ':' || item_id::VARCHAR), 1, 8))::BIGINT % 100) < 60
                 THEN 'train' ELSE 'test' END AS side
  FROM valid
)
"""

VALIDATE_RATINGS_SQL = f"WITH {RATINGS_CTE} SELECT * FROM valid"

RATINGS_SPLIT_SQL = f"WITH {RATINGS_CTE} SELECT * FROM split"

ITEM_MEAN_BASELINE_MSE_SQL = f"""
WITH {RATINGS_CTE},
means AS (SELECT item_id, avg(rating) AS m FROM split WHERE side = 'train' GROUP BY item_id),
t AS (SELECT s.rating, m.m FROM split s LEFT JOIN means m USING (item_id) WHERE s.side = 'test')
SELECT avg(CASE WHEN m IS NOT NULL THEN (rating - m) * (rating - m) END) AS mse,
       count(m) AS n_scored, count(*) FILTER (WHERE m IS NULL) AS n_dropped
FROM t
"""

MOST_RATED_MOVIES_SQL = f"""
WITH {RATINGS_CTE},
s AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM valid GROUP BY item_id
      ORDER BY n_ratings DESC, item_id LIMIT 10)
SELECT s.item_id, m.title, m.genres, s.n_ratings, s.avg_rating
FROM s LEFT JOIN movies m USING (item_id)
ORDER BY s.n_ratings DESC, s.item_id
"""

GENRE_RATING_STATS_SQL = f"""
WITH {RATINGS_CTE},
g AS (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT g.genre, count(*) AS n_ratings, avg(v.rating) AS avg_rating
FROM valid v JOIN g USING (item_id)
WHERE g.genre <> '(no genres listed)' AND g.genre <> ''
GROUP BY g.genre
"""
