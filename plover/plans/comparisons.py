"""Businesses compared with each other and with their own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.operators.overlap import top_overlaps
from plover.plans.reviews import REVIEW_CTE, valid_reviews
from plover.sources.tables import read_table


def businesses_reviewed_together(raw: DataFrame, n: int = 5, frequent: int | None = None) -> DataFrame:
    """For every business the ``n`` others whose reviewers overlap most with its own.

    ``similarity`` is the number of common reviewers divided by the number of users who
    reviewed at least one of the two. Every review row counts, whatever its stars. Users
    who reviewed ``frequent`` businesses or more don't list their pairs one by one (see
    ``operators.overlap``).
    """
    reviewers = raw.select(F.col("business_id").alias("owner"), F.col("user_id").alias("member")).distinct()
    best = top_overlaps(reviewers, n, jaccard=True, frequent=frequent)
    return best.select(
        F.col("owner").alias("business_id"), F.col("other").alias("other_id"), "rank", "n_shared", F.col("score").alias("similarity")
    )


def business_monthly_ratings(raw: DataFrame) -> DataFrame:
    """Valid reviews and mean stars per business and month (UTC), beside the mean up to that month.

    Reviews are summed per month before the running mean, so that a business with very many
    reviews brings one row a month to its window.
    """
    month = F.trunc(F.to_utc_timestamp("review_date", F.current_timezone()), "MM").alias("month")
    monthly = valid_reviews(raw).groupBy("business_id", month).agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("stars").alias("stars"))
    so_far = Window.partitionBy("business_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "business_id",
        "month",
        "n_reviews",
        (F.col("stars") / F.col("n_reviews")).alias("avg_stars"),
        (F.sum("stars").over(so_far) / F.sum("n_reviews").over(so_far)).alias("avg_to_date"),
    )


BUSINESSES_REVIEWED_TOGETHER_SQL = """
WITH seen AS (SELECT DISTINCT business_id AS b, user_id AS u FROM reviews),
sizes AS (SELECT b, count(*) AS n FROM seen GROUP BY b),
shared AS (SELECT x.b, y.b AS o, count(*) AS n_shared FROM seen x JOIN seen y ON x.u = y.u AND x.b <> y.b GROUP BY 1, 2)
SELECT s.b AS business_id, s.o AS other_id,
       (row_number() OVER (PARTITION BY s.b ORDER BY s.n_shared / (p.n + q.n - s.n_shared) DESC, s.o))::INTEGER AS rank,
       s.n_shared, s.n_shared / (p.n + q.n - s.n_shared) AS similarity
FROM shared s JOIN sizes p ON p.b = s.b JOIN sizes q ON q.b = s.o
QUALIFY rank <= 5
"""

BUSINESS_MONTHLY_RATINGS_SQL = f"""
WITH {REVIEW_CTE},
monthly AS (
  SELECT business_id, date_trunc('month', review_date)::DATE AS month, count(*) AS n, sum(stars) AS total
  FROM valid GROUP BY 1, 2
)
SELECT m.business_id, m.month, m.n AS n_reviews, m.total / m.n AS avg_stars,
       (SELECT sum(p.total) / sum(p.n) FROM monthly p WHERE p.business_id = m.business_id AND p.month <= m.month) AS avg_to_date
FROM monthly m
"""


def businesses_reviewed_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return businesses_reviewed_together(read_table(spark, folder, "reviews"))


def business_monthly_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return business_monthly_ratings(read_table(spark, folder, "reviews"))
