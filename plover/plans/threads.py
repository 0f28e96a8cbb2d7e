"""Posts and their replies put together into threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.network import forest_roots
from plover.plans.output import RunOutputs, materialize
from plover.plans.sentiment import POST_SENTIMENT_SQL, distinct_posts, post_sentiment
from plover.sources.tables import read_table


def replies_with_roots(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, root, steps) of every reply below a starting post, and (post_id) of those caught in reply loops.

    A post whose ``reply_to`` is no post of the table starts a thread itself.
    """
    known = posts.select(F.col("post_id").alias("parent"))
    replies = posts.select(F.col("post_id").alias("id"), F.col("reply_to").alias("parent")).join(known, "parent", "left_semi")
    replies = materialize(replies)
    placed = materialize(forest_roots(replies))
    return placed, replies.join(placed, "id", "left_anti").select(F.col("id").alias("post_id"))


def reply_threads(posts: DataFrame, lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per thread with a reply: size, depth, authors, latest post and mood; and the posts in loops.

    Repeated deliveries count once. ``n_authors`` counts different non-null handles.
    """
    once = materialize(distinct_posts(posts))
    placed, looped = replies_with_roots(once)
    starts = placed.select(F.col("root").alias("id"), "root", F.lit(0).cast("long").alias("steps")).distinct()
    members = placed.unionByName(starts).withColumnRenamed("id", "post_id")
    mood = post_sentiment(once.join(members, "post_id", "left_semi"), lexicon).select("post_id", "sentiment")
    told = members.join(once.select("post_id", "created_at", F.col("author.handle").alias("handle")), "post_id").join(mood, "post_id", "left")
    count = lambda label: F.count(F.when(F.col("sentiment") == label, 1))
    threads = told.groupBy(F.col("root").alias("thread_id")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.max("steps").cast("int").alias("depth"),
        F.count_distinct("handle").alias("n_authors"),
        F.max("created_at").alias("last_at"),
        count("NEGATIVE").alias("n_negative"),
        count("POSITIVE").alias("n_positive"),
    )
    return threads, looped


REPLY_THREADS_SQL = f"""
WITH RECURSIVE once AS (SELECT DISTINCT ON (post_id) * FROM posts),
above AS (SELECT p.post_id, q.post_id AS parent FROM once p LEFT JOIN once q ON q.post_id = p.reply_to),
thread AS (
  SELECT post_id AS thread_id, post_id, 0 AS depth FROM above WHERE parent IS NULL
  UNION ALL
  SELECT t.thread_id, a.post_id, t.depth + 1 FROM thread t JOIN above a ON a.parent = t.post_id
),
mood AS ({POST_SENTIMENT_SQL})
SELECT t.thread_id, count(*) AS n_posts, max(t.depth)::INTEGER AS depth, count(DISTINCT o.author.handle) AS n_authors,
       max(o.created_at) AS last_at, count(*) FILTER (m.sentiment = 'NEGATIVE') AS n_negative,
       count(*) FILTER (m.sentiment = 'POSITIVE') AS n_positive
FROM thread t JOIN once o USING (post_id) LEFT JOIN mood m USING (post_id)
GROUP BY t.thread_id HAVING count(*) > 1
"""


def reply_threads_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The threads; posts caught in reply loops are stored beside them."""
    threads, looped = reply_threads(read_table(spark, folder, "posts"), read_table(spark, folder, "lexicon"))
    looped.write.mode("overwrite").parquet(RunOutputs(spark, "reply_threads", out).path("posts_in_loops"))
    return threads
