"""Words whose use rises most from one hour to the next, over a stream of posts.

Each batch adds its own counts per hour and word to a table, in a folder named by the
batch. A batch that is repeated after a failure replaces its folder, so nothing counts
twice, and late posts simply add to their hour. The ranking is read from the table at any
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plover.functions.text import tokens
from plover.operators.ranking import first_n_per_group
from plover.sources.tables import SCHEMAS
from plover.streaming.board import stored_table
from plover.streaming.posts import dedup_stream, use_rocksdb_state

COUNTS = "hour_start timestamp, word string, n_posts bigint"


def word_counts(posts: DataFrame) -> DataFrame:
    """How many of the (different) posts of each hour hold each word."""
    words = posts.select(F.window("created_at", "1 hour").start.alias("hour_start"), F.explode(F.array_distinct(tokens(F.col("text")))).alias("word"))
    return words.groupBy("hour_start", "word").agg(F.count(F.lit(1)).alias("n_posts"))


def start_word_counts(
    spark: SparkSession, source: str, root: str, lang: str = "en", every: str | None = "60 seconds", files_per_batch: int | None = None
) -> StreamingQuery:
    """Count words over a folder of arriving post files until the query's ``stop()``.

    With ``every=None`` the query ends once it has read what is there. Started again with the
    same ``root`` it goes on where it stopped. Each post id counts once, however often it arrives.
    """
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(SCHEMAS["posts"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    posts = dedup_stream(reader.parquet(source).where(F.col("lang") == lang))

    def add(batch: DataFrame, number: int) -> None:
        word_counts(batch).write.mode("overwrite").parquet(f"{root}/counts/batch={number}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return posts.writeStream.option("checkpointLocation", f"{root}/checkpoint").trigger(**trigger).foreachBatch(add).start()


def trending_words(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each hour's ``n`` words with the largest rise over the hour before, from the counts so far.

    ``rise`` is the squared difference divided by the sum of both counts, so that neither rare
    nor everyday words lead by chance. Ties go to the smaller word.
    """
    counts = stored_table(spark, f"{root}/counts", COUNTS)
    if counts is None:
        counts = spark.createDataFrame([], COUNTS)
    counts = counts.groupBy("hour_start", "word").agg(F.sum("n_posts").alias("n_posts"))
    # A count is also sent to the next hour, which saves a join of the table with itself.
    as_before = F.struct((F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), F.lit(0).cast("bigint").alias("now"), F.col("n_posts").alias("before"))
    as_now = F.struct("hour_start", F.col("n_posts").alias("now"), F.lit(0).cast("bigint").alias("before"))
    both = counts.select("word", F.explode(F.array(as_now, as_before)).alias("c")).select("word", "c.*")
    both = both.groupBy("hour_start", "word").agg(F.sum("now").alias("n_posts"), F.sum("before").alias("n_before"))
    change = F.col("n_posts") - F.col("n_before")
    risen = both.where(change > 0).withColumn("rise", change * change / (F.col("n_posts") + F.col("n_before")))
    best = first_n_per_group(risen, ["hour_start"], [F.desc("rise"), F.asc("word")], n, "rank")
    return best.select("hour_start", "rank", "word", "n_posts", "n_before", "rise")


# The ranking of all English posts at once (DuckDB dialect).
TRENDING_WORDS_SQL = """
WITH once AS (SELECT DISTINCT ON (post_id) * FROM posts WHERE lang = 'en'),
w AS (SELECT date_trunc('hour', created_at) AS h, unnest(list_distinct(regexp_extract_all(lower(text), '[a-z0-9]+'))) AS word FROM once),
c AS (SELECT h, word, count(*) AS n FROM w GROUP BY ALL),
r AS (
  SELECT c.h AS hour_start, c.word, c.n AS n_posts, coalesce(b.n, 0) AS n_before, (n_posts - n_before) ** 2 / (n_posts + n_before) AS rise
  FROM c LEFT JOIN c b ON b.word = c.word AND b.h = c.h - INTERVAL 1 HOUR WHERE c.n > coalesce(b.n, 0)
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY rise DESC, word))::INTEGER AS rank, word, n_posts, n_before, rise
FROM r QUALIFY rank <= 10
"""
