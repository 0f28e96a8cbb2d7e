"""A live board of how posts about each tracked phrase feel.

The stream runs until it is stopped and refreshes the board after every batch. A post
counts once per phrase, however often it is delivered: the stream's state remembers the ids
of matching posts. The board after batch n is that after batch n - 1 plus the batch's own
counts, and the two latest boards lie in two folders in turn. A batch that is repeated
after a failure so starts from the same board again and recounts nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plover.functions.text import matches_phrase, tokens
from plover.plans.sentiment import DEFAULT_KEYWORDS, POST_SENTIMENT_SQL, english_keyword_posts, post_sentiment
from plover.sources.tables import SCHEMAS
from plover.streaming.posts import dedup_stream, use_rocksdb_state

COUNTS = {"n_posts": None, "n_negative": "NEGATIVE", "n_neutral": "NEUTRAL", "n_positive": "POSITIVE"}
BOARD_SCHEMA = "keyword string, n_posts bigint, n_negative bigint, n_neutral bigint, n_positive bigint, last_created_at timestamp"


def phrase_counts(posts: DataFrame, lexicon: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """The board of a table of different posts alone; every phrase has a row."""
    found = F.array_compact(F.array(*[F.when(matches_phrase(tokens(F.col("text")), k), F.lit(k)) for k in keywords]))
    hits = posts.select("post_id", "created_at", F.explode(found).alias("keyword")).join(post_sentiment(posts, lexicon), "post_id")
    counted = [F.count(F.lit(1) if label is None else F.when(F.col("sentiment") == label, 1)).alias(name) for name, label in COUNTS.items()]
    counts = hits.groupBy("keyword").agg(*counted, F.max("created_at").alias("last_created_at"))
    phrases = posts.sparkSession.createDataFrame([(k,) for k in keywords], "keyword string")
    return phrases.join(counts, "keyword", "left").fillna(0, list(COUNTS))


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at ``path``, or None before anything was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored_boards(spark: SparkSession, path: str) -> DataFrame | None:
    return stored_table(spark, path, f"{BOARD_SCHEMA}, batch bigint")


def start_keyword_board(
    spark: SparkSession,
    source: str,
    lexicon: DataFrame,
    root: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    every: str | None = "60 seconds",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the board over a folder of arriving post files; stop it with the query's ``stop()``.

    Each batch takes all files that have arrived, or at most ``files_per_batch``. With
    ``every=None`` the query ends once it has read what is there. Started again with the
    same ``root`` it goes on where it stopped. Only posts tagged exactly ``en`` count.
    """
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(SCHEMAS["posts"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    kept = dedup_stream(english_keyword_posts(reader.parquet(source), keywords))

    def refresh(batch: DataFrame, number: int) -> None:
        board = phrase_counts(batch.persist(), lexicon, keywords)
        before = stored_boards(spark, f"{root}/board/{(number + 1) % 2}")
        if before is not None:
            board = board.unionByName(before.where(F.col("batch") == number - 1).drop("batch"))
        board = board.groupBy("keyword").agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("last_created_at").alias("last_created_at"))
        board.withColumn("batch", F.lit(number).cast("long")).coalesce(1).write.mode("overwrite").parquet(f"{root}/board/{number % 2}")
        batch.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return kept.writeStream.option("checkpointLocation", f"{root}/checkpoint").trigger(**trigger).foreachBatch(refresh).start()


def read_board(spark: SparkSession, root: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """The latest board; before the first batch every phrase has zeros."""
    boards = [b for b in (stored_boards(spark, f"{root}/board/{i}") for i in (0, 1)) if b is not None]
    if not boards:
        return spark.createDataFrame([(k, 0, 0, 0, 0, None) for k in keywords], BOARD_SCHEMA)
    both = boards[0] if len(boards) == 1 else boards[0].unionByName(boards[1])
    newest = both.agg(F.max("batch")).first()[0]
    return both.where(F.col("batch") == newest).drop("batch")


# The board of all posts at once (DuckDB dialect) for the default phrases.
KEYWORD_BOARD_SQL = f"""
WITH mood AS ({POST_SENTIMENT_SQL}),
once AS (SELECT DISTINCT ON (post_id) *, regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9]+') AS t FROM posts WHERE lang = 'en'),
phrases AS (SELECT unnest({list(DEFAULT_KEYWORDS)}) AS keyword),
hits AS (
  SELECT p.keyword, o.created_at, m.sentiment
  FROM phrases p JOIN once o ON list_has_all(o.t, string_split(p.keyword, ' ')) JOIN mood m USING (post_id)
)
SELECT p.keyword, count(h.keyword) AS n_posts, count(*) FILTER (h.sentiment = 'NEGATIVE') AS n_negative,
       count(*) FILTER (h.sentiment = 'NEUTRAL') AS n_neutral, count(*) FILTER (h.sentiment = 'POSITIVE') AS n_positive,
       max(h.created_at) AS last_created_at
FROM phrases p LEFT JOIN hits h USING (keyword) GROUP BY p.keyword
"""
