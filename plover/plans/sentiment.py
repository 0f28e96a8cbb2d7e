"""Post text jobs: sentences, tokens, lexicon scores, longest-sentence
sentiment, keyword matches, language counts and a trained sentence model.

Text is split and tokenised with column expressions. Lexicon scores are a
join of exploded tokens against the lexicon (broadcast after a size check),
summed per sentence; partial aggregation folds each sentence's tokens in the
task that produced them, so the shuffle carries one row per sentence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.text import (
    TOKEN,
    longest,
    matches_any,
    matches_phrase,
    sentences,
    sentiment_class,
    sentiment_label,
    tokens,
)
from plover.sources.tables import read_table

# Keyword phrases tracked on the post tables of this project.
DEFAULT_KEYWORDS = (
    "grid outage",
    "key spill",
    "relay fault",
    "spoofed badge",
    "open bucket",
    "vault",
    "skimmer",
    "botnet",
)


def distinct_posts(posts: DataFrame) -> DataFrame:
    """Each post once; repeated deliveries are identical rows."""
    return posts.dropDuplicates(["post_id"])


def score_words(df: DataFrame, keys: Sequence[str], words: str, lexicon: DataFrame) -> DataFrame:
    """``keys + score``: the summed lexicon scores of each row's ``words`` array (0 when none)."""
    exploded = df.select(*keys, F.explode_outer(words).alias("word"))
    entries = lexicon.select("word", "score")
    scored = exploded.join(entries, "word", "left")
    return scored.groupBy(*keys).agg(F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("score"))


def split_sentences(posts: DataFrame) -> DataFrame:
    """One row per post and sentence with its position and tokens."""
    return (
        distinct_posts(posts)
        .select("post_id", F.posexplode(sentences(F.col("text"))).alias("position", "sentence"))
        .select("post_id", F.col("position").cast("int"), "sentence", tokens(F.col("sentence")).alias("tokens"))
    )


def sentence_scores(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lexicon score and class of every sentence of every post."""
    scored = score_words(split_sentences(posts), ["post_id", "position"], "tokens", lexicon)
    return scored.select("post_id", "position", "score", sentiment_class(F.col("score")).alias("sentiment_class"))


def longest_sentence(posts: DataFrame) -> DataFrame:
    """Each post's longest sentence (first on ties) and its length in code points."""
    chosen = longest(sentences(F.col("text")))
    return distinct_posts(posts).select(
        "post_id", chosen.alias("sentence"), F.length(chosen).cast("int").alias("n_chars")
    )


def label_longest(chosen: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lexicon class and label of a ``post_id, sentence`` table; null without a sentence."""
    words = chosen.select("post_id", F.col("sentence").isNotNull().alias("has"), tokens(F.col("sentence")).alias("w"))
    scored = score_words(words, ["post_id", "has"], "w", lexicon)
    cls = F.when(F.col("has"), sentiment_class(F.col("score")))
    return scored.select("post_id", cls.alias("sentiment_class"), sentiment_label(cls).alias("sentiment"))


def post_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """NEGATIVE, NEUTRAL or POSITIVE by the lexicon score of the longest sentence."""
    return label_longest(longest_sentence(posts), lexicon)


def keyword_match_counts(posts: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """English posts matching each phrase; every phrase appears, zero included."""
    spark = posts.sparkSession
    english = distinct_posts(posts.where(F.col("lang") == "en"))
    toks = tokens(F.col("text"))
    flags = F.array(*[F.struct(F.lit(k).alias("keyword"), matches_phrase(toks, k).cast("long").alias("hit"))
                      for k in keywords])
    hits = english.select(F.explode(flags).alias("f")).select("f.keyword", "f.hit")
    zeros = spark.createDataFrame([(k, 0) for k in keywords], "keyword string, hit long")
    return hits.unionByName(zeros).groupBy("keyword").agg(F.sum("hit").cast("bigint").alias("n_posts"))


def post_language_counts(posts: DataFrame) -> DataFrame:
    """Distinct posts and deliveries per supplied language tag, null its own row."""
    per_post = posts.groupBy("lang", "post_id").agg(F.count(F.lit(1)).alias("d"))
    return per_post.groupBy("lang").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_posts"), F.sum("d").cast("bigint").alias("n_deliveries")
    )


def labelled_sentences(labels: DataFrame) -> DataFrame:
    """Hand-labelled rows with non-blank text, exact repeats once."""
    return labels.where(F.col("text").rlike(r"\S")).distinct()


def lexicon_label_agreement(labels: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Cross-tabulation of hand classes against lexicon classes of whole texts."""
    rows = labelled_sentences(labels).select(
        "sentence_id", "text", "sentiment_class", tokens(F.col("text")).alias("w")
    )
    scored = score_words(rows, ["sentence_id", "text", "sentiment_class"], "w", lexicon)
    return scored.groupBy(
        "sentiment_class", sentiment_class(F.col("score")).alias("lexicon_class")
    ).agg(F.count(F.lit(1)).alias("n"))


def fit_sentence_model(labels: DataFrame, num_features: int = 1 << 18, max_iter: int = 100,
                       reg_param: float = 0.01) -> PipelineModel:
    """Tokens -> hashed term counts -> multinomial logistic regression on classes 0..4."""
    train = labelled_sentences(labels).select("text", F.col("sentiment_class").cast("double").alias("label"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=TOKEN, gaps=False, toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg_param),
    ])
    return pipeline.fit(train)


def sentence_model(labels: DataFrame, posts: DataFrame) -> DataFrame:
    """Each post's longest sentence classified by a model trained on labelled sentences."""
    model = fit_sentence_model(labels)
    chosen = longest_sentence(posts)
    with_text = chosen.where(F.col("sentence").isNotNull()).select("post_id", F.col("sentence").alias("text"))
    predicted = model.transform(with_text).select("post_id", F.col("prediction").cast("int").alias("sentiment_class"))
    empty = chosen.where(F.col("sentence").isNull()).select("post_id", F.lit(None).cast("int").alias("sentiment_class"))
    both = predicted.unionByName(empty)
    return both.select("post_id", "sentiment_class", sentiment_label(F.col("sentiment_class")).alias("sentiment"))


# Jobs over a folder of raw tables.


def split_sentences_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_sentences(read_table(spark, folder, "posts"))


def sentence_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return sentence_scores(read_table(spark, folder, "posts"), read_table(spark, folder, "lexicon"))


def longest_sentence_job(spark: SparkSession, folder: str) -> DataFrame:
    return longest_sentence(read_table(spark, folder, "posts"))


def post_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    return post_sentiment(read_table(spark, folder, "posts"), read_table(spark, folder, "lexicon"))


def keyword_match_counts_job(spark: SparkSession, folder: str,
                             keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    return keyword_match_counts(read_table(spark, folder, "posts"), keywords)


def post_language_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return post_language_counts(read_table(spark, folder, "posts"))


def lexicon_label_agreement_job(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon_label_agreement(read_table(spark, folder, "sentence_labels"), read_table(spark, folder, "lexicon"))


def sentence_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return sentence_model(read_table(spark, folder, "sentence_labels"), read_table(spark, folder, "posts"))


def keyword_filter(posts: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Posts of any language whose tokens match some keyword phrase."""
    return posts.where(matches_any(F.col("text"), keywords))


def english_keyword_posts(posts: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                          lang: str = "en") -> DataFrame:
    """Posts tagged exactly ``lang`` (null never) that match the keywords."""
    return keyword_filter(posts.where(F.col("lang") == lang), keywords)


# Reference SQL (DuckDB dialect) over views ``posts``, ``lexicon`` and ``sentence_labels``.
POST_SENTENCES_CTE = r"""
p AS (SELECT DISTINCT ON (post_id) post_id, text, lang, created_at FROM posts),
s AS (
  SELECT post_id, lang, created_at, text,
         list_filter(list_transform(
             string_split(regexp_replace(coalesce(text, ''), '([.!?]) ', '\1' || chr(10), 'g'), chr(10)),
             lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS sents
  FROM p
),
e AS (
  SELECT post_id, (generate_subscripts(sents, 1) - 1)::INTEGER AS position, unnest(sents) AS sentence FROM s
),
et AS (SELECT *, regexp_extract_all(lower(sentence), '[a-z0-9]+') AS tokens FROM e),
tok AS (SELECT post_id, position, unnest(tokens) AS word FROM et),
sent_score AS (
  SELECT et.post_id, et.position, coalesce(sum(l.score), 0)::BIGINT AS score
  FROM et LEFT JOIN tok USING (post_id, position) LEFT JOIN lexicon l ON l.word = tok.word
  GROUP BY 1, 2
),
chosen AS (
  SELECT s.post_id, s.lang, s.created_at, s.text, x.sentence FROM s LEFT JOIN (
    SELECT post_id, sentence FROM e
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY length(sentence) DESC, position) = 1
  ) x USING (post_id)
),
chosen_score AS (
  SELECT c.post_id, c.sentence,
         CASE WHEN c.sentence IS NULL THEN NULL
              ELSE (2 + greatest(-2, least(2, coalesce((
                SELECT sum(l.score) FROM unnest(regexp_extract_all(lower(c.sentence), '[a-z0-9]+')) t(w)
                JOIN lexicon l ON l.word = t.w), 0))))::INTEGER END AS sentiment_class
  FROM chosen c
)
"""

SPLIT_SENTENCES_SQL = f"WITH {POST_SENTENCES_CTE} SELECT post_id, position, sentence, tokens FROM et"

SENTENCE_SCORES_SQL = f"""
WITH {POST_SENTENCES_CTE}
SELECT post_id, position, score, (2 + greatest(-2, least(2, score)))::INTEGER AS sentiment_class FROM sent_score
"""

LONGEST_SENTENCE_SQL = f"""
WITH {POST_SENTENCES_CTE}
SELECT post_id, sentence, length(sentence)::INTEGER AS n_chars FROM chosen
"""

POST_SENTIMENT_SQL = f"""
WITH {POST_SENTENCES_CTE}
SELECT post_id, sentiment_class,
       CASE WHEN sentiment_class IN (0, 1) THEN 'NEGATIVE' WHEN sentiment_class = 2 THEN 'NEUTRAL'
            WHEN sentiment_class IN (3, 4) THEN 'POSITIVE' END AS sentiment
FROM chosen_score
"""

KEYWORD_MATCH_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) post_id, regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9]+') AS t
           FROM posts WHERE lang = 'en'),
k(keyword) AS (VALUES ('grid outage'), ('key spill'), ('relay fault'), ('spoofed badge'), ('open bucket'),
                      ('vault'), ('skimmer'), ('botnet'))
SELECT k.keyword, (SELECT count(*) FROM p WHERE list_has_all(p.t, string_split(k.keyword, ' ')))::BIGINT AS n_posts
FROM k
"""

POST_LANGUAGE_COUNTS_SQL = """
SELECT lang, count(DISTINCT post_id) AS n_posts, count(*) AS n_deliveries FROM posts GROUP BY lang
"""

LEXICON_LABEL_AGREEMENT_SQL = r"""
WITH r AS (SELECT DISTINCT sentence_id, text, sentiment_class FROM sentence_labels
           WHERE regexp_matches(text, '\S')),
scored AS (
  SELECT r.sentence_id, r.text, r.sentiment_class,
         coalesce((SELECT sum(l.score) FROM unnest(regexp_extract_all(lower(r.text), '[a-z0-9]+')) t(w)
                   JOIN lexicon l ON l.word = t.w), 0) AS score
  FROM r
)
SELECT sentiment_class, (2 + greatest(-2, least(2, score)))::INTEGER AS lexicon_class, count(*) AS n
FROM scored GROUP BY 1, 2
"""
