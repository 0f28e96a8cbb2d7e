import re

import pytest

from plover.plans import sentiment as st
from plover.sources.tables import read_table
from tests.oracle import assert_matches

# Invented posts and lexicon for the tests.
POSTS = [
    (1, "en", "Great! This data leak is really awful."),
    (2, "en", "The bot is fine."),
    (3, "en", "A robot is great."),
    (4, "fr", "Le bot est ici."),
    (5, "en", "Leak of data\nreported"),
    (6, "en", "Great bot. Awful bot."),
    (6, "en", "Great bot. Awful bot."),
    (7, "en", "   "),
    (8, None, None),
]
LEXICON = [("great", 2), ("fine", 1), ("awful", -2)]


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame(POSTS, "post_id bigint, lang string, text string")


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, score int")


def test_split_sentences(posts):
    rows = {(r.post_id, r.position): (r.sentence, r.tokens) for r in st.split_sentences(posts).collect()}
    assert rows[(1, 0)] == ("Great!", ["great"])
    assert rows[(1, 1)] == ("This data leak is really awful.", ["this", "data", "leak", "is", "really", "awful"])
    assert rows[(5, 1)] == ("reported", ["reported"])
    assert not any(k[0] in (7, 8) for k in rows)


def test_post_sentiment_uses_longest_sentence(posts, lexicon):
    got = {r.post_id: r.sentiment for r in st.post_sentiment(posts, lexicon).collect()}
    assert got[1] == "NEGATIVE" and got[2] == "POSITIVE" and got[5] == "NEUTRAL"
    assert got[6] == "POSITIVE"  # first of two equally long sentences
    assert got[7] is None and got[8] is None
    assert len(got) == 8


def test_keyword_filter(posts):
    kept = {r.post_id for r in st.english_keyword_posts(posts, ["data leak", "bot"]).collect()}
    assert kept == {1, 2, 5, 6}
    counts = {r.keyword: r.n_posts for r in st.keyword_match_counts(posts, ["data leak", "bot", "zebra"]).collect()}
    assert counts == {"data leak": 2, "bot": 2, "zebra": 0}


def test_keyword_filter_cuts_only_texts_that_hold_the_words(spark):
    """Texts and phrases are made up for the test."""
    texts = [None, "", "BOT!", "robot", "leaks of data", "a data-leak", "Data\nLEAK", "éleak data", "leak_data", "bot", "data", "İbot", "data-leak"]
    posts = spark.createDataFrame(list(enumerate(texts)), "post_id bigint, text string")
    for phrases in (["data leak", "bot"], ["Leak  DATA"], ["data-leak"], ["zebra", ""], []):
        kept = st.keyword_filter(posts, phrases)
        words = [set(re.findall("[a-z0-9]+", (t or "").lower())) for t in texts]
        wanted = [i for i, w in enumerate(words) if any({p for p in phrase.lower().split(" ") if p} <= w for phrase in phrases)]
        assert sorted(r.post_id for r in kept.collect()) == wanted
    plan = st.keyword_filter(posts, ["data leak"])._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Contains(lower(text") < plan.index("regexp_extract_all")


def test_sentiment_label_rejects_bad_class(spark):
    from pyspark.sql import functions as F

    from plover.functions.text import sentiment_label

    df = spark.range(1).select(sentiment_label(F.lit(7)).alias("x"))
    with pytest.raises(Exception):
        df.collect()


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_against_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    posts, lexicon = read_table(spark, path, "posts"), read_table(spark, path, "lexicon")
    labels = read_table(spark, path, "sentence_labels")
    assert_matches(st.split_sentences(posts), path, st.SPLIT_SENTENCES_SQL)
    assert_matches(st.sentence_scores(posts, lexicon), path, st.SENTENCE_SCORES_SQL)
    assert_matches(st.longest_sentence(posts), path, st.LONGEST_SENTENCE_SQL)
    assert_matches(st.post_sentiment(posts, lexicon), path, st.POST_SENTIMENT_SQL)
    assert_matches(st.keyword_match_counts(posts), path, st.KEYWORD_MATCH_COUNTS_SQL)
    assert_matches(st.post_language_counts(posts), path, st.POST_LANGUAGE_COUNTS_SQL)
    assert_matches(st.lexicon_label_agreement(labels, lexicon), path, st.LEXICON_LABEL_AGREEMENT_SQL)


def test_sentence_model_labels_every_post(spark, sf01):
    posts, labels = read_table(spark, sf01, "posts"), read_table(spark, sf01, "sentence_labels")
    got = st.sentence_model(labels, posts).collect()
    assert len(got) == posts.select("post_id").distinct().count()
    assert all((r.sentiment_class is None) == (r.sentiment is None) for r in got)
    assert {r.sentiment_class for r in got} <= {None, 0, 1, 2, 3, 4}
