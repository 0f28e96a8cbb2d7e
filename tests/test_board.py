import datetime as dt

from plover.sources.tables import SCHEMAS, read_table
from plover.streaming.board import KEYWORD_BOARD_SQL, phrase_counts, read_board, start_keyword_board
from plover.plans.sentiment import DEFAULT_KEYWORDS, distinct_posts, english_keyword_posts
from tests.oracle import assert_matches

# Made-up posts; post 1 is delivered in every file.
T0 = dt.datetime(2024, 1, 1)
post = lambda i, text, lang="en": (i, T0 + dt.timedelta(minutes=i), T0, lang, text, None, None)
FILES = [
    [post(1, "Great vault"), post(2, "The key: a spill. Awful"), post(3, "vault", "fr")],
    [post(1, "Great vault"), post(4, "Awful vault, great key spill, awful")],
    [post(1, "Great vault"), post(2, "The key: a spill. Awful"), post(5, "VAULT")],
]


def land(spark, rows, path):
    spark.createDataFrame(rows, SCHEMAS["posts"]).coalesce(1).write.mode("append").parquet(path)


def test_board_takes_in_posts_while_it_runs_and_resumes(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    lexicon = spark.createDataFrame([("great", 2), ("awful", -2)], SCHEMAS["lexicon"])
    board = lambda: {r.keyword: tuple(r)[1:5] for r in read_board(spark, root, ["vault", "key spill"]).collect()}
    assert board() == {"vault": (0, 0, 0, 0), "key spill": (0, 0, 0, 0)}
    land(spark, FILES[0], landing)
    query = start_keyword_board(spark, landing, lexicon, root, ["vault", "key spill"], every="1 second")
    query.processAllAvailable()
    assert board() == {"vault": (1, 0, 0, 1), "key spill": (1, 0, 1, 0)}
    land(spark, FILES[1], landing)
    query.processAllAvailable()
    assert board() == {"vault": (2, 1, 0, 1), "key spill": (2, 1, 1, 0)}
    query.stop()
    land(spark, FILES[2], landing)
    query = start_keyword_board(spark, landing, lexicon, root, ["vault", "key spill"], every=None)
    query.awaitTermination()
    assert board() == {"vault": (3, 1, 1, 1), "key spill": (2, 1, 1, 0)}
    assert {r.keyword: r.last_created_at for r in read_board(spark, root).collect()}["vault"] == T0 + dt.timedelta(minutes=5)


def test_board_of_a_whole_table(spark, sf01):
    posts = distinct_posts(english_keyword_posts(read_table(spark, sf01, "posts")))
    assert_matches(phrase_counts(posts, read_table(spark, sf01, "lexicon"), DEFAULT_KEYWORDS), sf01, KEYWORD_BOARD_SQL)
