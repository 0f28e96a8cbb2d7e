import datetime as dt

from plover.sources.tables import SCHEMAS
from plover.streaming.trends import TRENDING_WORDS_SQL, start_word_counts, trending_words
from tests.oracle import assert_matches
from tests.test_board import land

# Made-up posts over two hours.
T0 = dt.datetime(2024, 1, 1)
post = lambda i, hour, text, lang="en": (i, T0 + dt.timedelta(hours=hour, minutes=i), T0, lang, text, None, None)


def run(spark, landing, root):
    start_word_counts(spark, landing, root, every=None).awaitTermination()
    return [(r.hour_start.hour, r.rank, r.word, r.n_posts, r.n_before, r.rise) for r in trending_words(spark, root).orderBy("hour_start", "rank").collect()]


def test_late_and_repeated_posts_count_once(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    assert trending_words(spark, root).count() == 0
    land(spark, [post(1, 0, "Tea tea!"), post(2, 1, "tea cup"), post(3, 1, "TEA"), post(4, 1, "tea", "EN")], landing)
    assert run(spark, landing, root) == [(0, 1, "tea", 1, 0, 1.0), (1, 1, "cup", 1, 0, 1.0), (1, 2, "tea", 2, 1, 1 / 3)]
    land(spark, [post(1, 0, "Tea tea!"), post(5, 0, "tea"), post(6, 1, None), post(3, 1, "TEA")], landing)
    assert run(spark, landing, root) == [(0, 1, "tea", 2, 0, 2.0), (1, 1, "cup", 1, 0, 1.0)]


def test_a_whole_table_in_two_runs(spark, sf01, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    posts = spark.read.schema(SCHEMAS["posts"]).parquet(f"{sf01}/posts.parquet")
    for half in (0, 1):
        posts.where(f"minute(received_at) % 2 = {half}").write.mode("append").parquet(landing)
        start_word_counts(spark, landing, root, every=None).awaitTermination()
    assert_matches(trending_words(spark, root), sf01, TRENDING_WORDS_SQL)
