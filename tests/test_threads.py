import datetime as dt

import pytest

from plover.plans.threads import REPLY_THREADS_SQL, reply_threads
from plover.sources.tables import SCHEMAS, read_table
from tests.oracle import assert_matches

# Made-up posts: a chain of 40 replies, a star, a reply to nothing, two loops and a reply to one.
T0 = dt.datetime(2024, 1, 1)
REPLY_TO = {0: None, **{i: i - 1 for i in range(1, 41)}, 50: 999, 51: 50, 52: 50, 60: 61, 61: 60, 62: 60, 70: 70, 80: None}


def test_long_chains_and_loops(spark):
    rows = [(i, T0 + dt.timedelta(hours=i), T0, "en", "Awful." if i == 51 else "Fine", (f"h{i % 2}", 1, True) if i != 52 else None, up) for i, up in REPLY_TO.items()]
    posts = spark.createDataFrame([*rows, rows[3]], SCHEMAS["posts"])
    threads, looped = reply_threads(posts, spark.createDataFrame([("fine", 1), ("awful", -2)], SCHEMAS["lexicon"]))
    found = {r.thread_id: tuple(r)[1:] for r in threads.collect()}
    assert found == {0: (41, 40, 2, T0 + dt.timedelta(hours=40), 0, 41), 50: (3, 1, 2, T0 + dt.timedelta(hours=52), 1, 2)}
    assert sorted(r.post_id for r in looped.collect()) == [60, 61, 62, 70]


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_threads_equal_following_every_reply(spark, request, folder):
    path = request.getfixturevalue(folder)
    threads, _ = reply_threads(read_table(spark, path, "posts"), read_table(spark, path, "lexicon"))
    assert_matches(threads, path, REPLY_THREADS_SQL)
