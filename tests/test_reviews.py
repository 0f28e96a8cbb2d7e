import pytest
from pyspark.sql import functions as F

from plover.functions.validation import star_value
from plover.plans import reviews as rv
from plover.sources.tables import read_table
from tests.oracle import assert_matches, duck

BUSINESSES = [
    ("b1", "1 Oak StLarkmere, AZ 10001", "List(Food, American (New))"),
    ("b1", "1 Oak StLarkmere, AZ 10001", "List(Food, American (New))"),
    ("b2", "9 Larkmere RdAustin, TX 78701", "List(Business Services)"),
    ("b3", "4 Elm StUrbana, IL 61801", "List(Larkmere Tours)"),
    ("b4", None, "List()"),
]
REVIEWS = [
    ("r1", "u1", "b1", "5.0"),
    ("r2", "u1", "b1", " 5 "),
    ("r3", "u2", "b1", "2.0"),
    ("r4", "u2", "b2", "5.0"),
    ("r5", "u3", "b3", "1.0"),
    ("r6", "u3", "b9", "5.0"),
    ("r7", "u1", "b9", "5.0"),
    ("r8", "u1", "b1", "4.5.0"),
    ("r9", "u1", "b1", None),
    ("r10", "u4", "b2", "6.0"),
]


@pytest.fixture(scope="module")
def tables(spark):
    biz = spark.createDataFrame(BUSINESSES, "business_id string, full_address string, categories string")
    raw = spark.createDataFrame(REVIEWS, "review_id string, user_id string, business_id string, stars string")
    raw = raw.withColumn("review_date", F.lit("2017-01-01").cast("timestamp"))
    return raw, biz


def test_validation_sets_aside_bad_stars(tables):
    raw, _ = tables
    checked = rv.validate_reviews(raw)
    assert checked.good.count() == 7
    assert sorted(r.raw_stars or "" for r in checked.bad.collect()) == ["", "4.5.0", "6.0"]


def test_top_rated_keeps_missing_details(tables):
    raw, biz = tables
    rows = [tuple(r) for r in rv.top_rated_businesses(raw, biz, 3).collect()]
    assert rows[0][0] == "b2" and rows[0][3] == 5.0
    assert rows[1] == ("b9", None, None, 5.0)
    assert rows[2][0] == "b1" and rows[2][3] == 4.0


def test_most_reviewed_rank_first_and_join_first(tables):
    raw, biz = tables
    # b1 has 5 rows, b2 and b9 2 each, b3 1; b9 has no details.
    assert [r.business_id for r in rv.most_reviewed_businesses(raw, biz, 3).collect()] == ["b1", "b2"]
    assert [r.business_id for r in rv.most_reviewed_join_first(raw, biz, 3).collect()] == ["b1", "b2", "b3"]


def test_locality_matching(tables):
    raw, biz = tables
    by_address = sorted(tuple(r) for r in rv.ratings_in_locality(raw, biz, "Larkmere").collect())
    assert by_address == [("u1", 5.0), ("u1", 5.0), ("u2", 2.0), ("u2", 5.0)]
    by_record = rv.ratings_in_locality_record(raw, biz, "Larkmere").count()
    assert by_record == 5


def test_ranking_numbers_every_business(tables):
    raw, _ = tables
    rows = [tuple(r) for r in rv.review_count_ranking(raw).orderBy("idx").collect()]
    assert [r[2] for r in rows] == list(range(len(rows)))
    assert rows[0][:2] == ("b1", 5)
    assert [tuple(r) for r in rv.review_count_ranking(raw, 2).orderBy("idx").collect()] == rows[:2]


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_against_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    raw, biz = read_table(spark, path, "reviews"), read_table(spark, path, "businesses")
    assert_matches(rv.validate_reviews(raw).good, path, rv.VALIDATE_REVIEWS_SQL)
    assert_matches(rv.business_per_id(biz), path, rv.BUSINESS_PER_ID_SQL)
    assert_matches(rv.top_rated_businesses(raw, biz), path, rv.TOP_RATED_BUSINESSES_SQL, ordered=True)
    assert_matches(rv.most_reviewed_businesses(raw, biz), path, rv.MOST_REVIEWED_BUSINESSES_SQL, ordered=True)
    assert_matches(rv.most_reviewed_join_first(raw, biz), path, rv.MOST_REVIEWED_JOIN_FIRST_SQL, ordered=True)
    assert_matches(rv.ratings_in_locality(raw, biz), path, rv.RATINGS_IN_LOCALITY_SQL)
    assert_matches(rv.ratings_in_locality_record(raw, biz), path, rv.RATINGS_IN_LOCALITY_RECORD_SQL)
    assert_matches(rv.business_review_stats(raw), path, rv.BUSINESS_REVIEW_STATS_SQL)
    assert_matches(rv.review_count_ranking(raw), path, rv.REVIEW_COUNT_RANKING_SQL)
    assert_matches(rv.business_reviewer_lists(raw), path, rv.BUSINESS_REVIEWER_LISTS_SQL)
    assert_matches(rv.category_top_rated(raw, biz), path, rv.CATEGORY_TOP_RATED_SQL)
    assert_matches(rv.business_star_histogram(raw), path, rv.BUSINESS_STAR_HISTOGRAM_SQL)
    assert_matches(rv.top_reviewers(raw), path, rv.TOP_REVIEWERS_SQL, ordered=True)
    assert_matches(rv.enriched_reviews(raw, biz), path, rv.ENRICHED_REVIEWS_SQL)
    assert_matches(rv.top_rated_in_locality(raw, biz), path, rv.TOP_RATED_IN_LOCALITY_SQL, ordered=True)


def test_approx_distinct_within_bounds(spark, sf01):
    raw = read_table(spark, sf01, "reviews")
    est = {r.business_id: r.n_reviewers_est for r in rv.approx_distinct_reviewers(raw).collect()}
    exact = dict(duck(sf01).execute("SELECT business_id, count(DISTINCT user_id) FROM reviews GROUP BY 1").fetchall())
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        if n < 20:
            assert abs(est[key] - n) <= 1
        else:
            assert abs(est[key] - n) <= 0.05 * n


def test_stars_with_a_line_end_are_rejected(spark):
    rows = spark.createDataFrame([("4",), ("4\n",), ("4.0\n",)], "stars string")
    assert [r[0] for r in rows.select(star_value(F.col("stars"))).collect()] == [4.0, None, None]


def test_second_run_replaces_output(spark, sf01, tmp_path):
    for _ in range(2):
        assert rv.top_rated_businesses_job(spark, sf01, out=str(tmp_path)).count() == 10
