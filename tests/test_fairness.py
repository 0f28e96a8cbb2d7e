import numpy as np
import pytest

from plover.plans.fairness import fair_business_ratings
from plover.plans.reviews import valid_reviews
from plover.sources.tables import SCHEMAS, read_table


def exact_scores(rows, pull=5.0):
    """The same problem as one dense least-squares system over businesses and reviewers."""
    shops, users = (sorted({r[i] for r in rows}) for i in (0, 1))
    mean = np.mean([r[2] for r in rows])
    size = len(shops) + len(users)
    left, right = pull * np.eye(size), np.zeros(size)
    place = {("b", s): i for i, s in enumerate(shops)} | {("u", u): len(shops) + i for i, u in enumerate(users)}
    for shop, user, stars in rows:
        ends = [place["b", shop], place["u", user]]
        left[np.ix_(ends, ends)] += 1
        right[ends] += stars - mean
    return dict(zip(shops, mean + np.linalg.solve(left, right)))


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_scores_equal_a_direct_solution(spark, request, folder):
    raw = read_table(spark, request.getfixturevalue(folder), "reviews")
    rows = [(r.business_id, r.user_id, r.stars) for r in valid_reviews(raw).collect()]
    want = exact_scores(rows)
    found = {r.business_id: r for r in fair_business_ratings(raw).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[b].fair_stars - want[b]) <= 1e-4 for b in want)
    assert sum(r.n_reviews for r in found.values()) == len(rows)


def test_a_harsh_reviewer_weighs_less(spark):
    """User h gives everybody one star; a and b are liked alike by the others."""
    rows = [("h", s, "1") for s in "abcdefgh" if s != "b"] + [(u, s, "5") for u in "xyz" for s in "ab"] + [("x", "a", "bad")]
    raw = spark.createDataFrame([(f"{i}", u, s, stars, None) for i, (u, s, stars) in enumerate(rows)], SCHEMAS["reviews"])
    found = {r.business_id: r for r in fair_business_ratings(raw).collect()}
    assert found["a"].n_reviews == 4 and found["a"].avg_stars == 4.0
    assert 0 < found["b"].fair_stars - found["a"].fair_stars < found["b"].avg_stars - found["a"].avg_stars
    assert fair_business_ratings(raw.limit(0)).count() == 0
