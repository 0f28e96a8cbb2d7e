import contextlib
import io

import pytest

from plover.plans import friends as fr
from plover.plans import reviews as rv
from plover.sources.tables import read_table


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return (read_table(spark, sf01, "friend_lists"), read_table(spark, sf01, "profiles"),
            read_table(spark, sf01, "reviews"), read_table(spark, sf01, "businesses"))


def test_no_python_or_cartesian_in_relational_jobs(tables):
    lists, profiles, reviews, businesses = tables
    for df in [
        fr.mutual_friend_counts(lists), fr.top_mutual_profiles(lists, profiles), fr.triangle_counts(lists),
        rv.top_rated_businesses(reviews, businesses), rv.enriched_reviews(reviews, businesses),
        rv.ratings_in_locality(reviews, businesses), rv.business_reviewer_lists(reviews),
    ]:
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_is_not_a_full_sort(tables):
    lists, _, reviews, businesses = tables
    assert "TakeOrderedAndProject" in plan_of(fr.top_mutual_pairs(lists))
    assert "TakeOrderedAndProject" in plan_of(rv.top_reviewers(reviews))


def test_filters_and_columns_reach_the_scan(tables):
    _, _, _, businesses = tables
    plan = plan_of(rv.ids_with_address_containing(businesses, "Larkmere"))
    assert "PushedFilters: [IsNotNull(full_address), StringContains(full_address,Larkmere)]" in plan
    assert "ReadSchema: struct<business_id:string,full_address:string>" in plan
