from pathlib import Path

import pytest
from pyspark.sql import functions as F

from plover.plans import comparisons as cp
from plover.session import shared_folder
from plover.sources.tables import read_table
from tests.oracle import assert_matches


@pytest.mark.parametrize("frequent", [None, 2, 20])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_businesses_with_common_reviewers(spark, request, folder, frequent):
    path = request.getfixturevalue(folder)
    reviews = read_table(spark, path, "reviews")
    assert_matches(cp.businesses_reviewed_together(reviews, frequent=frequent), path, cp.BUSINESSES_REVIEWED_TOGETHER_SQL, digits=9)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_monthly_ratings(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches(cp.business_monthly_ratings(read_table(spark, path, "reviews")), path, cp.BUSINESS_MONTHLY_RATINGS_SQL, digits=9)


def test_businesses_with_many_frequent_reviewers_store_no_pairs(spark):
    """Nearly every business has its own choice of frequent reviewers; a table of all pairs would take many MB."""
    rows = spark.range(3000).select(F.concat(F.lit("b"), "id").alias("business_id"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("u"))
    rows = rows.where(F.pmod(F.xxhash64("business_id", "u"), F.lit(2)) == 0).withColumn("user_id", F.concat(F.lit("u"), "u"))
    used = lambda: sum(p.stat().st_size for p in Path(shared_folder(spark)).rglob("*.parquet"))
    before = used()
    assert cp.businesses_reviewed_together(rows).count() == 5 * 3000
    assert used() - before < 2_000_000
