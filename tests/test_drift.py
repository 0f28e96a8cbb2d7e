import pytest

from plover.operators.running import running_totals
from plover.plans.drift import FEATURE_DRIFT_SQL, feature_drift
from plover.sources.tables import SCHEMAS, read_table
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_drift_equals_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches(feature_drift(read_table(spark, path, "shift_examples")), path, FEATURE_DRIFT_SQL)


def test_drift_of_ties_and_missing_values(spark):
    nan = float("nan")
    rows = [
        (1, "s", "train", [1.0, 0.0, None], "a"), (2, "s", "train", [1.0, -0.0, 2.0], "a"), (3, "s", "train", [2.0, nan], "a"),
        (4, "s", "test", [3.0, 0.0], "a"), (5, "s", "test", [1.0], "a"), (6, "s", "Test", [9.0, 9.0, 9.0], "a"),
    ]
    raw = spark.createDataFrame(rows, SCHEMAS["shift_examples"])
    found = {r.position: (r.n_train, r.n_test, r.distance) for r in feature_drift(raw).collect()}
    assert found == {0: (3, 2, 0.5), 1: (2, 1, 0.0)}
    assert feature_drift(raw.limit(0)).count() == 0


def test_running_totals_across_ranges(spark):
    """One group lies in several ranges, another ends inside one."""
    rows = spark.range(1000).selectExpr("IF(id < 990, 'big', 'small') AS g", "id AS o", "1L AS n")
    for r in running_totals(rows, ["g"], ["o"], ["n"]).collect():
        assert r.n == r.o + 1 - (990 if r.g == "small" else 0)
