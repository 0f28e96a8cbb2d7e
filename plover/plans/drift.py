"""Which features are distributed differently in training and test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.running import running_totals
from plover.operators.stored import stored
from plover.sources.tables import read_table

FEATURE = ["set_name", "position"]


def feature_drift(examples: DataFrame) -> DataFrame:
    """(set_name, position, n_train, n_test, distance) per feature with values in both splits.

    ``distance`` is the largest difference between the shares of train and of test values
    that are at most x, over all x (the Kolmogorov-Smirnov distance): 0 for equal
    distributions, 1 for separate ones. Null and NaN are no values. Rows are counted per
    distinct value first, and a feature's values may spread over many tasks.
    """
    rows = examples.where(F.col("split").isin("train", "test")).select("set_name", "split", F.posexplode("features").alias("position", "value"))
    rows = rows.where(F.col("value").isNotNull() & ~F.isnan("value"))
    counted = [F.count_if(F.col("split") == s).alias(s) for s in ("train", "test")]
    counts = stored(rows.groupBy(*FEATURE, "value").agg(*counted))
    totals = counts.groupBy(*FEATURE).agg(F.sum("train").alias("n_train"), F.sum("test").alias("n_test"))
    totals = totals.where("n_train > 0 AND n_test > 0")
    gap = F.abs(F.col("train") / F.col("n_train") - F.col("test") / F.col("n_test"))
    reached = running_totals(counts, FEATURE, ["value"], ["train", "test"]).join(totals, FEATURE)
    return reached.groupBy(*FEATURE, "n_train", "n_test").agg(F.max(gap).alias("distance"))


FEATURE_DRIFT_SQL = """
WITH pos AS (SELECT set_name, split, features, unnest(range(len(features))) AS position FROM shift_examples WHERE split IN ('train', 'test')),
v AS (SELECT set_name, position::INTEGER AS position, split, features[position + 1] AS value FROM pos),
ok AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
n AS (SELECT set_name, position, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test FROM ok GROUP BY 1, 2),
c AS (
  SELECT set_name, position, count(*) FILTER (split = 'train') OVER upto AS train, count(*) FILTER (split = 'test') OVER upto AS test
  FROM ok WINDOW upto AS (PARTITION BY set_name, position ORDER BY value RANGE UNBOUNDED PRECEDING)
)
SELECT set_name, position, n_train, n_test, max(abs(train / n_train - test / n_test)) AS distance
FROM c JOIN n USING (set_name, position) WHERE n_train > 0 AND n_test > 0 GROUP BY ALL
"""


def feature_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return feature_drift(read_table(spark, folder, "shift_examples"))
