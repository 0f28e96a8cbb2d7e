from plover.plans.ratings import split_bucket, validate_ratings
from plover.plans.tuning import recommender_tuning
from plover.sources.tables import read_table
from pyspark.sql import functions as F


def test_one_setting_is_chosen_and_beats_item_means(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.01", "ratings")
    rows = recommender_tuning(raw, ranks=(5, 10), regs=(0.1, 0.3)).collect()
    assert [(r.rank, r.reg) for r in rows] == [(5, 0.1), (5, 0.3), (10, 0.1), (10, 0.3)]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].validation_mse == min(r.validation_mse for r in rows)
    assert all((r.test_mse is None) != r.chosen for r in rows)
    valid = validate_ratings(raw).good.withColumn("bucket", split_bucket())
    means = valid.where("bucket < 60").groupBy("item_id").agg(F.avg("rating").alias("mean"))
    baseline = valid.where("bucket >= 80").join(means, "item_id").agg(F.avg((F.col("rating") - F.col("mean")) ** 2)).first()[0]
    assert chosen[0].test_mse < baseline
