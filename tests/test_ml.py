import numpy as np
import pytest
from pyspark.sql import functions as F

from plover.plans import clustering as cl
from plover.plans import ratings as ra
from plover.sources.tables import read_table
from tests.oracle import assert_matches


def test_parse_vectors_sets_aside_bad_rows(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0]), (3, [1.0, None]), (4, [0.0, 0.0])]
    checked = cl.parse_item_vectors(spark.createDataFrame(rows, "item_id bigint, features array<double>"), width=2)
    assert sorted(r.item_id for r in checked.good.collect()) == [1, 4]
    assert sorted((r.item_id, r.length) for r in checked.bad.collect()) == [(2, 1), (3, 2)]


def test_kmeans_laws(spark, sf01):
    raw = read_table(spark, sf01, "item_vectors")
    centres = cl.kmeans_centres(raw).collect()
    vectors = {r.item_id: np.array(r.features) for r in cl.valid_vectors(raw).collect()}
    c = np.array([r.centre for r in sorted(centres, key=lambda r: r.cluster)])
    x = np.array(list(vectors.values()))
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    labels = d.argmin(1)
    assert sum(r.n_members for r in centres) == len(vectors)
    for r in centres:
        members = x[labels == r.cluster]
        assert len(members) == r.n_members > 0
        assert np.allclose(members.mean(0), r.centre, rtol=1e-6, atol=1e-9)
        assert r.cost == pytest.approx(((members - r.centre) ** 2).sum(), rel=1e-6)


def test_kmeans_assign_matches_sql(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        assert_matches(cl.kmeans_assign(read_table(spark, folder, "item_vectors")), folder, cl.KMEANS_ASSIGN_SQL)


def test_cluster_examples_laws(spark, sf01):
    ex = cl.cluster_examples(read_table(spark, sf01, "item_vectors"), read_table(spark, sf01, "movies")).collect()
    per = {}
    for r in ex:
        per.setdefault(r.cluster, []).append(r.item_id)
    assert len(per) <= 10 and all(len(v) <= 5 for v in per.values())
    assert len({r.item_id for r in ex}) == len(ex)


def test_nearest_neighbours_recall_and_exact_distances(spark, sf01):
    raw = read_table(spark, sf01, "item_vectors")
    got = cl.item_nearest_neighbours(raw, n=5, tile_rows=20).collect()
    vec = {r.item_id: np.array(r.features) for r in cl.valid_vectors(raw).collect()}
    ids = sorted(vec)
    x = np.array([vec[i] for i in ids])
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    found = 0
    for qi, q in enumerate(ids):
        row = [r for r in got if r.item_id == q]
        assert len(row) == min(5, len(ids) - 1)
        others = sorted((d[qi, j], ids[j]) for j in range(len(ids)) if j != qi)
        kth = others[4][0]
        found += sum(1 for r in row if r.distance <= kth + 1e-9)
        for r in row:
            assert r.distance == pytest.approx(d[qi, ids.index(r.neighbour_id)], rel=1e-9)
    assert found >= 0.9 * 5 * len(ids)


def test_als_beats_variance_on_planted_matrix(spark):
    rows = [(u, i, float(1 + (u % 3) * (i % 3)), None) for u in range(60) for i in range(40)]
    raw = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, rated_at timestamp")
    result = ra.als_holdout_mse(raw).first()
    variance = float(np.var([r[2] for r in rows]))
    assert result.mse < 0.25 * variance
    assert result.n_scored + result.n_dropped == ra.ratings_split(raw).where("side = 'test'").count()


def test_recommendations_skip_rated_items(spark, sf01):
    raw = read_table(spark, sf01, "ratings")
    recs = ra.als_top_recommendations(raw, n=3)
    train = ra.ratings_split(raw).where("side = 'train'")
    assert recs.join(train, ["user_id", "item_id"], "left_semi").count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("m")).collect()
    assert all(r.n == r.m <= 3 for r in per_user)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_ratings_against_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    raw, movies = read_table(spark, path, "ratings"), read_table(spark, path, "movies")
    assert_matches(ra.validate_ratings(raw).good, path, ra.VALIDATE_RATINGS_SQL)
    assert_matches(ra.ratings_split(raw), path, ra.RATINGS_SPLIT_SQL)
    assert_matches(ra.item_mean_baseline_mse(raw), path, ra.ITEM_MEAN_BASELINE_MSE_SQL)
    assert_matches(ra.most_rated_movies(raw, movies), path, ra.MOST_RATED_MOVIES_SQL, ordered=True)
    assert_matches(ra.genre_rating_stats(raw, movies), path, ra.GENRE_RATING_STATS_SQL)
