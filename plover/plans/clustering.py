"""Item rating vectors: validation, k-means, nearest-centre assignment, cluster
listings and nearest neighbours.

K-means runs as ``pyspark.ml.clustering.KMeans`` over the whole item table.
Assigning items to given centres is a projection: the k centres are model
parameters inlined into the expression, so no join or shuffle is needed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.vectors import nearest_of, squared_distance
from plover.operators.quarantine import Checked, split_valid
from plover.operators.ranking import first_n_per_group, top_k
from plover.plans.output import RunOutputs
from plover.sources.tables import read_table

PANEL_WIDTH = 128


def parse_item_vectors(raw: DataFrame, width: int = PANEL_WIDTH) -> Checked:
    """Vectors of exactly ``width`` non-null values, one per item; others set aside with their length."""
    ok = (F.size("features") == width) & F.forall("features", lambda v: v.isNotNull())
    checked = split_valid(
        raw, ok, good_cols=["item_id", "features"], bad_cols=["item_id", F.size("features").alias("length")],
        reason=F.lit("vector has the wrong length or a missing value"),
    )
    return Checked(checked.good.dropDuplicates(["item_id"]), checked.bad)


def valid_vectors(raw: DataFrame, width: int = PANEL_WIDTH) -> DataFrame:
    return parse_item_vectors(raw, width).good


def fit_kmeans(vectors: DataFrame, k: int = 10, max_iter: int = 100, seed: int = 7) -> KMeansModel:
    """Euclidean k-means on the raw values; iterates until the centres stop moving or the cap."""
    data = vectors.select("item_id", array_to_vector("features").alias("v"))
    km = KMeans(k=k, maxIter=max_iter, seed=seed, tol=1e-12, featuresCol="v", predictionCol="cluster",
                initMode="k-means||")
    return km.fit(data)


def assign(vectors: DataFrame, centres: list) -> DataFrame:
    """``item_id, cluster, distance`` to the nearest centre; ties to the smaller cluster."""
    best = nearest_of(F.col("features"), centres)
    return vectors.select("item_id", best.getField("cluster").cast("int").alias("cluster"),
                          best.getField("distance").alias("distance"))


def kmeans_centres(raw: DataFrame, k: int = 10, max_iter: int = 100, seed: int = 7,
                   width: int = PANEL_WIDTH) -> DataFrame:
    """One row per cluster: centre, member count and the members' squared-distance cost."""
    vectors = valid_vectors(raw, width)
    model = fit_kmeans(vectors, k, max_iter, seed)
    centres = [c.tolist() for c in model.clusterCenters()]
    members = assign(vectors, centres).join(vectors, "item_id")
    spark = raw.sparkSession
    centre_df = spark.createDataFrame([(i, c) for i, c in enumerate(centres)], "cluster int, centre array<double>")
    costs = members.join(F.broadcast(centre_df), "cluster").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_members"), F.sum(squared_distance(F.col("features"), F.col("centre"))).alias("cost")
    )
    return centre_df.join(costs, "cluster", "left").select(
        "cluster", "centre", F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
    )


def smallest_id_centres(vectors: DataFrame, k: int = 10) -> list:
    """The vectors of the ``k`` items with the smallest ids, in id order (k rows reach the driver)."""
    return [r.features for r in top_k(vectors, [F.asc("item_id")], k).collect()]


def kmeans_assign(raw: DataFrame, k: int = 10, width: int = PANEL_WIDTH) -> DataFrame:
    """Every valid item's nearest of the ``k`` smallest-id items' vectors."""
    vectors = valid_vectors(raw, width)
    return assign(vectors, smallest_id_centres(vectors, k))


def cluster_examples(raw: DataFrame, movies: DataFrame, k: int = 10, n: int = 5, max_iter: int = 100,
                     seed: int = 7, width: int = PANEL_WIDTH) -> DataFrame:
    """Up to ``n`` smallest-id titled members of each k-means cluster."""
    vectors = valid_vectors(raw, width)
    model = fit_kmeans(vectors, k, max_iter, seed)
    members = assign(vectors, [c.tolist() for c in model.clusterCenters()])
    titled = members.join(movies.select("item_id", "title", "genres"), "item_id")
    return first_n_per_group(titled, ["cluster"], [F.asc("item_id")], n).select("cluster", "item_id", "title", "genres")


def cluster_listing(examples: DataFrame) -> list[str]:
    """A printable listing: a heading per cluster, then ``id<TAB>title<TAB>genres`` lines.

    The examples are at most k * n rows, so they are gathered for printing.
    """
    lines: list[str] = []
    current = None
    for r in examples.orderBy("cluster", "item_id").collect():
        if r.cluster != current:
            current = r.cluster
            lines.append(f"Cluster {current}")
        lines.append(f"{r.item_id}\t{r.title}\t{r.genres}")
    return lines


def _tile_neighbours(n: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        queries = pdf[pdf["role"] == 0]
        cands = pdf[pdf["role"] == 1]
        if queries.empty or cands.empty:
            return pd.DataFrame({"item_id": [], "neighbour_id": []}, dtype="int64")
        q = np.stack(queries["features"].to_numpy())
        c = np.stack(cands["features"].to_numpy())
        sq = (q * q).sum(1)[:, None] + (c * c).sum(1)[None, :] - 2.0 * q @ c.T
        qid = queries["item_id"].to_numpy()
        cid = cands["item_id"].to_numpy()
        sq[qid[:, None] == cid[None, :]] = np.inf
        keep = min(n, len(cid))
        idx = np.argpartition(sq, keep - 1, axis=1)[:, :keep] if keep < len(cid) else np.tile(np.arange(len(cid)), (len(qid), 1))
        rows_q = np.repeat(qid, idx.shape[1])
        rows_c = cid[idx.ravel()]
        out = pd.DataFrame({"item_id": rows_q, "neighbour_id": rows_c})
        return out[out["item_id"] != out["neighbour_id"]]
    return run


def item_nearest_neighbours(raw: DataFrame, n: int = 5, tile_rows: int = 2000, width: int = PANEL_WIDTH) -> DataFrame:
    """Exact ``n`` nearest other items per item, computed over bounded tiles.

    Items are hashed into blocks of about ``tile_rows``; every (query block,
    candidate block) tile is one pandas group holding at most two blocks, in
    which NumPy proposes each query's ``n`` nearest candidates. Exact
    distances of the proposals are recomputed in Spark and ranked per item.
    """
    spark = raw.sparkSession
    vectors = valid_vectors(raw, width).persist()
    total = vectors.count()
    blocks = max(1, math.ceil(total / tile_rows))
    blocked = vectors.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    grid = spark.range(blocks * blocks).select(
        (F.col("id") / blocks).cast("long").alias("qb"), F.pmod(F.col("id"), F.lit(blocks)).alias("cb")
    )
    queries = blocked.join(grid, blocked.block == grid.qb).select("qb", "cb", "item_id", "features", F.lit(0).alias("role"))
    cands = blocked.join(grid, blocked.block == grid.cb).select("qb", "cb", "item_id", "features", F.lit(1).alias("role"))
    proposals = queries.unionByName(cands).groupBy("qb", "cb").applyInPandas(
        _tile_neighbours(n), "item_id long, neighbour_id long"
    )
    a = vectors.select("item_id", F.col("features").alias("fa"))
    b = vectors.select(F.col("item_id").alias("neighbour_id"), F.col("features").alias("fb"))
    exact = proposals.join(a, "item_id").join(b, "neighbour_id").select(
        "item_id", "neighbour_id", F.sqrt(squared_distance(F.col("fa"), F.col("fb"))).alias("distance")
    )
    ranked = first_n_per_group(exact, ["item_id"], [F.asc("distance"), F.asc("neighbour_id")], n, rank_col="rank")
    return ranked.select("item_id", "neighbour_id", F.col("rank").cast("int"), "distance")


# Jobs over a folder of raw tables.


def parse_item_vectors_job(spark: SparkSession, folder: str, width: int = PANEL_WIDTH,
                           out: str | None = None) -> DataFrame:
    """Valid vectors; rejected ones are stored with their length for inspection."""
    outputs = RunOutputs(spark, "parse_item_vectors", out)
    checked = parse_item_vectors(read_table(spark, folder, "item_vectors"), width)
    checked.write_rejects(outputs.path("rejected_vectors"))
    return checked.good


def kmeans_centres_job(spark: SparkSession, folder: str) -> DataFrame:
    return kmeans_centres(read_table(spark, folder, "item_vectors"))


def kmeans_assign_job(spark: SparkSession, folder: str) -> DataFrame:
    return kmeans_assign(read_table(spark, folder, "item_vectors"))


def cluster_examples_job(spark: SparkSession, folder: str) -> DataFrame:
    examples = cluster_examples(read_table(spark, folder, "item_vectors"), read_table(spark, folder, "movies"))
    examples = examples.persist()
    for line in cluster_listing(examples):
        print(line)
    return examples


def item_nearest_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_nearest_neighbours(read_table(spark, folder, "item_vectors"))


VALID_VECTORS_SQL = """
SELECT DISTINCT item_id, features FROM item_vectors
WHERE len(features) = 128 AND len(list_filter(features, lambda v: v IS NULL)) = 0
"""

KMEANS_ASSIGN_SQL = f"""
WITH v AS ({VALID_VECTORS_SQL}),
c AS (SELECT (row_number() OVER (ORDER BY item_id) - 1)::INTEGER AS cluster, features AS centre
      FROM (SELECT * FROM v ORDER BY item_id LIMIT 10)),
d AS (SELECT v.item_id, c.cluster,
             sqrt(list_sum(list_transform(list_zip(v.features, c.centre), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
               AS distance
      FROM v, c)
SELECT item_id, cluster, distance FROM d
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY distance, cluster) = 1
"""
