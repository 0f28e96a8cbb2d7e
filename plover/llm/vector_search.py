"""Exact search for the vectors with the highest inner products, by ball trees.

Vectors are cut into shards, each with a ball tree. A query block goes down a tree
together: the child whose bound is higher comes first, and a query leaves where its
current k-th score can no longer be reached. The k-th score over a small sample is a
valid start for every shard, so little is searched or sent on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.llm.components import stored
from plover.llm.vectors import by_length
from plover.session import run_folder

SHARD_ROWS = 8192
QUERY_ROWS = 1024
LEAF_ROWS = 128
SAMPLE_ROWS = 2048
PACKED = "part long, width int, ids binary, vectors binary"


@dataclass
class Best:
    """The best scores and ids so far of each query, in order."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def none(cls, queries: int, k: int) -> Best:
        return cls(np.full((queries, k), np.iinfo(np.int64).min), np.full((queries, k), np.iinfo(np.int64).max))

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, own: np.ndarray) -> None:
        """Merge scores of ``ids`` for the queries ``rows``, leaving out each query's own id."""
        last_score, last_id = self.scores[rows, -1][:, None], self.ids[rows, -1][:, None]
        better = ((scores > last_score) | ((scores == last_score) & (ids < last_id))) & (ids != own[rows][:, None])
        for i in np.flatnonzero(better.any(1)).tolist():
            row, new = rows[i], better[i]
            all_scores = np.concatenate([self.scores[row], scores[i, new]])
            all_ids = np.concatenate([self.ids[row], ids[new]])
            order = np.lexsort((all_ids, ~all_scores))[: self.scores.shape[1]]
            self.scores[row], self.ids[row] = all_scores[order], all_ids[order]


class BallTree:
    """A node is a range of rows with its centre, radius and smallest id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self.build(np.arange(ids.size))

    def build(self, rows: np.ndarray):
        points = self.vectors[rows]
        centre = points.mean(0)
        distance = np.linalg.norm(points - centre, axis=1)
        children = None
        if rows.size > LEAF_ROWS and distance.max() > 0:
            pole = points[distance.argmax()]
            along = points @ (points[np.linalg.norm(points - pole, axis=1).argmax()] - pole)
            order = np.argsort(along, kind="stable")
            half = rows.size // 2
            children = self.build(rows[order[:half]]), self.build(rows[order[half:]])
        return centre, distance.max(), self.ids[rows].min(), rows, children

    def search(self, queries: np.ndarray, own: np.ndarray, best: Best) -> None:
        norms = np.linalg.norm(queries, axis=1)

        def bounds(node, rows: np.ndarray) -> np.ndarray:
            # Scores are whole numbers, so rounding errors below one half don't matter.
            return np.floor(queries[rows] @ node[0] + norms[rows] * node[1] + 0.5)

        def visit(node, rows: np.ndarray, bound: np.ndarray) -> None:
            last = best.scores[rows, -1]
            rows = rows[(bound > last) | ((bound == last) & (node[2] < best.ids[rows, -1]))]
            if not rows.size:
                return
            if node[4] is None:
                for part in np.array_split(node[3], math.ceil(node[3].size / SHARD_ROWS)):
                    scores = (queries[rows] @ self.vectors[part].T).astype(np.int64)
                    best.add(rows, scores, self.ids[part], own)
                return
            found = [(child, bounds(child, rows)) for child in node[4]]
            for child, bound in sorted(found, key=lambda pair: -pair[1].sum()):
                visit(child, rows, bound)

        every = np.arange(own.size)
        visit(self.root, every, bounds(self.root, every))


def pack_vectors(vectors: DataFrame, scale: int, rows: int) -> DataFrame:
    """Whole-number vectors floor(scale * x), ``rows`` to a packed row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def packed(width: int) -> pa.RecordBatch:
            ids, parts = (np.concatenate(x) for x in zip(*held.pop(width)))
            return pa.RecordBatch.from_pydict(
                {"part": [0], "width": pa.array([width], pa.int32()), "ids": [ids.tobytes()], "vectors": [parts.astype(np.float32).tobytes()]}
            )

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, matrix in by_length(batch.column(1)):
                for start in range(0, at.size, rows):
                    width = matrix.shape[1]
                    part = at[start : start + rows]
                    held.setdefault(width, []).append((ids[part], np.floor(scale * matrix[start : start + rows])))
                    if sum(x[0].size for x in held[width]) >= rows:
                        yield packed(width)
        for width in list(held):
            yield packed(width)

    return vectors.mapInArrow(pack, PACKED).withColumn("part", F.monotonically_increasing_id())


def unpack(row: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.frombuffer(row[f"{side}vectors"], np.float32).reshape(-1, row["width"])
    return np.frombuffer(row[f"{side}ids"], np.int64), vectors.astype(np.float64)


def highest_inner_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 64, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest-scoring other rows of each query row, exactly.

    Components x become floor(``scale`` * x); the score is the whole-number inner product
    (exact below 2**53 if components fit 24 bits). Returns ``query_id``, ``rank`` (from 1),
    the other row's id under its own name and ``score``; ties go to the smaller id and a
    query with fewer candidates gets them all. Rows whose id or vector is null, or whose
    vector holds null or non-finite values, take no part; vectors meet only others of
    their length. Other columns are ignored.
    """
    folder = run_folder(vectors.sparkSession, "vector-search")
    vectors = vectors.where(F.col(id).isNotNull())
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))
    queries = vectors.where(is_query).select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))
    # Shards are smaller than their limit where that keeps more tasks busy.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_rows = min(SHARD_ROWS, max(LEAF_ROWS, math.ceil(rows.count() / (2 * tasks))))
    shards = stored(pack_vectors(rows, scale, shard_rows), folder, "shards")
    blocks = stored(pack_vectors(queries, scale, QUERY_ROWS), folder, "queries")
    # A fixed number of rows, whatever the table's size.
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    sample = [r.asDict() for r in pack_vectors(sample.coalesce(1), scale, SAMPLE_ROWS).collect()]
    start = vectors.sparkSession.sparkContext.broadcast({r["width"]: unpack(r, "") for r in sample})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = (None, None)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if tree[0] != row["part"]:
                    tree = row["part"], BallTree(*unpack(row, ""))
                own, wanted = unpack(row, "query_")
                best = Best.none(own.size, k)
                if row["width"] in start.value:
                    ids, known = start.value[row["width"]]
                    best.add(np.arange(own.size), (wanted @ known.T).astype(np.int64), ids, own)
                # Sampled rows only set the score to beat; their own shard reports them.
                least = Best(best.scores[:, -1:].copy(), best.ids[:, -1:].copy())
                best = Best.none(own.size, k)
                best.scores[:] = np.where(least.ids < np.iinfo(np.int64).max, least.scores - 1, least.scores)
                tree[1].search(wanted, own, best)
                found = best.ids != np.iinfo(np.int64).max
                query = np.repeat(own, found.sum(1))
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best.ids[found]), pa.array(best.scores[found])], ["query_id", "id", "score"])

    # Each shard meets each query block once: blocks go to every slot, shards to one.
    slots = max(1, shards.count())
    shards = shards.withColumn("slot", F.pmod(F.xxhash64("part"), F.lit(slots)))
    sent = blocks.select(
        F.col("width").alias("query_width"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot"),
    )
    # The copies are far larger than the blocks they are estimated by, so neither side is broadcast.
    pairs = shards.hint("merge").join(sent, "slot").where("width = query_width")
    found = pairs.mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id), "score")
