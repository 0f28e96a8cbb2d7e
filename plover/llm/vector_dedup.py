"""Link vectors with a high cosine, using binary codes of randomly rotated vectors.

A rotated unit vector is stored as its signs and one correction factor: how much of the
vector the signs capture. From these, an unbiased estimate of the cosine with any other
vector follows, and a bound on its error; only pairs whose bound reaches the threshold
are computed exactly. Groups of sign bits also serve as buckets, so that only vectors
agreeing in one of them meet. The number of buckets per vector is set so that a pair at
the threshold shares one with the chance ``RECALL``; closer pairs are found more surely.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.arrays import mixed, ragged
from plover.llm.components import components, stored
from plover.llm.vectors import by_length
from plover.session import run_folder

LEAST_COSINE = 0.9
RECALL = 0.99
ROTATIONS = 4
# Vectors a bucket should hold by chance, which sets the bits of a key.
CHANCE_ROWS = 8
# Larger buckets are compared tile by tile.
TILE_ROWS = 1024
LARGE_LIMIT = 1 << 20
# Standard errors allowed for in the estimate.
ERRORS = 4.0


@cache
def rotations(width: int) -> np.ndarray:
    """Random orthogonal matrices, side by side; the first gives the stored codes."""
    random = np.random.Generator(np.random.PCG64(width))
    return np.concatenate([np.linalg.qr(random.normal(size=(width, width)))[0] for _ in range(ROTATIONS)], axis=1)


@cache
def key_bits(width: int, bits: int, tables: int) -> np.ndarray:
    """The sign bits that make up each table's key."""
    random = np.random.Generator(np.random.PCG64(bits))
    size = ROTATIONS * width
    return np.array([random.permutation(size)[: min(bits, size)] for _ in range(tables)])


def table_keys(signs: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One key per vector and table."""
    chosen = key_bits(signs.shape[1] // ROTATIONS, bits, tables)
    weights = np.uint64(1) << np.arange(chosen.shape[1], dtype=np.uint64)
    keys = np.stack([signs[:, c].astype(np.uint64) @ weights for c in chosen], 1)
    return mixed(keys + (np.arange(tables, dtype=np.uint64) << np.uint64(48)) + np.uint64(signs.shape[1] << 40))


def unit_vectors(column: pa.Array, precision: np.dtype) -> np.ndarray:
    """Packed vectors as rows of length one, in double precision."""
    matrix = np.frombuffer(b"".join(column.to_pylist()), precision).reshape(len(column), -1).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def linked(left: dict, right: dict, least: float, table: int) -> np.ndarray:
    """Which pairs reach the cosine, among those that no earlier table brings together."""
    width = left["unit"].shape[1]
    signs = np.where(left["signs"][:, :width], 1.0, -1.0).astype(np.float32) / math.sqrt(width)
    captured = left["captured"][:, None]
    estimate = signs @ (right["unit"] @ rotations(width)[:, :width]).astype(np.float32).T / captured
    error = ERRORS * np.sqrt((1 - captured**2).clip(0) / captured**2 / max(width - 1, 1))
    a, b = np.nonzero(estimate + error >= least)
    exact = np.einsum("ij,ij->i", left["unit"][a], right["unit"][b]) >= least
    a, b = a[exact], b[exact]
    if table:
        new = ~(left["keys"][a, :table] == right["keys"][b, :table]).any(1)
        a, b = a[new], b[new]
    out = np.zeros(estimate.shape, bool)
    out[a, b] = True
    return out


def smallest_reachable(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id each row reaches over the links of one square matrix."""
    labels = ids.copy()
    while True:
        best = np.minimum(labels, np.where(near, labels[None, :], np.iinfo(np.int64).max).min(1))
        if (best == labels).all():
            return labels
        labels = best


def link_similar_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", least: float = LEAST_COSINE) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to each row.

    Rows are linked if their cosine, in double precision, is at least ``least``; each link
    found is exact and at least RECALL of those at the threshold are found. ``n_links``
    counts a row's links, ``component_id`` is the smallest id reachable and ``kept`` marks
    the row that has it. Rows with equal vectors are linked with each other and counted
    without being compared. A vector that is null, zero, or holds null or non-finite values
    is linked with nothing, nor are vectors of different lengths. Ids should be unique; a
    row without one is kept and linked with nothing. Input columns with the new names are
    replaced.
    """
    spark = vectors.sparkSession
    vectors = vectors.select([c for c in vectors.columns if c.lower() not in {"n_links", "component_id", "kept"}])
    folder = run_folder(spark, "similar-vectors")

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for rows, matrix in by_length(batch.column(1)):
                size = np.linalg.norm(matrix, axis=1)
                rows, matrix, size = rows[size > 0], matrix[size > 0], size[size > 0]
                raw = [m.tobytes() for m in matrix + 0.0]
                yield pa.RecordBatch.from_pydict({
                    "id": ids.take(pa.array(rows)),
                    "content": pa.array([hashlib.blake2b(r, digest_size=16).digest() for r in raw], pa.binary()),
                    "vector": pa.array([r.tobytes() for r in matrix.astype(precision)], pa.binary()),
                })

    # Vectors travel in their own precision.
    precision = np.dtype(np.float32 if vectors.schema[vector].dataType == T.ArrayType(T.FloatType(), True) else np.float64)
    named = vectors.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))
    usable = stored(named.mapInArrow(normalise, "id long, content binary, vector binary"), folder, "usable")
    classes = usable.groupBy("content").agg(F.min("id").alias("id"), F.count("id").alias("copies"))
    different = stored(usable.join(classes, ["content", "id"]).dropDuplicates(["content"]).select("id", "copies", "content", "vector"), folder, "different")

    # Keys grow with the table, so that buckets don't; tables follow from the recall.
    bits = max(8, math.ceil(math.log2(max(1, different.count()) / CHANCE_ROWS)))
    agree = (1 - math.acos(least) / math.pi) ** bits
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - agree))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sizes = np.array([len(u) for u in batch.column(2).to_pylist()])
                for size in np.unique(sizes).tolist():
                    part = batch.filter(pa.array(sizes == size))
                    signs = unit_vectors(part.column(2), precision) @ rotations(size // precision.itemsize) > 0
                    yield part, signs, table_keys(signs, bits, tables)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, keys in keyed(batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64))], ["bucket"])

    # Few buckets are large: at most one for every TILE_ROWS rows dealt, and never more than LARGE_LIMIT.
    nodes = different.select("id", "copies", "vector")
    least_rows = max(TILE_ROWS, different.count() * tables // LARGE_LIMIT)
    large = nodes.mapInArrow(count, "bucket long").groupBy("bucket").count().where(F.col("count") > least_rows)
    tiles = spark.sparkContext.broadcast({row[0]: math.ceil(row[1] / TILE_ROWS) for row in large.toLocalIterator()})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, signs, keys in keyed(batches):
            packed = pa.array([s.tobytes() for s in np.packbits(signs, axis=1)], pa.binary())
            spread = mixed(part.column(0).to_numpy().view(np.uint64))
            for table in range(tables):
                bucket = keys[:, table].view(np.int64)
                parts = np.array([tiles.value.get(k, 1) for k in bucket.tolist()])
                tile = (spread % parts.astype(np.uint64)).astype(np.int64)
                # A row of a large bucket goes to every pair of tiles that its own tile is part of.
                row = np.repeat(np.arange(parts.size), parts)
                other = ragged(np.zeros(parts.size, np.int64), parts)
                low, high = np.minimum(tile[row], other), np.maximum(tile[row], other)
                columns = [c.take(pa.array(row)) for c in (*part.columns, packed)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (bucket[row], low, high, tile[row])] + [pa.array([table] * row.size, pa.int32()), *columns], ["bucket", "low", "high", "tile", "table", "id", "copies", "vector", "signs"]
                )

    tiled = nodes.mapInArrow(deal, "bucket long, low long, high long, tile long, table int, id long, copies long, vector binary, signs binary")
    tiled = tiled.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            part = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
            column = lambda name: part.column(part.schema.get_field_index(name))
            ids, copies, tile = (column(n).to_numpy() for n in ("id", "copies", "tile"))
            unit = unit_vectors(column("vector"), precision)
            packed = np.frombuffer(b"".join(column("signs").to_pylist()), np.uint8).reshape(ids.size, -1)
            width, table = unit.shape[1], column("table")[0].as_py()
            signs = np.unpackbits(packed, axis=1)[:, : ROTATIONS * width].astype(bool)
            captured = np.abs(unit @ rotations(width)[:, :width]).sum(1) / math.sqrt(width)
            side = {"unit": unit, "signs": signs, "captured": captured, "keys": table_keys(signs, bits, table) if table else None}
            near = linked(side, side, least, table)
            near |= near.T
            np.fill_diagonal(near, False)
            reached = smallest_reachable(near, ids)
            if column("low")[0] != column("high")[0]:
                # Pairs inside one tile are counted where that tile meets itself.
                near &= tile[:, None] != tile[None, :]
            links = near @ copies
            found = np.flatnonzero((links > 0) | (reached < ids))
            return pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (ids, links, reached)], ["id", "links", "reached"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in (0, 1, 2)], 1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), batch.num_rows]
            for begin, end in zip(edges[:-1], edges[1:]):
                part = batch.slice(begin, end - begin)
                if held and any(held[0].column(i)[0] != part.column(i)[0] for i in (0, 1, 2)):
                    yield answer(held)
                    held = []
                held.append(part)
        if held:
            yield answer(held)

    compared = tiled.mapInArrow(compare, "id long, links long, reached long")
    compared = stored(compared.groupBy("id", "reached").agg(F.sum("links").alias("links")), folder, "compared")
    labels = components(compared.select(F.col("id").alias("left"), F.col("reached").alias("right")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    groups = different.select("id", "copies", "content").join(links, "id", "left").join(labels, "id", "left")
    groups = groups.select("content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    placed = usable.select(F.col("id").alias("_id"), "content").join(groups, "content").drop("content")
    out = vectors.join(placed, vectors[id] == placed["_id"], "left")
    component = F.coalesce(placed["component_id"], vectors[id].cast("long"))
    kept = F.coalesce(vectors[id] == component, F.lit(True))
    return out.select(*[vectors[c] for c in vectors.columns], F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), kept.alias("kept"))
