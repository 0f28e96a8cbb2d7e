"""For every vector of one table, the vectors of another with the highest inner products.

Both tables are packed into tiles, and every pair of tiles is one row of a join. A task
multiplies its two tiles and keeps the best few of each row, so that neither the products
nor the pairs that are left out travel between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.operators.ranking import first_n_per_group

LEFT_ROWS, RIGHT_ROWS = 8192, 65536
# Left rows that are multiplied at a time.
PART_ROWS = 32
FOUND = "left int, right int, score float"


def best_products(
    left: DataFrame, right: DataFrame, barred: DataFrame, n: int, left_rows: int = LEFT_ROWS, right_rows: int = RIGHT_ROWS
) -> DataFrame:
    """(left, right, score, rank): each left row's ``n`` right rows with the highest inner product.

    ``left`` and ``right`` have densely numbered rows (id int, features array<float>).
    ``barred`` holds the distinct pairs (left, right) to leave out. Ties go to the smaller right id.
    """

    def tiles(rows: DataFrame, side: str, size: int) -> DataFrame:
        tile = F.floor(F.col("id") / size).alias(f"{side}_tile")
        packed = rows.groupBy(tile).agg(F.collect_list(F.struct("id", "features")).alias("m"))
        return packed.select(f"{side}_tile", F.col("m.id").alias(f"{side}_ids"), F.flatten("m.features").alias(f"{side}_points"))

    a, b = tiles(left, "left", left_rows), tiles(right, "right", right_rows)
    keys = ["left_tile", "right_tile"]
    a_copies = a.crossJoin(F.broadcast(right.select(F.floor(F.col("id") / right_rows).alias("right_tile")).distinct()))
    b_copies = b.crossJoin(F.broadcast(left.select(F.floor(F.col("id") / left_rows).alias("left_tile")).distinct()))
    out = barred.groupBy(F.floor(F.col("left") / left_rows).alias("left_tile"), F.floor(F.col("right") / right_rows).alias("right_tile"))
    out = out.agg(F.collect_list(F.struct("left", "right")).alias("m")).select(*keys, F.col("m.left").alias("left_out"), F.col("m.right").alias("right_out"))
    # A broadcast would leave all pairs to the few tasks that read the tiles.
    pairs = a_copies.hint("merge").join(b_copies, keys).join(out.hint("merge"), keys, "left")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples():
                barred = (np.empty(0, int), np.empty(0, int)) if p.left_out is None else (p.left_out, p.right_out)
                yield best_of_tiles(p.left_ids, p.left_points, p.right_ids, p.right_points, *barred, n)

    found = pairs.drop(*keys).mapInPandas(search, FOUND)
    return first_n_per_group(found, ["left"], [F.desc("score"), F.asc("right")], n, rank_col="rank")


def best_of_tiles(left_ids, left_points, right_ids, right_points, left_out, right_out, n: int) -> pd.DataFrame:
    """(left, right, score) of the ``n`` best right rows of each left row in a pair of tiles."""
    a, b = left_points.reshape(len(left_ids), -1), right_points.reshape(len(right_ids), -1)
    order = np.argsort(right_ids)
    right_ids, b = right_ids[order], b[order]
    by_id = np.argsort(left_ids)
    row = by_id[np.searchsorted(left_ids, left_out, sorter=by_id)]
    order = np.argsort(row, kind="stable")
    row, column = row[order], np.searchsorted(right_ids, right_out)[order]
    # The n-th highest of the maxima of ``groups`` groups is a score that n right rows reach.
    groups = max(16 * n, 1024)
    size = len(right_ids) // groups
    # By so much can the fast products below lead to another choice than the exact order of additions.
    rounding = 2.5e-7 * a.shape[1] * np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1).max()
    found = []
    for start in range(0, len(a), PART_ROWS):
        scores = b @ a[start : start + PART_ROWS].T
        own = slice(*np.searchsorted(row, [start, start + PART_ROWS]))
        scores[column[own], row[own] - start] = -np.inf
        most = scores if size < 2 else scores[: groups * size].reshape(size, groups, -1).max(0)
        reached = np.partition(most, len(most) - n, axis=0)[len(most) - n] if len(most) > n else -np.inf
        place, mine = np.nonzero((scores >= reached - rounding[start : start + PART_ROWS]) & (scores > -np.inf))
        # The factors' products are added one after the other, so that a score doesn't depend on its tile.
        score = np.zeros(len(mine), a.dtype)
        for x, y in zip(a[start + mine].T, b[place].T):
            score += x * y
        order = np.lexsort((place, -score, mine))
        mine = mine[order]
        kept = np.arange(len(mine)) - np.searchsorted(mine, mine) < n
        order, mine = order[kept], mine[kept]
        found.append(pd.DataFrame({"left": left_ids[start + mine], "right": right_ids[place[order]], "score": score[order]}))
    return pd.concat(found)
