import numpy as np
import pytest

from plover.operators.products import best_products


@pytest.mark.parametrize("tile_rows", [(8192, 65536), (7, 30)])
def test_best_products_over_tiles(spark, tile_rows):
    """Equal to a full search, with ties, barred pairs and a left row whose every right row but one is barred."""
    rng = np.random.default_rng(4)
    a, b = rng.integers(-3, 4, (40, 3)).astype(float), rng.integers(-3, 4, (3000, 3)).astype(float)
    barred = {(int(x), int(y)) for x, y in zip(rng.integers(0, 40, 2000), rng.integers(0, 3000, 2000))} | {(5, i) for i in range(2999)}
    table = lambda rows: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id int, features array<float>")
    found = best_products(table(a), table(b), spark.createDataFrame(sorted(barred), "left int, right int"), 4, *tile_rows)
    expected = set()
    for i, v in enumerate(a):
        scores = b @ v
        near = [j for j in np.lexsort((np.arange(3000), -scores)) if (i, int(j)) not in barred][:4]
        expected |= {(i, int(j), float(scores[j]), rank) for rank, j in enumerate(near, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert sum(e[0] == 5 for e in expected) == 1
