"""Vector search against brute force over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetables.llm import vector_search


@pytest.mark.parametrize("block_values", [1 << 21, 2000])
def test_neighbours_equal_brute_force(spark, monkeypatch, block_values):
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", block_values)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 24)) * rng.uniform(0.1, 5, (600, 1))
    vectors[100:180] = vectors[100]
    vectors[200:260] = vectors[200] + rng.normal(0, 1e-4, (60, 24))
    rows = [(i, v, "clash") for i, v in enumerate(vectors.tolist())]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24]
    frame = spark.createDataFrame(rows + rows[:5] + [(1000 + i, v, None) for i, v in enumerate(odd)] + [(None, vectors[0].tolist(), None), (2000, [1.0], None), (2001, [-2.0], None)],
                                  "vec_id long, embedding array<double>, size string").repartition(4)
    index = vector_search.index_vectors(frame).cache()
    found = {}
    for r in sorted(vector_search.search(index, index.where((F.col("vec_id") % 7 == 0) | (F.col("vec_id") > 1000)), 10).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found.pop(2000) == [(2001, -2.0)] and found.pop(2001) == [(2000, -2.0)]
    assert sorted(found) == list(range(0, 600, 7))
    same = 0
    for query, near in found.items():
        scores = (vectors * vectors[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:10]
        assert all(score == pytest.approx(scores[i]) for i, score in near) and len(near) == 10
        same += len({i for i, _ in near} & set(best.tolist()))
        if query in (105, 112):
            assert [i for i, _ in near] == best.tolist()
    assert same >= 0.99 * 10 * len(found)
    assert vector_search.search(index.limit(0), index, 10).count() == 0
