"""Nearest neighbours against all inner products."""

from __future__ import annotations

import numpy as np

from ledgerlake.llm.neighbours import nearest_neighbours, usable_vectors


def test_blocks_give_the_exact_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 24)).astype(np.float32)
    vectors[50:90] = vectors[7]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(300, None), (301, [0.0] * 24), (302, [float("nan")] * 24), (303, [float("inf")] + [0.0] * 23), (304, [None] * 24), (None, [1.0] * 24), (7, vectors[7].tolist()), (305, [1.0, 2.0])]
    table = usable_vectors(spark.createDataFrame(rows + odd, "id long, vector array<float>"), "id", "vector")
    assert table.count() == 301
    found = nearest_neighbours(table.where("id % 7 = 0"), table, k=20, query_rows=16, candidate_rows=64).orderBy("query_id", "rank").collect()
    exact = vectors.astype(np.float64)
    for query in range(0, 300, 7):
        scores = (exact * exact[query]).sum(axis=1)
        want = [k for k in np.lexsort((np.arange(300), -scores)) if k != query][:20]
        got = [r for r in found if r.query_id == query]
        assert [r.id for r in got] == want and [r.rank for r in got] == list(range(1, 21))
        assert np.allclose([r.score for r in got], scores[want], rtol=1e-12)
    assert nearest_neighbours(table.where("id < 0"), table).collect() == []
    few = nearest_neighbours(table.where("id = 0"), table.where("id < 4")).collect()
    assert len(few) == 3
