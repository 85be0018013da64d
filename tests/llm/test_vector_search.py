import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultforge.llm import vector_search


def best(rows, is_query, k):
    """All scores of every query, sorted."""
    found = set()
    for q, x in {(i, v) for i, v in rows if is_query(i)}:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q)
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("size, spread", [(3, 2), (400, 3), (400, 1000)])
def test_equals_sorting_all_scores(spark, monkeypatch, size, spread):
    monkeypatch.setattr(vector_search, "QUERIES", 16)
    monkeypatch.setattr(vector_search, "CANDIDATES", 64)
    made = np.random.default_rng(size + spread).integers(-spread, spread + 1, (size, 6)).tolist()
    rows = [(i, tuple(v)) for i, v in enumerate(made)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_k(table, F.col("vec_id") % 5 == 0, k=7)
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect()}
    assert got == best(rows, lambda i: i % 5 == 0, 7)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, -0.01]), (0, [1.0, -0.01]), (1, [1.0, None]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]),
            (5, []), (None, [1.0, 1.0]), (6, [0.5, 0.5]), (7, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = table.select("vec_id", vector_search.integers("embedding").alias("vector"))
    found = vector_search.top_k(vectors, F.col("vec_id") % 2 == 0).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == {(0, 1, 6, 64 * 32 - 32), (6, 1, 0, 64 * 32 - 32), (6, 2, 0, 2016)}
    assert vector_search.top_k(vectors.limit(0), F.lit(True)).isEmpty()
