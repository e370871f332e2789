"""The largest inner products equal those of a full comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchlens.llm import top_products as module
from batchlens.llm.top_products import nearest_vectors, top_products

SCHEMA = "vec_id long, embedding array<float>, rank string"


def compared(rows, is_query, k, scale=1024):
    """All products of all pairs, in Python integers."""
    whole = [(i, n, [math.floor(float(x) * scale) for x in v]) for n, (i, v) in enumerate(rows)
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, n, v in whole:
        if is_query(i):
            others = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, m, w in whole if m != n)[:k]
            found += [(i, rank, j, -s) for rank, (s, j, _) in enumerate(others, 1)]
    return sorted(found)


@pytest.mark.parametrize("lengths", ["equal", "spread"])
def test_equals_a_full_comparison(spark, monkeypatch, lengths):
    monkeypatch.setattr(module, "VECTORS_AT_ONCE", 50)
    monkeypatch.setattr(module, "QUERIES_AT_ONCE", 7)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(700, 12)) * (1.5 ** -np.arange(12))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= np.exp(rng.normal(size=(700, 1))) if lengths == "spread" else 1
    vectors[300:500] = vectors[300]  # one vector many times over
    vectors = vectors.astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(5)
    got = top_products(df, F.col("vec_id") % 10 == 0, 6)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == compared(rows, lambda i: i % 10 == 0, 6)


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [math.nan, 1.0]), (4, [math.inf, 0.0]), (None, [1.0, 1.0]),
            (5, []), (6, [-0.0001]), (7, [3.0, -1.0, 0.5]), (10, [0.0, 0.0]), (10, [2.0, 2.0])]
    df = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    got = sorted(map(tuple, top_products(df, F.col("vec_id") % 5 == 0, 10).collect()))
    assert got == compared(rows, lambda i: i % 5 == 0, 10)


def test_large_components_stay_exact_or_fail(spark):
    rows = [(0, [2.0e6, 1.0]), (1, [2.0e6, 2.0]), (2, [-2.0e6, 5.0]), (3, [2.0e6, 2.25])]
    df = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    assert sorted(map(tuple, top_products(df, F.col("vec_id") >= 0).collect())) == compared(rows, lambda i: True, 10)
    beyond = spark.createDataFrame([(0, [1e30], None), (1, [1e30], None)], SCHEMA)
    with pytest.raises(Exception, match="OverflowError"):
        top_products(beyond, F.col("vec_id") >= 0).collect()


def test_nothing_to_compare(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert top_products(none, F.col("vec_id") >= 0).collect() == []
    one = spark.createDataFrame([(0, [1.0], None), (1, None, None)], SCHEMA)
    assert top_products(one, F.col("vec_id") >= 0).collect() == []


def test_job_covers_every_hundredth_vector(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").select("vec_id", "embedding").collect()
    got = sorted(map(tuple, nearest_vectors(spark, f"{data_root}/sf0.001").collect()))
    assert got == compared([tuple(r) for r in table], lambda i: i % 100 == 0, 10)
