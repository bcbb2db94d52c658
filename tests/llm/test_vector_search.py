"""Top products against products of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeprofile.llm import vector_search
from lakeprofile.llm.vector_search import candidate_rows, quantized, top_products


def all_products(rows, k):
    parts = {i: np.floor(256 * np.array(v, np.float64)).astype(np.int64) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()}
    found = []
    for q in sorted(i for i in parts if i % 50 == 0):
        scores = sorted((-int(parts[q] @ v), i) for i, v in parts.items() if i != q and len(v) == len(parts[q]))
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return found


@pytest.mark.parametrize("bucket_rows", [32, 4096])
def test_equal_to_all_products(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", bucket_rows)
    random = np.random.default_rng(5)
    rows = [(i, (random.normal(size=8) * 2.0 ** random.integers(-3, 4)).tolist()) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(12)]  # ties
    rows += [(450, None), (451, [1.0] * 7 + [None]), (452, [float("nan")] * 8), (453, [float("inf")] * 8), (454, [1.0, 2.0]), (500, [0.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    found = top_products(quantized(vectors), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == all_products(rows, 5)
    assert top_products(quantized(vectors.limit(0)), F.col("vec_id") % 50 == 0).count() == 0


def test_pruning_keeps_every_row_that_reaches_the_floor():
    random = np.random.default_rng(6)
    whole = random.normal(size=(500, 6)) + [2, 0, 0, 0, 0, 0]
    whole = whole[np.argsort(-np.linalg.norm(whole, axis=1))]
    lengths = np.linalg.norm(whole, axis=1)
    pruned = 0
    for query in random.normal(size=(60, 6)):
        scores = whole @ query
        for floor in np.quantile(scores, [0.3, 0.9, 1.0]):
            rows = np.arange(500)[candidate_rows(query, np.linalg.norm(query), floor, whole / lengths[:, None], lengths)]
            assert set(np.flatnonzero(scores >= floor)) <= set(rows)
            pruned += len(rows) < 500
    assert pruned > 60
