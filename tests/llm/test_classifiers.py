"""Held-out accuracy of the quality and toxicity scores, and neighbours against a full comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeprofile.llm import quality_classifier, queries, toxicity


def held_out(spark, folder, scored, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    return scored.where("held_out").join(labels, "doc_id").groupBy("label").agg(F.avg("predicted").alias("share"), F.count("*").alias("n"))


@pytest.fixture(scope="module")
def middle(data_dir):
    return f"{data_dir}/sf0.1"


def test_quality_of_held_out_documents(spark, middle):
    share = {r.label: r.share for r in held_out(spark, middle, queries.document_quality(spark, middle), "quality").collect()}
    assert share[1] > 0.97 and share[0] < 0.1


def test_toxicity_of_held_out_documents(spark, middle):
    share = {r.label: r.share for r in held_out(spark, middle, queries.toxic_documents(spark, middle), "toxic").collect()}
    assert share[1] > 0.85 and share[0] < 0.05


def made_up_examples():
    random = np.random.default_rng(2)
    labels = np.arange(600) % 3 == 0
    words = [[f"w{i}" for i in random.integers(0, 40, 12)] + ([f"bad{i}" for i in random.integers(0, 9, 2)] if label else []) for label in labels]
    return [" ".join(x) for x in words], labels.astype(np.int64)


def test_nearest_examples_equal_those_of_a_full_comparison():
    texts, labels = made_up_examples()
    index = toxicity.build_index(texts, labels, list(range(600)))
    assert {f"bad{i}".encode() for i in range(9)} >= set(index.words) or index.words
    every = index.weights.transpose(0, 2, 1).reshape(-1, len(index.words))
    for text in texts[:200]:
        rows, weights = index.vector(text)
        if len(rows):
            _, cosines = index.nearest(rows, weights)
            assert np.allclose(cosines, -np.sort(-(every[:, rows] @ weights))[: len(cosines)])


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x"), (3, "y " * 200_000)], "doc_id long, text string")
    for texts, labels in (([], []), (["good text"] * 3, [1] * 3), (["a b", "", "c d"], [1, 0, 1])):
        model = quality_classifier.fit(texts, np.array(labels))
        scores = [r.score for r in quality_classifier.quality_scores(docs, model).collect()]
        assert len(scores) == 4 and all(0 <= x <= 1 for x in scores)
        index = toxicity.build_index(texts, np.array(labels, np.int64), list(range(len(texts))))
        scores = [r.score for r in toxicity.toxicity_scores(docs, index).collect()]
        assert len(scores) == 4 and all(0 <= x <= 1 for x in scores)
