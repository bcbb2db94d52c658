"""Rates reach their targets, and memberships follow the labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeprofile.llm import mixing


def mixed(members, rate, domains):
    return np.array(members.agg(*[F.sum(F.col("words") * rate * F.col("membership")[i]) for i in range(domains)]).first())


def made_up_members(spark):
    random = np.random.default_rng(8)
    shares = random.dirichlet([0.3, 0.1, 0.05], 2000)
    rows = [(i, int(n), [float(x) for x in share]) for i, (n, share) in enumerate(zip(random.integers(0, 900, 2000), shares, strict=True))]
    return spark.createDataFrame(rows, "doc_id long, words long, membership array<double>").cache()


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_targets_are_met(spark, least):
    members = made_up_members(spark)
    targets = np.array([0.5, 0.3, 0.2])
    total = 1.0 if least == 0 else 3.0
    rate = mixing.fit_rates(members, 3, targets, total=total, least=least)
    reached, words = mixed(members, rate, 3), members.agg(F.sum("words")).first()[0]
    assert reached / words == pytest.approx(targets * total, abs=5e-3)
    assert members.agg(F.min(rate)).first()[0] >= least


def test_copies_have_the_rate_as_their_mean(spark):
    rows = spark.range(20_000)
    assert rows.agg(F.avg(mixing.copies(F.lit(1.3), F.col("id")))).first()[0] == pytest.approx(1.3, abs=0.02)


def test_memberships_follow_the_labels(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = docs.collect()
    model = mixing.fit_domains([r.text for r in rows if r.doc_id % 2], [r.lang for r in rows if r.doc_id % 2])
    found = {r.doc_id: model.domains[int(np.argmax(r.membership))] for r in mixing.memberships(docs, model).collect()}
    assert np.mean([found[r.doc_id] == r.lang for r in rows if not r.doc_id % 2]) > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (1, "le la"), (2, "der die")], "doc_id long, text string")
    model = mixing.fit_domains(["le la les", "der die das"], ["fr", "de"])
    assert mixing.document_rates(docs, model).count() == 4
    assert mixing.document_rates(docs.limit(0), model).count() == 0
