"""Stupid-backoff scores against counts in plain dictionaries."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeprofile.llm import language_model, queries
from lakeprofile.llm.language_model import language_model_scores


def plain_scores(texts, order, backoff=0.4):
    words = [(t or "").lower().split() for t in texts]
    grams = [Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in words]
    total, size = sum(grams, Counter()), sum(map(len, words))
    found = []
    for w, own in zip(words, grams, strict=True):
        left = total - own
        sums = 0.0
        for i in range(len(w)):
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(w[i - n + 1 : i + 1])
                if n == 1:
                    sums += math.log(max(left[gram], 0.5) / max(size - len(w), 1))
                elif left[gram] > 0:
                    sums += math.log(left[gram] / left[gram[:-1]])
                    break
                else:
                    sums += math.log(backoff)
        found.append(sums if w else None)
    return found


@pytest.mark.parametrize(("order", "block_chars"), [(1, 10**6), (2, 60), (3, 60)])
def test_equal_to_plain_counts(spark, monkeypatch, order, block_chars):
    monkeypatch.setattr(language_model, "BLOCK_CHARS", block_chars)
    texts = ["the cat sat on the mat", "The dog sat on the cat", "a dog", None, "", "mat", "the cat sat on the mat", "unseen words only here", "the the the the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.log_score for r in language_model_scores(docs, order=order).collect()}
    for i, expected in enumerate(plain_scores(texts, order)):
        assert found[i] == (None if expected is None else pytest.approx(expected))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model_scores(docs).count() == 0


def test_counts_beyond_32_bits():
    gram, count = np.array([7], np.uint64).tobytes(), np.array([3_000_000_000], np.uint32).tobytes()
    sent = pa.table({"part": pa.array([0, 0], pa.int32()), "block": [0, 1], "grams": [gram, gram], "counts": [count, count]})
    back = language_model._counted(sent).column("counts").to_pylist()
    assert [np.frombuffer(x, np.int64).tolist() for x in back] == [[6_000_000_000]] * 2


def test_word_order_beyond_pairs_counts(spark, tmp_path):
    """The last of these invented texts has common word pairs only, in an order that no other text has."""
    texts = ["a b x", "a b x", "y b c", "y b c", "a b c"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.log_score for r in queries.language_model_scores(spark, str(tmp_path)).collect()}
    assert found == {i: pytest.approx(x) for i, x in enumerate(plain_scores(texts, 3))}
    assert found[4] != pytest.approx(plain_scores(texts, 2)[4])


def test_runs_of_words_travel_in_less_space():
    """A million n-grams and their counts, of 12 bytes each as they are, take less than 6."""
    random = np.random.default_rng(1)
    grams = np.unique(random.integers(0, 2**64, 1_000_000, np.uint64))
    counts = np.where(random.random(len(grams)) < 0.01, 70_000, 1).astype(np.uint32)
    packed = [language_model._packed(grams.tobytes(), np.uint64, True), language_model._packed(counts.tobytes(), np.uint32, False)]
    assert sum(map(len, packed)) < 6 * len(grams)
    assert language_model._unpacked(packed[0], np.uint64, True) == grams.tobytes()
    assert language_model._unpacked(packed[1], np.uint32, False) == counts.tobytes()
