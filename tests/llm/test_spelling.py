"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lakeprofile.llm.spelling import near_words, spelling_variants, word_counts
from lakeprofile.llm.tables import corpus_table


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int], ratio: int) -> set[tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        if near and -near[0][0] >= ratio * n:
            forms[word] = near[0][1]
        rows[word] = (n, len(near), -near[0][0] if word in forms else None)

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return {(word, forms.get(word), root(word), *rest) for word, rest in rows.items()}


def test_equals_comparing_all_words(spark):
    choice = random.Random(11)
    # Made-up words of few letters, so that many lie an edit apart; counts far enough apart to form chains.
    words = {"".join(choice.choices("abé", k=choice.randrange(6, 9))): 5 ** choice.randrange(1, 4) for _ in range(400)}
    texts = [(i, " ".join([word] * n)) for i, (word, n) in enumerate(words.items())]
    found = spelling_variants(spark.createDataFrame(texts, "doc_id int, text string")).collect()
    expected = plain_variants(words, ratio=5)
    assert len(found) == len(words) and {tuple(r) for r in found} == expected
    assert any(root != form for _, form, root, *_ in expected if form)


def test_finds_all_near_words_of_a_corpus(spark, small):
    counts = word_counts(corpus_table(spark, small, "documents")).where(F.col("n") >= 5)
    words = [r.word for r in counts.collect()]
    expected = {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and one_edit(a, b)}
    assert expected and {(r.word, r.near) for r in near_words(counts).collect()} == expected


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([("Wörter-WöRTER éclairÉ", 1), (None, 2), ("", 3), ("short x" + "a" * 5000, 4), ("wörter", 1)], "text string, word int")
    assert {(r.word, r.n) for r in word_counts(docs).collect()} == {("wörter", 3), ("éclairÉ", 1), ("x" + "a" * 5000, 1)}
    found = spelling_variants(docs, least_count=1).collect()
    assert {(r.word, r.form, r.root, r.n_near) for r in found} == {(w, None, w, 0) for w in ("wörter", "éclairÉ", "x" + "a" * 5000)}
    assert spelling_variants(docs.limit(0)).count() == 0


def test_rejects_words_too_short_for_the_index(spark):
    docs = spark.createDataFrame([("word",)], "text string")
    with pytest.raises(ValueError, match="letters"):
        spelling_variants(docs, least_length=3)
