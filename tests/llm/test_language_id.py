"""Language identification: held-out accuracy, filters against plain sets, odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lakeprofile.llm import language_id
from lakeprofile.llm.language_id import LanguageFilters, gram_hashes
from lakeprofile.llm.tables import corpus_table


def test_held_out_accuracy(spark, small):
    docs = corpus_table(spark, small, "documents").where("lang IS NOT NULL AND text RLIKE '[a-z]'")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    filters = language_id.fit(docs.where(~held_out))
    found = language_id.languages(docs.where(held_out), filters).join(docs.select("doc_id", "lang"), "doc_id")
    right, all_rows = found.agg(F.count_if(F.expr("language = lang")), F.count("*")).first()
    assert all_rows > 30 and right >= 0.97 * all_rows


def test_filters_return_every_language_of_a_gram():
    random = np.random.default_rng(5)
    hashes = random.integers(0, 1 << 63, 3000, np.uint64)
    grams = {f"l{i:02d}": hashes[i * 100 : i * 100 + 1000] for i in range(20)}  # more languages than one byte of mask has bits
    filters = LanguageFilters.of(grams)
    having = np.unpackbits(filters.having(hashes), axis=1, bitorder="little")[:, :20].astype(bool)
    truth = np.array([np.isin(hashes, own) for own in grams.values()]).T
    assert having[truth].all()
    assert abs(having[~truth].mean() - filters.chance.mean()) < 0.01


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = "one two three four " * 50
    whole = np.concatenate(list(gram_hashes(text)))
    monkeypatch.setattr(language_id, "BLOCK", 7)
    assert np.array_equal(np.concatenate(list(gram_hashes(text))), whole)


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en", 0), (2, "le chat et le chien", "fr", 0), (3, None, "en", 0), (4, "le chat", None, 0), (5, "", "fr", 0), (None, "12 %", "fr", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language int")
    filters = language_id.fit(docs)
    assert set(filters.languages) == {"en", "fr"}
    found = {(r.doc_id, r.language) for r in language_id.languages(docs, filters).collect()}
    assert found == {(1, "en"), (2, "fr"), (3, "und"), (4, "fr"), (5, "und"), (None, "und")}
    unknown = language_id.languages(spark.createDataFrame([(1, "xq zzz")], "doc_id long, text string"), filters).first()
    assert unknown.language in filters.languages and unknown.score == 0
    untaught = language_id.fit(docs.limit(0))
    assert [r.language for r in language_id.languages(docs.where("doc_id = 1"), untaught).collect()] == ["und"]
