"""The corpus operators over whole tables, with production parameters.

Each function takes the session and the folder that holds the tables
``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprofile.llm import (
    byte_pairs,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    secret_scan,
    site_lines,
    toxicity,
    vector_search,
)
from lakeprofile.llm.tables import corpus_table, hashed_sample

#: Labelled rows that a classifier learns from.
MAX_EXAMPLES = 4000
#: Scores from which a text counts as of good quality, or as toxic.
THRESHOLD = 0.3


def _fold(folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    return docs.select("doc_id", "text").join(labels.select("doc_id", label), "doc_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingle sets have a Jaccard similarity of 0.8 or more."""
    return near_duplicates.near_duplicates(corpus_table(spark, folder, "documents"), shingle_words=2, percent=80)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products for every fiftieth vector, against all others."""
    vectors = vector_search.quantized(corpus_table(spark, folder, "embeddings"))
    return vector_search.top_products(vectors, F.col("vec_id") % 50 == 0, k=5).withColumn("rank", F.col("rank").cast("int"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's stupid-backoff score under the counts of up to three successive words in all others."""
    return language_model.language_model_scores(corpus_table(spark, folder, "documents"), order=3)


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts of assigned secrets, access keys and long hexadecimal strings, a digest of them, and all spans."""
    found = secret_scan.secret_spans(corpus_table(spark, folder, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(_joined_spans(base), 256).alias("base_sha256"),
        _joined_spans(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality, learned from labelled documents outside the held-out fold."""
    docs, held_out = corpus_table(spark, folder, "documents"), _fold(5) == 0
    labelled = _labelled(docs, corpus_table(spark, folder, "labels"), "quality").where(~held_out)
    model = quality_classifier.fit(*quality_classifier.sample_rows(labelled, "doc_id", "text", "quality", MAX_EXAMPLES))
    scored = quality_classifier.quality_scores(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of its tokens and digests of the token ids and of the text decoded from them."""
    tokens = byte_pairs.encoded(corpus_table(spark, folder, "documents"), decode=True)
    return tokens.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("raw", 256).alias("decoded_sha256"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, from labelled documents outside the held-out fold, with the nearest of them as evidence."""
    docs, held_out = corpus_table(spark, folder, "documents"), _fold(4) == 2
    labelled = _labelled(docs, corpus_table(spark, folder, "labels"), "toxic").where(~held_out)
    index = toxicity.fit(labelled, docs, "doc_id", "text", "toxic", MAX_EXAMPLES)
    scored = toxicity.toxicity_scores(docs, index)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), F.col("neighbours").cast("array<long>").alias("neighbours"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that more than 8% of their source's documents hold."""
    return site_lines.without_site_boilerplate(corpus_table(spark, folder, "documents"), "source")


def domain_model(docs: DataFrame) -> mixing.DomainModel:
    """A classifier of documents into the languages that they are labelled with."""
    rows = sorted(hashed_sample(docs.select("doc_id", "text", "lang").dropna(), "doc_id", MAX_EXAMPLES))
    return mixing.fit_domains([r.text for r in rows], [r.lang for r in rows])


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language memberships and the rate at which a balanced mix repeats it, at least 1."""
    docs = corpus_table(spark, folder, "documents")
    return mixing.document_rates(docs, domain_model(docs), least=1.0)


def rule_based_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's traits, whether it fails the fixed limits, and whether the weighted rules keep it."""
    judged = quality_rules.quality_verdicts(corpus_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    traits = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*traits, failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "quality")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the labelled languages of documents outside the held-out fold."""
    docs, held_out = corpus_table(spark, folder, "documents"), _fold(4) == 2
    judged = language_id.languages(docs, language_id.fit(docs.where(~held_out)))
    return judged.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
