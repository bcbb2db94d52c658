"""From raw documents to training tokens.

Toxic documents go, then the boilerplate lines of each source, then all but
one of every group of near duplicates. What is left is mixed towards balanced
languages by repeating documents, and encoded. Every stage takes the session,
the documents that the stage before it kept and the folder of the tables; its
result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprofile.llm import byte_pairs, mixing, near_duplicates, queries, site_lines, toxicity
from lakeprofile.llm.tables import corpus_table, parted_by_keys, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled examples don't mark as toxic."""
    examples = corpus_table(spark, sf_dir, "documents").select("doc_id", "text").join(corpus_table(spark, sf_dir, "labels").select("doc_id", "toxic"), "doc_id")
    index = toxicity.fit(examples, docs, "doc_id", "text", "toxic", queries.MAX_EXAMPLES)
    return toxicity.without_toxic_texts(docs, index, queries.THRESHOLD)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many of them."""
    shortened = site_lines.without_site_boilerplate(docs, "source")
    return shortened.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares 80% of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs, shingle_words=5, percent=80)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, each at least once, with those of rarer languages repeated towards balanced weights."""
    rates = mixing.document_rates(docs, queries.domain_model(docs), least=1.0)
    rates = saved(rates.select("doc_id", "copies").dropna().dropDuplicates(["doc_id"]).where("copies != 1"), "copies")
    repeated, single = parted_by_keys(docs, "doc_id", rates.select("doc_id"))
    copied = repeated.join(rates, "doc_id", "left").withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1)))))
    return single.union(copied.select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    texts = docs.withColumn("row", F.struct("doc_id", "lang", "source", F.sha2("text", 256).alias("sha256")))
    tokens = byte_pairs.encoded(texts, id_col="row", decode=True)
    exact = F.sha2("raw", 256) == F.coalesce("row.sha256", F.sha2(F.lit(""), 256))
    return tokens.select("row.doc_id", "row.lang", "row.source", F.size("tokens").cast("long").alias("n_tokens"), "tokens", exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_languages),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the folder, each written to Parquet and read again."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
