"""Traits against plain Python, and verdicts on clean and broken texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lakeprofile.llm.quality_rules import quality_verdicts, text_traits


def plain_traits(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {j for i, run in enumerate(runs) if often[run] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_traits(spark):
    chance = random.Random(9)
    parts = ["a", "b", "c", "é", "😀", "#", "<x>", "A|B", " ", " ", " ", "\n", "\t", "\x0b", " ", "\x1c"]
    texts = ["".join(chance.choices(parts, k=chance.randrange(80))) for _ in range(600)] + [None, "", "a b c " * 5000, "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    traits = text_traits(F.col("text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = {r.doc_id: tuple(r)[1:] for r in docs.select("doc_id", *[traits[x].alias(x) for x in names]).collect()}
    assert found == {i: plain_traits(text) for i, text in enumerate(texts)}


def test_verdicts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    judged = quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    share = {r.quality: r.share for r in judged.select("doc_id", "good").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("good").cast("int")).alias("share")).collect()}
    assert share[1] > 0.97 and share[0] < 0.2


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (1, "x"), (1, "x")], "doc_id long, text string").selectExpr("*", "'x' as n_words")
    assert quality_verdicts(docs).count() == 4
    assert quality_verdicts(docs.limit(0)).count() == 0
