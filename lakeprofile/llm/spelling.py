"""Spelling variants: words that are one edit away from a far more frequent word.

Near words are found with an index of variable-length grams. A dictionary
holds the grams that are frequent among the words; from every letter of a word
a gram grows while the dictionary has it, so frequent letter runs give longer,
rarer grams. An edit can only change the grams that cover its place, so a near
word has all the others. For each place of a word the lists of the three rarest
grams that an edit there leaves are merged: only words in all of them are compared,
letter by letter. A gram before the edit keeps all that is before it, one
after the edit all that is after it, so lists are kept apart by that context.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lakeprofile.llm.tables import saved

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST, LONGEST = 2, 3
#: A gram grows while more than one in this many words has it, which bounds the dictionary.
FREQUENT = 1000
#: Places of the table of gram frequencies that ranks grams; grams that share one get the same rank.
RANKS = 1 << 18
#: Lists merged for an edit at one place.
MERGED = 3
END = "\n"


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = 6) -> DataFrame:
    """How often each run of Latin letters occurs in all texts, lower-cased in A-Z: ``word`` and ``n``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                found.update(LETTERS.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))
            words = [word for word in found if len(word) >= least_length]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[word] for word in words], pa.int64())], ["word", "n"])

    texts = docs.select(F.col(text_col).cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame) -> frozenset[str]:
    """The grams that more than one in ``FREQUENT`` words has, shorter than the longest ones."""
    grams = "flatten(transform(sequence({0}, {1}), q -> transform(sequence(1, length(word) - q + 1), i -> substring(word, i, q))))"
    found = words.select(F.explode(F.array_distinct(F.expr(grams.format(SHORTEST, LONGEST - 1)))).alias("gram")).groupBy("gram").count()
    return frozenset(r.gram for r in found.where(F.col("count") * FREQUENT > words.count()).collect())


def gram_ends(word: str, dictionary: frozenset[str]) -> list[int]:
    """Where the gram from each letter of the word ends; the mark after the last letter belongs to the word."""
    marked, ends = word + END, []
    for start in range(len(word)):
        end = start + SHORTEST
        while end <= len(word) and end - start < LONGEST and marked[start:end] in dictionary:
            end += 1
        ends.append(end)
    return ends


def _place(gram: str) -> int:
    return xxh3_64_intdigest(gram.encode()) % RANKS


def list_keys(word: str, dictionary: frozenset[str], frequency: np.ndarray) -> set[int]:
    """Keys of the merged lists that hold the word: for an edit at each place, of the rarest grams that it leaves."""
    marked, ends = word + END, gram_ends(word, dictionary)
    rarest = sorted((frequency[_place(marked[i:end])], marked[i:end], i, end) for i, end in enumerate(ends))
    merged = set()
    for place in range(len(word) + 1):
        for after in (place, place + 1):  # an inserted letter leaves the gram that starts at its place, other edits don't
            left = ((end, True) if end <= place else (i, False) for _, _, i, end in rarest if end <= place or i >= after)
            merged.add(tuple(islice(left, MERGED)))
    texts = ("\t".join("<" + marked[:at] if before else ">" + marked[at:] for at, before in lists) for lists in merged)
    return {xxh3_64_intdigest(text.encode()) - (1 << 63) for text in texts}


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that differ by one inserted, deleted or replaced letter, in both directions.

    Takes ``word``, longer than the longest gram, and ``n``; returns these with
    ``near`` and ``near_n``.
    """
    session = words.sparkSession.sparkContext
    dictionary = session.broadcast(frequent_grams(words))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[int] = Counter()
            for word in batch.column(0).to_pylist():
                found.update(_place((word + END)[i:end]) for i, end in enumerate(gram_ends(word, dictionary.value)))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())], ["place", "n"])

    counted = words.select("word").mapInArrow(places, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(RANKS, np.int64)
    frequency[counted["place"].to_numpy(np.int64)] = counted["n"]
    ranks = session.broadcast(frequency)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list(list_keys(word, dictionary.value, ranks.value)) for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))], ["word", "n", "keys"])

    lists = saved(words.select("word", "n").mapInArrow(keyed, "word string, n long, keys array<long>").select(F.explode("keys").alias("key"), "word", "n"), "gram-lists")
    others = lists.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = lists.join(others, "key").where("word < near AND abs(length(word) - length(near)) <= 1 AND levenshtein(word, near, 1) = 1")
    pairs = saved(pairs.select("word", "n", "near", "near_n").distinct(), "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = LONGEST + MERGED, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word of the texts with the word that it may be a variant of.

    Words are runs of Latin letters with at least ``least_length`` letters and
    ``least_count`` occurrences in all texts. A word's ``form`` is its most
    frequent near word, the first in code-point order of equals, if that is at
    least ``ratio`` times as frequent; else null. ``root`` is the end of the
    chain of forms, the word itself if it has none. ``n``, ``n_near`` and
    ``form_n`` count the word, its near words and its form. Null texts have no
    words; other columns are not read.
    """
    if least_length < LONGEST + 1:
        raise ValueError(f"words need more than {LONGEST} letters, so that an edit leaves a gram")
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, so that chains of forms end")
    words = saved(word_counts(docs, text_col, least_length).where(F.col("n") >= least_count), "word-counts")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n"))
    found = words.join(best, "word", "left").withColumn("variant", F.coalesce(F.col("near_n") >= ratio * F.col("n"), F.lit(False)))
    found = saved(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.expr("if(variant, near, null)").alias("form"), F.expr("if(variant, near_n, null)").alias("form_n")),
        "forms",
    )
    roots = _chain_ends(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _chain_ends(links: DataFrame) -> DataFrame:
    """The end of the chain from each word; each round doubles the links followed."""
    while True:
        links = saved(links, "chains")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = links.join(further, "root", "left")
        if joined.where("further IS NOT NULL").isEmpty():
            return links
        links = joined.select("word", F.coalesce("further", "root").alias("root"))
