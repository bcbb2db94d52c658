"""Toxicity from the nearest labelled examples under exact TF-IDF cosine.

The examples' telling words, those spread unevenly over the two labels, form
an inverted index whose postings lie in blocks of similar examples. The
highest weight of each word in each block bounds the cosine that any example
of the block can reach; blocks are opened in the order of their bounds until
no closed block can hold a nearer neighbour. Votes weighted by nearness give
the score, and the neighbours are its evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.llm.tables import LABELLED, hashed_sample, in_small_batches

ASCII_LETTERS = bytes(x if x > 127 or chr(x).isalpha() else 32 for x in range(256))
#: UTF-8 forms of the Latin-1 signs and of the general and CJK punctuation.
OTHER_MARKS = re.compile(rb"\xc2[\x80-\xbf]|\xe2\x80[\x80-\xbf]|\xe3\x80[\x80-\xbf]")
BLOCK = 64
NEIGHBOURS = 15
MIN_TEXTS = 5
MIN_CHI_SQUARE = 30.0
MAX_WORDS = 2000


def words_of(text: str) -> list[bytes]:
    """Lower-cased words of a whole text, in UTF-8, without digits and marks."""
    raw = text.lower().encode("utf-8", "replace").translate(ASCII_LETTERS)
    return (raw if raw.isascii() else OTHER_MARKS.sub(b" ", raw)).split()


def telling_words(texts: list[Counter], labels: np.ndarray) -> list[bytes]:
    """Words in at least MIN_TEXTS examples whose spread over the labels chance does not explain, strongest first."""
    n, positive = len(labels), int(labels.sum())
    among = Counter(w for words, label in zip(texts, labels, strict=True) if label for w in words)
    spread = Counter(w for words in texts for w in words)
    strength = {}
    for word, count in spread.items():
        expected = count * positive / n
        if count >= MIN_TEXTS and 0 < expected < count:
            gap = among[word] - expected
            strength[word] = gap**2 / expected + gap**2 / (count - expected)
    return sorted((w for w, x in strength.items() if x >= MIN_CHI_SQUARE), key=lambda w: (-strength[w], w))[:MAX_WORDS]


@dataclass
class ExampleIndex:
    """Unit TF-IDF vectors of examples in blocks (blocks x words x BLOCK) and each block's highest weights (words x blocks)."""

    words: dict[bytes, int]
    rarity: np.ndarray
    weights: np.ndarray
    highest: np.ndarray
    labels: np.ndarray
    names: np.ndarray
    prior: float

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's telling words and their weights, of unit length together."""
        counts = Counter(filter(self.words.__contains__, words_of(text)))
        rows = np.array([self.words[w] for w in counts], np.int64)
        weights = (1 + np.log(list(counts.values()))) * self.rarity[rows]
        return rows, weights / np.linalg.norm(weights) if len(rows) else weights

    def nearest(self, rows: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the highest cosine above 0, and these cosines; ties go to the earlier example."""
        bounds = weights @ self.highest[rows]
        order = np.argsort(-bounds, kind="stable")
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in order:
            if bounds[block] <= 0 or len(found) == k and bounds[block] < cosines[-1] - 1e-9:
                break
            here = weights @ self.weights[block][rows]
            found = np.concatenate([found, block * BLOCK + np.arange(BLOCK)[here > 0]])
            cosines = np.concatenate([cosines, here[here > 0]])
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines

    def score(self, text: str) -> tuple[float, list]:
        """Share of the votes for toxic, with the prior as one weak vote, and the names of the neighbours."""
        rows, weights = self.vector(text)
        if not len(rows):
            return self.prior, []
        found, cosines = self.nearest(rows, weights)
        votes = cosines**2
        return float((votes @ self.labels[found] + 0.5 * self.prior) / (votes.sum() + 0.5)), self.names[found].tolist()


def build_index(texts: list[str], labels: np.ndarray, names: list, corpus_rarity=None) -> ExampleIndex:
    """Index labelled examples. ``corpus_rarity`` gives the inverse document frequency of each word of a list."""
    counted = [Counter(words_of(text)) for text in texts]
    words = telling_words(counted, labels) if len(labels) else []
    rarity = np.asarray(corpus_rarity(words) if corpus_rarity and words else np.ones(len(words)), np.float64)
    place = {w: i for i, w in enumerate(words)}
    index = ExampleIndex(place, rarity, np.zeros((0, len(words), BLOCK)), np.zeros((len(words), 0)), labels, np.array(names, object), 0.0)
    vectors = [index.vector(text) for text in texts]
    silent = np.array([not len(rows) for rows, _ in vectors], bool)
    index.prior = float((labels[silent].sum() + 0.01) / (silent.sum() + 1)) if len(labels) else 0.0
    # Examples with the same strongest word lie together, so that a block's bounds are tight.
    told = sorted((int(rows[np.argmax(weights)]), i) for i, (rows, weights) in enumerate(vectors) if len(rows))
    blocks = -(-len(told) // BLOCK)
    index.weights = np.zeros((blocks, len(words), BLOCK))
    for at, (_, i) in enumerate(told):
        index.weights[at // BLOCK, vectors[i][0], at % BLOCK] = vectors[i][1]
    index.highest = index.weights.max(axis=2).T if blocks else np.zeros((len(words), 0))
    chosen = [i for _, i in told]
    index.labels, index.names = np.asarray(labels)[chosen].astype(np.float64), np.array(names, object)[chosen]
    return index


def document_frequencies(docs: DataFrame, text_col: str, words: list[bytes]) -> tuple[np.ndarray, int]:
    """In how many texts of the whole table each of the words occurs, and the number of texts."""
    wanted = frozenset(words)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread: Counter = Counter()
        for batch in batches:
            spread[b""] += batch.num_rows
            for text in batch.column(0).to_pylist():
                spread.update(wanted.intersection(words_of(text or "")))
        yield pa.RecordBatch.from_arrays([pa.array(list(spread), pa.binary()), pa.array(list(spread.values()), pa.int64())], ["word", "texts"])

    rows = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(counted, "word binary, texts long")
    totals = {bytes(word): n for word, n in rows.groupBy("word").agg(F.sum("texts")).collect()}  # one row per telling word
    return np.array([totals.get(w, 0) for w in words]), totals.get(b"", 0)


def fit(labelled: DataFrame, docs: DataFrame, id_col: str, text_col: str, label_col: str, max_examples: int) -> ExampleIndex:
    """Index at most ``max_examples`` labelled rows, chosen by the hash of their id; rarities come from all of ``docs``."""
    usable = labelled.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = sorted(hashed_sample(usable.where(LABELLED), "id", max_examples))

    def rarity(words: list[bytes]) -> np.ndarray:
        spread, texts = document_frequencies(docs, text_col, words)
        return np.log((1 + texts) / (1 + spread)) + 1

    return build_index([r.text for r in rows], np.array([r.label for r in rows], np.int64), [r.id for r in rows], rarity)


def toxicity_scores(docs: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns id, score (0 to 1) and neighbours (ids of the nearest examples as text, nearest first).

    One row per input row. Texts without a telling word, null and empty ones
    included, get the share of toxic texts among the examples without any.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by MAX_WORDS and the number of examples

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(text or "") for text in batch.column(1).to_pylist()]
            near = pa.array([[str(name) for name in x] for _, x in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.float64()), near], ["id", "score", "neighbours"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("score", T.DoubleType()), T.StructField("neighbours", T.ArrayType(T.StringType()))])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(scored, schema).withColumnRenamed("id", id_col)


def without_toxic_texts(docs: DataFrame, index: ExampleIndex, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores below the threshold."""
    shared, at = docs.sparkSession.sparkContext.broadcast(index), docs.columns.index(text_col)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (shared.value.score(text.as_py() or "")[0] for text in batch.column(at))
            yield batch.filter(pa.array([score < threshold for score in scores], pa.bool_()))

    return in_small_batches(docs).mapInArrow(kept, docs.schema)
