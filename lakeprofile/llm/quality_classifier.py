"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector. A word's meaning vector is
the sum of the index vectors of the words around it in the labelled sample.
A document is the mean of its words' vectors; words outside the vocabulary
count as their shape (capitals and closing marks). A two-layer network turns
the mean into a probability, calibrated by one temperature.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from lakeprofile.llm.tables import LABELLED, hashed_sample

WIDTH, NONZERO, HIDDEN = 64, 4, 32
MAX_WORDS = 30_000
SEED = 11


def shape(word: str) -> str:
    """The class that stands for an unknown word: its capitals and the marks at its end. No word of a text equals it."""
    case = "capitals" if word.isupper() else "small" if word.islower() else "title" if word.istitle() else "other"
    return f" {case}{'' if word[-1].isalnum() else ' mark' if word[-2:-1].isalnum() else ' marks'}"


@dataclass
class QualityModel:
    """Word vectors (``rows`` names the row of each word), the network's weights and the temperature."""

    rows: dict[str, int]
    vectors: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float

    def pooled(self, text: str) -> np.ndarray:
        """Mean word vector of the whole text, the share of its words that are repeats, and a constant."""
        tokens = Counter(text.split())
        total = sum(tokens.values())
        rows = [self.rows.get(w) or self.rows.get(shape(w), 0) for w in tokens]
        mean = np.fromiter(tokens.values(), np.float32, len(rows)) @ self.vectors[rows] / total if total else np.zeros(WIDTH)
        return np.concatenate([mean, [1 - len(tokens) / total if total else 0, 1]])

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        hidden = np.maximum(pooled @ self.first, 0)
        return np.column_stack([hidden, np.ones(len(hidden))]) @ self.second


def word_vectors(texts: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Random-indexing vectors, of unit length, of the sample's words and word shapes; row 0 is for none of them."""
    tokens = [text.split() for text in texts]
    spread = Counter(w for words in tokens for w in set(words))
    kept = [w for w, n in sorted(spread.items(), key=lambda x: (-x[1], x[0]))[:MAX_WORDS] if n > 1]
    shapes = sorted({shape(w) for w in spread})
    rows = {w: i for i, w in enumerate(["", *shapes, *kept])}
    hashes = [xxh3_64_intdigest(w.encode()) for w in rows]
    places = np.array([[(h >> (8 * i)) % WIDTH for i in range(NONZERO)] for h in hashes])
    signs = np.array([[1 - 2 * (h >> (40 + i) & 1) for i in range(NONZERO)] for h in hashes], np.float64)
    sums = np.zeros(len(rows) * WIDTH)

    def add(words: np.ndarray, near: np.ndarray) -> None:
        for i in range(NONZERO):
            np.add(sums, np.bincount(words * WIDTH + places[near, i], weights=signs[near, i], minlength=len(sums)), out=sums)

    forms = [np.array([rows[shape(w)] for w in words], np.int64) for words in tokens]
    exact = [np.array([rows.get(w, 0) for w in words], np.int64) for words in tokens]
    used = [np.where(e > 0, e, f) for e, f in zip(exact, forms, strict=True)]
    for step in (1, 2):
        ahead = np.concatenate([x[step:] for x in used]), np.concatenate([x[: max(0, len(x) - step)] for x in used])
        shaped = np.concatenate([x[step:] for x in forms]), np.concatenate([x[: max(0, len(x) - step)] for x in forms])
        add(*ahead)
        add(*ahead[::-1])
        add(shaped[0], ahead[1])  # a shape's vector comes from the surroundings of all its words
        add(shaped[1], ahead[0])
    itself = np.arange(len(rows))
    vectors = sums.reshape(-1, WIDTH)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1)[:, None]
    for i in range(NONZERO):
        np.add.at(vectors, (itself, places[:, i]), signs[:, i] / NONZERO)
    vectors[0] = 0
    return rows, vectors.astype(np.float32)


def fit(texts: list[str], labels: np.ndarray, epochs: int = 150) -> QualityModel:
    """Train on labelled texts; a fifth of them is kept back to set the temperature.

    Without texts, or with one label only, every score is that label's share.
    """
    labels = np.asarray(labels, np.float64)
    rows, vectors = word_vectors(texts) if texts else ({"": 0}, np.zeros((1, WIDTH), np.float32))
    random = np.random.default_rng(SEED)
    model = QualityModel(rows, vectors, random.normal(0, 1, (WIDTH + 2, HIDDEN)) / 2, np.zeros(HIDDEN + 1), 1.0)
    if len(set(labels.tolist())) < 2:
        model.second[-1] = 0 if not len(labels) else 8 * labels[0] - 4
        return model
    pooled = np.array([model.pooled(text) for text in texts])
    order = random.permutation(len(texts))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (model.first, model.second)]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(used), max(1, len(used) // 128)):
            step += 1
            hidden = np.maximum(pooled[batch] @ model.first, 0)
            wide = np.column_stack([hidden, np.ones(len(batch))])
            error = (1 / (1 + np.exp(-np.clip(wide @ model.second, -30, 30))) - labels[batch]) / len(batch)
            back = np.outer(error, model.second[:-1]) * (hidden > 0)
            for weights, slope, (mean, square) in zip((model.first, model.second), (pooled[batch].T @ back, wide.T @ error), moments, strict=True):
                slope = slope + 1e-5 * weights
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                weights -= 0.01 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits, truth = model.logits(pooled[held]), labels[held]
        losses = {t: np.logaddexp(0, np.where(truth > 0.5, -logits, logits) / t).mean() for t in np.geomspace(0.5, 8, 25)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def sample_rows(labelled: DataFrame, id_col: str, text_col: str, label_col: str, max_rows: int) -> tuple[list[str], np.ndarray]:
    """At most ``max_rows`` labelled texts, chosen by the hash of their id."""
    usable = labelled.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label")).where(LABELLED)
    rows = sorted(hashed_sample(usable, "id", max_rows))
    return [r.text for r in rows], np.array([r.label for r in rows])


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns id and score, the probability that a text is of good quality; null and empty texts are scored as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by MAX_WORDS vectors

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = [shared.value.pooled(text or "") for text in batch.column(1).to_pylist()]
            scores = shared.value.probabilities(np.array(pooled).reshape(len(pooled), -1)) if pooled else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("score", T.DoubleType())])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(scored, schema).withColumnRenamed("id", id_col)
