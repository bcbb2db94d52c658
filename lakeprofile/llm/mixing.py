"""Document rates that bring a corpus to target weights of its domains.

A classifier trained on labelled texts gives every document a membership in
each domain. Rates are the non-negative solution of a least-squares problem:
the expected tokens of each domain, summed over rate x tokens x membership,
shall match the targets, with rates near 1 preferred. Each step is one
aggregation over all documents. It follows the gradient, scaled by the
curvature so that a few steps do, and projects the rates to those allowed;
only sums per domain come back, from which every document's rate follows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.llm.tables import saved

MAX_WORDS = 5000
STEPS = 12
CLOSE = 1e-3


@dataclass
class DomainModel:
    """Log probabilities of frequent words in each domain, and how fast evidence adds up."""

    domains: list[str]
    words: dict[str, int]
    evidence: np.ndarray
    prior: np.ndarray
    strength: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Mean log likelihood of the known words of the whole text, by domain."""
        counts = Counter(filter(self.words.__contains__, text.lower().split()))
        if not counts:
            return np.zeros(len(self.domains))
        return np.array(list(counts.values())) @ self.evidence[[self.words[w] for w in counts]] / sum(counts.values())

    def memberships(self, logits: np.ndarray) -> np.ndarray:
        odds = self.prior + self.strength * logits
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_domains(texts: list[str], labels: list[str]) -> DomainModel:
    """Naive Bayes over the most frequent words; a fifth of the texts sets the strength of the evidence."""
    domains = sorted(set(labels))
    of = np.array([domains.index(x) for x in labels], np.int64)
    used = np.arange(len(texts)) % 5 > 0 if len(texts) >= 20 else np.ones(len(texts), bool)
    counted = [Counter(text.lower().split()) for text in texts]
    total: Counter = Counter()
    for words in counted:
        total.update(words)
    words = {w: i for i, (w, _) in enumerate(sorted(total.items(), key=lambda x: (-x[1], x[0]))[:MAX_WORDS])}
    counts = np.full((len(words), len(domains)), 0.5)
    for found, domain, use in zip(counted, of, used, strict=True):
        for w in found.keys() & words.keys() if use else ():
            counts[words[w], domain] += found[w]
    evidence = np.log(counts / counts.sum(axis=0)) if len(words) else np.zeros((0, len(domains)))
    model = DomainModel(domains, words, evidence, np.log((np.bincount(of, minlength=len(domains)) + 1) / (len(of) + len(domains))))
    if not used.all():
        logits, truth = np.array([model.logits(t) for t, use in zip(texts, used, strict=True) if not use]), of[~used]
        losses = {}
        for model.strength in np.geomspace(0.5, 256, 19):
            losses[model.strength] = -np.log(model.memberships(logits)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.strength = float(min(losses, key=losses.get))
    return model


def memberships(docs: DataFrame, model: DomainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns id, words (of the whole text) and membership (one share per domain of the model, summing to 1).

    A null or wordless text has no words and the domains' prior shares.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by MAX_WORDS and the number of domains

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            shares = model.memberships(np.array([model.logits(x) for x in texts]).reshape(len(texts), -1)) if texts else []
            words = pa.array([len(x.split()) for x in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), words, pa.array(list(shares), pa.list_(pa.float64()))], ["id", "words", "membership"])

    fields = [T.StructField("id", docs.schema[id_col].dataType), T.StructField("words", T.LongType()), T.StructField("membership", T.ArrayType(T.DoubleType()))]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(members, T.StructType(fields)).withColumnRenamed("id", id_col)


def smoothed_targets(shares: np.ndarray, power: float = 0.7) -> np.ndarray:
    """Weights between the domains' own shares (power 1) and equal ones (power 0)."""
    raised = np.where(shares > 0, np.maximum(shares, 1e-12) ** power, 0)
    return raised / raised.sum() if raised.sum() else raised


def _rate(slopes: np.ndarray, least: float) -> Column:
    """1 minus the membership-weighted slopes, projected to rates of at least ``least``."""
    pull = sum((F.col("membership")[i] * float(x) for i, x in enumerate(slopes)), F.lit(0.0))
    return F.greatest(F.lit(least), 1 - pull)


def fit_rates(members: DataFrame, domains: int, targets: np.ndarray | None = None, total: float | None = None, least: float = 0.0) -> Column:
    """The rate of every row of ``members`` as a column expression.

    ``targets`` are the wanted shares of the domains' words, by default
    :func:`smoothed_targets` of their present shares; ``total`` is the wanted
    number of words over the present one, by default what leaves the most
    over-represented domain at its size. Unreachable targets are met as well
    as least squares allow. An empty table has rates of 1.
    """

    def measured(slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words reached in each domain, and how they answer to the slopes where rates are free to fall or rise."""
        rate = _rate(slopes, least)
        free = F.when(rate > least, F.col("words")).otherwise(0)
        share = [F.col("membership")[i] for i in range(domains)]
        reached = [F.sum(F.col("words") * rate * x) for x in share]
        answer = [F.sum(free * x * y) for x in share for y in share]
        sums = np.array([x or 0.0 for x in members.agg(*reached, *answer).first()], np.float64)
        return sums[:domains], sums[domains:].reshape(domains, domains)

    if not domains:
        return F.lit(1.0)
    start = np.full(domains, 0.0 if least < 1 else -1e-3)  # from just above the least rate, every rate is free
    reached, answer = measured(start)
    words = reached.sum() / (1 - start[0])
    if not words:
        return F.lit(1.0)
    shares = reached / reached.sum()
    wanted = smoothed_targets(shares) if targets is None else np.asarray(targets, np.float64) / np.sum(targets)
    wanted = wanted * (total if total is not None else np.max(shares[wanted > 0] / wanted[wanted > 0]))
    slopes, best = start, (np.inf, start)
    for _ in range(STEPS):
        gap = reached / words - wanted
        best = min(best, (float(np.abs(gap).max()), slopes), key=lambda x: x[0])
        if best[0] < CLOSE:
            break
        slopes = slopes + np.linalg.solve(answer / words + 1e-3 * np.eye(domains), gap)
        reached, answer = measured(slopes)
    slopes = best[1]
    return _rate(slopes, least)


def copies(rate: Column, key: Column) -> Column:
    """A whole number of copies whose mean is the rate; the fraction is decided by the key's hash."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return (F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def document_rates(docs: DataFrame, model: DomainModel, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Columns id, words, membership, rate and copies of every row; ``options`` go to :func:`fit_rates`."""
    members = saved(memberships(docs, model, id_col, text_col), "memberships")
    rate = fit_rates(members, len(model.domains), **options)
    return members.withColumn("rate", rate).withColumn("copies", copies(F.col("rate"), F.col(id_col)))
