"""Stupid-backoff scores of documents under the word n-gram counts of their own corpus.

Documents are dealt into blocks. Every block sends the n-grams that it holds,
once each with their count, to the partition of their hash; there the count
table of the corpus forms, and every block gets back the counts of its own
n-grams, in the order in which it sent them. A frequent n-gram thus weighs one entry per block, however often it
occurs, and no partition or block grows with a key's frequency. N-grams and counts travel as compressed differences.

A document's own occurrences are taken off the counts before it is scored, so
a text is judged by the rest of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.llm.tables import in_small_batches, run_hashes, saved, word_hashes

BLOCK_CHARS = 16_000_000
#: Hash partitions for each block: counting an n-gram takes more memory than finding it.
PARTS_PER_BLOCK = 2
SENT_ROWS = "part int, block long, grams binary, counts binary"
COUNT_ROWS = "part int, block long, counts binary"


def _packed(numbers: bytes, kind: type, ascending: bool) -> bytes:
    """Numbers in less space: of ascending ones the differences, byte by byte from all of them, so that the zeros of small ones lie together."""
    found = np.frombuffer(numbers, kind)
    found = np.diff(found, prepend=kind(0)) if ascending else found
    planes = np.ascontiguousarray(found.view(np.uint8).reshape(len(found), -1).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type, ascending: bool) -> bytes:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    found = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
    return (np.cumsum(found, dtype=kind) if ascending else found).tobytes()


def _with(table: pa.Table, name: str, change: Callable[[bytes, type, bool], bytes], kind: type, ascending: bool = False) -> pa.Table:
    values = pa.array([change(x, kind, ascending) for x in table.column(name).to_pylist()], pa.binary())
    return table.set_column(table.column_names.index(name), name, values)


def _sent(contributed: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """What a block contributes, packed for its way."""
    return lambda block: _with(_with(contributed(block), "grams", _packed, np.uint64, True), "counts", _packed, np.uint32)


def _answered(part: pa.Table) -> pa.Table:
    """The corpus counts of a hash partition for packed contributions, packed themselves."""
    return _with(_counted(_with(_with(part, "grams", _unpacked, np.uint64, True), "counts", _unpacked, np.uint32)), "counts", _packed, np.int64)


def _block_words(block: pa.Table) -> list[np.ndarray]:
    """For each text of a block the hashes of its words."""
    return [word_hashes(text.as_py() or b"") for text in block.column("text").cast(pa.binary())]


def _grams(words: np.ndarray, order: int) -> np.ndarray:
    """N-gram hashes of orders 1 to ``order``, one after the other."""
    return np.concatenate([run_hashes(words, n) for n in range(1, order + 1)])


def _distinct_grams(texts: list[np.ndarray], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts in ascending order, and their counts; sorted in place, as blocks are large."""
    grams = np.concatenate([run_hashes(words, n) for words in texts for n in range(1, order + 1)])
    grams.sort()
    first = np.ones(len(grams), bool)
    np.not_equal(grams[1:], grams[:-1], out=first[1:])
    starts = np.flatnonzero(first)
    return grams[starts], np.diff(starts, append=len(grams))


def _contributed(order: int, parts: int):
    def contributed(block: pa.Table) -> pa.Table:
        """The block's distinct n-grams and their counts, one row per hash partition."""
        keys, counts = _distinct_grams(_block_words(block), order)
        ends = np.searchsorted(keys, np.arange(parts + 1, dtype=np.float64) * (2.0**64 / parts))
        name = block.column("block")[0].as_py()
        rows = [(p, a, b) for p, (a, b) in enumerate(zip(ends, [*ends[1:-1], len(keys)], strict=False)) if a < b]
        return pa.table(
            {
                "part": pa.array([p for p, _, _ in rows], pa.int32()),
                "block": pa.array([name] * len(rows), pa.int64()),
                "grams": pa.array([keys[a:b].tobytes() for _, a, b in rows], pa.binary()),
                "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for _, a, b in rows], pa.binary()),
            }
        )

    return contributed


def _counted(part: pa.Table) -> pa.Table:
    """Corpus counts of one hash partition, for each block in the order of the n-grams that it sent."""
    grams = [np.frombuffer(x, np.uint64) for x in part.column("grams").to_pylist()]
    counts = [np.frombuffer(x, np.uint32) for x in part.column("counts").to_pylist()]
    _, place = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)[place]
    ends = np.cumsum([len(x) for x in grams])
    back = [totals[end - len(x) : end].tobytes() for x, end in zip(grams, ends, strict=True)]
    return pa.table({"part": part.column("part"), "block": part.column("block"), "counts": pa.array(back, pa.binary())})


def backoff_scores(grams: np.ndarray, n_words: int, order: int, keys: np.ndarray, totals: np.ndarray, corpus_words: int, backoff: float) -> float:
    """Sum of the words' log scores, with this document's own n-grams taken off the totals."""
    own, place, own_counts = np.unique(grams, return_inverse=True, return_counts=True)
    left = (totals[np.searchsorted(keys, own)].astype(np.float64) - own_counts)[place]
    starts = np.cumsum([0, *(max(0, n_words - n + 1) for n in range(1, order + 1))])
    by_order = [left[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
    rest = max(corpus_words - n_words, 1)
    score = np.log(np.maximum(by_order[0], 0.5) / rest)  # a word that no other text has counts as half a sighting
    for n in range(2, order + 1):
        seen, context = by_order[n - 1], by_order[n - 2][: max(0, n_words - n + 1)]
        tail = score[n - 1 :] + np.log(backoff)
        score[n - 1 :] = np.where(seen > 0, np.log(np.maximum(seen, 1) / np.maximum(context, 1)), tail)
    return float(score.sum())


def _scored(order: int, corpus_words: int, backoff: float):
    def scored(block: pa.Table, counted: pa.Table) -> pa.Table:
        texts = _block_words(block)
        keys = _distinct_grams(texts, order)[0] if texts else np.zeros(0, np.uint64)
        by_part = _with(counted.sort_by("part"), "counts", _unpacked, np.int64).column("counts").to_pylist()
        totals = np.concatenate([np.frombuffer(x, np.int64) for x in by_part]) if by_part else np.zeros(0, np.int64)
        sums = [backoff_scores(_grams(x, order), len(x), order, keys, totals, corpus_words, backoff) if len(x) else None for x in texts]
        return pa.table({"id": block.column("id"), "n_words": pa.array(map(len, texts), pa.int64()), "log_score": pa.array(sums, pa.float64())})

    return scored


def language_model_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 2, backoff: float = 0.4) -> DataFrame:
    """Score every document by stupid backoff over the n-gram counts of all other documents.

    Returns one row per input row: id, n_words, log_score (the sum of the
    words' natural log scores) and mean_log_score. Null and wordless texts
    have no score. Words are lower-cased in A-Z and split at ASCII white
    space. Each repeated row is a document of its own.
    """
    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    n_words = F.size(F.array_remove(F.split(F.col("text"), "[ \t-\r]+"), ""))
    size = texts.agg(F.sum(F.length("text")).alias("chars"), F.sum(F.when(F.col("text").isNotNull(), n_words)).alias("words")).first()
    blocks = max(1, -(-(size.chars or 0) // BLOCK_CHARS))
    parts = max(PARTS_PER_BLOCK * blocks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))

    # One query counts and scores, so that the texts are dealt and shuffled once.
    contributed = dealt.groupBy("block").applyInArrow(_sent(_contributed(order, parts)), SENT_ROWS)
    counted = contributed.groupBy("part").applyInArrow(_answered, COUNT_ROWS)
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()), T.StructField("log_score", T.DoubleType())])
    scored = saved(dealt.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(_scored(order, size.words or 0, backoff), schema), "scores")
    return scored.select(F.col("id").alias(id_col), "n_words", "log_score", (F.col("log_score") / F.col("n_words")).alias("mean_log_score"))
