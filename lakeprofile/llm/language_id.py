"""Languages of texts by letter n-grams kept in bit-sliced Bloom filters.

Every language has a filter of the n-grams that are common in its texts. The
filters share their hash positions and are stored slice by slice: each place
holds a mask with one bit per language. The masks at an n-gram's places,
joined by AND, name every language that has it, at the cost of one lookup. A
text goes to the language that has most of its n-grams, once the hits that a
filter of that fill returns by chance are taken off.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprofile.llm.tables import run_hashes, saved

UNDETERMINED = "und"
GRAM = 4
#: An n-gram is common in a language if it makes up one in this many of its n-grams, which bounds a filter's entries.
RARITY = 20_000
#: Filter places per entry, and places that one n-gram sets.
PLACES, PROBES = 16, 4
#: Letters hashed at once, so that a long text needs no more memory than a short one.
BLOCK = 1 << 20
NOT_LETTERS = re.compile(r"[\W\d_]+")


def gram_hashes(text: str) -> Iterator[np.ndarray]:
    """Hashes of the runs of four letters in a lower-cased text, word boundaries included, block by block."""
    words = NOT_LETTERS.sub(" ", text.lower()).strip()
    if not words:
        return
    letters = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, max(1, len(letters) - GRAM + 1), BLOCK):
        yield run_hashes(letters[start : start + BLOCK + GRAM - 1].astype(np.uint64), min(GRAM, len(letters)))


@dataclass(frozen=True)
class LanguageFilters:
    """The languages, most learned texts first, their filters slice by slice, and each filter's rate of chance hits."""

    languages: tuple[str, ...]
    masks: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters of each language's n-gram hashes; the order of the languages decides ties."""
        entries = max([1, *map(len, grams.values())])
        places = 1 << int(np.ceil(np.log2(entries * PLACES)))
        masks = np.zeros((places, (len(grams) + 7) // 8), np.uint8)
        for i, hashes in enumerate(grams.values()):
            masks[_places(hashes, places).ravel(), i // 8] |= np.uint8(1 << i % 8)
        filled = np.unpackbits(masks, axis=1, bitorder="little").mean(axis=0)[: len(grams)]
        return cls(tuple(grams), masks, filled**PROBES)

    def having(self, hashes: np.ndarray) -> np.ndarray:
        """A bit mask for each n-gram: the languages whose filter has it."""
        return np.bitwise_and.reduce(self.masks[_places(hashes, len(self.masks))], axis=0)

    def language_of(self, text: str | None) -> tuple[str, float]:
        """The language that has most of the text's n-grams, and its part of the hits of the best two."""
        total, hits = 0, np.zeros(len(self.languages))
        for hashes in gram_hashes(text or ""):
            total += len(hashes)
            hits += np.unpackbits(self.having(hashes), axis=1, bitorder="little").sum(axis=0)[: len(hits)]
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        own = np.clip((hits - total * self.chance) / np.maximum(1 - self.chance, 1e-9), 0, total)
        best = int(own.argmax())
        pair = np.sort(own)[-2:].sum()
        return self.languages[best], float(own[best] / pair) if pair else 0.0


def _places(hashes: np.ndarray, places: int) -> np.ndarray:
    """The places of each n-gram, one row per probe."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return ((hashes + np.arange(PROBES, dtype=np.uint64)[:, None] * step) & np.uint64(places - 1)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, how often each language has each n-gram."""
    for batch in batches:
        languages = batch.column(1).dictionary_encode()
        of = np.asarray(languages.indices)
        texts = batch.column(0)
        for i, language in enumerate(languages.dictionary.to_pylist()):
            found = [h for row in np.flatnonzero(of == i) for h in gram_hashes(texts[row].as_py())]
            if found:
                hashes, counts = np.unique(np.concatenate(found), return_counts=True)
                columns = [pa.array([language]).take(pa.array(np.zeros(len(hashes), np.int64))), pa.array(hashes.view(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["language", "gram", "n"])


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Learn the filters from every document that has a text and a language.

    Counts are summed per batch before they are shuffled. Only the common
    n-grams, at most ``RARITY`` a language, reach the session.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("language")).where("text IS NOT NULL AND language IS NOT NULL")
    counts = labelled.mapInArrow(_counted, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    counts = saved(counts, "language-grams")
    totals = {r.language: r.total for r in counts.groupBy("language").agg(F.sum("n").alias("total")).collect()}
    languages = sorted(totals, key=lambda language: (-totals[language], language))
    common = {}
    for language in languages:
        own = counts.where((F.col("language") == language) & (F.col("n") * RARITY >= totals[language])).select("gram")
        common[language] = own.toPandas()["gram"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilters.of(common)


def languages(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``language`` and ``score``, the winner's part of the hits of the best two languages.

    A text that is null or has no letter is ``und`` with a score of 0, and so
    is every text if no language was learned. A text whose n-grams no language
    has goes to the language with most learned text, with a score of 0. Other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.language_of(text.as_py()) for text in batch.column(1)]
            columns = [pa.array([language for language, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "language", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = rows.select("id", F.lit("").alias("language"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(judged, schema).withColumnRenamed("id", id_col)
