"""Finding credentials in texts.

An Aho-Corasick automaton finds the keywords that credentials start with;
regular expressions are anchored at those hits and run nowhere else. Runs of
hexadecimal digits have no keyword; they are found as runs of one mark in a
copy of the text that has each such digit replaced by the mark. Tokens that
carry a checksum count only if it fits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds of spans; those that start at the same place are listed in this order.
KINDS = ("assign", "access", "hex", "checked_token", "private_key")
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Prefixes of public token formats that end in six base-62 digits of the CRC-32 of the 30 characters before them.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
PRIVATE_KEY = re.compile(rb"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END (?:[A-Z0-9]+ )*PRIVATE KEY-----")

HEX_RUN = 32
HEX_MARKS = bytes(1 if x in b"0123456789abcdef" else 0 for x in range(256))
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def token_checksum(secret: bytes) -> bytes:
    """CRC-32 of the secret part as six base-62 digits."""
    value, digits = crc32(secret), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits.encode()


#: For each kind found by a keyword: its expression and what a match must fulfil.
CHECKS = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 8),
    "access": (ACCESS, lambda m: len(m[0]) >= 16),
    "checked_token": (CHECKED, lambda m: token_checksum(m[1]) == m[2]),
    "private_key": (PRIVATE_KEY, lambda m: True),
}


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    words = [("assign", x) for x in ASSIGN_NAMES] + [("access", "akia"), ("private_key", "-----begin ")]
    for kind, word in [*words, *(("checked_token", x) for x in CHECKED_PREFIXES)]:
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of a text by start, in code points with an exclusive end."""
    raw = text.encode("utf-8", "replace")
    found = []
    past = dict.fromkeys(CHECKS, 0)
    hits = sorted((end + 1 - size, kind) for end, (kind, size) in _keywords().iter(raw.lower().decode("latin-1")))
    for start, kind in hits:
        expression, holds = CHECKS[kind]
        if start >= past[kind] and (match := expression.match(raw, start)):
            past[kind] = match.end()  # a match that fails its check still uses up its text
            if holds(match):
                found.append((start, KINDS.index(kind), match.end()))
    marks, run, at = raw.translate(HEX_MARKS), b"\x01" * HEX_RUN, 0
    while (start := marks.find(run, at)) >= 0:
        at = HEX.match(raw, start).end()
        found.append((start, KINDS.index("hex"), at))
    found.sort()
    if len(raw) == len(text):
        return [(KINDS[kind], start, end) for start, kind, end in found]
    points = _code_points(raw, sorted({x for start, _, end in found for x in (start, end)}))
    return [(KINDS[kind], points[start], points[end]) for start, kind, end in found]


def _code_points(raw: bytes, places: list[int]) -> dict[int, int]:
    """How many code points of a UTF-8 text come before each of the ascending byte places."""
    points, before, count = {}, 0, 0
    for place in places:
        count += len(raw[before:place].decode("utf-8"))
        points[place] = count
        before = place
    return points


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_secrets(text or "")] for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "spans"])


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The credentials in every text: id and spans, an array of (kind, start, end) by start.

    One row per input row; a null or empty text has no spans. Places count
    code points of the whole text.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("spans", T.ArrayType(span))])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_scanned, schema).withColumnRenamed("id", id_col)
