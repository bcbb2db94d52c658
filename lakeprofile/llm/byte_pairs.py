"""Byte-level BPE encoding and decoding with a ready vocabulary of ranks.

Inside each task DuckDB holds the merge table. A word is a set of
token-position rows; a recursive query joins neighbouring rows to the merge
table and contracts every word's leftmost pair of minimum rank until no pair
is left. Decoding looks up every token's bytes and
aggregates them in order.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_hexdigest

#: The split pattern of the vocabulary's tokenizer; each match is encoded on its own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Contracting a word row by row takes time in the square of its length; longer ones go through tiktoken's merge loop.
LONG_PIECE = 128
PIECES_AT_ONCE = 20_000
TOKENS_AT_ONCE = 250_000
#: Chunks of text and single words whose tokens a worker remembers.
MAX_KNOWN = 500_000

#: A row's place is its word's number and its position in the word, so that one column joins and orders the rows;
#: the best pair is the least number made of its rank, place and stop.
CONTRACT = """
WITH RECURSIVE state(place, step, stop, token) AS (
    SELECT place, 0, place + 1, token FROM start
  UNION ALL
    SELECT
        place, step + 1,
        CASE WHEN place = best_place THEN best_stop ELSE stop END,
        CASE WHEN place = best_place THEN merged ELSE token END
    FROM state JOIN (
        SELECT word, best // 65536 AS merged, word * 256 + best // 256 % 256 AS best_place, word * 256 + best % 256 AS best_stop
        FROM (
            SELECT a.place // 256 AS word, min(merged * 65536 + a.place % 256 * 256 + b.stop - a.place // 256 * 256) AS best
            FROM state a
            JOIN state b ON a.stop = b.place
            JOIN {merges} ON a.token * 4294967296 + b.token = pair
            GROUP BY a.place // 256
        )
    ) ON place // 256 = word
    WHERE place <= best_place OR place >= best_stop
)
SELECT state.place // 256 AS word, token
FROM state JOIN (SELECT place // 256 AS word, max(step) AS step FROM state GROUP BY ALL) AS ended
ON state.place // 256 = ended.word AND state.step = ended.step
ORDER BY place
"""

DECODE = """
SELECT doc, unhex(list_aggregate(list_select((SELECT digits FROM vocabulary), list_transform(tokens, lambda x: x + 1)), 'string_agg', ''))
FROM texts ORDER BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: one token in base 64 and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class BytePairs:
    """Encoder and decoder of one vocabulary, with the words that it has met lately."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.split = regex.compile(SPLIT)
        self.known: dict[str, bytes] = {}
        self.byte_ids = np.array([ranks[bytes([x])] for x in range(256)], np.int64)
        self.db = duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "300MB"})
        self._table("vocabulary", {"digits": [[t.hex() for t in sorted(ranks, key=ranks.get)]]})

    @cached_property
    def whole(self) -> tiktoken.Encoding:
        """tiktoken's merge loop, for long words."""
        return tiktoken.Encoding("ranks", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def _merges(self) -> str:
        """The merge table's name; the table is made when the first word needs it, so that decoders do without."""
        ranks = self.ranks
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._table("merges", {"pair": left << 32 | right, "merged": merged})
        return "merges"

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _contracted(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of words that are no single token, by the recursive query."""
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.array([len(x) for x in pieces])
        word = np.repeat(np.arange(len(pieces)), sizes)
        pos = np.arange(len(raw)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.db.register("start", pa.table({"place": word * 256 + pos, "token": self.byte_ids[raw]}))
        found = self.db.execute(CONTRACT.format(merges=self._merges)).fetchnumpy()
        self.db.unregister("start")
        tokens = found["token"].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(found["word"], minlength=len(pieces)))).tolist()
        return [tokens[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _learn_words(self, words: set[str]) -> None:
        """Encode single matches of the split pattern."""
        left, raws = [], []
        for word in words:
            raw = word.encode("utf-8", "replace")
            if raw in self.ranks:
                self.known[word] = self.ranks[raw].to_bytes(4, sys.byteorder)
            elif len(raw) > LONG_PIECE:
                self.known[word] = np.array(self.whole.encode_ordinary(word), np.int32).tobytes()
            else:
                left.append(word)
                raws.append(raw)
        for start in range(0, len(left), PIECES_AT_ONCE):
            end = start + PIECES_AT_ONCE
            self.known.update(zip(left[start:end], self._contracted(raws[start:end]), strict=True))

    def _learn(self, chunks: set[str]) -> None:
        """Encode those of the chunks that are not known yet; forget the others when there are too many."""
        new = chunks.difference(self.known)
        if len(self.known) + len(new) > MAX_KNOWN:
            self.known, new = {}, chunks
        # A blank and ASCII letters are one match; so is every match when it stands alone.
        words = {x for x in new if x[:1] == " " and x.isascii() and x[1:].isalpha()}
        parts = {x: self.split.findall(x) for x in new - words}
        words.update(x for some in parts.values() for x in some)
        self._learn_words(words.difference(self.known))
        for chunk, some in parts.items():
            self.known[chunk] = b"".join([self.known[x] for x in some])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts, each distinct chunk of them encoded once."""
        chunked = [_chunks(text) for text in texts]
        self._learn(set(chain.from_iterable(chunked)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32) for chunks in chunked]

    def decode(self, texts: list[np.ndarray]) -> list[bytes]:
        """The bytes that lists of token ids stand for."""
        self.db.register("texts", pa.table({"doc": np.arange(len(texts)), "tokens": pa.array(texts, pa.list_(pa.int32()))}))
        rows = self.db.execute(DECODE).fetchall()
        self.db.unregister("texts")
        return [raw or b"" for _, raw in rows]


def _chunks(text: str) -> list[str]:
    """The text cut before every blank that a visible character follows; no match of the split pattern reaches over these places."""
    if "\0" in text or regex.search(r" \s", text):
        return regex.split(r"(?= \S)", text)
    return text.replace(" ", "\0 ").split("\0")


_loaded: dict[str, BytePairs] = {}


def _coder(name: str, ranks: Broadcast) -> BytePairs:
    """The worker's coder, made once for each vocabulary that is sent to it."""
    if name not in _loaded:
        _loaded.clear()
        _loaded[name] = BytePairs(ranks.value)
    return _loaded[name]


def _sent(df: DataFrame, vocabulary: str | None) -> tuple[str, Broadcast]:
    """The vocabulary's name by content and its ranks, sent to the executors."""
    ranks = read_ranks(vocabulary or default_vocabulary())
    name = xxh3_64_hexdigest(b" ".join(sorted(ranks, key=ranks.get)))
    return name, df.sparkSession.sparkContext.broadcast(ranks)


def _groups(texts: list, size) -> Iterator[list]:
    """Successive texts whose sizes sum up to about TOKENS_AT_ONCE."""
    group, total = [], 0
    for text in texts:
        group.append(text)
        total += size(text)
        if total >= TOKENS_AT_ONCE:
            yield group
            group, total = [], 0
    if group:
        yield group


def encoded(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """Columns id and tokens: the ids of every whole text, without special tokens; a null text has none.

    ``vocabulary`` is a file of ranks, by default the one in TOKENIZER_DIR.
    With ``decode``, a column ``raw`` has the bytes that the ids stand for, as
    from :func:`decoded` but by the same workers.
    """
    name, ranks = _sent(docs, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(name, ranks)
        for batch in batches:
            start = 0
            for texts in _groups([x or "" for x in batch.column(1).to_pylist()], lambda text: len(text) // 4):
                tokens = coder.encode(texts)
                columns = {"id": batch.column(0).slice(start, len(texts)), "tokens": pa.array(tokens, pa.list_(pa.int32()))}
                if decode:
                    columns["raw"] = pa.array(coder.decode(tokens), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)
                start += len(texts)

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    schema = schema.add("raw", T.BinaryType()) if decode else schema
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decoded(tokens: DataFrame, vocabulary: str | None = None, tokens_col: str = "tokens") -> DataFrame:
    """The rows with a column ``raw``, the bytes that their token ids stand for; null ids stand for no bytes."""
    name, ranks = _sent(tokens, vocabulary)
    at = tokens.columns.index(tokens_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(name, ranks)
        for batch in batches:
            start = 0
            lists = [x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32) for x in batch.column(at)]
            for some in _groups(lists, len):
                part = batch.slice(start, len(some))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(coder.decode(some), pa.binary())], [*batch.schema.names, "raw"])
                start += len(some)

    return tokens.mapInArrow(decode, T.StructType([*tokens.schema.fields, T.StructField("raw", T.BinaryType())]))
