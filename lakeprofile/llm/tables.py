"""Reading the corpus tables and keeping intermediate tables where every executor can reach them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lakeprofile.session import fresh_dir

#: Rows that a classifier can learn from. Unlike ``dropna``, these conditions sink below a join, so that it needn't carry the texts.
LABELLED = "id IS NOT NULL AND text IS NOT NULL AND label IS NOT NULL"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``<name>.parquet`` in the folder, a local path or any store that Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows below the session's checkpoint folder and read them back.

    This cuts the lineage and survives lost executors. A join of saved tables
    shuffles both of them, so that adaptive execution can split a hot key.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of a key map, bits that it has for each key, and the most maps (16 MB).
MAP_BITS, BITS_PER_KEY, MAX_MAPS = 1 << 15, 64, 1 << 12


def parted_by_keys(df: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among the only column of ``keys``, of the same type, and those whose key surely isn't.

    Where few rows have one of the keys, the others need no join and so no
    shuffle. Keys set a bit at their hash in maps of limited size; more keys
    than these have room for only put more rows into the first part. Rows
    without a key are in the second part.
    """
    maps = max(1, min(MAX_MAPS, -(-keys.count() * BITS_PER_KEY // MAP_BITS)))

    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(maps * MAP_BITS)) + 1

    held = place(keys[keys.columns[0]])
    held = keys.groupBy(F.bitmap_bucket_number(held).alias("map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(held)).alias("bits"))
    held = F.broadcast(saved(held, "key-maps"))
    at = F.bitmap_bit_position(place(df[key]))
    octet = F.conv(F.hex(F.substring(held["bits"], (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df[key].isNotNull() & (F.bitmap_bucket_number(place(df[key])) == held["map"]) & (F.getbit(octet, (at % 8).cast("int")) == 1)
    return df.join(held, found, "left_semi"), df.join(held, found, "left_anti")


#: Bytes of a batch that goes to a Python worker, which holds a few times as much while it works on it.
BATCH_BYTES = 8 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(df: DataFrame) -> DataFrame:
    """The same rows, with Spark's batches for Python limited in bytes, unless the session has a limit of its own.

    Batches are limited in rows by default, so that long texts would make them large.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return df


def hashed_sample(rows: DataFrame, id_col: str, max_rows: int) -> list[Row]:
    """At most ``max_rows`` rows, those whose id hashes lowest, so that each run takes the same ones.

    The hashes alone are ranked first; then only the chosen rows leave their
    tasks.
    """
    order = F.xxhash64(id_col)
    last = rows.select(order.alias("order")).orderBy("order").limit(max_rows).agg(F.max("order")).first()[0]
    return [] if last is None else rows.where(order <= last).limit(max_rows).collect()


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text, lower-cased in A-Z and split at ASCII white space."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for every run of ``size`` successive words, in text order."""
    n = max(0, len(words) - size + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = (mixed ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed
