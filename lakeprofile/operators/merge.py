"""Merges of stored results with new ones.

Both are full outer joins on the key in meaning; because each side holds a
key at most once, they are written as a union followed by one aggregation,
which Spark combines map-side and which is associative and commutative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUE_KEY = ("col_name", "vtype", "value")
PERIOD_KEY = ("col_name", "period")


def merge_value_counts(*sides: DataFrame, key: Sequence[str] = VALUE_KEY) -> DataFrame:
    """Add counts, keep the earliest ``first_seen`` and the latest ``last_seen`` per key."""
    cols = [*key, "cnt", "first_seen", "last_seen"]
    union = sides[0].select(*cols)
    for s in sides[1:]:
        union = union.unionByName(s.select(*cols))
    return union.groupBy(*key).agg(
        F.sum("cnt").cast("long").alias("cnt"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def latest_value_counts(rows: DataFrame, key: Sequence[str] = VALUE_KEY) -> DataFrame:
    """The latest state of each key out of several successive ones: counts only grow, so the greatest is the latest."""
    return rows.groupBy(*key).agg(F.max("cnt").alias("cnt"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def merge_period_counts(*sides: DataFrame, key: Sequence[str] = PERIOD_KEY) -> DataFrame:
    """Add total and missing counts per key."""
    cols = [*key, "total_cnt", "null_cnt"]
    union = sides[0].select(*cols)
    for s in sides[1:]:
        union = union.unionByName(s.select(*cols))
    return union.groupBy(*key).agg(
        F.sum("total_cnt").cast("long").alias("total_cnt"), F.sum("null_cnt").cast("long").alias("null_cnt")
    )
