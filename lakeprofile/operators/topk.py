"""Top values per column and type, and the rank attached to value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ("col_name", "vtype")


def top_values(value_counts: DataFrame, k: int = 10, group: Sequence[str] = GROUP) -> DataFrame:
    """The ``k`` most frequent values of each group with a 1-based ``value_rank``.

    Ties go to the greater value in binary string order.  The filter on
    ``row_number`` lets Spark limit each group on the map side before the
    shuffle, so a group of millions of distinct values never travels whole.
    """
    w = Window.partitionBy(*group).orderBy(F.desc("cnt"), F.desc("value"))
    return value_counts.withColumn("value_rank", F.row_number().over(w)).filter(F.col("value_rank") <= k)


def updated_top_values(top: DataFrame, changed: DataFrame, k: int = 10, group: Sequence[str] = GROUP) -> DataFrame:
    """The top values after some counts grew, from the old top values and the changed counts alone.

    A value outside the old top whose count did not change cannot enter it,
    as no other count fell.
    """
    unchanged = top.drop("value_rank").join(changed, [*group, "value"], "left_anti")
    return top_values(unchanged.unionByName(changed), k, group)


def top_value_changes(before: DataFrame, after: DataFrame, changed: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Values that are in only one of two successive top lists: the key, ``change`` (entered or left) and ``cnt``, the later count."""
    key = [*group, "value"]
    entered = after.join(before, key, "left_anti").select(*key, F.lit("entered").alias("change"), "cnt")
    left = before.join(after, key, "left_anti").join(changed.select(*key, F.col("cnt").alias("grown")), key, "left")
    return entered.unionByName(left.select(*key, F.lit("left").alias("change"), F.coalesce("grown", "cnt").alias("cnt")))


def with_value_rank(value_counts: DataFrame, k: int = 10, group: Sequence[str] = GROUP) -> DataFrame:
    """All value counts, with ``value_rank`` for the top ``k`` of each group and null elsewhere.

    The top rows number at most ``k`` per (column, type) group, a bound set by
    the schema rather than the data, so they are broadcast and joined back
    without shuffling the value counts.
    """
    keys = [*group, "value"]
    top = top_values(value_counts, k, group).select(*keys, F.col("value_rank").cast("int"))
    return value_counts.join(F.broadcast(top), keys, "left").select(*value_counts.columns, "value_rank")
