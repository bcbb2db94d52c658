"""Bounded-memory estimates over cells: distinct values and heavy values per column.

Both work on the cheap cell keys of :func:`lakeprofile.operators.cells.cell_keys`,
so no cell is classified or rendered before it is known to matter. Each task
sends one small mergeable sketch per column to the shuffle, however many
values it saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprofile.functions.render import finish_frame

# log2 of the number of HyperLogLog buckets: a relative standard error of about 0.8 %.
HLL_LG_K = 14

# Values tracked per column by the frequent-items sketch: counts are off by at most 0.03 % of the column's cells.
ITEMS_TRACKED = 10_000

# Stands between kind and raw text in a sketched key; a null raw text has none.
SEPARATOR = "\u0001"


def approx_distinct(keys: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per column: exact ``cells`` and an HLL estimate of distinct ``(vtype, value)`` pairs.

    A value that a union column stores in two of its branches counts twice.
    """
    key = F.concat_ws(SEPARATOR, F.col("kind"), F.coalesce(F.col("raw"), F.lit("\u0000")))
    return keys.groupBy("col_name").agg(
        F.count(F.lit(1)).alias("cells"),
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("double").alias("distinct_estimate"),
    )


def _split_key(key: Column) -> tuple[Column, Column]:
    """Kind and raw text of a sketched key."""
    at = F.instr(key, SEPARATOR)
    return F.when(at > 0, F.substr(key, F.lit(1), at - 1)).otherwise(key), F.when(at > 0, F.substr(key, at + 1))


def heavy_values(keys: DataFrame, share: float = 0.01, tracked: int = ITEMS_TRACKED) -> DataFrame:
    """Per column, the ``(vtype, value)`` pairs holding at least ``share`` of its cells, with estimated counts.

    An estimate is never below the exact count, so no such pair is missed. It
    exceeds the exact count by less than 4 cells in every ``tracked``.
    """
    if not 10 / tracked <= share <= 1:
        raise ValueError(f"a share of {share} needs at least {10 / share if share > 0 else float('inf'):.0f} tracked values, and can't exceed 1")
    top = F.call_function("approx_top_k", F.concat_ws(SEPARATOR, "kind", "raw"), F.lit(int(2 / share)), F.lit(tracked))
    columns = keys.groupBy("col_name").agg(F.count(F.lit(1)).alias("cells"), top.alias("top"))
    found = columns.select("col_name", "cells", F.explode("top").alias("found"))
    kind, raw = _split_key(F.col("found.item"))
    likely = found.select("col_name", kind.alias("kind"), raw.alias("raw"), F.col("found.count").alias("est_cnt"), "cells")
    return (
        finish_frame(likely)
        .groupBy("col_name", "vtype", "value")
        .agg(F.sum("est_cnt").alias("est_cnt"), F.max("cells").alias("cells"))
        .filter(F.col("est_cnt") >= F.lit(share) * F.col("cells"))
    )
