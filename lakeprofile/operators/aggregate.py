"""The three profile aggregations: value counts, period counts and invalid times.

All three are single ``groupBy`` aggregations, so Spark combines partial
results on the map side before shuffling: a hot value (one material holding a
tenth of all rows, one country a third) collapses to one row per task before
it reaches the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprofile.functions.render import is_union, missing_key
from lakeprofile.functions.timeparse import period_of
from lakeprofile.operators.cells import INSERTED_AT, _quote, cell_keys, finish, missing_column, profiled_columns

VALUE_KEY = ["col_name", "vtype", "value"]
PERIOD_KEY = ["col_name", "period"]
#: A task keeps the distinct values of this many columns in memory. Keys often stand side by side, so each group takes columns from all over the table.
COLUMNS_AT_ONCE = 4


def value_counts(
    rows: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = (), without: Sequence[str] = ()
) -> DataFrame:
    """Every distinct ``(col_name, vtype, value)`` of valid rows with ``cnt``, ``first_seen``, ``last_seen``.

    Cells are grouped on their cheap key first; labels and final text are
    computed once per distinct key.  ``by`` adds grouping columns such as
    ``source_file``.  ``without`` names types of missing cells to leave out,
    which is told from the key alone.
    """
    cols = profiled_columns(rows, columns)
    n_groups = 1 if by else max(1, -(-len(cols) // COLUMNS_AT_ONCE))

    def counted(some: Sequence[str]) -> DataFrame:
        keys = cell_keys(rows, some, carry=by)
        if without:
            keys = keys.filter(~missing_key(F.col("kind"), F.col("raw"), without))
        return keys.groupBy(*by, "col_name", "kind", "raw").agg(
            F.count(F.lit(1)).alias("cnt"),
            F.min(INSERTED_AT).alias("first_seen"),
            F.max(INSERTED_AT).alias("last_seen"),
        )

    grouped = reduce(DataFrame.unionByName, [counted(cols[i::n_groups]) for i in range(n_groups)])
    finished = finish(grouped, carry=by)
    # Every count is positive. A type that depends on it can't be told before counting, so the optimizer
    # doesn't move filters on types below the grouping, where each cell would be classified to pass them.
    finished = finished.withColumn("vtype", F.when(F.col("cnt") > 0, F.col("vtype")))
    return merge_equal_values(finished, by) if any(is_union(f.dataType) for f in rows.schema) else finished


def merge_equal_values(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per key where differently stored cells, such as a long 5 and a text '5', read alike."""
    return counts.groupBy(*by, *VALUE_KEY).agg(
        F.sum("cnt").alias("cnt"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def count_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Value counts of cells that already carry ``vtype`` and ``value``."""
    return cells.groupBy(*by, *VALUE_KEY).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min(INSERTED_AT).alias("first_seen"),
        F.max(INSERTED_AT).alias("last_seen"),
    )


def period_counts(rows: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Total and missing cells per ``(col_name, period)`` of valid rows.

    Rows are aggregated per month while still wide (one count and one
    missing-count per column), and only the small result is unpivoted, so
    there is no per-cell fan-out.
    """
    cols = profiled_columns(rows, columns)
    aggs = [F.count(F.lit(1)).alias("total_cnt")] + [
        F.count_if(missing_column(rows, c)).alias(f"m{i}") for i, c in enumerate(cols)
    ]
    wide = rows.groupBy(*[F.col(_quote(b)).alias(b) for b in by], period_of(F.col(INSERTED_AT)).alias("period")).agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("col_name"), F.col(f"m{i}").alias("null_cnt")).alias(f"c{i}")
        for i, c in enumerate(cols)
    ]
    ids = [*by, "period", "total_cnt"]
    long = wide.select(*ids, *structs).unpivot(ids, [f"c{i}" for i in range(len(cols))], "__slot", "__cell")
    return long.select(
        *by,
        F.col("__cell.col_name").alias("col_name"),
        "period",
        "total_cnt",
        F.col("__cell.null_cnt").alias("null_cnt"),
    )


def period_counts_of_flags(flags: DataFrame) -> DataFrame:
    """Period counts from per-cell missing flags."""
    return flags.groupBy(*PERIOD_KEY).agg(
        F.count(F.lit(1)).alias("total_cnt"), F.sum("is_missing").cast("long").alias("null_cnt")
    )


def invalid_times(rejects: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each rejected raw time value."""
    return rejects.groupBy(*by, "raw_value").agg(F.count(F.lit(1)).alias("cnt"))
