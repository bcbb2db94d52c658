"""Reports on the columns of all raw tables, to decide which are worth using and how to store them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.functions.render import MISSING_TYPES
from lakeprofile.jobs.tables import RAW_TABLES, read_table
from lakeprofile.operators import analysis
from lakeprofile.operators.aggregate import value_counts
from lakeprofile.operators.cells import valid_rows
from lakeprofile.operators.replaced import replaced_values
from lakeprofile.plans.profile import profile_table


def _of_all_tables(
    spark: SparkSession, root: str, report: Callable[[DataFrame], DataFrame], text_only: bool = False, without: Sequence[str] = ()
) -> DataFrame:
    """The report over the value counts of every raw table, or of its text columns, tagged with the table.

    Where ``without`` names the missing cells that the report leaves out, it
    gets counts without types, so that no text is classified.
    """
    parts = []
    for t in RAW_TABLES:
        rows = read_table(spark, root, t.data_table)
        columns = [f.name for f in rows.schema if not text_only or isinstance(f.dataType, T.StringType)]
        if without:
            counts = value_counts(valid_rows(rows, t.time_col, t.epoch_unit), columns, without=without).drop("vtype")
        else:
            counts = profile_table(rows, t.time_col, t.epoch_unit, columns=columns).value_counts
        parts.append(report(counts).select(F.lit(t.data_table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def column_report_lake(spark: SparkSession, root: str) -> DataFrame:
    """Per column: fill, types, variety, commonest value and recency."""
    return _of_all_tables(spark, root, analysis.column_report)


def column_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per column and type: shortest, longest and typical value length."""
    return _of_all_tables(spark, root, analysis.length_stats)


def value_pattern_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per text column, how often each shape of values occurs and since when."""
    return _of_all_tables(spark, root, analysis.value_patterns, text_only=True, without=["null"])


def join_candidates_lake(spark: SparkSession, root: str) -> DataFrame:
    """Columns of all raw tables that share values, to learn how tables of different systems could be joined."""
    return analysis.join_candidates(_of_all_tables(spark, root, lambda counts: counts, without=MISSING_TYPES))


def replaced_values_lake(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all raw tables that fell out of use, with those that may have replaced them."""
    parts = []
    for t in RAW_TABLES:
        rows = read_table(spark, root, t.data_table)
        columns = [c for c in rows.columns if c not in (t.time_col, "source_file")]
        found = replaced_values(valid_rows(rows, t.time_col, t.epoch_unit), columns)
        parts.append(found.select(F.lit(t.data_table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
