"""Profiling jobs over the ERP stock movements, whose columns have native types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprofile.jobs.tables import MOVEMENTS, profile_raw, read_table
from lakeprofile.operators.analysis import fill_start_stop, missing_rate
from lakeprofile.operators.cells import cell_keys, valid_rows
from lakeprofile.operators.sketch import approx_distinct, heavy_values
from lakeprofile.operators.topk import top_values


def value_counts_movements(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct (column, type, value) of the movements with count and insertion-time range."""
    return profile_raw(spark, root, MOVEMENTS).value_counts


def period_counts_movements(spark: SparkSession, root: str) -> DataFrame:
    """Total and null, NaN or empty cells per column and month of insertion."""
    return profile_raw(spark, root, MOVEMENTS).period_counts


def top_values_movements(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent values per column and type."""
    return top_values(profile_raw(spark, root, MOVEMENTS).value_counts, 10)


def invalid_times_movements(spark: SparkSession, root: str) -> DataFrame:
    """Rows rejected for a null insertion time; every stored timestamp is valid."""
    return profile_raw(spark, root, MOVEMENTS).invalid_times


def native_cells_movements(spark: SparkSession, root: str) -> DataFrame:
    """Type label and text form of every distinct cell."""
    return profile_raw(spark, root, MOVEMENTS).value_counts.select("col_name", "vtype", "value")



def column_missing_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per column, the share of null, NaN or empty cells over all valid rows."""
    return missing_rate(profile_raw(spark, root, MOVEMENTS).period_counts)


def column_fill_start_stop(spark: SparkSession, root: str) -> DataFrame:
    """Per column, the first and last month in which it held a non-missing value."""
    return fill_start_stop(profile_raw(spark, root, MOVEMENTS).period_counts)


def approx_distinct_values_movements(spark: SparkSession, root: str) -> DataFrame:
    """Per column: exact cells and an estimate of distinct typed values, from fixed-size sketches."""
    rows = valid_rows(read_table(spark, root, MOVEMENTS.data_table), MOVEMENTS.time_col)
    return approx_distinct(cell_keys(rows))


def approx_heavy_values_movements(spark: SparkSession, root: str) -> DataFrame:
    """Per column, the typed values holding at least 1% of its cells, found in bounded memory."""
    rows = valid_rows(read_table(spark, root, MOVEMENTS.data_table), MOVEMENTS.time_col)
    return heavy_values(cell_keys(rows), share=0.01)
