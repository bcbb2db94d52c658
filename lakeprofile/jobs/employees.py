"""Profiling jobs over the HR master data: epoch-nanosecond times, lists, structs and bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprofile.functions.timeparse import epoch_to_time
from lakeprofile.jobs.tables import EMPLOYEES, TIME_COL, profile_raw, read_table
from lakeprofile.operators.topk import top_values


def value_counts_employees(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct (column, type, value), nested and binary values included."""
    return profile_raw(spark, root, EMPLOYEES).value_counts


def period_counts_employees(spark: SparkSession, root: str) -> DataFrame:
    """Total and missing cells per column and month of insertion."""
    return profile_raw(spark, root, EMPLOYEES).period_counts


def top_values_employees(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent values per column and type; lists and structs are whole values."""
    return top_values(profile_raw(spark, root, EMPLOYEES).value_counts, 10)


def invalid_times_employees(spark: SparkSession, root: str) -> DataFrame:
    """Rows rejected for a null insertion time; every long is a valid nanosecond time."""
    return profile_raw(spark, root, EMPLOYEES).invalid_times


def render_values_employees(spark: SparkSession, root: str) -> DataFrame:
    """Type label and text form of every distinct cell."""
    return profile_raw(spark, root, EMPLOYEES).value_counts.select("col_name", "vtype", "value")


def epoch_insertion_times_employees(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct epoch-nanosecond time with its time (floored to microseconds) and row count."""
    raw = read_table(spark, root, EMPLOYEES.data_table).groupBy(TIME_COL).agg(F.count(F.lit(1)).alias("cnt"))
    return raw.select(
        F.col(TIME_COL).alias("record_insertion_time"),
        epoch_to_time(F.col(TIME_COL), "ns").alias("inserted_at"),
        "cnt",
    )
