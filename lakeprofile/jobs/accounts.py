"""Profiling jobs over the CRM account export, whose columns are all text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprofile.functions.timeparse import parse_text_time
from lakeprofile.jobs.tables import ACCOUNTS, TIME_COL, profile_raw, read_table
from lakeprofile.operators.aggregate import period_counts_of_flags, value_counts
from lakeprofile.operators.analysis import case_space_variants as variants
from lakeprofile.operators.analysis import monthly_missing_rate as missing_by_month
from lakeprofile.operators.analysis import multi_type_columns as multi_types
from lakeprofile.operators.analysis import new_values_by_month as new_values
from lakeprofile.operators.analysis import obsolete_values as obsolete
from lakeprofile.operators.analysis import recency, state_consistency, type_counts_by_month, type_mix
from lakeprofile.operators.cells import missing_flags, prepare_times, rejected_times, to_cells, valid_rows
from lakeprofile.operators.topk import top_values
from lakeprofile.session import fresh_dir


def _accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ACCOUNTS.data_table)


def value_counts_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct (column, type, value) of the accounts with count and insertion-time range."""
    return profile_raw(spark, root, ACCOUNTS).value_counts


def period_counts_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Total and null-or-empty cells per column and month of insertion."""
    return profile_raw(spark, root, ACCOUNTS).period_counts


def top_values_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent values per column and type."""
    return top_values(profile_raw(spark, root, ACCOUNTS).value_counts, 10)


def invalid_times_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Count of each null or unparseable insertion-time value."""
    return profile_raw(spark, root, ACCOUNTS).invalid_times


def parse_insertion_times(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw insertion-time text with its parsed time, null when invalid."""
    raw = _accounts(spark, root).select(F.col(TIME_COL).alias("raw_value")).distinct()
    return raw.select("raw_value", parse_text_time(F.col("raw_value")).alias("inserted_at"))


def cell_types_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The type label of every distinct text value per column, over valid rows."""
    return profile_raw(spark, root, ACCOUNTS).value_counts.select("col_name", "value", "vtype")


def valid_rows_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The rows whose insertion time parses, with the parsed time added."""
    return valid_rows(_accounts(spark, root), TIME_COL)


def rejected_rows_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The rows whose insertion time is null or invalid, written apart, with the raw value they count under."""
    rejected = rejected_times(_accounts(spark, root), TIME_COL, keep=("account_id", "source_file"))
    quarantine = fresh_dir(spark, "quarantine")
    rejected.write.parquet(quarantine)
    return spark.read.schema(rejected.schema).parquet(quarantine)


def cells_accounts(spark: SparkSession, root: str) -> DataFrame:
    """One long-format cell per column of each valid row."""
    return to_cells(valid_rows(_accounts(spark, root), TIME_COL))


def missing_flags_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Per cell: column, month of insertion and whether it is missing."""
    return missing_flags(valid_rows(_accounts(spark, root), TIME_COL))


def period_counts_from_flags_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Period counts computed cell by cell, the slow but direct definition."""
    return period_counts_of_flags(missing_flags(valid_rows(_accounts(spark, root), TIME_COL)))


def column_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per column and inferred type: cells, distinct values and share of the column's cells."""
    return type_mix(profile_raw(spark, root, ACCOUNTS).value_counts)


def multi_type_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns whose non-missing cells have several types, with the dominant one."""
    return multi_types(profile_raw(spark, root, ACCOUNTS).value_counts)


def column_recency(spark: SparkSession, root: str) -> DataFrame:
    """Per column, when a non-missing value was first and last inserted."""
    return recency(profile_raw(spark, root, ACCOUNTS).value_counts)


# Reference day of the obsolete-value report.
OBSOLETE_AS_OF = "2025-01-01 00:00:00"


def obsolete_values(spark: SparkSession, root: str, as_of: str = OBSOLETE_AS_OF) -> DataFrame:
    """Values not inserted for a year while their column still receives data."""
    return obsolete(profile_raw(spark, root, ACCOUNTS).value_counts, as_of)


def new_values_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per column and month, how many values appeared for the first time."""
    return new_values(profile_raw(spark, root, ACCOUNTS).value_counts)


def monthly_missing_rate(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value rate per column and month."""
    return missing_by_month(profile_raw(spark, root, ACCOUNTS).period_counts)


def case_space_variants_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Values of a column that differ only in case or surrounding white space."""
    return variants(profile_raw(spark, root, ACCOUNTS).value_counts)


def type_counts_by_month_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Cells per column, month and inferred type."""
    return type_counts_by_month(to_cells(valid_rows(_accounts(spark, root), TIME_COL)))


def value_counts_by_file_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Value counts per source file: the partial results an incremental run merges."""
    rows = valid_rows(_accounts(spark, root), TIME_COL)
    cols = [c for c in rows.columns if c != "inserted_at"]
    return value_counts(rows, cols, by=("source_file",))


def rejects_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per source file: rows, rows rejected for their insertion time, and the reject share."""
    timed = prepare_times(_accounts(spark, root), TIME_COL)
    return (
        timed.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("inserted_at").isNull()).alias("rejected"))
        .withColumn("reject_rate", F.col("rejected").cast("double") / F.col("rows").cast("double"))
    )


def profile_invariants_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Per column, whether value counts, period counts and row totals agree."""
    profile = profile_raw(spark, root, ACCOUNTS)
    per_col = state_consistency(profile.value_counts, profile.period_counts, ())
    # Three counts taken apart from each other, so that they can disagree.
    counts = [
        _accounts(spark, root).agg(F.count(F.lit(1)).alias("input_rows")),
        profile.valid.agg(F.count(F.lit(1)).alias("valid_rows")),
        profile.rejected.agg(F.count(F.lit(1)).alias("rejected_rows")),
    ]
    totals = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts).agg(
        *[F.max(c).alias(c) for c in ("input_rows", "valid_rows", "rejected_rows")]
    )
    j = per_col.withColumn("_one", F.lit(1)).join(totals.withColumn("_one", F.lit(1)), "_one")
    ok = (
        (F.col("value_cells") == F.col("period_cells"))
        & (F.col("value_cells") == F.col("valid_rows"))
        & (F.col("value_missing") == F.col("period_missing"))
        & (F.col("valid_rows") + F.col("rejected_rows") == F.col("input_rows"))
    )
    return j.select(
        "col_name",
        F.col("value_cells").alias("cells"),
        "period_cells",
        F.col("value_missing").alias("missing"),
        "period_missing",
        "valid_rows",
        "rejected_rows",
        ok.alias("ok"),
    )
