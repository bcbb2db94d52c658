"""Text exports of the account profile and of the manifest, each read back.

Every job writes into a fresh folder below the session's checkpoint folder
and returns what it reads back, so the output shows exactly what a reader of
the text files gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprofile.jobs.tables import ACCOUNTS, profile_raw, read_table
from lakeprofile.operators.topk import top_values
from lakeprofile.session import fresh_dir
from lakeprofile.sources import tsv


def _check_same(a: DataFrame, b: DataFrame, what: str) -> None:
    """Raise unless both frames hold the same rows, repeats included."""
    if not (a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()):
        raise RuntimeError(f"{what}: the rows read back differ")


def value_counts_tsv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Account value counts written as quoted text lines, read back, and written and read once more."""
    first = fresh_dir(spark, "tsv-valuecounts")
    tsv.write_value_counts(profile_raw(spark, root, ACCOUNTS).value_counts, first)
    back = tsv.read_value_counts(spark, first)
    second = fresh_dir(spark, "tsv-valuecounts")
    tsv.write_value_counts(back, second)
    _check_same(back, tsv.read_value_counts(spark, second), "a second write and read")
    return back


def top_values_tsv_export(spark: SparkSession, root: str) -> DataFrame:
    """Account top values as text lines, each (column, type) group adjacent and ranked, numbered as read."""
    target = fresh_dir(spark, "tsv-topvalues")
    tsv.write_top_values(top_values(profile_raw(spark, root, ACCOUNTS).value_counts, 10), target)
    return tsv.read_records(spark, target)


def period_counts_tsv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Account period counts written as text and read back with their schema."""
    target = fresh_dir(spark, "tsv-periodcounts")
    tsv.write_period_counts(profile_raw(spark, root, ACCOUNTS).period_counts, target)
    return tsv.read_period_counts(spark, target)


def invalid_times_tsv_export(spark: SparkSession, root: str) -> DataFrame:
    """Account invalid-time counts written as text and read back, odd raw values intact."""
    target = fresh_dir(spark, "tsv-invalidtimes")
    tsv.write_invalid_times(profile_raw(spark, root, ACCOUNTS).invalid_times, target)
    return tsv.read_invalid_times(spark, target)


def manifest_tsv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The manifest written as one LF file and as one CRLF file; both read back to the same rows."""
    manifest = read_table(spark, root, "processed_files")
    lf, crlf = fresh_dir(spark, "tsv-manifest"), fresh_dir(spark, "tsv-manifest")
    tsv.write_manifest(manifest, lf)
    tsv.write_manifest(manifest, crlf, line_sep="\r\n")
    back = tsv.read_manifest(spark, lf)
    _check_same(back, tsv.read_manifest(spark, crlf), "the CRLF copy")
    return back
