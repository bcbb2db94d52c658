"""Incremental runs: profile only rows of files no committed run has processed.

Each run reads the last committed snapshot of its table, profiles the rows of
new files, merges the counts into the stored ones, writes a new snapshot
folder and commits it by writing the extended manifest last.  The old
snapshot is never touched.  A run that finds no new file writes nothing and
returns the last snapshot.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.operators.merge import merge_period_counts, merge_value_counts
from lakeprofile.operators.topk import top_values, with_value_rank
from lakeprofile.plans.onepass import CountedProfile, profile_in_one_pass
from lakeprofile.plans.profile import Profile
from lakeprofile.plans.state import MANIFEST, RunStore
from lakeprofile.sources.listing import append_manifest, list_files, literal_path

VALUE_COLUMNS = ["col_name", "vtype", "value", "cnt", "first_seen", "last_seen"]
PERIOD_COLUMNS = ["col_name", "period", "total_cnt", "null_cnt"]
MANIFEST_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("run_id", T.StringType())])


def filter_by_files(rows: DataFrame, paths: DataFrame, file_col: str, keep: bool) -> DataFrame:
    """Rows whose ``file_col`` is (``keep``) or is not among ``paths.path``, compared as exact text.

    Adaptive execution broadcasts the path list when it proves small.
    """
    right = paths.select(F.col("path").alias("__path")).distinct()
    how = "left_semi" if keep else "left_anti"
    return rows.join(right, rows[file_col] == right["__path"], how)


@dataclass(frozen=True)
class RunResult:
    """Outcome of one incremental run."""

    run_id: str | None
    wrote: bool
    value_counts: DataFrame
    invalid_times: DataFrame
    period_counts: DataFrame

    def ranked(self, k: int = 10) -> DataFrame:
        return with_value_rank(self.value_counts, k)


def seed_run(
    store: RunStore,
    run_id: str,
    value_counts: DataFrame,
    period_counts: DataFrame,
    manifest: DataFrame,
) -> None:
    """Commit existing state (for example imported from older runs) as a run of ``store``."""
    spark = store.spark
    empty_invalid = spark.createDataFrame([], "raw_value string, cnt bigint")
    store.write_results(run_id, {"valuecounts": value_counts.select(*VALUE_COLUMNS)})
    vc = store.read(run_id, "valuecounts")
    store.write_results(
        run_id,
        {
            "topvalues": top_values(vc),
            "periodcounts": period_counts.select(*PERIOD_COLUMNS),
            "invalidtimes": empty_invalid,
        },
    )
    store.commit(run_id, manifest)


def profile_incremental(
    store: RunStore,
    rows: DataFrame,
    time_col: str,
    epoch_unit: str | None = None,
    run_id: str | None = None,
    file_col: str = "source_file",
    only_files: DataFrame | None = None,
) -> RunResult:
    """Profile the rows of files not in the last committed manifest and commit a merged snapshot.

    ``only_files`` restricts the run to rows of those files (a batch of a
    replay).  The manifest gains the files whose rows were read.  Rows that
    name no file are an error, as every later run would count them again.
    """
    if not rows.filter(F.col(file_col).isNull()).isEmpty():
        raise ValueError(f"some rows have no {file_col}, so no run could tell whether they were counted")
    manifest = processed_paths(store)
    candidates = rows if only_files is None else filter_by_files(rows, only_files, file_col, keep=True)
    new_rows = filter_by_files(candidates, manifest, file_col, keep=False)
    if new_rows.isEmpty():
        return unchanged(store)
    read_files = new_rows.select(F.col(file_col).alias("path")).distinct()
    return commit_new_rows(store, new_rows, read_files, time_col, epoch_unit, run_id)


def processed_paths(store: RunStore) -> DataFrame:
    """The manifest of the last committed run; empty before the first one."""
    manifest = store.last(MANIFEST)
    return store.spark.createDataFrame([], MANIFEST_SCHEMA) if manifest is None else manifest


def unchanged(store: RunStore) -> RunResult:
    """The outcome of a run without new files: the last snapshot, and nothing written."""
    spark, counts, periods = store.spark, store.last("valuecounts"), store.last("periodcounts")
    schema = "col_name string, vtype string, value string, cnt bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"
    counts = spark.createDataFrame([], schema) if counts is None else counts
    period_schema = "col_name string, period string, total_cnt bigint, null_cnt bigint"
    periods = spark.createDataFrame([], period_schema) if periods is None else periods
    return RunResult(None, False, counts, spark.createDataFrame([], "raw_value string, cnt bigint"), periods)


def commit_new_rows(
    store: RunStore, new_rows: DataFrame, read_files: DataFrame, time_col: str, epoch_unit: str | None = None, run_id: str | None = None
) -> RunResult:
    """Merge the profile of new rows into the last snapshot and commit it with ``read_files.path`` in its manifest."""
    return commit_profile(store, profile_in_one_pass([new_rows], time_col, epoch_unit), read_files, run_id)


def commit_profile(store: RunStore, profile: Profile | CountedProfile, read_files: DataFrame, run_id: str | None = None) -> RunResult:
    """Merge a profile into the last snapshot and commit it with ``read_files.path`` in its manifest."""
    last = store.latest_committed()
    run_id = run_id or store.next_run_id()
    if last is not None and run_id <= last:
        raise ValueError(f"run id {run_id} does not follow the last committed run {last}")
    vc, pc = profile.value_counts, profile.period_counts
    if (stored := store.last("valuecounts")) is not None:
        vc = merge_value_counts(stored, vc)
        pc = merge_period_counts(store.last("periodcounts"), pc)

    store.write_results(run_id, {"valuecounts": vc.select(*VALUE_COLUMNS)})
    written = store.read(run_id, "valuecounts")
    store.write_results(
        run_id,
        {
            "topvalues": top_values(written),
            "periodcounts": pc.select(*PERIOD_COLUMNS),
            "invalidtimes": profile.invalid_times,
        },
    )
    store.commit(run_id, append_manifest(processed_paths(store), read_files, run_id))
    return RunResult(run_id, True, written, store.read(run_id, "invalidtimes"), store.read(run_id, "periodcounts"))


def profile_new_files(
    store: RunStore,
    folder: str,
    time_col: str,
    epoch_unit: str | None = None,
    run_id: str | None = None,
    read: Callable[[list[str]], DataFrame] | None = None,
) -> RunResult:
    """Profile the files below a table's folder that no committed run has processed, opening no other file.

    ``read`` turns a list of paths into rows, by default as Parquet. The
    manifest records every new file, also one without rows. A run without new
    files writes nothing.
    """
    listed = list_files(store.spark, folder).filter("size_bytes > 0").select("path")
    new = listed.join(processed_paths(store).select("path"), "path", "left_anti")
    parent = folder.rstrip("/").rsplit("/", 1)[0]
    paths = [f"{parent}/{r.path}" for r in new.orderBy("path").collect()]  # a scan needs its file list on the driver
    if not paths:
        return unchanged(store)
    rows = read(paths) if read else store.spark.read.parquet(*map(literal_path, paths))
    return commit_new_rows(store, rows, new, time_col, epoch_unit, run_id)


def profile_first_run(store: RunStore, rows: DataFrame, time_col: str, epoch_unit: str | None = None, run_id: str | None = None, file_col: str = "source_file") -> RunResult:
    """First analysis of a table into an empty store."""
    if store.latest_committed() is not None:
        raise ValueError(f"{store.table_dir} already holds a committed run")
    return profile_incremental(store, rows, time_col, epoch_unit, run_id, file_col)
