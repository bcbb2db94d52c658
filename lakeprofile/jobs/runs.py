"""Jobs that write run snapshots: first runs, incremental runs, replays and restarts.

Prior state comes from the stored value counts, period counts and manifest
left by the last committed run; it is imported as a committed run into a
fresh output folder under the session's checkpoint folder, and each job then
works on that folder exactly as it would on a long-lived one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprofile.functions.timeparse import period_of
from lakeprofile.jobs.tables import ACCOUNTS, EMPLOYEES, MOVEMENTS, RawTable, read_table
from lakeprofile.operators.analysis import normalize_imported, state_consistency
from lakeprofile.operators.aggregate import invalid_times, period_counts, value_counts
from lakeprofile.operators.cells import rejected_times, valid_rows
from lakeprofile.operators.merge import merge_period_counts, merge_value_counts
from lakeprofile.operators.topk import top_value_changes, top_values, with_value_rank
from lakeprofile.plans.changes import commit_changes
from lakeprofile.plans.incremental import RunResult, filter_by_files, profile_first_run, profile_incremental, seed_run
from lakeprofile.plans.onepass import CountedProfile
from lakeprofile.plans.profile import profile_table
from lakeprofile.plans.state import CHANGES, RunStore, new_run_id
from lakeprofile.session import fresh_dir
from lakeprofile.sources.listing import new_files, readable_files

STATE_KEY = ["system_name", "table_name"]
DELIVERY = "delivery"


def prior_value_counts(spark: SparkSession, root: str, table: RawTable) -> DataFrame:
    """The last committed value counts of one table, as stored."""
    return read_table(spark, root, "prior_value_counts").filter(
        (F.col("system_name") == table.system_name) & (F.col("table_name") == table.table_name)
    ).drop(*STATE_KEY)


def prior_period_counts(spark: SparkSession, root: str, table: RawTable) -> DataFrame:
    return read_table(spark, root, "prior_period_counts").filter(
        (F.col("system_name") == table.system_name) & (F.col("table_name") == table.table_name)
    ).drop(*STATE_KEY)


def processed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "processed_files")


def _last_run_id(manifest: DataFrame) -> str:
    row = manifest.agg(F.max("run_id")).first()
    return row[0] if row and row[0] else "00000000T000000Z"


def import_prior_state(spark: SparkSession, root: str, store: RunStore, table: RawTable, manifest: DataFrame | None = None) -> str:
    """Commit the stored prior state of ``table`` as the first run of ``store``; returns its run id."""
    manifest = manifest if manifest is not None else processed_files(spark, root)
    run_id = _last_run_id(manifest)
    seed_run(store, run_id, prior_value_counts(spark, root, table), prior_period_counts(spark, root, table), manifest)
    return run_id


def _new_store(spark: SparkSession, table: RawTable) -> RunStore:
    return RunStore(spark, fresh_dir(spark, "runs"), table.system_name, table.table_name)


def incremental_run(spark: SparkSession, root: str, table: RawTable) -> tuple[RunStore, RunResult]:
    """Import the prior state, then profile the rows of files not yet in the manifest."""
    store = _new_store(spark, table)
    import_prior_state(spark, root, store, table)
    rows = read_table(spark, root, table.data_table)
    return store, profile_incremental(store, rows, table.time_col, table.epoch_unit)


def first_run(spark: SparkSession, root: str, table: RawTable) -> RunResult:
    """Profile every row of a table into an empty store: all results, then the manifest."""
    store = _new_store(spark, table)
    rows = read_table(spark, root, table.data_table)
    return profile_first_run(store, rows, table.time_col, table.epoch_unit)


def profile_accounts_first_run(spark: SparkSession, root: str) -> DataFrame:
    """First full profile of the accounts, written as a committed run; value counts with rank."""
    return first_run(spark, root, ACCOUNTS).ranked(10)


def profile_movements_first_run(spark: SparkSession, root: str) -> DataFrame:
    """First full profile of the movements, written as a committed run; value counts with rank."""
    return first_run(spark, root, MOVEMENTS).ranked(10)


def profile_employees_first_run(spark: SparkSession, root: str) -> DataFrame:
    """First full profile of the employees, written as a committed run; value counts with rank."""
    return first_run(spark, root, EMPLOYEES).ranked(10)


def profile_accounts_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Accounts rows of new files merged into the last committed value counts, ranked."""
    return incremental_run(spark, root, ACCOUNTS)[1].ranked(10)


def profile_movements_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Movements rows of new files merged into the last committed value counts, ranked."""
    return incremental_run(spark, root, MOVEMENTS)[1].ranked(10)


def profile_employees_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Employees rows of new files merged into the last committed value counts, ranked."""
    return incremental_run(spark, root, EMPLOYEES)[1].ranked(10)


def rerun_without_new_files(spark: SparkSession, root: str) -> DataFrame:
    """A second incremental run right after a first finds nothing new, writes nothing, returns the last snapshot."""
    store, first = incremental_run(spark, root, ACCOUNTS)
    before = store.runs()
    rows = read_table(spark, root, ACCOUNTS.data_table)
    second = profile_incremental(store, rows, ACCOUNTS.time_col, ACCOUNTS.epoch_unit)
    if second.wrote or store.runs() != before:
        raise RuntimeError("a run without new files must not write a snapshot")
    return second.ranked(10)


def resume_after_failed_run(spark: SparkSession, root: str) -> DataFrame:
    """Restart after a stopped run: its folder, which has no manifest, is ignored and left in place."""
    store = _new_store(spark, ACCOUNTS)
    manifest = processed_files(spark, root)
    committed = import_prior_state(spark, root, store, ACCOUNTS, manifest)
    # A later id than the committed one, yet earlier than the id of the restarted run.
    stopped = new_run_id(dt.datetime.strptime(committed, "%Y%m%dT%H%M%SZ") + dt.timedelta(seconds=1))
    # The stopped run got as far as its value counts: those of every row.
    partial = profile_table(read_table(spark, root, ACCOUNTS.data_table), ACCOUNTS.time_col).value_counts
    store.write_results(stopped, {"valuecounts": partial})
    rows = read_table(spark, root, ACCOUNTS.data_table)
    result = profile_incremental(store, rows, ACCOUNTS.time_col, ACCOUNTS.epoch_unit)
    if stopped not in store.runs():
        raise RuntimeError("the stopped run folder must stay in place")
    return result.ranked(10)


def in_batches(listing: DataFrame, n: int) -> DataFrame:
    """The files with ``batch`` (1 to n): successive groups of equal size, oldest modification first, ties by path.

    Files are ranked within their day of modification, and only one count per
    day meets in one task.
    """
    daily = listing.withColumn("day", F.to_date("modified_at"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = daily.groupBy("day").count().select(
        "day", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"), F.sum("count").over(Window.partitionBy()).alias("all")
    )
    place = F.col("earlier") + F.row_number().over(Window.partitionBy("day").orderBy("modified_at", "path")) - 1
    return daily.join(days, "day").select(*listing.columns, (F.floor(place * n / F.col("all")) + 1).cast("int").alias("batch"))


def replay_runs_equal_full_run(spark: SparkSession, root: str, n_runs: int = 5) -> DataFrame:
    """Process the movements' files in successive runs, oldest modification first, into one store."""
    listing = readable_files(read_table(spark, root, "lake_files")).filter(
        (F.col("system_name") == MOVEMENTS.system_name) & (F.col("table_name") == MOVEMENTS.table_name)
    )
    batches = in_batches(listing, n_runs).select(F.col("path").alias("batch_path"), "batch")
    store = _new_store(spark, MOVEMENTS)
    rows = read_table(spark, root, MOVEMENTS.data_table)
    # Each batch gets a folder of its own, so that a run reads no rows of another one.
    split = rows.join(batches, F.col("source_file") == F.col("batch_path")).drop("batch_path")
    target = fresh_dir(spark, "batches")
    split.write.partitionBy("batch").parquet(target)
    result: RunResult | None = None
    for i in range(1, n_runs + 1):
        own = spark.read.schema(split.schema).parquet(target).filter(F.col("batch") == i).select(rows.columns)
        run_id = f"2000010{i}T000000Z"
        outcome = profile_incremental(store, own, MOVEMENTS.time_col, MOVEMENTS.epoch_unit, run_id=run_id)
        if outcome.wrote:
            result = outcome
    if result is None:
        return with_value_rank(profile_table(rows.limit(0), MOVEMENTS.time_col).value_counts)
    return result.ranked(10)


def _new_rows(spark: SparkSession, root: str, table: RawTable) -> DataFrame:
    rows = read_table(spark, root, table.data_table)
    return filter_by_files(rows, processed_files(spark, root), "source_file", keep=False)


def merge_value_counts_movements(spark: SparkSession, root: str) -> DataFrame:
    """Last committed movement value counts merged with the counts of rows from new files."""
    new = profile_table(_new_rows(spark, root, MOVEMENTS), MOVEMENTS.time_col).value_counts
    return merge_value_counts(prior_value_counts(spark, root, MOVEMENTS), new)


def merge_period_counts_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Last committed account period counts merged with the period counts of rows from new files."""
    new = profile_table(_new_rows(spark, root, ACCOUNTS), ACCOUNTS.time_col).period_counts
    return merge_period_counts(prior_period_counts(spark, root, ACCOUNTS), new)


def top_values_after_merge(spark: SparkSession, root: str) -> DataFrame:
    """Top ten movement values per column and type, taken from merged counts."""
    return top_values(merge_value_counts_movements(spark, root), 10)


def top_value_changes_movements(spark: SparkSession, root: str) -> DataFrame:
    """Values that enter or leave a top ten as the movements' new files are merged month by month.

    The new rows are read and profiled once, apart for each month in which
    their files were modified. Each month's counts then go into the stored
    state as a run of its own, which writes only the counts that it changes.
    """
    listing, manifest = read_table(spark, root, "lake_files"), processed_files(spark, root)
    own = (F.col("system_name") == MOVEMENTS.system_name) & (F.col("table_name") == MOVEMENTS.table_name)
    files = new_files(listing, manifest).filter(own).select("path", F.date_format("modified_at", "yyyy-MM").alias(DELIVERY))
    store = _new_store(spark, MOVEMENTS)
    import_prior_state(spark, root, store, MOVEMENTS, manifest)

    raw = read_table(spark, root, MOVEMENTS.data_table)
    rows = raw.join(files, F.col("source_file") == F.col("path")).drop("path")
    valid = valid_rows(rows, MOVEMENTS.time_col, MOVEMENTS.epoch_unit)
    results = [
        value_counts(valid, raw.columns, by=[DELIVERY]),
        period_counts(valid, raw.columns, by=[DELIVERY]),
        invalid_times(rejected_times(rows, MOVEMENTS.time_col, MOVEMENTS.epoch_unit, keep=[DELIVERY]), by=[DELIVERY]),
    ]
    parts = []
    for result in results:
        target = fresh_dir(spark, "deliveries")
        result.repartition(DELIVERY).write.partitionBy(DELIVERY).parquet(target)
        parts.append(spark.read.schema(result.schema).parquet(target))

    changes = fresh_dir(spark, "top-value-changes")
    for (month,) in files.select(DELIVERY).distinct().orderBy(DELIVERY).collect():
        before = store.latest_committed()
        month_parts = (part.filter(F.col(DELIVERY) == month).drop(DELIVERY) for part in parts)
        run_id = commit_changes(store, CountedProfile(*month_parts), files.filter(F.col(DELIVERY) == month))
        found = top_value_changes(store.read(before, "topvalues"), store.read(run_id, "topvalues"), store.read(run_id, CHANGES))
        found.select(F.lit(month).alias(DELIVERY), "*").write.mode("append").parquet(changes)
    schema = f"{DELIVERY} string, col_name string, vtype string, value string, change string, cnt bigint"
    return spark.read.schema(schema).parquet(changes) if len(store.committed_runs()) > 1 else spark.createDataFrame([], schema)


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Keys the next movements run adds or grows, with old and new counts."""
    old = prior_value_counts(spark, root, MOVEMENTS).select("col_name", "vtype", "value", F.col("cnt").alias("old_cnt"))
    merged = merge_value_counts_movements(spark, root).select("col_name", "vtype", "value", F.col("cnt").alias("new_cnt"))
    j = merged.join(old, ["col_name", "vtype", "value"], "left")
    return j.filter(F.col("old_cnt").isNull() | (F.col("old_cnt") != F.col("new_cnt"))).select(
        "col_name",
        "vtype",
        "value",
        "old_cnt",
        "new_cnt",
        F.when(F.col("old_cnt").isNull(), F.lit("new")).otherwise(F.lit("grown")).alias("status"),
    )


def late_rows_after_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """New movement rows whose insertion month the last committed snapshot already covers."""
    new_valid = valid_rows(_new_rows(spark, root, MOVEMENTS), MOVEMENTS.time_col, MOVEMENTS.epoch_unit)
    covered = prior_period_counts(spark, root, MOVEMENTS).select("period").distinct()
    return (
        new_valid.select(period_of(F.col("inserted_at")).alias("period"), "source_file")
        .join(covered, "period", "left_semi")
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.count_distinct("source_file").alias("late_files"))
    )


def check_prior_state_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per stored column, whether the last committed value counts and period counts agree."""
    vc = read_table(spark, root, "prior_value_counts")
    pc = read_table(spark, root, "prior_period_counts")
    return state_consistency(vc, pc, STATE_KEY)


def normalize_imported_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored value counts with quoted values unwrapped, 'long' labelled 'int', and coinciding keys merged."""
    return normalize_imported(read_table(spark, root, "prior_value_counts"), STATE_KEY)
