"""What each run of a table read and added, worked out from the snapshots that the runs left."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprofile.plans.state import MANIFEST, RunStore, folders
from lakeprofile.sources.tsv import read_text_run

LOG_COLUMNS = ["files_read", "rows_read", "rows_rejected", "new_values", "total_values"]


def run_log(store: RunStore, time_col: str) -> DataFrame:
    """One row per committed run, in which rows were counted by their insertion time in ``time_col``.

    ``files_read`` and ``rows_read`` count what was new to the run and
    ``rows_rejected`` those of its rows without a valid time; ``new_values``
    are the (column, type, value) keys that the state lacked before it and
    ``total_values`` all keys after it. State that a store took over as text
    counts as read before its first run.
    """
    runs = store.committed_runs()
    if not runs:
        return store.spark.createDataFrame([], "run_id string, " + ", ".join(f"{c} bigint" for c in LOG_COLUMNS))

    def per_run(name: str, column) -> DataFrame:
        """An aggregate over one result of every run, in a single scan."""
        rows = store.spark.read.parquet(*[f"{store.run_dir(run)}/{name}" for run in runs])
        return rows.groupBy(F.element_at(F.split("_metadata.file_path", "/"), -3).alias("run_id")).agg(column)

    valid = F.sum(F.when(F.col("col_name") == time_col, F.col("total_cnt"))).alias("valid")
    parts = [
        store.read(runs[-1], MANIFEST).groupBy("run_id").agg(F.count("*").alias("files_read")),
        per_run("periodcounts", valid),
        per_run("invalidtimes", F.sum("cnt").alias("rows_rejected")),
        reduce(DataFrame.union, [store.value_counts(run).agg(F.lit(run).alias("run_id"), F.count("*").alias("total_values")) for run in runs]),
    ]
    log = reduce(lambda a, b: a.join(b, "run_id", "left"), parts, store.spark.createDataFrame([(run,) for run in runs], "run_id string")).na.fill(0)
    first_valid, first_values = _taken_over(store, valid)
    order = Window.orderBy("run_id")  # one row per run
    new_rows = F.col("valid") - F.lag("valid", 1, first_valid).over(order)
    return log.select(
        "run_id",
        "files_read",
        (new_rows + F.col("rows_rejected")).alias("rows_read"),
        "rows_rejected",
        (F.col("total_values") - F.lag("total_values", 1, first_values).over(order)).alias("new_values"),
        "total_values",
    )


def _taken_over(store: RunStore, valid) -> tuple[int, int]:
    """Valid rows and keys of the text run that the store continues; 0 without one."""
    if not store.text_run:
        return 0, 0
    periods, values = (read_text_run(store.spark, store.text_run, name) for name in ("periodcounts", "valuecounts"))
    return periods.agg(valid).first()[0] or 0, values.count()


def lake_log(spark: SparkSession, out_root: str, time_col: str) -> DataFrame | None:
    """The log of every table whose runs lie below ``out_root``, tagged with system and table; None if there is none."""
    tables = [(system, table) for system in folders(spark, out_root) for table in folders(spark, f"{out_root.rstrip('/')}/{system}")]
    logs = [run_log(RunStore(spark, out_root, *t), time_col).select(F.lit(t[0]).alias("system_name"), F.lit(t[1]).alias("table_name"), "*") for t in sorted(tables)]
    return reduce(DataFrame.unionByName, logs) if logs else None
