"""How each raw lake table is read and profiled.

Tables are Parquet files named ``<table>.parquet`` inside one folder, as the
lake export delivers them; every raw row names its lake file in
``source_file``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeprofile.plans.profile import Profile, profile_table

TIME_COL = "record_insertion_time"


@dataclass(frozen=True)
class RawTable:
    """A raw table of the lake: its system, table name and insertion-time rules."""

    data_table: str
    system_name: str
    table_name: str
    time_col: str = TIME_COL
    epoch_unit: str | None = None


ACCOUNTS = RawTable("crm_accounts", "crm", "accounts")
MOVEMENTS = RawTable("erp_movements", "erp", "movements")
EMPLOYEES = RawTable("hr_employees", "hr", "employees", epoch_unit="ns")
RAW_TABLES = (ACCOUNTS, MOVEMENTS, EMPLOYEES)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder with its stored schema, spread over the cluster's cores."""
    return spread(spark.read.parquet(table_path(root, name)))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over all cores when the scan yields fewer splits than there are cores.

    A file written as one row group is read by one task, which would then do
    the whole fan-out of rows into cells alone.  Large inputs have many more
    splits than cores and are left as read, so they are never shuffled here;
    filters and column pruning still reach the scan below the repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def profile_raw(spark: SparkSession, root: str, table: RawTable, keep: tuple[str, ...] = ()) -> Profile:
    """First-run profile of a raw table over all its rows."""
    return profile_table(read_table(spark, root, table.data_table), table.time_col, table.epoch_unit, keep=keep)
