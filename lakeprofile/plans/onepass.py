"""All results of a profile from one reading of its rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakeprofile.operators.tally import tallied_periods, tallied_rejects, tallied_values, tally
from lakeprofile.session import fresh_dir


@dataclass(frozen=True)
class CountedProfile:
    """The results of a profile that are to be written together."""

    value_counts: DataFrame
    period_counts: DataFrame
    invalid_times: DataFrame


def profile_in_one_pass(parts: Sequence[DataFrame], time_col: str, epoch_unit: str | None = None) -> CountedProfile:
    """Profile a table, given in parts that may differ in their columns, reading every part once.

    The counts are written below the session's checkpoint folder, and the
    three results read from there. A job that needs one result only does
    better with ``profile_table``, which counts nothing before it is used.
    """
    spark = parts[0].sparkSession
    counted, path = tally(parts, time_col, epoch_unit), fresh_dir(spark, "tally")
    counted.write.parquet(path)
    counted = spark.read.schema(counted.schema).parquet(path)
    return CountedProfile(tallied_values(counted, parts), tallied_periods(counted, parts), tallied_rejects(counted))
