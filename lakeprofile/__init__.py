"""Incremental profiler for raw data-lake tables, built on Spark DataFrames.

For every column of a table it infers the type of each cell, counts every
distinct (column, type, value) with the first and last insertion time, ranks
the most frequent values, counts total and missing cells per month, and counts
rows whose insertion time is missing or invalid.  Later runs read only new
files and merge them into the stored state.
"""

from lakeprofile.plans.profile import Profile, profile_table
from lakeprofile.operators.cells import prepare_times, rejected_times, to_cells, valid_rows
from lakeprofile.operators.aggregate import invalid_times, period_counts, value_counts
from lakeprofile.operators.merge import merge_period_counts, merge_value_counts
from lakeprofile.operators.topk import top_values, with_value_rank

__all__ = [
    "Profile",
    "invalid_times",
    "merge_period_counts",
    "merge_value_counts",
    "period_counts",
    "prepare_times",
    "profile_table",
    "rejected_times",
    "to_cells",
    "top_values",
    "valid_rows",
    "value_counts",
    "with_value_rank",
]
