"""First analysis of one table: the four results of a profile, lazily defined."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from lakeprofile.operators.aggregate import invalid_times, period_counts, value_counts
from lakeprofile.operators.cells import INSERTED_AT, prepare_times, profiled_columns, rejected_times
from lakeprofile.operators.topk import top_values, with_value_rank
from pyspark.sql import functions as F


class Profile:
    """The results of profiling one table.

    Each result is built on first use: PySpark analyses a DataFrame as soon
    as it is defined, so a job that needs only invalid times does not pay for
    planning the cell fan-out of value and period counts.
    """

    def __init__(self, timed: DataFrame, time_col: str, epoch_unit: str | None, columns: Sequence[str], keep: Sequence[str], source: DataFrame):
        self._timed = timed
        self._time_col = time_col
        self._epoch_unit = epoch_unit
        self._keep = tuple(keep)
        self._source = source
        self.columns = tuple(columns)

    @cached_property
    def valid(self) -> DataFrame:
        return self._timed.filter(F.col(INSERTED_AT).isNotNull())

    @cached_property
    def rejected(self) -> DataFrame:
        return rejected_times(self._source, self._time_col, self._epoch_unit, keep=self._keep)

    @cached_property
    def value_counts(self) -> DataFrame:
        return value_counts(self.valid, self.columns)

    @cached_property
    def period_counts(self) -> DataFrame:
        return period_counts(self.valid, self.columns)

    @cached_property
    def invalid_times(self) -> DataFrame:
        return invalid_times(self.rejected)

    def top_values(self, k: int = 10) -> DataFrame:
        return top_values(self.value_counts, k)

    def ranked_values(self, k: int = 10) -> DataFrame:
        """Value counts with ``value_rank`` for the top ``k`` values of each (column, type)."""
        return with_value_rank(self.value_counts, k)


def profile_table(
    df: DataFrame,
    time_col: str,
    epoch_unit: str | None = None,
    columns: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> Profile:
    """Profile any DataFrame whose insertion time is in ``time_col``.

    Rows whose time is null or invalid are rejected and counted under their
    raw text; every valid row gives one cell per profiled column, the time
    column included.  ``keep`` names input columns to carry on rejected rows.
    """
    timed = prepare_times(df, time_col, epoch_unit)
    cols = profiled_columns(df, columns, exclude)
    return Profile(timed, time_col, epoch_unit, cols, keep, df)
