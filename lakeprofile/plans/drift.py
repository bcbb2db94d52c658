"""Profiles of tables whose files differ in schema: each schema group profiled alone, cells united."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprofile.operators.aggregate import merge_equal_values
from lakeprofile.operators.cells import INSERTED_AT, cell_keys, finish, prepare_times
from lakeprofile.plans.onepass import CountedProfile, profile_in_one_pass
from lakeprofile.sources.avro import SchemaGroup


def schema_summary(groups: Sequence[SchemaGroup]) -> DataFrame:
    """One row per writer schema: its columns in order, its files and its rows."""
    parts = []
    for g in groups:
        parts.append(
            g.rows.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(g.schema_id).alias("schema_id"),
                F.array(*[F.lit(c) for c in g.rows.columns]).alias("columns"),
                F.lit(len(g.paths)).cast("long").alias("n_files"),
                "n_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drift_value_counts(
    groups: Sequence[SchemaGroup], time_col: str, epoch_unit: str | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Value counts over all groups, counting a column only in the files that have it.

    Each group yields cheap cell keys for its own columns; the keys of all
    groups are united and aggregated once, so the shuffle is the same as
    for a table with one schema.
    """
    keys = None
    for g in groups:
        timed = prepare_times(g.rows, time_col, epoch_unit).filter(F.col(INSERTED_AT).isNotNull())
        own = [c for c in g.rows.columns if columns is None or c in columns]
        part = cell_keys(timed, own)
        keys = part if keys is None else keys.unionByName(part)
    grouped = keys.groupBy("col_name", "kind", "raw").agg(
        F.count(F.lit(1)).alias("cnt"), F.min(INSERTED_AT).alias("first_seen"), F.max(INSERTED_AT).alias("last_seen")
    )
    return merge_equal_values(finish(grouped))


def profile_groups(groups: Sequence[SchemaGroup], time_col: str, epoch_unit: str | None = None) -> CountedProfile:
    """Profile all groups as one table, counting a column only in the files that have it."""
    return profile_in_one_pass([g.rows for g in groups], time_col, epoch_unit)
