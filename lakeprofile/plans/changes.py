"""Merging small deliveries into a large stored profile, writing only what they change.

A full run rewrites every stored value count. Here a run reads the stored
counts of the values that its rows hold, and writes their new totals only; top
values are updated from these. Counts of other values stay in the folders of
earlier runs, where the state before the run can still be read. Once
``full_after`` runs have written changes, the next one writes all counts again,
so that reading them stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeprofile.operators.merge import VALUE_KEY, latest_value_counts, merge_period_counts, merge_value_counts
from lakeprofile.operators.topk import top_values, updated_top_values
from lakeprofile.plans.incremental import PERIOD_COLUMNS, VALUE_COLUMNS, processed_paths
from lakeprofile.plans.onepass import CountedProfile
from lakeprofile.plans.profile import Profile
from lakeprofile.plans.state import CHANGES, VALUES, RunStore
from lakeprofile.session import fresh_dir
from lakeprofile.sources.listing import append_manifest

FULL_AFTER = 50


def merged_values(store: RunStore, new: DataFrame, full_after: int = FULL_AFTER) -> tuple[str, DataFrame]:
    """What a run that adds the value counts ``new`` has to write, and under which name: changes or, now and then, all counts."""
    scratch = fresh_dir(store.spark, "delivery")  # read more than once below
    new.select(VALUE_COLUMNS).write.parquet(scratch)
    new, last = store.spark.read.parquet(scratch), store.latest_committed()
    if last is not None:
        versions, number = store.value_versions(last)
        if number <= full_after:
            touched = versions.join(new, [*VALUE_KEY], "left_semi")
            return CHANGES, merge_value_counts(latest_value_counts(touched), new).select(VALUE_COLUMNS)
    stored = store.last(VALUES)
    return VALUES, (new if stored is None else merge_value_counts(stored, new)).select(VALUE_COLUMNS)


def commit_changes(store: RunStore, profile: Profile | CountedProfile, read_files: DataFrame, run_id: str | None = None, full_after: int = FULL_AFTER) -> str:
    """Merge a delivery's profile into the stored state and commit it with ``read_files.path`` in the manifest; returns the run's id."""
    last, run_id = store.latest_committed(), run_id or store.next_run_id()
    if last is not None and run_id <= last:
        raise ValueError(f"run id {run_id} does not follow the last committed run {last}")
    periods, manifest, stored_periods = profile.period_counts, processed_paths(store), store.last("periodcounts")
    if stored_periods is not None:
        periods = merge_period_counts(stored_periods, periods)
    name, values = merged_values(store, profile.value_counts, full_after)
    store.write_results(run_id, {name: values})
    written = store.read(run_id, name)
    top = top_values(written) if name == VALUES else updated_top_values(store.read(last, "topvalues"), written)
    store.write_results(run_id, {"topvalues": top, "periodcounts": periods.select(PERIOD_COLUMNS), "invalidtimes": profile.invalid_times})
    store.commit(run_id, append_manifest(manifest, read_files, run_id))
    return run_id
