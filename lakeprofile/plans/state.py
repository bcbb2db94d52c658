"""Run snapshots: one folder per run holding the full cumulative results of a table.

Layout: ``<out_root>/<system>/<table>/<run_id>/{valuecounts, topvalues,
periodcounts, invalidtimes, manifest}``.  Results are written first and the
manifest last; a run counts as committed only when its
manifest exists, so a stopped run is ignored and left in place.  Run ids are
UTC times ``yyyyMMddTHHmmssZ`` and sort as text.

A run may write ``changedcounts`` instead of ``valuecounts``: the new totals of
the keys that it changed. The value counts after it are then put together from
the last full ones and the changes since.

A run may also write ``addedcounts``: what its own rows add to the counts
before it. Every fourth such run adds up the last four and writes their sum,
every sixteenth the last sixteen, and so on. So each count is written a few
times only, however many runs follow, and a state is the sum of a few tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeprofile.operators.merge import latest_value_counts, merge_value_counts
from lakeprofile.sources.tsv import read_text_run

RUN_ID_FORMAT = "%Y%m%dT%H%M%SZ"
RESULTS = ("valuecounts", "topvalues", "periodcounts", "invalidtimes")
MANIFEST = "manifest"
VALUES, CHANGES, ADDED = "valuecounts", "changedcounts", "addedcounts"
ADDED_UP = 4


def new_run_id(now: dt.datetime | None = None) -> str:
    """A sortable UTC run id for the current time."""
    t = now or dt.datetime.now(dt.timezone.utc)
    return t.strftime(RUN_ID_FORMAT)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in a folder; none if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _span(place: int) -> int:
    """How many runs the added counts of the run at a place (from 1) cover, itself included."""
    span = 1
    while place % (span * ADDED_UP) == 0:
        span *= ADDED_UP
    return span


@dataclass(frozen=True)
class RunStore:
    """The run folders of one table below an output root.

    ``text_run`` names a folder in which an older version left its last run as
    text; it is the state before the first run of this store, and is never
    written to.
    """

    spark: SparkSession
    out_root: str
    system_name: str
    table_name: str
    text_run: str | None = None

    @property
    def table_dir(self) -> str:
        return f"{self.out_root.rstrip('/')}/{self.system_name}/{self.table_name}"

    def run_dir(self, run_id: str) -> str:
        return f"{self.table_dir}/{run_id}"

    def runs(self) -> list[str]:
        """Every run folder, committed or not, in run-id order."""
        return sorted(folders(self.spark, self.table_dir))

    def committed_runs(self) -> list[str]:
        """Runs whose manifest exists, in run-id order."""
        return [r for r in self.runs() if _exists(self.spark, f"{self.run_dir(r)}/{MANIFEST}/_SUCCESS")]

    def latest_committed(self) -> str | None:
        runs = self.committed_runs()
        return runs[-1] if runs else None

    def next_run_id(self) -> str:
        """An id for a run that starts now, later than the last committed one even if that began within this second."""
        now, last = new_run_id(), self.latest_committed()
        if last is None or now > last:
            return now
        return new_run_id(dt.datetime.strptime(last, RUN_ID_FORMAT) + dt.timedelta(seconds=1))

    def last(self, name: str) -> DataFrame | None:
        """A result of the last committed run or, before the first one, of the text run; None without either."""
        run_id = self.latest_committed()
        if run_id is None:
            return read_text_run(self.spark, self.text_run, name) if self.text_run else None
        return self.value_counts(run_id) if name == VALUES else self.read(run_id, name)

    def value_counts(self, run_id: str) -> DataFrame:
        """The value counts after a committed run."""
        base, adding = self._adding_runs(run_id)
        if adding:
            return merge_value_counts(self.value_counts(base), *self._added(adding, 0))
        rows, versions = self.value_versions(run_id)
        return rows if versions == 1 else latest_value_counts(rows)

    def _adding_runs(self, run_id: str) -> tuple[str | None, list[str]]:
        """The unbroken series of runs with added counts that ends with a run, and the run before it."""
        adding: list[str] = []
        for run in reversed([run for run in self.committed_runs() if run <= run_id]):
            if not _exists(self.spark, f"{self.run_dir(run)}/{ADDED}/_SUCCESS"):
                return run, adding[::-1]
            adding.append(run)
        return None, adding[::-1]

    def _added(self, adding: list[str], after: int) -> list[DataFrame]:
        """The tables whose sum is what a series of runs added after its first ``after`` runs."""
        found, place = [], len(adding)
        while place > after:
            found.append(self.read(adding[place - 1], ADDED))
            place -= _span(place)
        return found

    def next_added(self, new: DataFrame) -> DataFrame:
        """What the run after the last committed one has to write as its added counts, if its rows give the counts ``new``."""
        adding = self._adding_runs(self.latest_committed())[1]
        place = len(adding) + 1
        earlier = self._added(adding, place - _span(place))
        return merge_value_counts(new, *earlier) if earlier else new

    def value_versions(self, run_id: str) -> tuple[DataFrame, int]:
        """The last full value counts up to a run with the changes since, one row per key and version, and the number of versions."""
        found = []
        for run in reversed([run for run in self.committed_runs() if run <= run_id]):
            if _exists(self.spark, f"{self.run_dir(run)}/{ADDED}/_SUCCESS"):
                before = self.value_counts(run)
                return (self.spark.read.parquet(*found).unionByName(before) if found else before), len(found) + 1
            full = _exists(self.spark, f"{self.run_dir(run)}/{VALUES}/_SUCCESS")
            found.append(f"{self.run_dir(run)}/{VALUES if full else CHANGES}")
            if full:
                return self.spark.read.parquet(*found), len(found)
        rows = self.spark.read.parquet(*found)
        if not self.text_run:
            return rows, len(found)
        return rows.unionByName(read_text_run(self.spark, self.text_run, VALUES)), len(found) + 1

    def read(self, run_id: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.run_dir(run_id)}/{name}")

    def write_results(self, run_id: str, results: dict[str, DataFrame]) -> None:
        """Write result tables of a run; the run stays uncommitted until :meth:`commit`."""
        for name, df in results.items():
            df.write.mode("errorifexists").parquet(f"{self.run_dir(run_id)}/{name}")

    def commit(self, run_id: str, manifest: DataFrame) -> None:
        """Write the run's manifest last; its completion marker commits the run.

        The manifest is written by as many tasks as it has partitions; Spark
        writes the marker only after every part is in place.
        """
        manifest.select("path", "run_id").write.mode("errorifexists").parquet(
            f"{self.run_dir(run_id)}/{MANIFEST}"
        )
