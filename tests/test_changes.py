"""Deliveries that write only what they change, against one profile of all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeprofile.operators.topk import top_value_changes, top_values
from lakeprofile.plans.changes import commit_changes
from lakeprofile.plans.incremental import profile_incremental
from lakeprofile.plans.profile import profile_table
from lakeprofile.plans.state import RunStore

COLUMNS = ["col_name", "vtype", "value", "cnt", "first_seen", "last_seen"]


def deliver(spark, store, rows, name, **options):
    files = spark.createDataFrame([(name,)], "path string")
    return commit_changes(store, profile_table(rows, "at"), files, **options)


def rows_of(counts):
    return sorted(tuple(r) for r in counts.select(COLUMNS).collect())


@pytest.mark.parametrize("full_after", [50, 1])
def test_deliveries_equal_one_run(spark, tmp_path, full_after):
    store, code = RunStore(spark, str(tmp_path), "erp", "movements"), "concat('c', id % {}) AS code"
    batches = [spark.range(a, b).selectExpr(code.format(n), "date_add(DATE'2020-01-01', cast(id AS int)) AS at") for a, b, n in ((0, 60, 12), (60, 64, 12), (64, 90, 14))]
    for i, batch in enumerate(batches):
        deliver(spark, store, batch, f"{i}.avro", full_after=full_after)
    whole = profile_table(batches[0].union(batches[1]).union(batches[2]), "at")
    assert rows_of(store.last("valuecounts")) == rows_of(whole.value_counts)
    assert rows_of(store.last("topvalues")) == rows_of(top_values(whole.value_counts))
    assert sorted(store.last("periodcounts").collect()) == sorted(whole.period_counts.collect())

    first, second, third = store.committed_runs()
    assert rows_of(store.value_counts(first)) == rows_of(profile_table(batches[0], "at").value_counts)
    names = {run: {p.name for p in (tmp_path / "erp" / "movements" / run).glob("*counts")} - {"periodcounts"} for run in store.runs()}
    assert names == {first: {"valuecounts"}, second: {"changedcounts"}, third: {"changedcounts" if full_after > 1 else "valuecounts"}}
    assert {r.value for r in store.read(second, "changedcounts").filter("col_name = 'code'").collect()} == {"c0", "c1", "c2", "c3"}

    # A usual incremental run goes on from the changes.
    more = batches[0].limit(1).withColumn("source_file", F.lit("3.avro"))
    total = profile_incremental(store, more, "at").value_counts.filter("col_name = 'code'").agg(F.sum("cnt")).first()[0]
    assert total == 91


def test_values_that_enter_and_leave_a_top_list(spark):
    def counts(**values):
        rows = [("code", "unicode", v, n) for v, n in values.items()]
        return spark.createDataFrame(rows, "col_name string, vtype string, value string, cnt bigint")

    before, after = top_values(counts(a=5, b=4, c=3), 2), top_values(counts(a=5, b=5, c=6), 2)
    found = {(r.value, r.change, r.cnt) for r in top_value_changes(before, after, counts(b=5, c=6)).collect()}
    assert found == {("c", "entered", 6), ("a", "left", 5)}
    after = top_values(counts(a=7, b=5, c=6), 2)
    assert {(r.value, r.change, r.cnt) for r in top_value_changes(before, after, counts(a=7, b=5, c=6)).collect()} == {("c", "entered", 6), ("b", "left", 5)}
