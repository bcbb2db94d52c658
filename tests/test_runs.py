"""Runs that continue from text, read odd file names and rows, follow each other quickly, and are logged."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lakeprofile.plans.incremental import profile_incremental
from lakeprofile.plans.runlog import run_log
from lakeprofile.plans.state import RunStore

ROWS = "code string, at string, source_file string"


def values(counts, column):
    return {r.value: r.cnt for r in counts.filter(F.col("col_name") == column).collect()}


def test_continues_from_a_run_left_as_text(spark, tmp_path):
    old = tmp_path / "old [2019]"  # made-up results, in the layout of an older version
    old.mkdir()
    (old / "valuecounts-0").write_bytes(b'code\tunicode\t"IT"\t4\t2019-01-02 00:00:00\t2019-03-01 10:00:00.500000\n')
    (old / "valuecounts-1").write_bytes(b'code\tunicode\t"""IT"""\t1\t2019-02-01 00:00:00\t2019-02-01 00:00:00\n')
    (old / "periodcounts").write_bytes(b"code\t2019-02\t5\t0\n")
    (old / "processed-avro-files.txt").write_bytes(b"a b.avro\t20190401T000000Z\r\nb.avro\t20190401T000000Z")
    before = {f.name: f.read_bytes() for f in old.iterdir()}
    rows = spark.createDataFrame([("IT", "2019-02-05", "c.avro"), ("IT", "2019-02-06", "a b.avro"), ("IT", "never", "c.avro")], ROWS)

    store = RunStore(spark, str(tmp_path / "out"), "crm", "accounts", text_run=str(old))
    unchanged = profile_incremental(store, rows.filter("source_file != 'c.avro'"), "at")
    assert not unchanged.wrote and values(unchanged.value_counts, "code") == {"IT": 4, '"IT"': 1} and store.runs() == []

    result = profile_incremental(store, rows, "at")
    assert values(result.value_counts, "code") == {"IT": 5, '"IT"': 1}
    it = result.value_counts.filter("value = 'IT'").first()
    assert (it.first_seen, it.last_seen) == (dt.datetime(2019, 1, 2), dt.datetime(2019, 3, 1, 10, 0, 0, 500000))
    assert {(r.col_name, r.total_cnt) for r in result.period_counts.filter("period = '2019-02'").collect()} == {("code", 6), ("at", 1), ("source_file", 1)}
    manifest = {r.path: r.run_id for r in store.last("manifest").collect()}
    assert manifest == {"a b.avro": "20190401T000000Z", "b.avro": "20190401T000000Z", "c.avro": result.run_id}
    assert {f.name: f.read_bytes() for f in old.iterdir()} == before
    assert run_log(store, "code").select("files_read", "rows_read", "rows_rejected", "total_values").first() == (1, 2, 1, 4)


def test_rows_without_a_file_are_an_error(spark, tmp_path):
    store = RunStore(spark, str(tmp_path), "crm", "accounts")
    with pytest.raises(ValueError, match="source_file"):
        profile_incremental(store, spark.createDataFrame([("a", "2020-01-01", None)], ROWS), "at")
    assert store.runs() == []


def test_runs_within_one_second(spark, tmp_path):
    store = RunStore(spark, str(tmp_path), "crm", "accounts")
    for n in range(1, 3):
        rows = spark.createDataFrame([("a", "2020-01-01", f"{i}.avro") for i in range(n)], ROWS)
        result = profile_incremental(store, rows, "at", run_id=None if n > 1 else store.next_run_id().replace("20", "21", 1))
    assert store.runs()[-1] == result.run_id and values(result.value_counts, "code") == {"a": 2}
