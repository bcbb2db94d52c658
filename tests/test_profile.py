"""Profiles: invariants, merges of batches, incremental runs, top values and plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeprofile import merge_period_counts, merge_value_counts, profile_table, top_values
from lakeprofile.functions.timeparse import parse_text_time
from lakeprofile.operators.aggregate import value_counts
from lakeprofile.jobs.tables import ACCOUNTS, EMPLOYEES, MOVEMENTS, read_table
from lakeprofile.plans.incremental import profile_incremental
from lakeprofile.plans.state import RunStore


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_invariants_hold_on_odd_tables(spark, odd):
    for table in (ACCOUNTS, MOVEMENTS, EMPLOYEES):
        rows = read_table(spark, odd, table.data_table)
        p = profile_table(rows, table.time_col, table.epoch_unit)
        vc = p.value_counts.groupBy("col_name").agg(
            F.sum("cnt").alias("cells"),
            F.sum(F.when(F.col("vtype").isin("null", "empty"), F.col("cnt")).otherwise(0)).alias("missing"),
        )
        pc = p.period_counts.groupBy("col_name").agg(F.sum("total_cnt").alias("cells"), F.sum("null_cnt").alias("missing"))
        assert _same(vc, pc), table.data_table
        valid = p.valid.count()
        assert vc.filter(F.col("cells") != valid).isEmpty()
        rejected = p.invalid_times.agg(F.coalesce(F.sum("cnt"), F.lit(0))).first()[0]
        assert valid + rejected == rows.count()


def test_merged_batches_equal_one_full_run(spark, small):
    rows = read_table(spark, small, MOVEMENTS.data_table)
    full = profile_table(rows, MOVEMENTS.time_col)
    batch = F.abs(F.hash("source_file")) % 3
    parts = [profile_table(rows.filter(batch == i), MOVEMENTS.time_col) for i in range(3)]
    # Merge in a different order than the batches were cut.
    vc = merge_value_counts(parts[2].value_counts, parts[0].value_counts, parts[1].value_counts)
    pc = merge_period_counts(parts[1].period_counts, parts[2].period_counts, parts[0].period_counts)
    assert _same(vc, full.value_counts)
    assert _same(pc, full.period_counts)


def test_incremental_runs_equal_full_run_and_rerun_writes_nothing(spark, small, tmp_path):
    rows = read_table(spark, small, ACCOUNTS.data_table)
    store = RunStore(spark, str(tmp_path / "runs"), "crm", "accounts")
    files = rows.select(F.col("source_file").alias("path")).distinct()
    batch = F.abs(F.hash("path")) % 2
    for i in range(2):
        out = profile_incremental(
            store, rows, ACCOUNTS.time_col, run_id=f"2020010{i + 1}T000000Z", only_files=files.filter(batch == i)
        )
        assert out.wrote
    full = profile_table(rows, ACCOUNTS.time_col)
    last = store.latest_committed()
    assert _same(store.read(last, "valuecounts"), full.value_counts)
    assert _same(store.read(last, "periodcounts"), full.period_counts)
    before = store.runs()
    again = profile_incremental(store, rows, ACCOUNTS.time_col, run_id="20200103T000000Z")
    assert not again.wrote and store.runs() == before


def test_stopped_run_is_ignored(spark, small, tmp_path):
    rows = read_table(spark, small, ACCOUNTS.data_table)
    store = RunStore(spark, str(tmp_path / "runs"), "crm", "accounts")
    store.write_results("20200101T000000Z", {"valuecounts": profile_table(rows, ACCOUNTS.time_col).value_counts})
    assert store.latest_committed() is None
    out = profile_incremental(store, rows, ACCOUNTS.time_col, run_id="20200102T000000Z")
    assert out.wrote and store.committed_runs() == ["20200102T000000Z"]


def test_top_values_break_ties_by_greater_value(spark):
    vc = spark.createDataFrame(
        [("c", "unicode", v, n) for v, n in [("a", 5), ("b", 5), ("B", 5), ("z", 1), ("é", 5)]],
        "col_name string, vtype string, value string, cnt bigint",
    )
    got = [(r.value, r.value_rank) for r in top_values(vc, 3).orderBy("value_rank").collect()]
    assert got == [("é", 1), ("b", 2), ("a", 3)]


def test_insertion_time_text(spark):
    cases = {
        "2019-12-17 10:11:12": dt.datetime(2019, 12, 17, 10, 11, 12),
        " 2019-12-17T10:11:12.1234567Z ": dt.datetime(2019, 12, 17, 10, 11, 12, 123456),
        "2019-12-17T10:11:12+02:00": dt.datetime(2019, 12, 17, 8, 11, 12),
        "2019-12": dt.datetime(2019, 12, 1),
        "12/31/2019": dt.datetime(2019, 12, 31),
        "31/12/2019": dt.datetime(2019, 12, 31),
        "20191217": dt.datetime(2019, 12, 17),
        "Dec 17, 2019": dt.datetime(2019, 12, 17),
        "9999-12-31": None,
        "1999-02-30": None,
        "2019-13-01": None,
        "00/00/0000": None,
        "NaT": None,
        "": None,
        "n/a": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    for r in df.select("raw", parse_text_time(F.col("raw")).alias("t")).collect():
        assert r.t == cases[r.raw], r.raw


def test_profile_plan_stays_in_the_jvm_and_limits_before_the_shuffle(spark, small):
    rows = read_table(spark, small, MOVEMENTS.data_table)
    plan = top_values(profile_table(rows, MOVEMENTS.time_col).value_counts)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_wide_tables_are_counted_a_few_columns_at_a_time(spark):
    names = [f"c{i}" for i in range(9)]
    rows = spark.range(10).selectExpr(*[f"id % {i + 1} AS {name}" for i, name in enumerate(names)], "timestamp_ntz'2020-01-01' AS inserted_at")
    counts = value_counts(rows)
    widths = [line.count("struct(col_name") for line in counts._jdf.queryExecution().analyzed().toString().splitlines() if "struct(col_name" in line]
    assert len(widths) == 3 and max(widths) <= 4
    assert {(r.col_name, r.value): r.cnt for r in counts.collect()} == {(n, str(v)): len(range(v, 10, i + 1)) for i, n in enumerate(names) for v in range(i + 1)}
