"""One reading of the rows gives the same results as computing each of them alone."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from lakeprofile import profile_table
from lakeprofile.jobs.tables import ACCOUNTS, EMPLOYEES, MOVEMENTS, read_table
from lakeprofile.plans.onepass import profile_in_one_pass

RESULTS = ("value_counts", "period_counts", "invalid_times")


def rows_of(df):
    return Counter(tuple(r[c] for c in sorted(df.columns)) for r in df.collect())


@pytest.mark.parametrize("table", [ACCOUNTS, MOVEMENTS, EMPLOYEES], ids=lambda t: t.data_table)
def test_equal_to_separate_results(spark, odd, table):
    rows = read_table(spark, odd, table.data_table)
    alone, together = profile_table(rows, table.time_col, table.epoch_unit), profile_in_one_pass([rows], table.time_col, table.epoch_unit)
    for name in RESULTS:
        found = rows_of(getattr(together, name))
        assert found == rows_of(getattr(alone, name)) and found


def test_parts_with_other_columns(spark):
    first = spark.createDataFrame([("x", "2020-01-05"), ("", "2020-01-06"), (None, "2020-02-01"), ("y", "never"), ("y", None)], "code string, at string")
    second = spark.createDataFrame([(5, 1.5, "2020-01-07"), (None, float("nan"), "2020-01-08")], "code int, size double, at string")
    profile = profile_in_one_pass([first, second], "at")
    values = {(r.col_name, r.vtype, r.value): (r.cnt, r.first_seen.date(), r.last_seen.date()) for r in profile.value_counts.where("col_name != 'at'").collect()}
    day = dt.date
    assert values == {
        ("code", "unicode", "x"): (1, day(2020, 1, 5), day(2020, 1, 5)),
        ("code", "empty", ""): (1, day(2020, 1, 6), day(2020, 1, 6)),
        ("code", "null", "None"): (2, day(2020, 1, 8), day(2020, 2, 1)),
        ("code", "int", "5"): (1, day(2020, 1, 7), day(2020, 1, 7)),
        ("size", "float", "1.5"): (1, day(2020, 1, 7), day(2020, 1, 7)),
        ("size", "null", "nan"): (1, day(2020, 1, 8), day(2020, 1, 8)),
    }
    periods = {(r.col_name, r.period): (r.total_cnt, r.null_cnt) for r in profile.period_counts.collect()}
    assert periods == {
        ("code", "2020-01"): (4, 2), ("code", "2020-02"): (1, 1), ("size", "2020-01"): (2, 1), ("at", "2020-01"): (4, 0), ("at", "2020-02"): (1, 0),
    }
    assert {r.raw_value: r.cnt for r in profile.invalid_times.collect()} == {"never": 1, "null": 1}


def test_no_rows_and_no_time_column(spark):
    rows = spark.createDataFrame([("x",), ("y",)], "code string")
    profile = profile_in_one_pass([rows], "at")
    assert profile.value_counts.isEmpty() and profile.period_counts.isEmpty()
    assert [tuple(r) for r in profile.invalid_times.collect()] == [("null", 2)]
    assert all(getattr(profile_in_one_pass([rows.limit(0)], "at"), name).isEmpty() for name in RESULTS)


def test_nulls_after_a_column_without_any(spark):
    rows = spark.range(3).selectExpr("id", "if(id = 1, null, 'x') AS code", "'2020-01-01' AS at")
    expected = {("0", 1), ("1", 1), ("2", 1), ("None", 1), ("x", 2), ("2020-01-01", 3)}
    for profile in (profile_table(rows, "at"), profile_in_one_pass([rows], "at")):
        assert {(r.value, r.cnt) for r in profile.value_counts.collect()} == expected


def test_a_run_parses_its_rows_once(spark, tmp_path):
    """Each result counted for itself would read the rows again."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([("x", "2020-01-05"), ("y", "never")], "code string, at string").mapInArrow(count, "code string, at string")
    profile = profile_in_one_pass([rows], "at")
    for name in RESULTS:
        getattr(profile, name).write.parquet(str(tmp_path / name))
    assert seen.value == 2
