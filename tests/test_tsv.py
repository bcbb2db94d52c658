"""Text export and import keep every value intact."""

from __future__ import annotations

import datetime as dt

from lakeprofile.operators.cells import missing_flags
from lakeprofile.sources import tsv


def test_value_counts_survive_a_text_round_trip(spark, tmp_path):
    # Made-up values chosen to break naive text formats.
    values = ["", " lead", "tab\there", "line\nbreak", "crlf\r\nend", 'say "hi"', '"', "back\\slash", "emoji 😀", "None"]
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2021, 2, 3, 4, 5, 6, 7)
    vc = spark.createDataFrame(
        [("c", "unicode", v, i + 1, t0, t1) for i, v in enumerate(values)],
        "col_name string, vtype string, value string, cnt bigint, first_seen timestamp_ntz, last_seen timestamp_ntz",
    )
    tsv.write_value_counts(vc, str(tmp_path / "a"))
    back = tsv.read_value_counts(spark, str(tmp_path / "a"))
    assert sorted(back.collect()) == sorted(vc.collect())
    records = tsv.read_records(spark, str(tmp_path / "a"))
    assert records.count() == len(values)


def test_invalid_times_and_manifest_round_trips(spark, tmp_path):
    inv = spark.createDataFrame([("", 1), ("  x ", 2), ("null", 3), ('a"b', 4)], "raw_value string, cnt bigint")
    tsv.write_invalid_times(inv, str(tmp_path / "i"))
    assert sorted(tsv.read_invalid_times(spark, str(tmp_path / "i")).collect()) == sorted(inv.collect())
    man = spark.createDataFrame([("lake/a b/t/x.avro", "20200101T000000Z")], "path string, run_id string")
    tsv.write_manifest(man, str(tmp_path / "m"), line_sep="\r\n")
    assert tsv.read_manifest(spark, str(tmp_path / "m")).collect() == man.collect()


def lines(folder):
    return [line for part in sorted(folder.glob("part-*")) for line in part.read_text().splitlines()]


def test_period_counts_as_text(spark, tmp_path):
    counts = spark.createDataFrame([("a\tb", "2020-01", 5, 2), ("", "2020-02", 3, 0)], tsv.PERIOD_COUNTS_SCHEMA)  # a made-up name with a tab
    tsv.write_period_counts(counts, str(tmp_path / "p"))
    assert sorted(lines(tmp_path / "p")) == ['""\t2020-02\t3\t0', '"a\tb"\t2020-01\t5\t2']
    assert sorted(tsv.read_period_counts(spark, str(tmp_path / "p")).collect()) == sorted(counts.collect())


def test_top_values_as_text_keep_groups_and_ranks(spark, tmp_path):
    t = dt.datetime(2020, 1, 1)
    rows = [(c, "int", str(v), 9 - v, t, t, v) for v in (3, 1, 2) for c in ("x", "y")]
    schema = "col_name string, vtype string, value string, cnt bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, value_rank int"
    tsv.write_top_values(spark.createDataFrame(rows, schema), str(tmp_path / "t"))
    written = lines(tmp_path / "t")
    assert sorted(written) == sorted(f'{c}\tint\t"{v}"\t{9 - v}\t2020-01-01 00:00:00\t2020-01-01 00:00:00' for c in "xy" for v in (1, 2, 3))
    first = written[0][0]
    assert [line[0] for line in written] == [first] * 3 + [{"x": "y", "y": "x"}[first]] * 3
    assert [line.split('"')[1] for line in written] == ["1", "2", "3"] * 2


def test_missing_flags(spark):
    rows = spark.sql("SELECT timestamp_ntz'2020-03-04' AS inserted_at, '' AS text, double('NaN') AS number, X'' AS bytes, ' ' AS space, CAST(NULL AS int) AS nothing, 0 AS zero")
    found = {r.col_name: r.is_missing for r in missing_flags(rows).filter("period = '2020-03'").collect()}
    assert found == {"text": 1, "number": 1, "bytes": 1, "space": 0, "nothing": 1, "zero": 0}
