"""Odd inputs: extreme times, long Avro headers, mixed storage types, odd line breaks, and runs over table folders."""

import io

import pytest
from pyspark.sql import functions as F

from lakeprofile.functions.render import timestamp_text
from lakeprofile.functions.timeparse import epoch_to_time, fractional_epoch_to_time, period_of
from lakeprofile.operators.aggregate import value_counts
from lakeprofile.operators.cells import INSERTED_AT
from lakeprofile.plans.incremental import profile_new_files
from lakeprofile.plans.state import RunStore
from lakeprofile.sources import tsv
from lakeprofile.sources.avro import header_schema, read_header_schema
from lakeprofile.sources.listing import list_files


def test_extreme_epochs(spark):
    rows = spark.createDataFrame([(-(2**63),), (2**63 - 1,), (-999,), (-1000,), (0,), (1999,)], "n long")
    times = [r[0] for r in rows.select(epoch_to_time(F.col("n")).cast("string")).collect()]
    assert times == [
        "1677-09-21 00:12:43.145224", "2262-04-11 23:47:16.854775", "1969-12-31 23:59:59.999999",
        "1969-12-31 23:59:59.999999", "1970-01-01 00:00:00", "1970-01-01 00:00:00.000001",
    ]
    seconds = [r[0] for r in rows.select(epoch_to_time(F.col("n"), "s").cast("string")).collect()]
    assert seconds[:2] == [None, None] and seconds[4] == "1970-01-01 00:00:00"
    doubles = spark.createDataFrame([(1e300,), (float("nan"),), (float("-inf"),), (1.5e9,)], "n double")
    assert [r[0] for r in doubles.select(fractional_epoch_to_time(F.col("n"), "s").isNull()).collect()] == [True, True, True, False]


def test_years_after_9999_keep_their_digits(spark):
    time = F.timestamp_add("YEAR", F.lit(10_000), F.lit("2019-05-02 03:04:05.25").cast("timestamp_ntz"))
    period, text = spark.range(1).select(period_of(time), timestamp_text(time)).first()
    assert period == "12019-05" and text.endswith("12019-05-02 03:04:05.250000")


def avro_header(schema: bytes) -> bytes:
    def long(n):
        n, out = n * 2, b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])

    entries = [(b"avro.codec", b"null"), (b"avro.schema", schema)]
    return b"Obj\x01" + long(2) + b"".join(long(len(x)) + x for entry in entries for x in entry) + b"\x00" + b"s" * 16


def test_long_avro_headers_are_read_whole():
    schema = b'{"doc": "' + b"x" * (5 << 19) + b'"}'
    head = avro_header(schema)
    assert read_header_schema(io.BytesIO(head)) == schema.decode()
    assert read_header_schema(io.BytesIO(b"<html>made-up error page</html>")) is None
    assert read_header_schema(io.BytesIO(b"")) is None
    with pytest.raises(IndexError):
        header_schema(head[:1000])


def test_equal_values_of_union_branches_are_one_row(spark):
    rows = spark.sql("SELECT named_struct('member0', 5L, 'member1', CAST(NULL AS STRING)) AS c UNION ALL SELECT named_struct('member0', NULL, 'member1', '5')")
    counts = value_counts(rows.withColumn(INSERTED_AT, F.lit("2020-01-01").cast("timestamp_ntz")), ["c"])
    assert [(r.vtype, r.value, r.cnt) for r in counts.collect()] == [("int", "5", 2)]


@pytest.mark.parametrize("odd", ["a\rb", "a\r\nb", "a\nb", 'q"\r"'])
def test_line_breaks_in_the_first_value_survive_text(spark, tmp_path, odd):
    time = F.lit("2020-01-01").cast("timestamp_ntz")
    values = spark.createDataFrame([(0, odd), (1, "plain")], "n int, value string").coalesce(1).sortWithinPartitions("n")
    counts = values.select(F.lit("c").alias("col_name"), F.lit("unicode").alias("vtype"), "value", F.lit(1).cast("long").alias("cnt"), time.alias("first_seen"), time.alias("last_seen"))
    tsv.write_value_counts(counts, str(tmp_path / "counts"))
    assert {r.value for r in tsv.read_value_counts(spark, str(tmp_path / "counts")).collect()} == {odd, "plain"}


def test_runs_over_a_folder_open_only_new_files(spark, tmp_path):
    folder, store = str(tmp_path / "sales" / "orders"), RunStore(spark, str(tmp_path / "out"), "sales", "orders")
    opened = []

    def read(paths):
        opened.append(len(paths))
        return spark.read.parquet(*paths)

    def deliver(part, n):
        rows = spark.range(n).select("id", F.lit("2020-01-01").alias("at")).coalesce(1)
        rows.write.parquet(f"{folder}/2020/orders/{part}")  # a folder further down has the table's name too

    deliver("a", 3)
    assert {r.path.split("/2020/orders/")[0] for r in list_files(spark, folder).collect()} == {"orders"}
    assert profile_new_files(store, folder, "at", run_id="20200101T000000Z", read=read).wrote
    deliver("b", 2)
    second = profile_new_files(store, folder, "at", run_id="20200102T000000Z", read=read)
    third = profile_new_files(store, folder, "at", run_id="20200103T000000Z", read=read)
    assert opened == [1, 1] and second.wrote and not third.wrote
    for result in (second, third):
        assert {(r.value, r.cnt) for r in result.value_counts.filter("col_name = 'id'").collect()} == {("0", 2), ("1", 2), ("2", 1)}
    assert store.runs() == ["20200101T000000Z", "20200102T000000Z"]
