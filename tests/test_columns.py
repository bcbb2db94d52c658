"""Reports on columns, frequent values and file batches over small rows with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeprofile.jobs import accounts, employees, movements
from lakeprofile.jobs.accounts import profile_invariants_accounts
from lakeprofile.jobs.columns import join_candidates_lake
from lakeprofile.jobs.runs import in_batches
from lakeprofile.operators import analysis
from lakeprofile.operators.aggregate import value_counts
from lakeprofile.operators.replaced import large_buckets, replaced_values
from lakeprofile.operators.sketch import heavy_values

DAY = dt.datetime(2020, 1, 1)
LATER = dt.datetime(2021, 1, 1)
COUNTS = "col_name string, vtype string, value string, cnt bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"


@pytest.fixture(scope="module")
def counts(spark):
    rows = [
        ("code", "unicode", "Ab1", 90, DAY, DAY), ("code", "unicode", "Éß٣7", 6, DAY, LATER), ("code", "int", "12345", 90, LATER, LATER),
        ("code", "unicode", "xY2", 4, LATER, LATER), ("code", "null", "null", 7, DAY, LATER), ("code", "empty", "", 3, DAY, DAY),
        ("blank", "null", "null", 200, DAY, LATER),
    ]
    return spark.createDataFrame(rows, COUNTS)


def test_length_stats(counts):
    found = {(r.col_name, r.vtype): tuple(r)[2:] for r in analysis.length_stats(counts).collect()}
    assert found == {("code", "unicode"): (100, 3, 4, 3, 4, 4), ("code", "int"): (90, 5, 5, 5, 5, 5), ("code", "empty"): (3, 0, 0, 0, 0, 0)}


def test_value_patterns(counts):
    found = {r.pattern: tuple(r)[2:] for r in analysis.value_patterns(counts).collect()}
    assert found == {"AA9": (94, 2, DAY, LATER), "AA٣9": (6, 1, DAY, LATER), "99999": (90, 1, LATER, LATER), "": (3, 1, DAY, DAY)}


def test_column_report(counts):
    found = {r.col_name: tuple(r)[1:] for r in analysis.column_report(counts).collect()}
    assert found["code"] == (200, 190, 0.95, 4, 2, "unicode", "Ab1", 90, DAY, LATER)
    assert found["blank"] == (200, 0, 0.0, 0, 0, None, None, 0, None, None)


def test_join_candidates(spark):
    rows = [("a", "id", "int", "1"), ("a", "id", "unicode", "1"), ("a", "id", "int", "2"), ("a", "name", "unicode", "X"), ("a", "name", "null", "null")]
    rows += [("b", "ref", "unicode", "1"), ("b", "ref", "unicode", "x"), ("b", "ref", "null", "null"), ("b", "ref", "empty", "")]
    found = analysis.join_candidates(spark.createDataFrame(rows, "table_name string, col_name string, vtype string, value string"))
    assert sorted(map(tuple, found.collect())) == [("a", "id", "b", "ref", 2, 1, 0.5), ("b", "ref", "a", "id", 2, 1, 0.5)]


def test_join_candidates_of_tables(spark, odd):
    """Against a comparison of whole value sets."""
    sets = {}
    for table, counts in {"crm_accounts": accounts.value_counts_accounts, "erp_movements": movements.value_counts_movements, "hr_employees": employees.value_counts_employees}.items():
        for r in counts(spark, odd).filter("vtype NOT IN ('null', 'empty')").collect():
            sets.setdefault((table, r.col_name), set()).add(r.value)
    wanted = {(*a, *b): (len(sets[a]), len(sets[a] & sets[b])) for a in sets for b in sets if a != b and sets[a] & sets[b]}
    found = join_candidates_lake(spark, odd).collect()
    assert {tuple(r)[:4]: (r.n_values, r.shared) for r in found} == wanted and len(found) == len(wanted)


def test_variants_lower_each_character_alone(spark):
    rows = [("c", "unicode", v, 1, DAY, DAY) for v in ("ΟΔΟΣ", "οδοσ ", "İT", "it", "alone")]
    found = analysis.case_space_variants(spark.createDataFrame(rows, COUNTS)).collect()
    assert {(r.norm_value, r.n_variants) for r in found} == {("οδοσ", 2), ("it", 2)}


def test_heavy_values_against_exact_counts(spark):
    n = 60_000
    value = F.when(F.col("id") % 10 == 0, "hot").when(F.col("id") % 50 == 1, F.lit(None)).otherwise(F.col("id").cast("string"))
    kind = F.when(value.isNull(), "null").otherwise("unicode")
    keys = spark.range(0, n, 1, 7).select(F.lit("c").alias("col_name"), kind.alias("kind"), value.alias("raw"))
    found = {r.vtype: (r.est_cnt, r.cells) for r in heavy_values(keys).collect()}
    assert found.keys() == {"unicode", "null"}
    assert 0 <= found["unicode"][0] - n // 10 <= n // 1000 and 0 <= found["null"][0] - n // 50 <= n // 1000
    with pytest.raises(ValueError):
        heavy_values(keys, share=0.0001)


def test_batches_split_ties_by_path(spark):
    files = [(f"f{i:02}", DAY if i < 7 else LATER) for i in range(11)]
    found = in_batches(spark.createDataFrame(files, "path string, modified_at timestamp_ntz"), 5).orderBy("path").collect()
    assert [r.batch for r in found] == [1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_invariants_hold(spark, odd):
    assert all(r.ok and r.rejected_rows > 0 for r in profile_invariants_accounts(spark, odd).collect())


def test_replaced_values_ignore_stray_times(spark):
    # Made-up codes: 200 cells of SMB in 2018, two of them stray; SME from the end of that year; the others don't fit.
    rows = spark.sql("""
        SELECT 'SMB' AS code, timestamp_ntz'2018-01-01' + make_dt_interval(cast(id AS int)) AS inserted_at FROM range(198)
        UNION ALL SELECT 'SMB', timestamp_ntz'2021-05-05' FROM range(2)
        UNION ALL SELECT 'SME', timestamp_ntz'2018-09-01' + make_dt_interval(cast(5 * id AS int)) FROM range(300)
        UNION ALL SELECT 'late', timestamp_ntz'2019-06-01' + make_dt_interval(cast(id AS int)) FROM range(900)
        UNION ALL SELECT 'rare', timestamp_ntz'2018-08-01' FROM range(9)
        UNION ALL SELECT '', timestamp_ntz'2018-08-01' FROM range(50)
    """)
    found = replaced_values(rows, ["code"]).collect()
    assert [tuple(r)[1:5] + (r.old_cnt, r.new_cnt) for r in found] == [("unicode", "SMB", "unicode", "SME", 200, 300)]
    assert (found[0].old_end, found[0].new_start) == (dt.datetime(2018, 7, 17), dt.datetime(2018, 9, 16))


def test_only_columns_with_codes_are_looked_at_again(spark):
    rows = spark.range(3000).selectExpr("id", "concat('n', id) AS name", "if(id % 3 = 0, NULL, concat('k', id % 3)) AS code", "timestamp_ntz'2020-01-01' AS inserted_at")
    found = large_buckets(rows, ["id", "name", "code"])
    assert found.keys() == {"code"} and found["code"][0] == 2000 and len(found["code"][1]) == 2
    assert replaced_values(rows, ["id", "name"]).collect() == []


def test_types_are_told_after_counting(spark):
    rows = spark.range(6).selectExpr("CASE WHEN id < 2 THEN 'a' WHEN id < 4 THEN '' WHEN id = 4 THEN '7' END AS code", "timestamp_ntz'2020-01-01' AS inserted_at")
    filled = value_counts(rows).filter("vtype NOT IN ('null', 'empty')")
    below = filled._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [", 1)[1].split("\n", 1)[1]
    assert "RLIKE" not in below
    assert {tuple(r)[1:4] for r in filled.collect()} == {("unicode", "a", 2), ("int", "7", 1)}
    known = value_counts(rows, without=["null", "empty"]).drop("vtype")
    assert {(r.value, r.cnt) for r in known.collect()} == {("a", 2), ("7", 1)}
    assert "RLIKE" not in known._jdf.queryExecution().optimizedPlan().toString()


def test_obsolete_values_count_the_rows_once(spark):
    seen = "CASE WHEN id < 2 THEN TIMESTAMP_NTZ'2024-12-01 00:00:00' ELSE TIMESTAMP_NTZ'2020-01-01 00:00:00' END"
    counts = spark.range(4).selectExpr("'code' AS col_name", "'unicode' AS vtype", "concat('c', id) AS value", "10 * id AS cnt", f"{seen} AS first_seen", f"{seen} AS last_seen")
    found = analysis.obsolete_values(counts, "2025-01-01 00:00:00")
    assert {(r.value, r.idle_days) for r in found.collect()} == {("c2", 1827), ("c3", 1827)}
    assert "Range" not in found._jdf.queryExecution().optimizedPlan().toString()
