"""Codes that fell out of use, and codes that came into use about then.

When a code was used is told without its stray times: the first and the last
hundredth of its cells are set aside. The cells are counted per day first, and
only the cells of the two days in question are then put in order, so no code is
sorted as a whole.

Most columns hold far more values than codes. So the cells are first counted in
buckets by their hash. A code makes its bucket large, and only the cells of large
buckets, at most a few hundred a column, are looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.functions.render import cell_key, is_missing, is_union
from lakeprofile.operators.cells import INSERTED_AT, _quote, cell_keys, finish
from lakeprofile.session import fresh_dir

CODE = ["col_name", "vtype", "value"]
CELL = ["col_name", "kind", "raw"]
LEAST_CELLS, LEAST_SHARE = 10, 100
STRAY = 100
BUCKETS = 10_000
FOUND = """col_name string, old_vtype string, old_value string, new_vtype string, new_value string,
    old_end timestamp_ntz, new_start timestamp_ntz, old_cnt bigint, new_cnt bigint"""


def _bucket(rows: DataFrame, name: str) -> Column:
    """The bucket of a column's cells; null for missing ones. Equal cells share a bucket."""
    cell, dtype = F.col(_quote(name)), rows.schema[name].dataType
    plain = isinstance(dtype, (T.StringType, T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType, T.BinaryType))
    hashed = F.xxhash64(cell if plain else cell_key(cell, dtype)[1])
    return F.when(~is_missing(cell, dtype), F.pmod(hashed, F.lit(BUCKETS)).cast("int"))


def large_buckets(rows: DataFrame, columns: list[str]) -> dict[str, tuple[int, list[int]]]:
    """Per column with cells enough for a code: how many aren't missing, and the buckets that can hold a code.

    A union can store one value in each of its branches, so any of them may
    hold just its part of a code's cells.
    """
    slots = [f"c{i}" for i in range(len(columns))]
    buckets = rows.select(*[_bucket(rows, name).alias(slot) for slot, name in zip(slots, columns)]).unpivot([], slots, "slot", "bucket")
    counts = buckets.filter("bucket IS NOT NULL").groupBy("slot", "bucket").agg(F.count(F.lit(1)).alias("n"))
    forms = {slot: len(t.fields) if is_union(t := rows.schema[name].dataType) else 1 for slot, name in zip(slots, columns)}
    n = F.col("n") * F.create_map(*[F.lit(x) for pair in forms.items() for x in pair])[F.col("slot")]
    large = counts.withColumn("total", F.sum("n").over(Window.partitionBy("slot"))).filter((n >= LEAST_CELLS) & (n * LEAST_SHARE >= F.col("total")))
    found = large.groupBy("slot", "total").agg(F.collect_list("bucket").alias("buckets")).collect()
    return {columns[slots.index(r.slot)]: (r.total, r.buckets) for r in found}


def likely_cells(rows: DataFrame, large: dict[str, tuple[int, list[int]]]) -> DataFrame:
    """The cells in large buckets: their key, insertion time and its day."""
    kept = [F.when(_bucket(rows, name).isin(buckets), F.col(_quote(name))).alias(name) for name, (_, buckets) in large.items()]
    cells = cell_keys(rows.select(INSERTED_AT, *kept), list(large)).filter("kind != 'null' AND raw IS NOT NULL")
    return cells.withColumn("day", F.to_date(INSERTED_AT))


def codes_of(days: DataFrame, totals: dict[str, int]) -> DataFrame:
    """The codes among cells counted per day: their ``cnt``, and each cell key that reads as the code.

    A code has at least ten cells and one in a hundred of its column's that
    aren't missing, so a column has a hundred of them at most.
    """
    counts = days.groupBy(*CELL).agg(F.sum("n").alias("n"))
    named = finish(counts.withColumn("cell", F.struct("kind", "raw")))
    codes = named.groupBy(*CODE).agg(F.sum("n").alias("cnt"), F.collect_list("cell").alias("cells"))
    total = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])[F.col("col_name")]
    codes = codes.filter((F.col("cnt") >= LEAST_CELLS) & (F.col("cnt") * LEAST_SHARE >= total))
    return codes.select(*CODE, "cnt", F.explode("cells").alias("cell")).select(*CODE, "cnt", "cell.kind", "cell.raw")


def use_spans(rows: DataFrame, large: dict[str, tuple[int, list[int]]]) -> DataFrame:
    """Per code its ``cnt``, and ``use_start`` and ``use_end``, the first and last insertion time between the stray ones."""
    spark, scratch = rows.sparkSession, fresh_dir(rows.sparkSession, "code-days")
    cells = likely_cells(rows, large)
    cells.groupBy(*CELL, "day").agg(F.count(F.lit(1)).alias("n")).write.parquet(scratch)
    counted = spark.read.parquet(scratch)
    codes = codes_of(counted, {name: total for name, (total, _) in large.items()})

    days = counted.join(F.broadcast(codes), CELL).groupBy(*CODE, "cnt", "day").agg(F.sum("n").alias("n"))
    stray = F.floor(F.col("cnt") / STRAY)
    upto = F.sum("n").over(Window.partitionBy(*CODE).orderBy("day"))
    # Places are counted from 0 within the code, ``before`` those of earlier days.
    placed = days.withColumn("before", upto - F.col("n"))
    ends = [(stray, "use_start"), (F.col("cnt") - 1 - stray, "use_end")]
    wanted = F.explode(F.array(*[F.struct(place.alias("place"), F.lit(name).alias("end")) for place, name in ends])).alias("wanted")
    found = placed.select(*CODE, "day", "before", "n", wanted).filter("wanted.place >= before AND wanted.place < before + n")
    found = found.select(*CODE, "day", "wanted.end", (F.col("wanted.place") - F.col("before")).alias("place"))

    # Two days for each code, so that the cells needn't be shuffled to find theirs.
    times = cells.join(F.broadcast(codes.join(found, CODE)), [*CELL, "day"])
    times = times.groupBy(*CODE, "cnt", "end", "place", INSERTED_AT).agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*CODE, "end").orderBy(INSERTED_AT))
    reached = times.withColumn("upto", upto).filter("upto > place")
    return reached.groupBy(*CODE, "cnt").agg(*[F.min(F.when(F.col("end") == name, F.col(INSERTED_AT))).alias(name) for _, name in ends])


def replaced_values(rows: DataFrame, columns: list[str], unused_days: int = 365, near_days: int = 90) -> DataFrame:
    """Codes out of use, each with the codes of its column that came into use around its end.

    ``rows`` are valid rows. A code is out of use if another one of its column
    was used more than ``unused_days`` longer; a code may replace it if its use
    starts at most ``near_days`` before or after that end.
    """
    spark, target = rows.sparkSession, fresh_dir(rows.sparkSession, "code-spans")
    large = large_buckets(rows, columns)
    if not large:
        return spark.createDataFrame([], FOUND)
    use_spans(rows, large).write.parquet(target)
    spans = spark.read.parquet(target)
    latest = spans.groupBy("col_name").agg(F.max("use_end").alias("latest"))
    old = spans.join(latest, "col_name").filter(F.col("latest") > F.col("use_end") + F.make_dt_interval(F.lit(unused_days)))
    old = old.select("col_name", F.col("vtype").alias("old_vtype"), F.col("value").alias("old_value"), F.col("use_end").alias("old_end"), F.col("cnt").alias("old_cnt"))
    new = spans.select("col_name", F.col("vtype").alias("new_vtype"), F.col("value").alias("new_value"), F.col("use_start").alias("new_start"), F.col("cnt").alias("new_cnt"))
    near = F.make_dt_interval(F.lit(near_days))
    pairs = old.join(new, "col_name").filter(F.col("new_start").between(F.col("old_end") - near, F.col("old_end") + near))
    other = (F.col("old_vtype") != F.col("new_vtype")) | (F.col("old_value") != F.col("new_value"))
    return pairs.filter(other).select("col_name", "old_vtype", "old_value", "new_vtype", "new_value", "old_end", "new_start", "old_cnt", "new_cnt")
