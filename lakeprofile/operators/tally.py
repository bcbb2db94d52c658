"""One table that holds everything a profile counts, from a single reading of the rows.

Value counts, period counts and rejected times differ in what they group by,
so that computing each of them alone reads and parses the input three times.
Here every row gives its cells, and one more for the row itself; a single
grouping counts them all. Only missing cells are counted by month, as period
counts need the others in sum only. This adds few rows: a column has few
missing values, such as null, NaN and empty text.

A tally has the columns col_name, vtype, value, period, cnt, first_seen and
last_seen. Rows without a column name count rows: valid ones by month under
the number of their part, and rejected ones under their raw time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprofile.functions.render import cell_key, is_union
from lakeprofile.functions.timeparse import period_of, raw_time_text
from lakeprofile.operators.aggregate import PERIOD_KEY, merge_equal_values
from lakeprofile.operators.cells import INSERTED_AT, _quote, finish, missing_column, prepare_times

VALID, REJECTED = "~valid", "~rejected"
#: Unpivoted cells take the type of the first one, whose fields must therefore allow nulls.
CELL = "struct<col_name: string, kind: string, raw: string, period: string>"


def _counted_cells(rows: DataFrame, part: int, time_col: str, epoch_unit: str | None) -> DataFrame:
    """Every cell of the valid rows, and one cell for each row."""
    timed = prepare_times(rows, time_col, epoch_unit)
    valid, month = F.col(INSERTED_AT).isNotNull(), period_of(F.col(INSERTED_AT))
    raw_time = raw_time_text(F.col(_quote(time_col)), rows.schema[time_col].dataType) if time_col in rows.columns else F.lit("null")
    cells = [
        F.struct(
            F.lit(None).cast("string").alias("col_name"),
            F.when(valid, F.lit(VALID)).otherwise(F.lit(REJECTED)).alias("kind"),
            F.when(valid, F.lit(str(part))).otherwise(raw_time).alias("raw"),
            month.alias("period"),
        ).cast(CELL)
    ]
    for name in rows.columns:
        kind, raw = cell_key(F.col(_quote(name)), rows.schema[name].dataType)
        missing = F.when(missing_column(rows, name), month)
        cells.append(F.when(valid, F.struct(F.lit(name).alias("col_name"), kind.alias("kind"), raw.alias("raw"), missing.alias("period"))))
    wide = timed.select(INSERTED_AT, *[cell.alias(f"c{i}") for i, cell in enumerate(cells)])
    long = wide.unpivot([INSERTED_AT], [f"c{i}" for i in range(len(cells))], "__slot", "__cell")
    return long.where("__cell IS NOT NULL").select("__cell.*", INSERTED_AT)


def tally(parts: Sequence[DataFrame], time_col: str, epoch_unit: str | None = None) -> DataFrame:
    """Count the cells and rows of a table, given in parts that may differ in their columns."""
    cells = reduce(DataFrame.unionByName, [_counted_cells(rows, i, time_col, epoch_unit) for i, rows in enumerate(parts)])
    counted = cells.groupBy("col_name", "kind", "raw", "period").agg(
        F.count(F.lit(1)).alias("cnt"), F.min(INSERTED_AT).alias("first_seen"), F.max(INSERTED_AT).alias("last_seen")
    )
    return finish(counted)


def tallied_values(counted: DataFrame, parts: Sequence[DataFrame]) -> DataFrame:
    """The value counts in a tally of ``parts``."""
    cells = counted.where("col_name IS NOT NULL")
    if len(parts) > 1 or any(is_union(field.dataType) for field in parts[0].schema):
        return merge_equal_values(cells)
    # Other values have one row each already, so that only missing ones need grouping.
    return cells.where("period IS NULL").drop("period").unionByName(merge_equal_values(cells.where("period IS NOT NULL")))


def tallied_periods(counted: DataFrame, parts: Sequence[DataFrame]) -> DataFrame:
    """The period counts in a tally of ``parts``; a column counts in the parts that have it."""
    columns = F.create_map(*[x for i, rows in enumerate(parts) for x in (F.lit(str(i)), F.array(*map(F.lit, rows.columns)))])
    none = F.lit(0).cast("long")
    totals = counted.where((F.col("vtype") == VALID) & F.col("col_name").isNull())
    totals = totals.select(F.explode(columns[F.col("value")]).alias("col_name"), "period", F.col("cnt").alias("total_cnt"), none.alias("null_cnt"))
    missing = counted.where("col_name IS NOT NULL AND period IS NOT NULL").select(*PERIOD_KEY, none.alias("total_cnt"), F.col("cnt").alias("null_cnt"))
    return totals.unionByName(missing).groupBy(*PERIOD_KEY).agg(F.sum("total_cnt").alias("total_cnt"), F.sum("null_cnt").alias("null_cnt"))


def tallied_rejects(counted: DataFrame) -> DataFrame:
    """The invalid times in a tally."""
    return counted.where((F.col("vtype") == REJECTED) & F.col("col_name").isNull()).select(F.col("value").alias("raw_value"), "cnt")
