"""Questions answered from value counts and period counts.

Value counts hold one row per distinct value and period counts one row per
column and month, so every analysis here works on profile results rather
than raw rows.  Groupings are per column (or per column and month), whose
number is bounded by the schema and the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprofile.functions.render import MISSING_TYPES
from lakeprofile.functions.timeparse import period_of
from lakeprofile.session import fresh_dir


def _filled(vtype: Column | None = None) -> Column:
    return ~(vtype if vtype is not None else F.col("vtype")).isin(*MISSING_TYPES)


def _without(value_counts: DataFrame, *types: str) -> DataFrame:
    """The counts without those of missing cells; counts without a column ``vtype`` hold none."""
    return value_counts.filter(~F.col("vtype").isin(*types)) if "vtype" in value_counts.columns else value_counts


def type_mix(value_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (column, type): cells, distinct values and the share of the column's cells."""
    per_type = value_counts.groupBy(*by, "col_name", "vtype").agg(
        F.sum("cnt").cast("long").alias("cells"), F.count(F.lit(1)).alias("distinct_values")
    )
    w = Window.partitionBy(*by, "col_name")
    return per_type.withColumn("share", F.col("cells").cast("double") / F.sum("cells").over(w).cast("double"))


def multi_type_columns(value_counts: DataFrame) -> DataFrame:
    """Columns whose non-missing cells have two or more types, with the dominant type and its share."""
    mix = type_mix(value_counts.filter(_filled()))
    return (
        mix.groupBy("col_name")
        .agg(
            F.count(F.lit(1)).alias("n_types"),
            F.sum("cells").alias("_filled"),
            # Most cells first; among equals the smallest label.
            F.min_by(F.struct("vtype", "cells"), F.struct(-F.col("cells"), F.col("vtype"))).alias("_main"),
        )
        .filter(F.col("n_types") >= 2)
        .select(
            "col_name",
            "n_types",
            F.col("_main.vtype").alias("main_vtype"),
            (F.col("_main.cells").cast("double") / F.col("_filled").cast("double")).alias("main_share"),
        )
    )


def missing_rate(period_counts: DataFrame) -> DataFrame:
    """Per column: total and missing cells over all months and their ratio."""
    return (
        period_counts.groupBy("col_name")
        .agg(F.sum("total_cnt").cast("long").alias("total_cnt"), F.sum("null_cnt").cast("long").alias("null_cnt"))
        .withColumn("missing_rate", F.col("null_cnt").cast("double") / F.col("total_cnt").cast("double"))
    )


def monthly_missing_rate(period_counts: DataFrame) -> DataFrame:
    """Period counts with the missing rate of each (column, month)."""
    return period_counts.withColumn("missing_rate", F.col("null_cnt").cast("double") / F.col("total_cnt").cast("double"))


def fill_start_stop(period_counts: DataFrame) -> DataFrame:
    """Per column: first and last month holding a non-missing value, and how many months do."""
    filled = F.col("null_cnt") < F.col("total_cnt")
    return period_counts.groupBy("col_name").agg(
        F.min(F.when(filled, F.col("period"))).alias("first_period"),
        F.max(F.when(filled, F.col("period"))).alias("last_period"),
        F.count_if(filled).alias("filled_periods"),
        F.count(F.lit(1)).alias("all_periods"),
    )


def recency(value_counts: DataFrame) -> DataFrame:
    """Per column: when a non-missing value was first and last inserted, and how many such cells."""
    f = _filled()
    return value_counts.groupBy("col_name").agg(
        F.min(F.when(f, F.col("first_seen"))).alias("first_filled"),
        F.max(F.when(f, F.col("last_seen"))).alias("last_filled"),
        F.coalesce(F.sum(F.when(f, F.col("cnt"))), F.lit(0)).cast("long").alias("filled_cells"),
    )


def obsolete_values(
    value_counts: DataFrame, as_of: str, idle_days: int = 365, min_cnt: int = 10
) -> DataFrame:
    """Values not inserted for ``idle_days`` while their column still receives data.

    Missing values and values seen fewer than ``min_cnt`` times are ignored.
    A column is live when one of its remaining values was seen within the
    last ``idle_days`` before ``as_of``. The remaining values are written
    below the session's checkpoint folder, as they are read twice and the
    counts behind them are costly.
    """
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    cutoff = F.timestamp_add("DAY", F.lit(-idle_days), as_of_ts)
    spark, target = value_counts.sparkSession, fresh_dir(value_counts.sparkSession, "frequent-values")
    kept = value_counts.filter((F.col("cnt") >= min_cnt) & _filled())
    kept.write.parquet(target)
    kept = spark.read.schema(kept.schema).parquet(target)
    live = (
        kept.filter(F.col("last_seen").between(cutoff, as_of_ts)).select("col_name").distinct()
    )
    idle = F.timestamp_diff("DAY", F.col("last_seen"), as_of_ts)
    return (
        kept.filter(F.col("last_seen") < cutoff)
        .join(live, "col_name", "left_semi")
        .select("col_name", "vtype", "value", "cnt", "first_seen", "last_seen", idle.cast("int").alias("idle_days"))
    )


def new_values_by_month(value_counts: DataFrame) -> DataFrame:
    """Per (column, month of first appearance): how many values appeared and their lifetime cells."""
    return value_counts.groupBy("col_name", period_of(F.col("first_seen")).alias("period")).agg(
        F.count(F.lit(1)).alias("new_values"), F.sum("cnt").cast("long").alias("new_cells")
    )


def constant_columns(value_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Columns holding at most one distinct non-missing value, with that value and all their cells."""
    f = _filled()
    return (
        value_counts.groupBy(*by, "col_name")
        .agg(
            F.count_if(f).alias("_n"),
            F.max(F.when(f, F.col("vtype"))).alias("the_vtype"),
            F.max(F.when(f, F.col("value"))).alias("the_value"),
            F.sum("cnt").cast("long").alias("cells"),
        )
        .filter(F.col("_n") <= 1)
        .select(*by, "col_name", "the_vtype", "the_value", "cells")
    )


# Characters trimmed before comparing values: space, tab, carriage return and line feed.
VARIANT_TRIM = " \t\r\n"


def case_space_variants(value_counts: DataFrame) -> DataFrame:
    """Values of a column that differ only in case or surrounding white space.

    Each character is lower-cased by itself. ``lower`` makes two characters of
    one of these letters and looks at the neighbours of the other.
    """
    norm = F.lower(F.translate(F.btrim(F.col("value"), F.lit(VARIANT_TRIM)), "İΣ", "iσ"))
    return (
        value_counts.filter(_filled())
        .withColumn("norm_value", norm)
        .filter(F.col("norm_value") != "")
        .groupBy("col_name", "norm_value")
        .agg(
            F.count_distinct("value").alias("n_variants"),
            F.sum("cnt").cast("long").alias("cells"),
            F.max_by("value", F.struct("cnt", "value")).alias("main_value"),
        )
        .filter(F.col("n_variants") >= 2)
    )


def length_stats(value_counts: DataFrame) -> DataFrame:
    """Per (column, type): cells, shortest and longest value, and the lengths that 50, 95 and 99% of the cells don't exceed.

    Lengths are in code points; null cells have none. Cells are summed per
    length first, so the running sums pass over distinct lengths only.
    """
    key = ["col_name", "vtype"]
    lengths = (
        value_counts.filter(F.col("vtype") != "null")
        .groupBy(*key, F.length("value").cast("long").alias("length"))
        .agg(F.sum("cnt").alias("cnt"))
    )
    group = Window.partitionBy(*key)
    placed = lengths.withColumn("reached", F.sum("cnt").over(group.orderBy("length"))).withColumn("all", F.sum("cnt").over(group))

    def reaching(percent: int) -> Column:
        return F.min(F.when(100 * F.col("reached") >= percent * F.col("all"), F.col("length"))).alias(f"p{percent}")

    return placed.groupBy(*key).agg(
        F.sum("cnt").cast("long").alias("cells"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        reaching(50),
        reaching(95),
        reaching(99),
    )


def value_patterns(value_counts: DataFrame) -> DataFrame:
    """Per column and shape of its values: cells, distinct values and when the shape was first and last inserted.

    A shape is the value with its digits turned into 9 and its letters, of any
    script, into A. Null cells are left out. ``value_counts`` needs no ``vtype`` if it holds none.
    """
    shape = F.regexp_replace(F.regexp_replace("value", r"[0-9]", "9"), r"\p{L}", "A")
    return (
        _without(value_counts, "null")
        .groupBy("col_name", shape.alias("pattern"))
        .agg(
            F.sum("cnt").cast("long").alias("cnt"),
            F.count(F.lit(1)).alias("n_values"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def column_report(value_counts: DataFrame) -> DataFrame:
    """Per column: how far it is filled, its types, variety, commonest value and when it was filled first and last.

    A column without a filled cell keeps its row, with counts of 0.
    """
    filled = _filled()
    types = value_counts.groupBy("col_name", "vtype").agg(
        F.sum("cnt").alias("cells"),
        F.count(F.lit(1)).alias("values"),
        F.max(F.struct("cnt", "value")).alias("top"),
        F.min("first_seen").alias("first"),
        F.max("last_seen").alias("last"),
    )
    zero = F.lit(0).cast("long")
    filled_cells = F.coalesce(F.sum(F.when(filled, F.col("cells"))), zero).cast("long")
    top = F.max(F.when(filled, F.col("top")))
    return types.groupBy("col_name").agg(
        F.sum("cells").cast("long").alias("cells"),
        filled_cells.alias("filled_cells"),
        (filled_cells.cast("double") / F.sum("cells").cast("double")).alias("filled_rate"),
        F.coalesce(F.sum(F.when(filled, F.col("values"))), zero).cast("long").alias("distinct_values"),
        F.count_if(filled).alias("n_types"),
        F.min(F.when(filled, F.struct(-F.col("cells"), "vtype")))["vtype"].alias("main_vtype"),
        top["value"].alias("top_value"),
        F.coalesce(top["cnt"], zero).alias("top_cnt"),
        F.min(F.when(filled, F.col("first"))).alias("first_filled"),
        F.max(F.when(filled, F.col("last"))).alias("last_filled"),
    )


def type_counts_by_month(cells: DataFrame) -> DataFrame:
    """Cells per (column, month, type)."""
    return cells.groupBy("col_name", period_of(F.col("inserted_at")).alias("period"), "vtype").agg(
        F.count(F.lit(1)).alias("cells")
    )


def state_consistency(value_counts: DataFrame, period_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per column, whether stored value counts and period counts agree on cells and missing cells."""
    key = [*by, "col_name"]
    v = value_counts.groupBy(*key).agg(
        F.sum("cnt").cast("long").alias("value_cells"),
        F.coalesce(F.sum(F.when(~_filled(), F.col("cnt"))), F.lit(0)).cast("long").alias("value_missing"),
        F.count_if(F.col("first_seen") > F.col("last_seen")).alias("bad_ranges"),
    )
    p = period_counts.groupBy(*key).agg(
        F.sum("total_cnt").cast("long").alias("period_cells"), F.sum("null_cnt").cast("long").alias("period_missing")
    )
    j = v.join(p, key, "full")
    zero = F.lit(0).cast("long")
    out = j.select(
        *key,
        F.coalesce("value_cells", zero).alias("value_cells"),
        F.coalesce("period_cells", zero).alias("period_cells"),
        F.coalesce("value_missing", zero).alias("value_missing"),
        F.coalesce("period_missing", zero).alias("period_missing"),
        F.coalesce("bad_ranges", zero).alias("bad_ranges"),
    )
    ok = (
        (F.col("value_cells") == F.col("period_cells"))
        & (F.col("value_missing") == F.col("period_missing"))
        & (F.col("bad_ranges") == 0)
    )
    return out.withColumn("ok", ok)


def unquote_value(value: Column) -> Column:
    """Undo an older text export's quoting: strip one pair of wrapping quotes and undouble inner ones."""
    wrapped = (F.length(value) >= 2) & value.startswith('"') & value.endswith('"')
    body = F.substr(value, F.lit(2), F.length(value) - 2)
    return F.when(wrapped, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(value)


def normalize_imported(value_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repair imported value counts: unquote values, label 'long' as 'int', merge keys that coincide."""
    fixed = value_counts.select(
        *by,
        "col_name",
        F.when(F.col("vtype") == "long", F.lit("int")).otherwise(F.col("vtype")).alias("vtype"),
        unquote_value(F.col("value")).alias("value"),
        "cnt",
        "first_seen",
        "last_seen",
    )
    return fixed.groupBy(*by, "col_name", "vtype", "value").agg(
        F.sum("cnt").cast("long").alias("cnt"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def join_candidates(value_counts: DataFrame) -> DataFrame:
    """Ordered pairs of columns that share values, with the share of the first column's values that the other holds.

    ``value_counts`` has the column ``table_name`` besides the usual ones, and
    needs no ``vtype`` if it holds no missing cells.
    Values compare as exact text, whatever their type; missing cells are left
    out. Each distinct value gathers the columns that hold it, whose number
    the schemas bound.
    """
    column = F.struct("table_name", "col_name")
    held = _without(value_counts, *MISSING_TYPES).groupBy("value").agg(F.collect_set(column).alias("columns"))
    # Values that the same columns hold are counted together before any pair is formed.
    groups = held.groupBy(F.array_sort("columns").alias("columns")).agg(F.count(F.lit(1)).alias("n"))
    pairs = groups.select("n", "columns", F.explode("columns").alias("x")).select("n", "x", F.explode("columns").alias("y"))
    shared = pairs.groupBy("x", "y").agg(F.sum("n").alias("shared"))
    sizes = shared.filter("x = y").select("x", F.col("shared").alias("n_values"))
    return (
        shared.filter("x != y")
        .join(sizes, "x")
        .select(
            "x.table_name",
            "x.col_name",
            F.col("y.table_name").alias("other_table"),
            F.col("y.col_name").alias("other_col"),
            "n_values",
            "shared",
            (F.col("shared").cast("double") / F.col("n_values").cast("double")).alias("containment"),
        )
    )
