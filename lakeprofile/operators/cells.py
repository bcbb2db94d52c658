"""Row validation and the fan-out of rows into long-format cells.

A row is valid when its insertion time parses; invalid rows are set apart
under their raw time text.  Each valid row yields one cell per profiled
column, the time column included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprofile.functions.render import cell_key, finish_frame, is_missing
from lakeprofile.functions.timeparse import period_of, raw_time_text, time_of

INSERTED_AT = "inserted_at"


def prepare_times(df: DataFrame, time_col: str, epoch_unit: str | None = None) -> DataFrame:
    """Add ``inserted_at``: the parsed insertion time, null when it is missing or invalid.

    A table without ``time_col`` gets a null time on every row, so every row
    is rejected under ``'null'``.
    """
    if INSERTED_AT in df.columns:
        raise ValueError(f"input already has a column named {INSERTED_AT!r}")
    if time_col not in df.columns:
        return df.withColumn(INSERTED_AT, F.lit(None).cast("timestamp_ntz"))
    dtype = df.schema[time_col].dataType
    return df.withColumn(INSERTED_AT, time_of(F.col(_quote(time_col)), dtype, epoch_unit))


def valid_rows(df: DataFrame, time_col: str, epoch_unit: str | None = None) -> DataFrame:
    """The rows whose insertion time parses, with ``inserted_at`` added."""
    return prepare_times(df, time_col, epoch_unit).filter(F.col(INSERTED_AT).isNotNull())


def rejected_times(
    df: DataFrame, time_col: str, epoch_unit: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per invalid row: the ``keep`` columns and ``raw_value``.

    ``raw_value`` is ``'null'`` for a null or absent time, else the raw value
    as text, untrimmed.
    """
    timed = prepare_times(df, time_col, epoch_unit)
    if time_col in df.columns:
        raw = raw_time_text(F.col(_quote(time_col)), df.schema[time_col].dataType)
    else:
        raw = F.lit("null")
    return timed.filter(F.col(INSERTED_AT).isNull()).select(
        *[F.col(_quote(c)) for c in keep], raw.alias("raw_value")
    )


def profiled_columns(
    df: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> list[str]:
    """Columns to profile: all but ``inserted_at``, or the chosen ones, minus ``exclude``."""
    chosen = list(columns) if columns is not None else [c for c in df.columns if c != INSERTED_AT]
    missing = [c for c in chosen if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")
    return [c for c in chosen if c not in set(exclude)]


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def cell_keys(
    rows: DataFrame, columns: Sequence[str] | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Unpivot valid rows into ``(col_name, kind, raw, inserted_at)`` cell keys.

    Input columns are referred to by position, so dots in names or a column
    called ``value`` cannot collide with ours.  ``carry`` columns (for example
    ``source_file``) are kept on every cell.
    """
    cols = profiled_columns(rows, columns)
    structs = []
    for i, name in enumerate(cols):
        kind, raw = cell_key(F.col(_quote(name)), rows.schema[name].dataType)
        structs.append(
            F.struct(F.lit(name).alias("col_name"), kind.alias("kind"), raw.alias("raw")).alias(f"c{i}")
        )
    # Unpivoted cells take the type of the first one, whose fields must therefore allow nulls.
    structs[:1] = [s.cast("struct<col_name: string, kind: string, raw: string>").alias("c0") for s in structs[:1]]
    ids = [F.col(_quote(c)).alias(f"k{i}") for i, c in enumerate(carry)]
    wide = rows.select(*ids, F.col(INSERTED_AT), *structs)
    id_names = [f"k{i}" for i in range(len(carry))] + [INSERTED_AT]
    long = wide.unpivot(id_names, [f"c{i}" for i in range(len(cols))], "__slot", "__cell")
    return long.select(
        *[F.col(f"k{i}").alias(c) for i, c in enumerate(carry)],
        F.col("__cell.col_name").alias("col_name"),
        F.col("__cell.kind").alias("kind"),
        F.col("__cell.raw").alias("raw"),
        F.col(INSERTED_AT),
    )


def finish(keys: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Resolve ``kind`` and ``raw`` into the final ``vtype`` and ``value``."""
    rest = [c for c in keys.columns if c not in ("kind", "raw", "col_name", *carry)]
    return finish_frame(keys).select(*[F.col(c) for c in carry], "col_name", "vtype", "value", *rest)


def to_cells(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``(col_name, vtype, value, inserted_at)`` cell per column of each valid row."""
    return finish(cell_keys(rows, columns))


def missing_flags(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``(col_name, period, is_missing)`` row per cell; missing means null, NaN or empty."""
    cols = profiled_columns(rows, columns)
    structs = [
        F.struct(
            F.lit(name).alias("col_name"),
            is_missing(F.col(_quote(name)), rows.schema[name].dataType).cast("int").alias("is_missing"),
        ).alias(f"c{i}")
        for i, name in enumerate(cols)
    ]
    wide = rows.select(period_of(F.col(INSERTED_AT)).alias("period"), *structs)
    long = wide.unpivot(["period"], [f"c{i}" for i in range(len(cols))], "__slot", "__cell")
    return long.select(F.col("__cell.col_name").alias("col_name"), "period", F.col("__cell.is_missing").alias("is_missing"))


def missing_column(rows: DataFrame, name: str) -> Column:
    """Missing flag of one column of ``rows``."""
    return is_missing(F.col(_quote(name)), rows.schema[name].dataType)
