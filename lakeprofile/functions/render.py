"""Type labels and text forms of cells, as Spark column expressions.

Every cell becomes a ``(vtype, value)`` pair of strings so that all columns of
a table share one key space.  Text cells are classified by their content
(``int``, ``float``, ``datetime`` or ``unicode``); other cells take a label
from their Spark type.

Rendering happens in two steps.  :func:`cell_key` gives a cheap, injective
``(kind, raw)`` pair per cell, and :func:`finish_cell` turns it into the final
``(vtype, value)``.  Aggregations group on the cheap pair and finish only once
per distinct value, so regular-expression classification and shortest-number
formatting are not paid per cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.functions.timeparse import let, parse_text_time

# Type labels.
NULL = "null"
EMPTY = "empty"
INT = "int"
FLOAT = "float"
DATETIME = "datetime"
UNICODE = "unicode"
BOOL = "bool"
DECIMAL = "Decimal"
DATE = "date"
BYTES = "str"
LIST = "list"
DICT = "dict"

MISSING_TYPES = (NULL, EMPTY)

# Text of a null cell and of a floating NaN.
NONE_TEXT = "None"
NAN_TEXT = "nan"

# Kinds of a cell key whose label and text are decided after grouping.
PENDING_TEXT = "~text"
PENDING_DOUBLE = "~double"
PENDING_FLOAT = "~float"

# Text that is an integer, and text that is a float (signs, exponents, nan and
# infinities included), ignoring surrounding white space.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
FLOAT_PATTERN = r"(?i)^\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*\z"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def text_vtype(raw: Column) -> Column:
    """Label of a text cell: empty, null, int, float, datetime or unicode."""
    return (
        F.when(raw.isNull(), F.lit(NULL))
        .when(raw == "", F.lit(EMPTY))
        .when(raw.rlike(INT_PATTERN), F.lit(INT))
        .when(raw.rlike(FLOAT_PATTERN), F.lit(FLOAT))
        .when(parse_text_time(raw).isNotNull(), F.lit(DATETIME))
        .otherwise(F.lit(UNICODE))
    )


def _sci(digits: Column, exp10: Column) -> Column:
    rest = F.coalesce(F.nullif(digits.substr(F.lit(2), F.lit(64)), F.lit("")), F.lit("0"))
    return F.concat(digits.substr(1, 1), F.lit("."), rest, F.lit("E"), exp10.cast("string"))


def shortest_number(kind: Column, raw: Column) -> Column:
    """The shortest text that reads back to the same number, in Java's layout; null unless pending.

    ``kind`` marks a pending double or float whose ``raw`` is Spark's text of
    a finite number.  That text always reads back exactly, but the JVM may
    print a digit more than needed; this keeps the fewest digits that still
    read back (rounding Spark's digits down or up), then lays them out as
    ``17.542``, ``1.0E7`` or ``1.0E-4``: plain from 1e-3 up to 1e7,
    scientific outside.
    """
    k, r = kind, raw
    pending = k.isin(PENDING_DOUBLE, PENDING_FLOAT) & ~r.isin("0.0", "-0.0")
    body = F.regexp_replace(r, "^-", "")
    mant = F.substring_index(body, "E", 1)
    ip = F.substring_index(mant, ".", 1)
    fp = F.when(mant.contains("."), F.substring_index(mant, ".", -1)).otherwise(F.lit(""))
    exp = F.when(body.contains("E"), F.substring_index(body, "E", -1).try_cast("int")).otherwise(F.lit(0))
    parsed = F.struct(
        F.when(r.startswith("-"), F.lit("-")).otherwise(F.lit("")).alias("sign"),
        F.concat(ip, fp).alias("all"),
        (exp + F.length(ip) - 1).alias("lead_exp"),
        (k == PENDING_FLOAT).alias("is_float"),
    )

    def normalized(n0: Column) -> Column:
        return let(F.regexp_replace(n0["all"], "^0+", ""), lambda no_lead: F.struct(
            n0["sign"].alias("sign"),
            F.regexp_replace(no_lead, "0+$", "").alias("digits"),
            (n0["lead_exp"] - (F.length(n0["all"]) - F.length(no_lead))).alias("exp10"),
            n0["is_float"].alias("is_float"),
        ))

    def shortest(n1: Column) -> Column:
        digits, exp10, sign, is_float = n1["digits"], n1["exp10"], n1["sign"], n1["is_float"]

        def reads_back(text: Column) -> Column:
            as_float = text.try_cast("float") == r.try_cast("float")
            as_double = text.try_cast("double") == r.try_cast("double")
            return F.when(is_float, as_float).otherwise(as_double)

        def candidate(j: Column) -> Column:
            lo = digits.substr(F.lit(1), j)
            hi = (lo.try_cast("long") + 1).cast("string")
            hi_exp = exp10 + F.length(hi) - j
            lo_ok = reads_back(F.concat(sign, _sci(lo, exp10)))
            hi_ok = reads_back(F.concat(sign, _sci(hi, hi_exp)))
            round_up = digits.substr(j + 1, F.lit(1)) >= F.lit("5")
            lo_pick = F.struct(lo.alias("d"), exp10.alias("e"))
            hi_pick = F.struct(hi.alias("d"), hi_exp.alias("e"))
            return F.when(round_up & hi_ok, hi_pick).when(lo_ok, lo_pick).when(hi_ok, hi_pick)

        n = F.length(digits)
        steps = F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))
        found = F.filter(F.transform(steps, candidate), lambda x: x.isNotNull())
        own = F.struct(digits.alias("d"), exp10.alias("e"))
        best = F.when((n > 1) & (F.size(found) > 0), F.get(found, 0)).otherwise(own)
        return F.concat(sign, let(best, _layout))

    return F.when(pending, let(let(parsed, normalized), shortest))


def _layout(b: Column) -> Column:
    """Java's layout of significant digits ``b.d`` with decimal exponent ``b.e``."""
    return let(F.regexp_replace(b["d"], "0+$", ""), lambda trimmed: let(
        F.when(trimmed == "", F.lit("0")).otherwise(trimmed),
        lambda d: _laid_out(d, b["e"]),
    ))


def _laid_out(d: Column, e: Column) -> Column:
    plain_big = F.concat(
        F.rpad(d, F.greatest(e + 1, F.length(d)), "0").substr(F.lit(1), e + 1),
        F.lit("."),
        F.coalesce(F.nullif(d.substr(e + 2, F.lit(64)), F.lit("")), F.lit("0")),
    )
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), d)
    return F.when((e >= 0) & (e < 7), plain_big).when((e < 0) & (e >= -3), plain_small).otherwise(_sci(d, e))


def _floating_key(c: Column, pending: str) -> tuple[Column, Column]:
    is_nan = F.isnan(c)
    kind = (
        F.when(c.isNull() | is_nan, F.lit(NULL))
        .when(F.abs(c) == F.lit(float("inf")), F.lit(FLOAT))
        .otherwise(F.lit(pending))
    )
    raw = (
        F.when(c.isNull(), F.lit(NONE_TEXT))
        .when(is_nan, F.lit(NAN_TEXT))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(c.cast("string"))
    )
    return kind, raw


def timestamp_text(ts: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss, plus '.' and six digits when the fraction is non-zero."""
    text = ts.cast("string")
    return F.when(text.contains("."), F.rpad(text, F.instr(text, ".") + 6, "0")).otherwise(text)


def is_union(dtype: T.DataType) -> bool:
    return (
        isinstance(dtype, T.StructType)
        and len(dtype.fields) > 0
        and all(f.name == f"member{i}" for i, f in enumerate(dtype.fields))
    )


def _json_ready(c: Column, dtype: T.DataType) -> Column:
    """Maps get their keys sorted so equal maps give equal JSON."""
    if isinstance(dtype, T.MapType):
        return F.map_from_entries(F.array_sort(F.map_entries(c)))
    return c


def cell_key(c: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """Cheap ``(kind, raw)`` pair of a cell; equal pairs mean equal cells.

    For text and floating cells the kind is a pending marker that
    :func:`finish_cell` resolves; for every other type it already is the
    final label and ``raw`` the final text.
    """
    if isinstance(dtype, T.StringType):
        return F.lit(PENDING_TEXT), c
    if isinstance(dtype, T.DoubleType):
        return _floating_key(c, PENDING_DOUBLE)
    if isinstance(dtype, T.FloatType):
        return _floating_key(c, PENDING_FLOAT)
    if is_union(dtype):
        return _union_key(c, dtype)
    if isinstance(dtype, T.NullType):
        return F.lit(NULL), F.lit(NONE_TEXT)

    if isinstance(dtype, _INTEGRAL):
        label, text = F.lit(INT), c.cast("string")
    elif isinstance(dtype, T.DecimalType):
        label, text = F.lit(DECIMAL), c.cast("string")
    elif isinstance(dtype, T.BooleanType):
        label, text = F.lit(BOOL), F.when(c, F.lit("True")).otherwise(F.lit("False"))
    elif isinstance(dtype, T.DateType):
        label, text = F.lit(DATE), c.cast("string")
    elif isinstance(dtype, T.TimestampNTZType):
        label, text = F.lit(DATETIME), timestamp_text(c)
    elif isinstance(dtype, T.TimestampType):
        from lakeprofile.functions.timeparse import instant_to_time

        label, text = F.lit(DATETIME), timestamp_text(instant_to_time(c))
    elif isinstance(dtype, T.BinaryType):
        label = F.when(F.length(c) == 0, F.lit(EMPTY)).otherwise(F.lit(BYTES))
        text = F.hex(c)
        text = F.when(F.length(c) == 0, F.lit("")).otherwise(text)
    elif isinstance(dtype, T.ArrayType):
        label, text = F.lit(LIST), F.to_json(c, {"ignoreNullFields": "false"})
    elif isinstance(dtype, (T.StructType, T.MapType)):
        label, text = F.lit(DICT), F.to_json(_json_ready(c, dtype), {"ignoreNullFields": "false"})
    else:
        label, text = F.lit(dtype.typeName()), c.cast("string")
    kind = F.when(c.isNull(), F.lit(NULL)).otherwise(label)
    raw = F.when(c.isNull(), F.lit(NONE_TEXT)).otherwise(text)
    return kind, raw


def _union_key(c: Column, dtype: T.StructType) -> tuple[Column, Column]:
    """A multi-type union is typed and rendered by the branch in use."""
    kind: Column = F.lit(NULL)
    raw: Column = F.lit(NONE_TEXT)
    for f in reversed(dtype.fields):
        member = c[f.name]
        k, r = cell_key(member, f.dataType)
        kind = F.when(member.isNotNull(), k).otherwise(kind)
        raw = F.when(member.isNotNull(), r).otherwise(raw)
    return kind, raw


def missing_key(kind: Column, raw: Column, types: Sequence[str] = MISSING_TYPES) -> Column:
    """Whether a cell key stands for a missing cell of one of ``types``, told without classifying its text."""
    text = F.when(raw.isNull(), F.lit(NULL)).when(raw == "", F.lit(EMPTY)).otherwise(F.lit(UNICODE))
    return F.when(kind == PENDING_TEXT, text).otherwise(kind).isin(*types)


def finish_frame(df: DataFrame, kind: str = "kind", raw: str = "raw") -> DataFrame:
    """Replace the ``(kind, raw)`` cell key made by :func:`cell_key` with the final ``vtype`` and ``value``."""
    k, r = F.col(kind), F.col(raw)
    vtype = (
        F.when(k == PENDING_TEXT, text_vtype(r))
        .when(k.isin(PENDING_DOUBLE, PENDING_FLOAT), F.lit(FLOAT))
        .otherwise(k)
    )
    value = (
        F.when(k == PENDING_TEXT, F.coalesce(r, F.lit(NONE_TEXT)))
        .when(k.isin(PENDING_DOUBLE, PENDING_FLOAT), F.coalesce(shortest_number(k, r), r))
        .otherwise(r)
    )
    return df.withColumn("vtype", vtype).withColumn("value", value).drop(kind, raw)


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """Whether a cell counts as missing: null, floating NaN, or empty text or bytes."""
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return c.isNull() | (F.length(c) == 0)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    if is_union(dtype):
        out = F.lit(True)
        for f in reversed(dtype.fields):
            out = F.when(c[f.name].isNotNull(), is_missing(c[f.name], f.dataType)).otherwise(out)
        return out
    return c.isNull()
