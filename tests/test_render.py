"""Type labels and text forms of native cells."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.functions.render import cell_key, finish_frame
from lakeprofile.functions.timeparse import parse_text_time


def _java_layout(digits: str, exp10: int) -> str:
    """Java's layout of shortest significant digits: plain from 1e-3 up to 1e7, else scientific."""
    digits = digits.rstrip("0") or "0"
    if 0 <= exp10 < 7:
        whole = digits.ljust(exp10 + 1, "0")[: exp10 + 1]
        frac = digits[exp10 + 1 :] or "0"
        return f"{whole}.{frac}"
    if -3 <= exp10 < 0:
        return "0." + "0" * (-exp10 - 1) + digits
    return f"{digits[0]}.{digits[1:] or '0'}E{exp10}"


def _expected(x: float, single: bool) -> str:
    if math.isinf(x):
        return "inf" if x > 0 else "-inf"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    text = np.format_float_scientific(np.float32(x) if single else np.float64(x), unique=True, trim="-")
    mant, exp = text.split("e")
    sign = "-" if mant.startswith("-") else ""
    digits = mant.lstrip("-").replace(".", "")
    return sign + _java_layout(digits, int(exp))


def _render(spark, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))
    kind, raw = cell_key(F.col("x"), dtype)
    out = finish_frame(df.select(F.col("x"), kind.alias("kind"), raw.alias("raw")))
    return out.collect()


def test_doubles_use_shortest_text_in_java_layout(spark):
    rnd = random.Random(7)
    values = [17.542, 1.0, 1e7, -0.001, 1e-4, 0.1 + 0.2, 2e-3, 123456.789, 9999999.0, 5e-324, 1.7976931348623157e308]
    values += [rnd.uniform(-1e6, 1e6) for _ in range(200)]
    values += [rnd.random() * 10 ** rnd.randint(-30, 30) for _ in range(200)]
    rows = _render(spark, values, T.DoubleType())
    for r in rows:
        assert r.vtype == "float"
        assert r.value == _expected(r.x, False), r.x


def test_floats_use_shortest_text_of_the_32_bit_value(spark):
    rnd = random.Random(11)
    values = [float(np.float32(v)) for v in [0.1, 3.14159, 1e7, 1e-4, 65504.0, 1.17549435e-38]]
    values += [float(np.float32(rnd.uniform(-1e5, 1e5))) for _ in range(200)]
    rows = _render(spark, values, T.FloatType())
    for r in rows:
        assert r.value == _expected(r.x, True), r.x


def test_missing_and_special_floating_cells(spark):
    rows = _render(spark, [None, float("nan"), float("inf"), float("-inf"), 0.0, -0.0], T.DoubleType())
    got = sorted((r.vtype, r.value) for r in rows)
    assert got == sorted(
        [("null", "None"), ("null", "nan"), ("float", "inf"), ("float", "-inf"), ("float", "0.0"), ("float", "-0.0")]
    )


def test_text_cells_are_classified_by_content(spark):
    cases = {
        "": "empty",
        None: "null",
        "20191217": "int",
        " +12 ": "int",
        "00012": "int",
        "1.0": "float",
        ".5": "float",
        "1.234e+05": "float",
        "nan": "float",
        "Infinity": "float",
        "2019-12-17": "datetime",
        "2019-12-17T10:11:12.123456+02:00": "datetime",
        "12/31/2019": "datetime",
        "9999-12-31": "unicode",
        " ": "unicode",
        "None": "unicode",
        "1 234": "unicode",
        "n/a": "unicode",
        "1999-02-30": "unicode",
    }
    rows = _render(spark, list(cases), T.StringType())
    for r in rows:
        assert r.vtype == cases[r.x], r.x
        assert r.value == ("None" if r.x is None else r.x)


def test_nested_binary_and_other_native_cells(spark):
    schema = T.StructType(
        [
            T.StructField("skills", T.ArrayType(T.StringType())),
            T.StructField("address", T.StructType([T.StructField("street", T.StringType()), T.StructField("postcode", T.StringType())])),
            T.StructField("badge", T.BinaryType()),
            T.StructField("ok", T.BooleanType()),
            T.StructField("amount", T.DecimalType(18, 2)),
        ]
    )
    import decimal

    df = spark.createDataFrame(
        [
            (["a", "a", "B "], (None, ""), bytes([1, 171]), True, decimal.Decimal("3.50")),
            ([], None, b"", False, None),
            (None, ("x", "1"), None, None, decimal.Decimal("-2")),
        ],
        schema,
    )
    got = set()
    for name in df.columns:
        kind, raw = cell_key(F.col(name), df.schema[name].dataType)
        for r in finish_frame(df.select(kind.alias("kind"), raw.alias("raw"))).collect():
            got.add((name, r.vtype, r.value))
    assert got == {
        ("skills", "list", '["a","a","B "]'),
        ("skills", "list", "[]"),
        ("skills", "null", "None"),
        ("address", "dict", '{"street":null,"postcode":""}'),
        ("address", "null", "None"),
        ("address", "dict", '{"street":"x","postcode":"1"}'),
        ("badge", "str", "01AB"),
        ("badge", "empty", ""),
        ("badge", "null", "None"),
        ("ok", "bool", "True"),
        ("ok", "bool", "False"),
        ("ok", "null", "None"),
        ("amount", "Decimal", "3.50"),
        ("amount", "Decimal", "-2.00"),
        ("amount", "null", "None"),
    }


def test_parts_of_a_time_text_are_computed_once(spark):
    times = spark.createDataFrame([("2020-01-02T03:04:05.5+02:00",)], "at string").select(parse_text_time(F.col("at")).alias("t"))
    plan = times._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") <= 5 and times.first().t == dt.datetime(2020, 1, 2, 1, 4, 5, 500000)
