"""Parse insertion times into zone-less timestamps, as Spark column expressions.

Everything here is built from JVM-side functions and gives the same answer in every session time
zone: times are assembled with ``try_make_timestamp_ntz`` and shifted by
explicit offsets, never through the session zone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted ISO shape: yyyy-M, yyyy-M-d, then optionally ' ' or 'T', H:mm, :ss,
# a fraction of up to nine digits, and 'Z' or an offset of the form +hh:mm.
ISO_PATTERN = (
    r"^\d{4}-\d{1,2}(-\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?)?\z"
)
OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"
# The commonest ISO shape, in years well within the accepted range. Spark's own cast reads it as the general way does, but faster.
PLAIN_PATTERN = r"^(1[7-9]|2[01])\d{2}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Other accepted date layouts, tried in this order:
# yyyy/M/d, M/d/yyyy, d/M/yyyy (month first wins), MMM d yyyy, MMM d, yyyy,
# d MMM yyyy and yyyyMMdd.
YMD_SLASH = r"^\d{4}/\d{1,2}/\d{1,2}\z"
MDY_SLASH = r"^\d{1,2}/\d{1,2}/\d{4}\z"
MON_D_Y = r"^[A-Za-z]{3} \d{1,2},? \d{4}\z"
D_MON_Y = r"^\d{1,2} [A-Za-z]{3} \d{4}\z"
COMPACT = r"^\d{8}\z"

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# The range of times a nanosecond clock can hold, by calendar day (inclusive).
EARLIEST_TIME = "1677-09-22 00:00:00"
LATEST_TIME = "2262-04-11 23:59:59.999999"

EPOCH_TEXT = "1970-01-01 00:00:00"


def _epoch() -> Column:
    return F.lit(EPOCH_TEXT).cast(T.TimestampNTZType())

_MICROS_PER_UNIT = {"us": 1, "ms": 1_000, "s": 1_000_000}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` bound once, like a SQL ``LET``.

    Binding through a one-element ``transform`` keeps each intermediate value
    a single node of the expression tree. It is then computed once per row,
    however often it is used, and the optimizer can push filters through this
    expression without copying it many times over.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _date_time(y: Column, mo: Column, d: Column) -> Column:
    return F.try_make_timestamp_ntz(_int(y), _int(mo), _int(d), F.lit(0), F.lit(0), F.lit(0))


def _month_number(name: Column) -> Column:
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    pos = F.array_position(months, F.lower(name))
    return F.when(pos > 0, pos)


def _iso_time(t: Column) -> Column:
    """Time of an ISO text already known to match ``ISO_PATTERN``."""
    parts = F.split(F.regexp_replace(t, OFFSET_PATTERN, ""), r"[-T :.]")
    offset = F.regexp_extract(t, OFFSET_PATTERN, 1)
    return let(F.struct(parts.alias("parts"), offset.alias("offset")), lambda iso: _time_of_parts(iso["parts"], iso["offset"]))


def _time_of_parts(parts: Column, offset: Column) -> Column:
    year, month = F.get(parts, 0), F.get(parts, 1)
    day = F.coalesce(F.get(parts, 2), F.lit("1"))
    hour = F.coalesce(F.get(parts, 3), F.lit("0"))
    minute = F.coalesce(F.get(parts, 4), F.lit("0"))
    second = F.coalesce(F.get(parts, 5), F.lit("0"))
    # Floor the fraction to microseconds: keep its first six digits.
    micros = F.coalesce(F.rpad(F.get(parts, 6), 6, "0").substr(1, 6), F.lit("000000"))
    seconds = F.when(
        _int(second) < 60,
        second.try_cast("decimal(8,0)") + micros.try_cast("decimal(8,0)") / F.lit(1_000_000),
    ).try_cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(_int(year), _int(month), _int(day), _int(hour), _int(minute), seconds)
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(offset.isin("", "Z"), F.lit(0)).otherwise(
        sign * (_int(offset.substr(2, 2)) * 60 + _int(offset.substr(5, 2)))
    )
    return F.timestamp_add("MINUTE", -offset_minutes, local)


def _other_time(t: Column) -> Column:
    """Time of a text in one of the non-ISO date layouts, else null."""
    slash, words = F.split(t, "/"), F.split(F.regexp_replace(t, ",", ""), " ")

    def month_first(p: Column) -> Column:
        a, b, c = F.get(p, 0), F.get(p, 1), F.get(p, 2)
        return F.coalesce(_date_time(c, a, b), _date_time(c, b, a))

    return (
        F.when(t.rlike(YMD_SLASH), let(slash, lambda p: _date_time(F.get(p, 0), F.get(p, 1), F.get(p, 2))))
        .when(t.rlike(MDY_SLASH), let(slash, month_first))
        .when(t.rlike(MON_D_Y), let(words, lambda w: _date_time(F.get(w, 2), _month_number(F.get(w, 0)), F.get(w, 1))))
        .when(t.rlike(D_MON_Y), let(words, lambda w: _date_time(F.get(w, 2), _month_number(F.get(w, 1)), F.get(w, 0))))
        .when(t.rlike(COMPACT), _date_time(t.substr(1, 4), t.substr(5, 2), t.substr(7, 2)))
    )


def parse_text_time(raw: Column) -> Column:
    """Parse insertion-time text; null when the text is not an accepted time.

    Spaces around the text are ignored.  A zone offset converts the time to
    UTC and is then dropped; zone-less text is taken as written.  Only times
    from 1677-09-22 to 2262-04-11 are accepted.
    """
    lo = F.lit(EARLIEST_TIME).cast(T.TimestampNTZType())
    hi = F.lit(LATEST_TIME).cast(T.TimestampNTZType())

    def parsed(t: Column) -> Column:
        return F.when(t.rlike(ISO_PATTERN), _iso_time(t)).when((F.length(t) <= 40) & t.rlike(r"\d{4}"), _other_time(t))

    general = let(let(F.trim(raw), parsed), lambda time: F.when(time.between(lo, hi), time))
    return F.when(raw.rlike(PLAIN_PATTERN), raw.try_cast(T.TimestampNTZType())).otherwise(general)


def epoch_to_time(raw: Column, unit: str = "ns") -> Column:
    """Zone-less time of an integral count since 1970, floored to microseconds."""
    v = raw.cast("long")
    if unit == "ns":
        # Integral floor division keeps all 64 bits; -999 ns floors to -1 us.
        micros = F.call_function("div", v, F.lit(1000)) - F.when(v % 1000 < 0, 1).otherwise(0)
    elif unit in _MICROS_PER_UNIT:
        micros = F.try_multiply(v, F.lit(_MICROS_PER_UNIT[unit]))  # null, so rejected, beyond the range of times
    else:
        raise ValueError(f"unknown epoch unit {unit!r}; use ns, us, ms or s")
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def fractional_epoch_to_time(raw: Column, unit: str = "ns") -> Column:
    """Zone-less time of a floating count since 1970, floored to microseconds; NaN and counts beyond the range of times give null."""
    scale = {"ns": 1e-3, "us": 1.0, "ms": 1e3, "s": 1e6}[unit]
    micros = raw * F.lit(scale)
    return F.when(F.abs(micros) < F.lit(9.2e18), F.timestamp_add("MICROSECOND", F.floor(micros).cast("long"), _epoch()))


def instant_to_time(raw: Column) -> Column:
    """Zone-less UTC time of a Spark TIMESTAMP (an instant), independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(raw), _epoch())


def time_of(raw: Column, dtype: T.DataType, epoch_unit: str | None = None) -> Column:
    """Insertion time of a column of any supported type; null means invalid."""
    if isinstance(dtype, T.StringType):
        return parse_text_time(raw)
    if isinstance(dtype, T.TimestampNTZType):
        return raw
    if isinstance(dtype, T.TimestampType):
        return instant_to_time(raw)
    if isinstance(dtype, T.DateType):
        return raw.cast(T.TimestampNTZType())
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return epoch_to_time(raw, epoch_unit or "ns")
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return fractional_epoch_to_time(raw.cast("double"), epoch_unit or "ns")
    if isinstance(dtype, T.NullType):
        return F.lit(None).cast(T.TimestampNTZType())
    raise TypeError(f"cannot read insertion times from a column of type {dtype.simpleString()}")


def raw_time_text(raw: Column | None, dtype: T.DataType | None) -> Column:
    """Text under which a rejected time is counted: 'null' for null, else the raw value."""
    if raw is None or dtype is None or isinstance(dtype, T.NullType):
        return F.lit("null")
    if isinstance(dtype, T.StringType):
        text = raw
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = F.when(F.isnan(raw), F.lit("nan")).otherwise(raw.cast("string"))
    else:
        text = raw.cast("string")
    return F.coalesce(text, F.lit("null"))


def period_of(ts: Column) -> Column:
    """Calendar month of a zone-less time as yyyy-MM text, with all digits of a longer year."""
    year = F.year(ts).cast("string")
    return F.concat(F.when(F.length(year) < 4, F.lpad(year, 4, "0")).otherwise(year), F.lit("-"), F.lpad(F.month(ts).cast("string"), 2, "0"))
