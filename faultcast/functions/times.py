"""Timestamp parsing. Everything is UTC, regardless of the session time zone."""

import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampType

from faultcast.functions.numbers import exact_number
from faultcast.functions.sql import floor_div, quoted
from faultcast.session import time_formats

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_YEAR_1_EPOCH_SECONDS = -62_135_596_800
_YEAR_10000_EPOCH_SECONDS = 253_402_300_800

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}(?:-\d\d-|/\d\d/)\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"

# (threshold on the column maximum, ticks per second) for inferring nanoseconds, microseconds or milliseconds.
_EPOCH_UNITS = ((10**18, 10**9), (10**15, 10**6), (10**12, 10**3))
# Formats with an explicit epoch unit, mapped to ticks per second.
_EPOCH_FORMATS = {"epoch_s": 1, "epoch_ms": 10**3, "epoch_us": 10**6, "epoch_ns": 10**9}


def parse_time(text: Column) -> Column:
    """Parse strings like ``2024-11-08T21:00:00.5+02:00`` or ``2024/11/08 21:00:00``; anything else becomes null.

    Fractional seconds and the time zone are optional. The time zone defaults to UTC.
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    normalized = F.concat(
        F.replace(text, F.lit("/"), F.lit("-")), F.when(has_zone, "").otherwise("Z")
    )
    return F.when(text.rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))


def _parse_with_format(df: DataFrame, name: str, fmt: str) -> Column:
    if fmt in _EPOCH_FORMATS:
        return _from_epoch(exact_number(df, name), _EPOCH_FORMATS[fmt])
    text = F.col(quoted(name)).cast("string")
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", fmt)):
        text = F.concat(text, F.lit(" Z"))
        fmt = f"{fmt} X"
    return F.try_to_timestamp(text, F.lit(fmt))


def read_time(df: DataFrame, name: str, formats: Sequence[str] | None = None) -> Column:
    """Convert a timestamp, string or epoch column to timestamps. Unparseable values become null.

    Strings are parsed with :func:`parse_time`, falling back to the first match in ``formats``. Each format is a Spark
    datetime pattern (UTC unless it includes a zone) or one of ``epoch_s``, ``epoch_ms``, ``epoch_us`` and
    ``epoch_ns``. Formats default to the session config ``spark.faultcast.timeFormats``. Numeric columns need no
    format because the unit is inferred from the column maximum, except when streaming, where there is no maximum.
    """
    data_type = df.schema[name].dataType
    formats = time_formats(df.sparkSession) if formats is None else formats
    if isinstance(data_type, TimestampType):
        return F.col(quoted(name))
    if isinstance(data_type, NumericType) and not _EPOCH_FORMATS.keys() & set(formats):
        if df.isStreaming:
            raise ValueError(
                f"name the unit of {name} among the time formats: {', '.join(_EPOCH_FORMATS)}"
            )
        return parse_epoch_columns(df, name)[0]
    parsed = parse_time(F.col(quoted(name)).cast("string"))
    return (
        F.coalesce(parsed, *[_parse_with_format(df, name, fmt) for fmt in formats])
        if formats
        else parsed
    )


def parse_epoch_columns(df: DataFrame, *names: str) -> list[Column]:
    """Convert epoch columns to timestamps, inferring each column's unit from its maximum in one shared scan."""
    epoch_cols = [exact_number(df, name) for name in names]
    maxima = df.agg(*[F.max(column) for column in epoch_cols]).first()
    units = [
        next(
            (unit for threshold, unit in _EPOCH_UNITS if (maximum or 0) >= threshold), 1
        )
        for maximum in maxima
    ]
    return [
        _from_epoch(column, unit)
        for column, unit in zip(epoch_cols, units, strict=True)
    ]


def _from_epoch(ticks: Column, ticks_per_second: int) -> Column:
    if ticks_per_second > SECOND:
        divisor = ticks_per_second // SECOND
        micros = F.call_function("div", ticks, F.lit(divisor)) - (
            ticks % divisor < 0
        ).cast("int")
    else:
        micros = F.floor(ticks * (SECOND // ticks_per_second)).cast("bigint")
    in_range = (ticks >= Decimal(_YEAR_1_EPOCH_SECONDS * ticks_per_second)) & (
        ticks < Decimal(_YEAR_10000_EPOCH_SECONDS * ticks_per_second)
    )
    return F.when(in_range, F.timestamp_micros(micros))


def infer_timestamp(df: DataFrame, name: str) -> Column:
    """Parse a column of unknown format with :func:`read_time`, falling back to epoch parsing for strings."""
    is_string = isinstance(df.schema[name].dataType, StringType)
    return F.coalesce(
        read_time(df, name), *(parse_epoch_columns(df, name) if is_string else ())
    )


def period_index(name: str, period_micros: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp column."""
    return F.expr(floor_div(f"unix_micros({name})", period_micros))


def timestamp_literal(micros: int) -> Column:
    """Return a timestamp literal from microseconds since the Unix epoch."""
    return F.expr(f"timestamp_micros({micros}L)")


def in_periods(name: str, first: int, last: int, period_micros: int) -> Column:
    """Return a pushdown-friendly predicate for timestamps in periods ``first`` to ``last``, inclusive."""
    return (F.col(name) >= timestamp_literal(first * period_micros)) & (
        F.col(name) < timestamp_literal((last + 1) * period_micros)
    )


def utc_hour(name: str) -> Column:
    return F.timestamp_micros(period_index(name, HOUR) * HOUR)


def utc_date(name: str) -> Column:
    return F.date_from_unix_date(period_index(name, DAY).cast("int"))


def seconds_between(start: str, end: str) -> Column:
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / {SECOND}D")
