"""JSON text built column by column, for documents that must match a fixed
layout (member order, separators, ASCII-only escapes) rather than Spark's own
``to_json`` output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DateType, DecimalType, FractionalType, IntegralType,
                               TimestampType)

_MICROS_PER_DAY = 86_400_000_000


def json_string(value: Column) -> Column:
    """A JSON string literal (or ``null``) with every non-ASCII UTF-16 unit
    written as a lower-case ``\\uXXXX`` escape."""
    quoted = F.regexp_extract(F.to_json(F.array(value)), r"(?s)^\[(.*)\]\z", 1)
    units = F.regexp_extract_all(F.hex(F.encode(quoted, "UTF-16BE")), F.lit("(.{4})"), 1)
    escaped = F.array_join(F.transform(units, lambda g: F.when(
        F.conv(g, 16, 10).cast("int") < 128, F.char(F.conv(g, 16, 10).cast("int")))
        .otherwise(F.concat(F.lit("\\u"), F.lower(g)))), "")
    return F.when(quoted.rlike(r"[^\x00-\x7F]"), escaped).otherwise(quoted)


def utc_timestamp_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` in UTC, plus ``.ffffff`` only when the fraction
    is not zero; independent of the session time zone."""
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / _MICROS_PER_DAY).cast("int"))
    in_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    secs = F.floor(in_day / 1_000_000)
    clock = F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                            F.pmod(F.floor(secs / 60), F.lit(60)).cast("int"),
                            F.pmod(secs, F.lit(60)).cast("int"))
    fraction = F.pmod(in_day, F.lit(1_000_000))
    text = F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), clock,
                    F.when(fraction > 0, F.format_string(".%06d", fraction.cast("int")))
                    .otherwise(F.lit("")))
    return F.when(ts.isNotNull(), text)


def json_value(column: Column, data_type: DataType) -> Column:
    """JSON text of one value: numbers bare, dates and times as strings."""
    if isinstance(data_type, (IntegralType,)):
        text = column.cast("string")
    elif isinstance(data_type, (DecimalType, FractionalType)):
        text = F.concat(F.lit('"'), column.cast("string"), F.lit('"'))
    elif isinstance(data_type, DateType):
        text = F.concat(F.lit('"'), F.date_format(column, "yyyy-MM-dd"), F.lit('"'))
    elif isinstance(data_type, TimestampType):
        text = F.concat(F.lit('"'), utc_timestamp_text(column), F.lit('"'))
    else:
        return json_string(column.cast("string"))
    return F.coalesce(text, F.lit("null"))


def json_document(columns: list[tuple[str, Column, DataType]]) -> Column:
    """``{"a": 1, "b": "x"}`` with members in the given order, ``, `` between
    members and ``: `` after keys; nulls written as null."""
    parts = []
    for pos, (name, column, data_type) in enumerate(columns):
        sep = "{" if pos == 0 else ", "
        parts.append(F.lit(f'{sep}"{name}": '))
        parts.append(json_value(column, data_type))
    parts.append(F.lit("}"))
    return F.concat(*parts)
