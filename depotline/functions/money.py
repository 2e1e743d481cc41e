"""Money text: parse dirty amounts into exact decimals and render canonical text.

Amounts arrive as text such as ``$1,234.50``, ``USD 12.00``, ``($5.00)`` or
junk.  Parsing keeps only digits, ``.`` and ``-`` and then takes the longest
numeric prefix; anything unusable is 0.  Values are ``decimal(28,6)`` so sums
are exact and do not depend on how rows are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

MONEY_TYPE = DecimalType(28, 6)

# Characters other than these are dropped before the prefix is read.
_NOT_NUMERIC_CHARS = r"[^0-9.\-]"
# The longest numeric prefix of the cleaned text.
NUMERIC_PREFIX = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)"
# Canonical money text: optional minus, dollar sign, comma-grouped whole part,
# exactly two decimals.
CANONICAL_MONEY = r"^-?\$[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}\z"


def money_prefix(text: Column) -> Column:
    """The numeric prefix of cleaned money text; empty when nothing matches."""
    cleaned = F.regexp_replace(F.coalesce(text, F.lit("")), _NOT_NUMERIC_CHARS, "")
    return F.regexp_extract(cleaned, NUMERIC_PREFIX, 0)


def parse_money(value: Column, value_is_numeric: bool = False) -> Column:
    """Exact ``decimal(28,6)`` value of money text; 0 when unusable.

    Numeric columns skip the text cleaning (so ``1.0E7`` stays ten million).
    """
    if value_is_numeric:
        return F.coalesce(value.try_cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE))
    prefix = money_prefix(value)
    return F.coalesce(prefix.try_cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE))


def money_parsed(text: Column) -> Column:
    """True when the text yields a numeric prefix, false when 0 is a fallback."""
    return money_prefix(text).try_cast(MONEY_TYPE).isNotNull()


def is_canonical_money(text: Column) -> Column:
    """True for canonical ``$1,234.50`` text; false for null or anything else."""
    return F.coalesce(text.rlike(CANONICAL_MONEY), F.lit(False))


def format_money(amount: Column) -> Column:
    """Render an exact amount as ``$1,234.50`` / ``-$5.00``.

    Rounds to cents half away from zero first; the minus sign is shown only
    when the rounded value is below zero.
    """
    rounded = F.round(amount.cast(MONEY_TYPE), 2)
    digits = F.format_number(F.abs(rounded), 2)
    return F.concat(F.when(rounded < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), digits)


def normalize_money(df, columns, suffix: str = "_value"):
    """Add an exact value column next to each money text column."""
    out = df
    for name in columns:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        out = out.withColumn(f"{name}{suffix}", parse_money(F.col(name), is_numeric))
    return out


def format_money_columns(df, columns):
    """Rewrite money columns in place as canonical dollar text."""
    out = df
    for name in columns:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        out = out.withColumn(name, format_money(parse_money(F.col(name), is_numeric)))
    return out
