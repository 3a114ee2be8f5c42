"""Helpers for reading typed values from text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional minus sign followed by decimal digits, nothing else.
SIGNED_DIGITS = r"^-?[0-9]+\z"
UNSIGNED_DIGITS = r"^[0-9]+\z"


def strict_bigint(text: Column, pattern: str = SIGNED_DIGITS) -> Column:
    """Parse ``text`` as a signed 64-bit integer, or NULL.

    Only plain decimal digits with an optional leading minus are accepted;
    hex, exponents, fractions, ``+`` signs and values beyond 64 bits are NULL.
    """
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` so that it is computed once a row: later filters don't repeat what an ``explode`` gives."""
    return df.withColumn(name, F.explode(F.array(value)))
