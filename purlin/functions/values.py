"""Scalar expressions for finite numbers, null tokens and creation timestamps."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that upstream systems use for null. Matching is case-insensitive, without trimming.
NULL_TOKENS = ("none", "null")

_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_SECONDS_PER_DAY = 24 * 60 * 60


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(number: Column | str) -> Column:
    """Return whether a number is finite: false for null, NaN and infinities; never null.

    The comparison excludes NaN because Spark orders NaN above infinity.
    """
    return (F.abs(number) < math.inf).eqNullSafe(True)


def finite(number: Column | str) -> Column:
    """Return the number if it is finite, otherwise null."""
    return F.when(F.abs(number) < math.inf, as_column(number))


def is_null_token(text: Column | str) -> Column:
    """Return whether the string is one of ``NULL_TOKENS``, ignoring case."""
    return F.lower(text).isin(*NULL_TOKENS)


def replace_null_token(text: Column | str) -> Column:
    """Replace null tokens with null, leaving other strings unchanged."""
    return F.when(~is_null_token(text), as_column(text))


def parse_utc_timestamp(text: Column | str = "date_created") -> Column:
    """Parse a timestamp in the exact format 2024-05-17T08:30:00Z; null for anything else."""
    text = as_column(text)
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def byte_count(text: Column | str) -> Column:
    """Return the length of a string in UTF-8 bytes."""
    return F.octet_length(text).cast("long")
