"""Parse raw strings into typed values. Blank or malformed input returns null instead of raising an error.

Spark's casts accept input that is invalid in an extract (exponents, tabs, partial dates, trailing words), so every
cast is guarded by a regex that must match the whole value. Only spaces count as padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nullif, substring, trim, when

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]++)?)?"
_ROUNDS_INTO_YEAR_10000 = r"9999-12-31[ T]23:59:59\.[5-9]"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")


def unchanged(text: Column) -> Column:
    """Return the column unchanged. Used for IDs, which are never trimmed and are compared exactly."""
    return text


def clean_text(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def to_int(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return when(_matches_pattern(text, _INTEGER), text.try_cast("int"))


def to_unsigned_byte(text: Column) -> Column:
    """Parse an integer from 0 to 255. The result is a smallint because Spark's byte type is signed."""
    number = text.try_cast("smallint")
    return when(_matches_pattern(text, _INTEGER) & number.between(0, 255), number)


def to_decimal(text: Column, decimal_type: str) -> Column:
    """Parse digits with an optional decimal point, rounding half away from zero. Return null on overflow."""
    return when(_matches_pattern(text, _DECIMAL), text.try_cast(decimal_type))


def to_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time as a ``timestamp_ntz``, rounded to the nearest second."""
    trimmed = trim(text)
    truncated_ts = substring(trimmed, 1, 19).try_cast("timestamp_ntz")
    rounds_up = substring(trimmed, 21, 1) >= "5"
    carry = when(rounds_up, expr("INTERVAL 1 SECOND")).otherwise(
        expr("INTERVAL 0 SECOND")
    )
    return when(
        _matches_pattern(text, f"(?!{_ROUNDS_INTO_YEAR_10000}){_TIMESTAMP}"),
        truncated_ts + carry,
    )


def to_date(text: Column) -> Column:
    """Parse the date part of an ISO date with an optional time, without rounding."""
    return when(
        _matches_pattern(text, _TIMESTAMP),
        substring(trim(text), 1, 10).try_cast("date"),
    )
