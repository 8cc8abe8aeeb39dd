"""Parse CSV text stored in a string column.

``from_csv`` parses one record at a time, rewrites quoted line breaks and does not report the field count,
so this module uses regexes. Their quantifiers are possessive, which keeps run time linear and stack depth constant
for input of any length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_QUOTED = r'(?:"[^"]*+")*+'
_FIELD = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?=[^\r\n])(?!\A{BYTE_ORDER_MARK}){_FIELD}(?:,{_FIELD})*+"


def split_records(text: Column) -> Column:
    """Split file content into records, dropping line terminators, empty lines and any leading byte-order mark."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record as defined by :func:`split_records`, or an empty string if there is none."""
    return regexp_extract(text, _RECORD, 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_QUOTED}[^,]*+),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def field_value(field: Column) -> Column:
    """Unquote and unescape a field without trimming it, returning null if it is empty."""
    length = F.length(field)
    is_quoted = field.startswith('"') & field.endswith('"') & (length > 1)
    unquoted = replace(field.substr(lit(2), length - 2), lit('""'), lit('"'))
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def field_columns(fields: Column | str, names: Sequence[str]) -> list[Column]:
    """Extract field values from an array into columns, assigning ``names`` by position."""
    return [
        field_value(get(fields, index)).alias(name) for index, name in enumerate(names)
    ]
