"""Read CSV files into all-string DataFrames, in parallel even when the input is a single file.

The dialect is UTF-8 with a header, comma delimiters and double quotes, escaped by doubling. Line endings may be
LF or CRLF, and a byte-order mark is ignored. Values are not trimmed; only empty values become null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from tillmart.functions.arithmetic import integer_divide
from tillmart.functions.csv import BYTE_ORDER_MARK, field_columns, split_fields
from tillmart.sources.scratch import materialize

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^,"]*+)'
_UNCLOSED_FIELD_PATTERN = r'(?:"[^"]*+")*+"[^"]*+'
_PARTIAL_RECORD_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN},)*+(?:{_FIELD_PATTERN}\r?|{_UNCLOSED_FIELD_PATTERN})\z"
)


class MalformedCsv(ValueError):
    """Raised when a file lacks the expected header or has a record with stray quotes or the wrong field count."""


def read_csv(
    spark: SparkSession, paths: str | list[str], columns: Sequence[str]
) -> DataFrame:
    """Read CSV files whose header must exactly match ``columns``, validating all records up front.

    Files with one record per line use Spark's built-in reader. The rest fall back to the slower
    :func:`_assemble_records`. Both code paths accept the same records and produce the same values.
    """
    lines_df = _read_lines(spark, paths)
    preflight = _run_preflight_checks(lines_df, columns)
    if not preflight.files or preflight.wrong_header:
        raise MalformedCsv(
            f"{preflight.wrong_header or paths} does not begin with the header {','.join(columns)}"
        )
    if preflight.unpaired_quote:
        raise MalformedCsv(f"{preflight.unpaired_quote} has a stray or unclosed quote")

    schema = ", ".join(f"`{name}` string" for name in columns)
    builtin_df = spark.read.csv(paths, schema, header=True, escape='"', mode="FAILFAST")
    if not preflight.tangled:
        return builtin_df
    records_df = _assemble_records(
        lines_df.where(col("file").isin(preflight.tangled)), columns
    )
    without_trailing_cr = regexp_replace("text", r"\r\z", "")
    fallback_df = records_df.select(
        split_fields(without_trailing_cr).alias("fields")
    ).select(*field_columns("fields", columns))
    return builtin_df.where(~col("_metadata.file_path").isin(preflight.tangled)).union(
        fallback_df
    )


def _read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read physical lines with their ``file`` and split offset (``block``); ``flips`` is 1 for an odd quote count."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("text"),
        (quote_count % 2).alias("flips"),
    )


def _is_non_empty_line() -> Column:
    return ~col("text").isin("", "\r")


def _is_unsafe_for_builtin_reader(text: Column) -> Column:
    """Flag lines that Spark's CSV reader would silently alter.

    It treats a lone CR as a line ending, gives NUL a special meaning, skips whitespace-only lines, and interprets
    a zero-width no-break space at the start of any task's first line as a byte-order mark.
    """
    has_lone_cr = text.contains("\r") & text.rlike(r"\r(?!\z)")
    is_blank = ~text.contains(",") & text.rlike(r"\A[\x00- ]++\z")
    return (
        has_lone_cr
        | text.contains("\x00")
        | is_blank
        | text.startswith(BYTE_ORDER_MARK)
    )


def _is_complete_record(text: Column, width: int) -> Column:
    comma_count = octet_length(text) - octet_length(replace(text, lit(",")))
    matches_record_pattern = text.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{width - 1}}}\r?\z"
    )
    return when(text.contains('"'), matches_record_pattern).otherwise(
        comma_count == width - 1
    )


def _build_excerpt() -> Column:
    return struct("file", left("text", lit(200)).alias("text"))


def _raise_if_malformed(excerpt: Row | None, columns: Sequence[str]) -> None:
    if excerpt:
        reason = (
            f"has a malformed record, not {len(columns)} plain or wholly quoted fields"
        )
        raise MalformedCsv(f"{excerpt.file} {reason}: {excerpt.text!r}")


def _run_preflight_checks(lines_df: DataFrame, columns: Sequence[str]) -> Row:
    """Check headers and quoting in a single scan and return a summary row.

    ``tangled`` lists the files with a data line that is not a complete record or is unsafe for the built-in reader.
    """
    text = col("text")
    is_first_split = col("block") == 0
    header_pattern = ",".join(
        f'(?:{name}|"{name}")' for name in map(re.escape, columns)
    )
    is_header = is_first_split & text.rlike(
        rf"\A{BYTE_ORDER_MARK}?{header_pattern}\r?\z"
    )
    first_line = F.min(when(is_first_split & _is_non_empty_line(), col("line")))
    first_header = F.min(when(is_header, col("line")))
    needs_fallback = ~_is_complete_record(
        text, len(columns)
    ) | _is_unsafe_for_builtin_reader(text)
    file_stats_df = (
        lines_df.withColumn("line", monotonically_increasing_id())
        .groupBy("file")
        .agg(
            (first_line == first_header).eqNullSafe(True).alias("header_ok"),
            F.sum("flips").alias("quotes"),
            bool_or(needs_fallback & _is_non_empty_line() & ~is_header).alias(
                "is_tangled"
            ),
        )
    )
    return file_stats_df.agg(
        count("*").alias("files"),
        F.min(when(~col("header_ok"), col("file"))).alias("wrong_header"),
        F.min(when(col("quotes") % 2 == 1, col("file"))).alias("unpaired_quote"),
        collect_list(when(col("is_tangled"), col("file"))).alias("tangled"),
    ).first()


def _with_preceding_quote_toggles(lines_df: DataFrame) -> DataFrame:
    """Return the lines after the header, with ``before`` counting the preceding quote toggles in each file.

    Each task keeps a running count. A broadcast table with one offset per input split converts it to a
    file-level count, so the lines themselves are never shuffled.
    """

    @arrow_udf("bigint")
    def count_preceding_toggles(
        toggle_batches: Iterator[pa.Array],
    ) -> Iterator[pa.Array]:
        running_total = 0
        for batch in toggle_batches:
            counts = np.cumsum(np.append(running_total, batch), dtype=np.int64)
            running_total = counts[-1]
            yield pa.array(counts[:-1])

    task_toggle_count = count_preceding_toggles.asNondeterministic()("flips")
    counted_df = materialize(
        lines_df.withColumns(
            {"line": monotonically_increasing_id(), "in_task": task_toggle_count}
        )
    )
    splits_df = counted_df.groupBy("file", "block").agg(
        F.sum("flips").alias("own"),
        F.min("in_task").alias("at_start"),
        F.min(when((col("block") == 0) & _is_non_empty_line(), col("line"))).alias(
            "header"
        ),
    )
    offset = (
        F.sum("own").over(Window.partitionBy("file").orderBy("block"))
        - col("own")
        - col("at_start")
    )
    with_offsets_df = counted_df.join(
        broadcast(splits_df.withColumn("offset", offset)), ["file", "block"]
    )
    data_lines_df = with_offsets_df.where(
        isnull("header") | (col("line") > col("header"))
    )
    return data_lines_df.withColumn("before", col("in_task") + col("offset"))


def _assemble_records(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Validate and reassemble the ``text`` of each record. Only the lines of multiline records are shuffled.

    Spark's ``multiLine`` mode would read each file in a single task. However, only the first and last lines of a
    multiline record have an odd quote count, so a running count of those lines identifies each line's record and
    whether it starts inside a quoted field. Each line can then be validated independently, before reassembly.
    """
    data_lines_df = _with_preceding_quote_toggles(lines_df)
    text = col("text")
    starts_in_quotes = col("before") % 2 == 1
    is_multiline = starts_in_quotes | (col("flips") == 1)
    single_line_df = data_lines_df.where(~is_multiline & _is_non_empty_line())
    multiline_groups = data_lines_df.where(is_multiline).groupBy(
        "file", integer_divide(col("before"), 2)
    )

    requoted_text = when(starts_in_quotes, concat(lit('"'), text)).otherwise(text)
    delimiter_count = length(regexp_replace(requoted_text, '"[^"]*+"?|[^,"]++', ""))
    is_valid = bool_and(requoted_text.rlike(_PARTIAL_RECORD_PATTERN)) & (
        F.sum(delimiter_count) == len(columns) - 1
    )
    invalid_multiline_df = multiline_groups.agg(
        is_valid.alias("is_sound"), F.max(_build_excerpt()).alias("excerpt")
    ).where("NOT is_sound")
    invalid_single_line_df = single_line_df.where(
        ~_is_complete_record(text, len(columns))
    ).select(_build_excerpt().alias("excerpt"))
    _raise_if_malformed(
        invalid_single_line_df.union(invalid_multiline_df.select("excerpt"))
        .agg(F.min("excerpt"))
        .first()[0],
        columns,
    )

    sorted_lines = sort_array(collect_list(struct("block", "line", "text")))["text"]
    return single_line_df.select("text").union(
        multiline_groups.agg(array_join(sorted_lines, "\n").alias("text")).select(
            "text"
        )
    )
