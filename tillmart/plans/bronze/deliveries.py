"""Ingest incremental deliveries, which arrive as whole CSV files stored in a column.

Unlike a full extract, an invalid delivery must not block the others. Invalid files and records are quarantined
with a reason, and the rest are landed.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    sha2,
    size,
    transform,
    when,
)

from tillmart.frames import LazyTables
from tillmart.functions.csv import (
    field_columns,
    field_value,
    first_record,
    split_fields,
    split_records,
)
from tillmart.operators.aggregates import alias_columns, union_with_label
from tillmart.operators.joins import lookup_join
from tillmart.plans.bronze.load import text_control_totals
from tillmart.schemas import DELIVERED_DATASETS, EXTRACTS
from tillmart.session import run_in_parallel
from tillmart.sources.layer import Layer, Version
from tillmart.sources.scratch import materialize

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
SEEN_FILES = "delivered_files"
LARGE_FILE_BYTES = 4 * 2**20
_SEEN_SCHEMA = "file_name string, arrived_at timestamp_ntz, file_bytes bigint, digest string, file_problem string"
_NAME_IS_TAKEN = "name_is_taken"


def landing_table_name(dataset: str) -> str:
    """Return the name of the raw table that a dataset's deliveries are appended to."""
    return f"delivered_{dataset}"


def _with_header_check(files: DataFrame) -> DataFrame:
    header = first_record(col("file_text"))
    expected_headers = [
        when(col("dataset") == name, lit(EXTRACTS[name].raw_columns))
        for name in DELIVERED_DATASETS
    ]
    with_headers = files.withColumns(
        {
            "names": transform(split_fields(header), field_value),
            "expected": coalesce(*expected_headers),
        }
    )
    file_error = (
        when(isnull("expected"), "unknown dataset")
        .when(size(array_compact("names")) == 0, "no header")
        .when(col("names") != col("expected"), "wrong header")
    )
    if _NAME_IS_TAKEN in files.columns:
        file_error = file_error.when(
            col(_NAME_IS_TAKEN), "another file landed under this name"
        )
    return with_headers.select(
        *files.columns,
        file_error.alias("file_problem"),
        size("names").alias("header_fields"),
    )


def parse_deliveries(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse files into one row per record, with its ``fields`` and rejection ``reason``, if any.

    The header has ``record_number`` 0, and an empty file also produces that row. ``extra_fields`` is the record's
    field count minus the header's, and ``record`` is the raw text of a rejected record. Records from large
    files are repartitioned before they are split into fields; those from small files need no shuffle.
    """
    metadata_cols = ["file_name", "dataset", "arrived_at", "file_problem"]

    def explode_records(files_df: DataFrame) -> DataFrame:
        records = posexplode_outer(split_records(col("file_text"))).alias(
            "record_number", "record"
        )
        return (
            _with_header_check(files_df)
            .select(*metadata_cols, "header_fields", records)
            .fillna({"record_number": 0})
        )

    is_large = octet_length("file_text") > large_file_bytes
    large_file_records = explode_records(files.where(is_large)).repartition(
        "file_name", "record_number"
    )
    parsed = (
        explode_records(files.where(~is_large))
        .union(large_file_records)
        .withColumn("fields", split_fields(col("record")))
    )
    extra_fields = size("fields") - col("header_fields")
    reason = coalesce(
        "file_problem",
        when(extra_fields < 0, "too few fields").when(
            extra_fields > 0, "too many fields"
        ),
    )
    validation_cols = {
        "extra_fields": extra_fields,
        "reason": reason,
        "record": when(reason.isNotNull(), col("record")),
    }
    return parsed.select(
        *metadata_cols, "record_number", "fields", *alias_columns(validation_cols)
    )


def accepted_rows(records: DataFrame, dataset: str) -> DataFrame:
    """Return one dataset's valid records as string columns, with their file name and arrival time."""
    valid_records = records.where(
        (col("dataset") == dataset) & (col("record_number") > 0) & isnull("reason")
    )
    return valid_records.select(
        "file_name",
        "arrived_at",
        *field_columns("fields", EXTRACTS[dataset].raw_columns),
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return all records from rejected files and the malformed records from other files, with their raw text."""
    return records.where(isnotnull("reason")).select(
        "file_name", "dataset", "record_number", "reason", "record"
    )


def audit_files(records: DataFrame) -> DataFrame:
    """Report each file's header validity and its total, short, long and accepted record counts."""
    is_data = col("record_number") > 0
    return records.groupBy(
        "file_name", "dataset", isnull("file_problem").alias("header_ok")
    ).agg(
        count_if(is_data).alias("record_count"),
        count_if(is_data & (col("extra_fields") < 0)).alias("short_records"),
        count_if(is_data & (col("extra_fields") > 0)).alias("long_records"),
        count_if(is_data & isnull("reason")).alias("accepted_records"),
    )


def validate_deliveries(files: DataFrame, validation_layer: Layer) -> DataFrame:
    """Dry-run a load: quarantine rejected records in a separate layer and return the :func:`audit_files` report."""
    records = materialize(parse_deliveries(files).drop("fields"))
    validation_layer.refresh(QUARANTINE, rejected_records(records))
    return audit_files(records)


def stage_deliveries(
    files: DataFrame, bronze: Layer, datasets: Sequence[str] = DELIVERED_DATASETS
) -> list[Version]:
    """Stage appends of valid records to each dataset's table, and of rejected records to the quarantine table."""
    records = materialize(parse_deliveries(files))
    appends = {
        landing_table_name(dataset): accepted_rows(records, dataset)
        for dataset in datasets
    }
    appends[QUARANTINE] = rejected_records(records)
    return run_in_parallel(
        bronze.spark, lambda table: bronze.stage_append(table, appends[table]), appends
    )


def read_seen_files(bronze: Layer) -> DataFrame:
    """Read the log of all received files, with their identifying metadata and rejection reason, if any."""
    return bronze.open(replace(bronze.version(SEEN_FILES), schema=_SEEN_SCHEMA))


def land_new_files(files: DataFrame, bronze: Layer) -> LazyTables:
    """Land the files that are new to the layer. Per dataset, return all landed rows for the ids in ``files``.

    This includes rows from earlier calls, so an out-of-order file can be distinguished from a newer one.

    Each file name is landed once. Different content under a landed name is quarantined, but a rejected file can
    be corrected and resent under the same name. Previously seen files are skipped, including those whose text
    is null because they were already seen.
    """
    seen_files = read_seen_files(bronze)
    landed_names = seen_files.where(isnull("file_problem")).select(
        "file_name", lit(True).alias(_NAME_IS_TAKEN)
    )
    with_digest = files.where(isnotnull("file_text")).withColumn(
        "digest", sha2("file_text", 256)
    )
    new_files = materialize(
        with_digest.join(seen_files, ["file_name", "digest"], "left_anti").join(
            landed_names, "file_name", "left"
        )
    )
    checked_files = _with_header_check(new_files).withColumn(
        "file_bytes", octet_length("file_text").cast("bigint")
    )
    file_log = materialize(checked_files.select(seen_files.columns))
    for reason, count in (
        file_log.dropna(subset="file_problem").groupBy("file_problem").count().collect()
    ):
        log.warning("%d delivered files were quarantined: %s", count, reason)
    bronze.publish(
        *stage_deliveries(new_files, bronze), bronze.stage_append(SEEN_FILES, file_log)
    )

    def read_affected_rows(dataset: str) -> DataFrame:
        landed = bronze.read(landing_table_name(dataset))
        id_col = EXTRACTS[dataset].key[0]
        batch_rows = lookup_join(
            landed, files.select("file_name"), "file_name", "left_semi", source=landed
        )
        return lookup_join(
            landed,
            batch_rows.select(id_col).distinct(),
            id_col,
            "left_semi",
            source=landed,
        )

    return LazyTables(DELIVERED_DATASETS, read_affected_rows)


def land_dataset(files: DataFrame, dataset: str, bronze: Layer) -> DataFrame:
    """Land the files of one dataset and return its stored table."""
    bronze.publish(
        *stage_deliveries(files.where(col("dataset") == dataset), bronze, [dataset])
    )
    return bronze.read(landing_table_name(dataset))


def audit_landed_files(bronze: LazyTables) -> DataFrame:
    """Return the stored row, null and character counts for each file with landed records."""
    control_totals = {
        dataset: bronze[landing_table_name(dataset)]
        .groupBy("file_name")
        .agg(*text_control_totals(EXTRACTS[dataset].raw_columns))
        for dataset in DELIVERED_DATASETS
    }
    return union_with_label(control_totals, "dataset").select(
        "file_name", "dataset", "row_count", "null_cells", "characters"
    )
