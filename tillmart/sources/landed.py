"""Readers for landed raw data: a directory with one ``<name>.parquet`` file or subdirectory per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    element_at,
    isnull,
    lit,
    split,
    timestamp_add,
    unix_micros,
)

from tillmart.frames import LazyTables
from tillmart.schemas import DELIVERIES_SCHEMA, EXTRACTS, ORDER_UPDATES_SCHEMA
from tillmart.sources.layer import Layer, TableNotLoaded


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise TableNotLoaded(
            f"this job needs the table {name}, which {data_dir} does not have"
        ) from error


def read_raw_tables(spark: SparkSession, data_dir: str) -> LazyTables:
    """Return the nine all-string raw tables. If ``data_dir`` is a warehouse, read them from its bronze layer."""
    schemas = {table.raw_name: table.raw_schema for table in EXTRACTS.values()}
    if (bronze := Layer.of_warehouse(spark, data_dir, "bronze")).versions():
        return LazyTables(schemas, bronze.read)
    return LazyTables(schemas, lambda name: _read(spark, data_dir, name, schemas[name]))


def order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order change log."""
    return _read(spark, data_dir, "raw_order_updates", ORDER_UPDATES_SCHEMA)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read incremental file deliveries, one complete CSV file per row."""
    return _read(spark, data_dir, "csv_drops", DELIVERIES_SCHEMA)


def read_inbox_files(
    spark: SparkSession, inbox: str, processed_files_df: DataFrame
) -> DataFrame:
    """Read ``<inbox>/<dataset>/*.csv`` as deliveries, using each file's UTC modification time as its arrival time.

    Files that ``processed_files_df`` records as successfully ingested with the same name, time and size are not
    opened and get a null ``file_text``. All others are read in full, so this suits many moderately sized files.
    Full extracts use a separate reader.
    """
    dataset, name = (element_at(split("path", "/"), index) for index in (-2, -1))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    files_df = spark.read.load(
        inbox, "binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    ).select(
        concat_ws("/", dataset, name).alias("file_name"),
        dataset.alias("dataset"),
        timestamp_add("MICROSECOND", unix_micros("modificationTime"), epoch).alias(
            "arrived_at"
        ),
        col("content").cast("string").alias("file_text"),
        col("length").alias("file_bytes"),
        col("_metadata.file_path").alias("location"),
    )
    ingested_df = processed_files_df.where(isnull("file_problem"))
    new_paths_df = files_df.join(
        ingested_df, ["file_name", "arrived_at", "file_bytes"], "left_anti"
    ).select("location")
    # Safe to collect: these paths are a subset of the file listing, which Spark already holds on the driver.
    is_new = col("location").isin([row.location for row in new_paths_df.collect()])
    skipped_df = files_df.where(~is_new).withColumn(
        "file_text", lit(None).cast("string")
    )
    return files_df.where(is_new).union(skipped_df).drop("file_bytes", "location")
