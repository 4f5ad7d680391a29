"""Readers for the lake's stored tables.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Parquet gives column pruning down to nested fields and filter pushdown, so a
report that needs three columns of the raw events reads only those.
"""

from pyspark.sql import DataFrame, SparkSession

from hourglass.schemas import LANDED_EVENT

RAW_EVENTS = "gh_events"
ARCHIVE_LINES = "archive_lines"
FETCH_LOG = "fetch_attempts"
LAYER_LISTING = "layer_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, options: dict | None = None) -> DataFrame:
    return spark.read.options(**(options or {})).parquet(table_path(folder, name))


def read_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Landed nested events, read with their fixed schema, with ``source_file``."""
    return spark.read.schema(LANDED_EVENT).parquet(table_path(folder, RAW_EVENTS))


def read_archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ARCHIVE_LINES)


def read_fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FETCH_LOG)


def read_layer_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LAYER_LISTING)
