"""Reading the telemetry tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files). Scans select only the columns a job needs,
so Parquet reads just those column chunks, and filters on ``time`` reach the
scan as pushed predicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattgrid.session import is_folder


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """One table of a tables folder, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(tables, name))
    return df.select(*columns) if columns else df


def scan_readings(spark: SparkSession, tables: str,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The wide readings table: whole history, unfiltered, unordered."""
    return read_table(spark, tables, "readings", columns)


def stream_table(spark: SparkSession, tables: str, name: str, max_files: int | None = None,
                 columns: Sequence[str] | None = None, max_bytes: int | None = None) -> DataFrame:
    """A table read as a file stream.

    The stream watches the tables folder for files of this table, so new
    Parquet files landing beside it (``<table>.parquet`` or inside a
    ``<table>.parquet/`` folder) are picked up batch by batch. ``max_files``
    or else ``max_bytes`` bounds what one trigger takes in.
    """
    schema = spark.read.parquet(table_path(tables, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    path = table_path(tables, name)
    if is_folder(path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables)
    return df.select(*columns) if columns else df
