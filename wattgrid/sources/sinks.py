"""Sinks: appending readings, the daily probe log, named series and snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.schema import READINGS_COLUMNS, READINGS_SCHEMA
from wattgrid.session import has_files, path_exists, rename

FILES_PER_DAY = 8


def append_readings(df: DataFrame, target: str) -> None:
    """Append wide rows to a readings dataset, by default partitioned by UTC day.

    A dataset that already has files keeps its layout: day folders beside other
    files would hide those. A day gets at most ``FILES_PER_DAY`` files from one append.
    No duplicate check, as the collector does none.
    """
    rows = df.select(*READINGS_COLUMNS)
    if has_files(target) and "day" not in df.sparkSession.read.parquet(target).columns:
        rows.write.mode("append").parquet(target)
    else:
        (rows.withColumn("day", F.to_date("time"))
         .repartition("day", F.expr(f"pmod(hash(site_id, time), {FILES_PER_DAY})"))
         .write.mode("append").partitionBy("day").parquet(target))


def read_appended_readings(spark: SparkSession, target: str) -> DataFrame:
    """Read a dataset written by :func:`append_readings` back in readings columns."""
    return spark.read.schema(READINGS_SCHEMA).parquet(target).select(*READINGS_COLUMNS)


def stored_readings(spark: SparkSession, target: str) -> DataFrame:
    """A readings dataset with its ``day`` partition column, if it has one; no rows if new."""
    if not has_files(target):
        return spark.createDataFrame([], READINGS_SCHEMA)
    return spark.read.parquet(target)


def publish(df: DataFrame, folder: str, name: str) -> None:
    """Write ``df`` to ``folder/name`` once, whole or not at all.

    The rows are written beside their place and moved there in one step, so a batch that
    is replayed after a failure neither repeats nor loses rows. Like checkpoints, this
    needs a file system that renames folders atomically.
    """
    if not path_exists(f"{folder}/{name}"):
        attempt = f"{folder}/_attempts/{uuid.uuid4().hex}"
        df.write.parquet(attempt)
        rename(attempt, f"{folder}/{name}")


def write_daily_log(lines: DataFrame, root: str) -> None:
    """Append probe log lines as text, one log folder per site and local day.

    Rows are hash-partitioned by (site, day) so each day's log is written by
    one task, in time order.
    """
    (lines.repartition("site_id", "log_day")
     .sortWithinPartitions("site_id", "log_day", "time")
     .select("site_id", "log_day", "line")
     .write.mode("append").partitionBy("site_id", "log_day").text(root))


def read_daily_log(spark: SparkSession, root: str) -> DataFrame:
    """Read a log written by :func:`write_daily_log` as ``(site_id, log_day, line)``."""
    if not has_files(root):
        return spark.createDataFrame([], "site_id long, log_day date, line string")
    df = (spark.read.option("basePath", root).text(root))
    return df.select(F.col("site_id").cast("long"), F.col("log_day").cast("date"),
                     F.col("value").alias("line"))


def write_measurements(series: DataFrame, root: str) -> None:
    """Store each signal as its own named series: one folder per measurement."""
    (series.select("site_id", "time", "measurement", "value")
     .write.mode("append").partitionBy("measurement").parquet(root))


def read_measurements(spark: SparkSession, root: str) -> DataFrame:
    schema = "site_id long, time timestamp, value double, measurement string"
    return spark.read.schema(schema).parquet(root).select("site_id", "time", "measurement", "value")


def snapshot(src: DataFrame, dst: str) -> None:
    """Write a full copy of a table to a new location ``dst``.

    The copy never replaces anything: writing over an existing ``dst`` fails,
    so an older backup stays until its owner removes it.
    """
    src.write.mode("errorifexists").parquet(dst)
