"""Archives of 1-Wire probe dumps as files.

An archive stores one ``w1_slave`` file per poll and probe under
``<root>/<site_id>/<poll time yyyyMMddHHmmss>/<device_id>/w1_slave``, the
layout the probes' kernel folders use below the site and poll levels.
Millions of such small files are slow to read again, so scans of a growing archive keep
what they have read in one table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.session import child_names, new_work_dir, qualified
from wattgrid.sources.sinks import publish

DUMP_FILE = "w1_slave"
#: Dumps in one file of the table that scans of a growing archive keep.
DUMPS_PER_FILE = 500_000
DUMP_TABLE = "site_id long, time timestamp, device_id string, raw string, path string, scan int"


def _listed(root: str):
    """Executor-side step from folders to what lies in them; dump files pass through."""
    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = pafs.FileSystem.from_uri(root)
        for batch in batches:
            for path in batch["path"]:
                if path.endswith(f"/{DUMP_FILE}"):
                    yield pd.DataFrame({"path": [path]})
                else:
                    below = files.get_file_info(pafs.FileSelector(path))
                    yield pd.DataFrame({"path": [
                        i.path for i in below
                        if i.type == pafs.FileType.Directory or i.base_name == DUMP_FILE]},
                        dtype="object")
    return step


def _read(root: str):
    """Executor-side reading of every dump file at or below the given paths."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = pafs.FileSystem.from_uri(root)
        for batch in batches:
            for path in batch["path"]:
                found = [path]
                if not path.endswith(f"/{DUMP_FILE}"):
                    below = files.get_file_info(pafs.FileSelector(path, recursive=True))
                    found = [i.path for i in below
                             if i.type == pafs.FileType.File and i.base_name == DUMP_FILE]
                texts = []
                for name in found:
                    with files.open_input_stream(name) as dump:
                        texts.append(dump.read().decode("utf-8", "replace"))
                yield pd.DataFrame({"path": found, "raw": texts}, dtype="object")
    return read


def scan_probe_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Every ``w1_slave`` file under ``root``: site, poll time and device id from
    the path, the whole file as ``raw`` ('' for an empty file).

    Path parts that do not parse give NULL ids rather than failing the scan. The archive
    is listed level by level on the executors (sites, then their polls), and each task
    reads the files of its share of polls. Neither the driver nor a task holds a whole
    site's file list. Spark's own file sources would list everything on the driver and
    skip empty files.
    """
    paths = _paths(spark, root, ("sites", "polls"))
    return paths.mapInPandas(_read(qualified(root)), "path string, raw string").select(
        *_from_path(), "raw")


def _paths(spark: SparkSession, root: str, levels: Sequence[str]) -> DataFrame:
    """What lies the given number of levels below ``root``, listed on the executors."""
    uri = qualified(root)
    _, base = pafs.FileSystem.from_uri(uri)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = spark.createDataFrame([(base,)], "path string")
    for _ in levels:
        paths = paths.mapInPandas(_listed(uri), "path string").repartition(tasks, "path")
    return paths


def _from_path() -> list[Column]:
    parts = F.split("path", "/")
    return [F.element_at(parts, -4).try_cast("long").alias("site_id"),
            F.try_to_timestamp(F.element_at(parts, -3), F.lit("yyyyMMddHHmmss")).alias("time"),
            F.element_at(parts, -2).alias("device_id")]


def scan_new_dumps(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Add the ``w1_slave`` files under ``root`` that no earlier scan has read to ``table``.

    The table has the columns of :func:`scan_probe_dumps`, the file's ``path`` below
    ``root`` and the number of the ``scan`` that read it. Its paths are the record of what
    has been read: the archive is listed, and only files without a record are opened, old
    polls that arrive late included. Each scan is published as one folder of few files or
    not at all, so a scan that failed is simply repeated. Returns the whole table.
    """
    work, base = new_work_dir(spark, "dump-scan"), pafs.FileSystem.from_uri(qualified(root))[1]
    below = F.substring("path", len(base.rstrip("/")) + 2, 1 << 20)
    found = _paths(spark, root, ("sites", "polls", "devices", "files")).where(
        F.col("path").endswith(f"/{DUMP_FILE}"))
    scans = [int(name.removeprefix("scan=")) for name in child_names(table) if name.startswith("scan=")]
    if scans:
        found = found.withColumn("_path", below).join(
            spark.read.parquet(table).select(F.col("path").alias("_path")), "_path", "left_anti")
    found.select("path").write.parquet(f"{work}/new")
    new = spark.read.schema("path string").parquet(f"{work}/new")
    count = new.count()
    if count:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        read = new.repartition(tasks).mapInPandas(_read(qualified(root)), "path string, raw string")
        publish(read.select(*_from_path(), "raw", below.alias("path"))
                .repartition(math.ceil(count / DUMPS_PER_FILE)), table, f"scan={max(scans, default=0) + 1}")
    elif not scans:
        return spark.createDataFrame([], DUMP_TABLE)
    return spark.read.schema(DUMP_TABLE).parquet(table)
