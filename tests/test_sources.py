"""Sources and sinks: write to a fresh folder, read back, compare."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.frames import spark_rows
from wattgrid.sources.probe_files import scan_new_dumps, scan_probe_dumps
from wattgrid.sources.sinks import (
    append_readings,
    read_appended_readings,
    read_daily_log,
    read_measurements,
    snapshot,
    write_daily_log,
    write_measurements,
)

UTC = dt.timezone.utc


def test_dump_archive_scan(spark, tmp_path):
    root = tmp_path / "archive"
    # Made-up dump files, including an empty and a one-line dump.
    files = {
        "7/20241027013000/28-0a1b2c3d4e5f/w1_slave": "aa : crc=aa YES\naa t=21500\n",
        "7/20241027013000/10-ffeeddccbbaa/w1_slave": "",
        "8/20241101000000/28-0a1b2c3d4e5f/w1_slave": "one line only",
        "8/20241101000000/28-0a1b2c3d4e5f/notes.txt": "not a dump",
    }
    for rel, text in files.items():
        path = root / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    got = sorted((r.site_id, r.time, r.device_id, r.raw)
                 for r in scan_probe_dumps(spark, str(root)).collect())
    assert got == [
        (7, dt.datetime(2024, 10, 27, 1, 30), "10-ffeeddccbbaa", ""),
        (7, dt.datetime(2024, 10, 27, 1, 30), "28-0a1b2c3d4e5f", "aa : crc=aa YES\naa t=21500\n"),
        (8, dt.datetime(2024, 11, 1, 0, 0), "28-0a1b2c3d4e5f", "one line only"),
    ]


def test_growing_archive_opens_only_new_files(spark, tmp_path):
    root, table = tmp_path / "archive", str(tmp_path / "dumps")
    root.mkdir()
    assert scan_new_dumps(spark, str(root), table).count() == 0

    def arrives(name, text):
        path = root / name / "w1_slave"
        path.parent.mkdir(parents=True)
        path.write_text(text)
        return path

    # Made-up dump files.
    old = arrives("7/20241101000000/28-0a", "first")
    arrives("7/20241101000000/28-0b", "")
    assert scan_new_dumps(spark, str(root), table).count() == 2
    old.write_text("changed after it was read")
    arrives("7/20241027000000/28-0a", "late")
    arrives("7/20241101000000/28-0c", "same poll")
    for _ in range(2):
        found = scan_new_dumps(spark, str(root), table).select("device_id", "raw", "scan").collect()
        assert sorted(map(tuple, found)) == [("28-0a", "first", 1), ("28-0a", "late", 2), ("28-0b", "", 1),
                                             ("28-0c", "same poll", 2)]
    assert len([name for name in os.listdir(table) if name.startswith("scan=")]) == 2


def test_readings_append_round_trip(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    target = str(tmp_path / "store")
    cut = F.lit(dt.datetime(2024, 11, 1, tzinfo=UTC)).cast("timestamp")
    first, second = readings.filter(F.col("time") < cut), readings.filter(F.col("time") >= cut)
    append_readings(first, target)
    append_readings(second, target)
    assert spark_rows(read_appended_readings(spark, target)) == spark_rows(readings)
    days = {p.split("=")[1] for p in os.listdir(target) if p.startswith("day=")}
    assert len(days) > 1


def test_daily_log_round_trip(spark, tmp_path):
    t = dt.datetime(2024, 10, 26, 22, 30, tzinfo=UTC)
    lines = spark.createDataFrame(
        [(1, dt.date(2024, 10, 27), "2024-10-27--00-30-00  28-aa  1.00", t),
         (1, dt.date(2024, 10, 27), "2024-10-27--00-31-00  28-aa  ", t),
         (2, dt.date(2024, 10, 26), "2024-10-26--23-59-59  28-bb  -0.50", t)],
        "site_id long, log_day date, line string, time timestamp")
    root = str(tmp_path / "log")
    write_daily_log(lines, root)
    assert spark_rows(read_daily_log(spark, root)) == spark_rows(lines.drop("time"))
    assert sorted(os.listdir(os.path.join(root, "site_id=1"))) == ["log_day=2024-10-27"]


def test_series_folders_and_snapshot(spark, tmp_path):
    t = dt.datetime(2024, 10, 1, tzinfo=UTC)
    series = spark.createDataFrame(
        [(1, t, "flow_temp", 40.0), (1, t, "voltage", 230.5), (2, t, "flow_temp", 41.0)],
        "site_id long, time timestamp, measurement string, value double")
    root = str(tmp_path / "series")
    write_measurements(series, root)
    assert sorted(p for p in os.listdir(root) if p.startswith("measurement=")) == [
        "measurement=flow_temp", "measurement=voltage"]
    assert spark_rows(read_measurements(spark, root)) == spark_rows(series)
    copy = str(tmp_path / "copy")
    snapshot(series, copy)
    assert spark_rows(spark.read.parquet(copy)) == spark_rows(series)
    with pytest.raises(Exception):
        snapshot(series.filter(F.col("site_id") == 1), copy)
    assert spark.read.parquet(copy).count() == 3


def test_dump_archive_scan_tolerates_stray_files(spark, tmp_path):
    root = tmp_path / "archive"
    good = root / "7" / "20241027013000" / "28-aa" / "w1_slave"
    stray = root / "misc" / "w1_slave"
    for path, text in ((good, "a\nb t=1\n"), (stray, "x")):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    got = {(r.site_id, r.device_id) for r in scan_probe_dumps(spark, str(root)).collect()}
    assert (7, "28-aa") in got and len(got) == 2
