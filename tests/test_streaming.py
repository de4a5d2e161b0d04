"""Streaming jobs equal their batch counterparts across file boundaries and restarts."""

import datetime as dt
import os
import time
import uuid

import pyarrow.parquet as pq
import pytest

from tests.frames import spark_rows
from wattgrid.plans import decoding, overview
from wattgrid.streaming import jobs
from wattgrid.streaming.runner import changelog_writer, latest_versions

TABLES = ["readings", "buffer_frames", "frame_fields", "sensor_messages", "topic_rules",
          "measurements", "probe_dumps"]


def _split(src: str, dst: str, table: str, parts: int, upto: int | None = None):
    """Copy a table as ``parts`` time-ordered files inside ``dst/<table>.parquet/``.

    They are dated a second apart, since a file stream takes files of equal date in any order.
    """
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    if "time" in data.column_names:
        data = data.sort_by("time")
    folder = os.path.join(dst, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    step, now = -(-data.num_rows // parts), time.time()
    for i in range(parts if upto is None else upto):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (now + i, now + i))


@pytest.fixture()
def landing(tmp_path, sf001):
    dst = str(tmp_path / "tables")
    for t in ("frame_fields", "topic_rules"):
        _split(sf001, dst, t, 1)
    return dst


def test_current_values_across_files_and_restart(spark, sf001, landing, tmp_path):
    work = str(tmp_path / f"run-{uuid.uuid4().hex}")
    _split(sf001, landing, "readings", 4, upto=2)
    jobs.live_current_values(spark, landing, work=work, max_files=1)
    _split(sf001, landing, "readings", 4)
    got = jobs.live_current_values(spark, landing, work=work, max_files=1)
    assert spark_rows(got) == spark_rows(overview.current_values(spark, sf001))


def test_register_decode_across_files(spark, sf001, landing, tmp_path):
    _split(sf001, landing, "buffer_frames", 3)
    got = jobs.stream_register_decode(spark, landing, work=str(tmp_path / "w"), max_files=1)
    want = decoding.decode_buffer_fields(spark, sf001).filter("value IS NOT NULL")
    assert spark_rows(got) == spark_rows(want)


def test_route_messages_restart_repeats_nothing(spark, sf001, landing, tmp_path):
    work = str(tmp_path / "w")
    _split(sf001, landing, "sensor_messages", 3, upto=1)
    jobs.stream_route_messages(spark, landing, work=work, max_files=1)
    _split(sf001, landing, "sensor_messages", 3)
    got = jobs.stream_route_messages(spark, landing, work=work, max_files=1)
    want = decoding.route_messages(spark, sf001).filter("value IS NOT NULL").select(
        "site_id", "time", "measurement", "value")
    assert spark_rows(got) == spark_rows(want)


def test_row_deltas_state_passes_late_rows(spark, tmp_path):
    folder = tmp_path / "tables" / "readings.parquet"
    folder.mkdir(parents=True)
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def batch(name, rows):
        df = spark.createDataFrame(rows, "site_id long, time timestamp, total_energy_1 double, "
                                         "total_energy_2 double")
        df.coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "stage" / name))
        src = next(p for p in os.listdir(tmp_path / "stage" / name) if p.endswith(".parquet"))
        os.replace(tmp_path / "stage" / name / src, folder / f"{name}.parquet")

    minute = dt.timedelta(minutes=1)
    batch("a", [(1, t0, 10.0, 1.0), (1, t0 + 2 * minute, 12.0, None)])
    work = str(tmp_path / "work")
    jobs.stream_row_deltas(spark, str(tmp_path / "tables"), work=work, max_files=1)
    batch("b", [(1, t0 + minute, 11.0, 1.0), (1, t0 + 3 * minute, 15.0, 2.0),
                (1, t0 + 3 * minute, 15.0, 2.0)])
    got = jobs.stream_row_deltas(spark, str(tmp_path / "tables"), work=work, max_files=1)
    rows = sorted(((r.time, r.delta_time, r.delta_total_energy_1, r.delta_total_energy_2)
                   for r in got.collect()), key=lambda r: (r[0], r[1] is not None))
    assert rows == [
        (t0.replace(tzinfo=None), None, None, None),
        ((t0 + minute).replace(tzinfo=None), None, None, None),
        ((t0 + 2 * minute).replace(tzinfo=None), 120.0, 2.0, None),
        ((t0 + 3 * minute).replace(tzinfo=None), None, None, None),
        ((t0 + 3 * minute).replace(tzinfo=None), 60.0, 3.0, None),
    ]


def test_row_deltas_log_only_sites_that_moved_on(spark):
    t0 = dt.datetime(2024, 1, 1)
    hour = dt.timedelta(hours=1)
    state = spark.createDataFrame([(s, t0, 1.0, 1.0) for s in (1, 2, 3)], jobs.STATE)
    rows = spark.createDataFrame([(1, t0 + hour, 3.0, 1.0), (2, t0 - hour, 0.0, 0.0),
                                  (4, t0, 5.0, 5.0)], jobs.STATE)
    deltas, after = jobs.deltas_after(rows, state)
    assert spark_rows(after) == [(1, t0 + hour, 3.0, 1.0), (4, t0, 5.0, 5.0)]
    assert sorted((r.site_id, r.delta_time) for r in deltas.collect()) == [
        (1, 3600.0), (2, None), (4, None)]


def test_changelog_as_a_replayed_batch_found_it(spark, tmp_path):
    sink = str(tmp_path / "log")
    write = changelog_writer(sink, ["site"], per_era=2)
    for batch, value in enumerate("abcd"):
        write(spark.createDataFrame([(1, value)], "site long, value string"), batch)
    for before, value in ((1, "a"), (2, "b"), (3, "c"), (4, "d")):
        found = latest_versions(spark, sink, ["site"], per_era=2, before=before)
        assert spark_rows(found) == [(1, value)]


def test_assemble_polls_equals_long_to_wide(spark, sf001, landing, tmp_path):
    _split(sf001, landing, "measurements", 3)
    got = jobs.stream_assemble_polls(spark, landing, work=str(tmp_path / "w"), max_files=1)
    assert spark_rows(got) == spark_rows(decoding.long_to_wide(spark, sf001))


def test_daily_extremes_whole_table(spark, sf001, landing, tmp_path):
    _split(sf001, landing, "readings", 1)
    got = jobs.live_daily_extremes(spark, landing, work=str(tmp_path / "w"))
    assert spark_rows(got) == spark_rows(overview.daily_extremes(spark, sf001))


def test_probe_log_across_files(spark, sf001, landing, tmp_path):
    _split(sf001, landing, "probe_dumps", 3)
    got = jobs.stream_probe_log(spark, landing, work=str(tmp_path / "w"), max_files=1)
    want = decoding.probe_log_lines(spark, sf001, root=str(tmp_path / "batch-log"))
    assert spark_rows(got) == spark_rows(want)


def test_ingest_polls_stream_equals_batch(spark, sf001, landing, tmp_path):
    from wattgrid.plans import ingest

    for t in ("registers", "sensors", "readings"):
        _split(sf001, landing, t, 1)
    _split(sf001, landing, "register_frames", 2)
    _split(sf001, landing, "probe_dumps", 2)
    got = jobs.stream_ingest_polls(spark, landing, work=str(tmp_path / "w"))
    want = ingest.ingest_polls(spark, sf001, target=str(tmp_path / "batch"))
    assert spark_rows(got) == spark_rows(want)


def test_ingest_polls_resumes_without_repeats(spark, sf001, landing, tmp_path):
    from wattgrid.plans import ingest

    for t in ("registers", "sensors", "readings"):
        _split(sf001, landing, t, 1)
    _split(sf001, landing, "register_frames", 3, upto=1)
    _split(sf001, landing, "probe_dumps", 3, upto=1)
    work = str(tmp_path / "w")
    jobs.stream_ingest_polls(spark, landing, work=work)
    _split(sf001, landing, "register_frames", 3)
    _split(sf001, landing, "probe_dumps", 3)
    got = spark_rows(jobs.stream_ingest_polls(spark, landing, work=work))
    want = ingest.ingest_polls(spark, sf001, target=str(tmp_path / "batch"))
    assert got == spark_rows(want)
    assert spark_rows(jobs.stream_ingest_polls(spark, landing, work=work)) == got


def test_assembled_polls_resume_without_repeats(spark, sf001, landing, tmp_path):
    work = str(tmp_path / "w")
    _split(sf001, landing, "measurements", 3, upto=1)
    jobs.stream_assemble_polls(spark, landing, work=work)
    _split(sf001, landing, "measurements", 3)
    for _ in range(2):
        got = jobs.stream_assemble_polls(spark, landing, work=work)
        assert spark_rows(got) == spark_rows(decoding.long_to_wide(spark, sf001))


def test_changelog_eras_carry_every_key_on(spark, tmp_path):
    sink = str(tmp_path / "log")
    write = changelog_writer(sink, ["site"], per_era=2)
    for batch, rows in enumerate([[(1, "a"), (2, "a")], [(1, "b")], [(3, "c")], [(3, "d")]]):
        df = spark.createDataFrame(rows, "site long, value string")
        write(df, batch)
        write(df, batch)
    assert spark_rows(latest_versions(spark, sink, ["site"], per_era=2)) == [
        (1, "b"), (2, "a"), (3, "d")]


def test_daily_extremes_and_probe_log_resume(spark, sf001, landing, tmp_path):
    _split(sf001, landing, "readings", 3, upto=1)
    _split(sf001, landing, "probe_dumps", 3, upto=1)
    ext, log = str(tmp_path / "ext"), str(tmp_path / "log")
    jobs.live_daily_extremes(spark, landing, work=ext)
    jobs.stream_probe_log(spark, landing, work=log)
    _split(sf001, landing, "readings", 3)
    _split(sf001, landing, "probe_dumps", 3)
    got_ext = jobs.live_daily_extremes(spark, landing, work=ext)
    got_log = jobs.stream_probe_log(spark, landing, work=log)
    assert spark_rows(got_ext) == spark_rows(overview.daily_extremes(spark, sf001))
    want_log = decoding.probe_log_lines(spark, sf001, root=str(tmp_path / "batch-log"))
    assert spark_rows(got_log) == spark_rows(want_log)


def test_current_values_ignore_late_rows(spark, sf001, tmp_path):
    data = pq.read_table(os.path.join(sf001, "readings.parquet")).sort_by(
        [("time", "descending")])
    folder = tmp_path / "tables" / "readings.parquet"
    folder.mkdir(parents=True)
    step = -(-data.num_rows // 4)
    for i in range(4):
        pq.write_table(data.slice(i * step, step), str(folder / f"part-{i:03d}.parquet"))
    got = jobs.live_current_values(spark, str(tmp_path / "tables"), work=str(tmp_path / "w"),
                                   max_files=1)
    assert spark_rows(got) == spark_rows(overview.current_values(spark, sf001))


def test_ingest_polls_from_uneven_files(spark, sf001, landing, tmp_path):
    from wattgrid.plans import ingest

    for t in ("registers", "sensors", "readings"):
        _split(sf001, landing, t, 1)
    _split(sf001, landing, "register_frames", 6)
    _split(sf001, landing, "probe_dumps", 2)
    got = jobs.stream_ingest_polls(spark, landing, work=str(tmp_path / "w"), max_files=1)
    want = ingest.ingest_polls(spark, sf001, target=str(tmp_path / "batch"))
    assert spark_rows(got) == spark_rows(want)
