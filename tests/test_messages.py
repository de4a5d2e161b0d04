"""Streams of probe messages against DuckDB, whole and in several files."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tests.frames import assert_same, duck
from wattgrid.streaming import messages

JOBS = [(messages.land_messages_once, messages.LAND_MESSAGES_ONCE_SQL),
        (messages.pair_probe_readings, messages.PAIR_PROBE_READINGS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS)
def test_whole_table(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    want = duck(tables, sql)
    assert len(want)
    assert_same(job(spark, tables), want)


@pytest.mark.parametrize("job,sql", JOBS)
def test_files_that_arrive_one_by_one(spark, sf001, tmp_path, job, sql):
    for table, order, parts in (("sensor_messages", "received_at", 5), ("probe_dumps", "time", 2)):
        rows = pq.read_table(f"{sf001}/{table}.parquet").sort_by(order)
        folder = tmp_path / "tables" / f"{table}.parquet"
        folder.mkdir(parents=True)
        step = -(-rows.num_rows // parts)
        for i in range(parts):
            pq.write_table(rows.slice(i * step, step), folder / f"part-{i}.parquet")
    got = job(spark, str(tmp_path / "tables"), work=str(tmp_path / "work"), max_files=1)
    assert_same(got, duck(sf001, sql))


def test_redelivery_in_a_later_file_is_left_out(spark, tmp_path):
    schema = "site_id long, time timestamp, topic string, payload double, received_at timestamp"
    sent = dt.datetime(2024, 1, 1, 12)
    folder = tmp_path / "tables" / "sensor_messages.parquet"
    for minutes, topic, payload in ((1, "ab", 20.0), (2, "AB", 20.0), (3, "AB", None), (4, "ab", None)):
        row = (1, sent, topic, payload, sent + dt.timedelta(minutes=minutes))
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(str(folder))
        got = messages.land_messages_once(spark, str(tmp_path / "tables"), work=str(tmp_path / "w"))
    assert sorted(got.collect(), key=str) == [(1, sent, "AB", 20.0), (1, sent, "AB", None)]
