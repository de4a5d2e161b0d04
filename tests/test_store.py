"""A readings store with its kept totals and latest rows, across landings and failures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.frames import spark_rows
from wattgrid.plans import consumption, ingest, overview
from wattgrid.schema import READINGS_COLUMNS, READINGS_SCHEMA, WIDE_SIGNALS
from wattgrid.sources import maintained
from wattgrid.sources.tables import scan_readings

REPORTS = [consumption.hourly_consumption, consumption.daily_consumption,
           consumption.hourly_consumption_profile, consumption.consumption_long_format,
           consumption.daily_range_consumption, consumption.hourly_phase_profile,
           overview.current_values, overview.latest_row_per_site]


def _start():
    return dt.datetime(2024, 10, 26, 23, 50)


def _polls(spark, rows):
    """Complete polls at minutes after the start, all signals with one value."""
    polls = spark.createDataFrame([(s, _start() + dt.timedelta(minutes=m), float(v)) for s, m, v in rows],
                                  "site_id long, time timestamp, v double")
    return polls.select("site_id", "time", *[F.col("v").alias(c) for c in WIDE_SIGNALS])


def test_reports_of_a_store_equal_those_of_its_rows(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(maintained, "LANDINGS_PER_ERA", 2)
    work = str(tmp_path / "w")
    rows = ingest.update_readings_store(spark, sf001, work=work)
    first = spark_rows(ingest.maintain_hourly_totals(spark, sf001, work=work))
    assert maintained.last_landing(f"{work}/store") == 2
    rows.write.parquet(f"{tmp_path}/plain/readings.parquet")
    assert spark_rows(ingest.maintain_hourly_totals(spark, sf001, work=work)) == first
    for report in REPORTS:
        assert spark_rows(report(spark, f"{work}/store")) == spark_rows(report(spark, f"{tmp_path}/plain"))


def test_late_polls_correct_their_hour_and_replace_no_newer_row(spark, tmp_path):
    store = str(tmp_path / "store")
    ingest.begin_store(spark, spark.createDataFrame([], READINGS_SCHEMA), store)
    for landing in ([(1, 0, 10), (1, 20, 12), (2, 0, 5)], [(1, 10, 11), (1, 30, 15), (3, 0, 1)],
                    [(1, 10, 99), (2, 5, 6)], []):
        ingest.extend_store(spark, _polls(spark, landing), store)
    found = [(r["site_id"], r["time"], r["total_energy_1"], r["delta_time"], r["delta_total_energy_1"])
             for r in scan_readings(spark, store).orderBy("site_id", "time").collect()]
    start, minute = _start(), dt.timedelta(minutes=1)
    # The backlog at minute 10 is differenced against minute 0; rows stored before keep their deltas.
    assert found == [(1, start, 10, None, None), (1, start + 10 * minute, 11, 600, 1),
                     (1, start + 20 * minute, 12, 1200, 2), (1, start + 30 * minute, 15, 600, 3),
                     (2, start, 5, None, None), (2, start + 5 * minute, 6, 300, 1), (3, start, 1, None, None)]
    latest = overview.latest_row_per_site(spark, store).orderBy("site_id").collect()
    assert [r["total_energy_1"] for r in latest] == [15, 6, 1]
    totals = maintained.stored_totals(spark, store).where("site_id = 1").orderBy("date", "hour").collect()
    assert [(r["hour"], r["rows"], r["min_l1_energy_2"], r["max_l1_energy_2"]) for r in totals] == [
        (1, 1, 10, 10), (2, 3, 11, 15)]


@pytest.mark.parametrize("step", ["append_readings", "follow"])
def test_a_landing_that_failed_is_finished_by_the_next(spark, tmp_path, monkeypatch, step):
    store = str(tmp_path / "store")
    ingest.begin_store(spark, spark.createDataFrame([], READINGS_SCHEMA), store)

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(ingest, step, fail)
        with pytest.raises(OSError, match="made up"):
            ingest.extend_store(spark, _polls(spark, [(1, 0, 1), (1, 5, 2)]), store)
    ingest.extend_store(spark, _polls(spark, [(1, 5, 2), (1, 10, 4)]), store)
    rows = scan_readings(spark, store).orderBy("time").collect()
    assert [r["delta_total_energy_1"] for r in rows] == [None, 1, 2]
    assert maintained.stored_totals(spark, store).agg(F.sum("rows")).first()[0] == 3


def test_rows_that_share_the_latest_time(spark, tmp_path):
    store, start = str(tmp_path / "store"), _start()
    old = spark.createDataFrame([(1, start, 5.0, 1.0), (1, start, 4.0, 9.0), (1, start, None, 9.5)],
                                "site_id long, time timestamp, total_energy_1 double, total_energy_2 double")
    ingest.begin_store(spark, old.select(*[c if c in old.columns else F.lit(None).cast("double").alias(c)
                                           for c in READINGS_COLUMNS]), store)
    assert overview.latest_row_per_site(spark, store).first()["total_energy_2"] == 1.0
    ingest.extend_store(spark, _polls(spark, [(1, 10, 20)]), store)
    newest = overview.latest_row_per_site(spark, store).first()
    # Each counter is differenced against its highest value at the time before.
    assert (newest["delta_total_energy_1"], newest["delta_total_energy_2"]) == (15.0, 10.5)
