"""Replaced meters, heating cycles and nearest values; the readings are made up for the tests."""

import datetime as dt

from wattgrid.plans import analysis, consumption, quality
from wattgrid.schema import READINGS_SCHEMA


def at(clock, day=4):
    hour, minute, second = (int(p) for p in f"{clock}:0".split(":")[:3])
    return dt.datetime(2024, 11, day, hour, minute, second)


def store(spark, folder, rows):
    empty = {f.name: None for f in READINGS_SCHEMA} | {"site_id": 1}
    spark.createDataFrame([empty | r for r in rows], READINGS_SCHEMA).write.parquet(
        f"{folder}/readings.parquet")
    return str(folder)


def test_a_replaced_meter_continues_its_counter(spark, tmp_path):
    tables = store(spark, tmp_path, [
        {"time": at(t), "total_energy_1": e}
        for t, e in (("8:50", 100.0), ("9:20", 101.0), ("9:50", 0.4), ("10:10", 0.9))])
    spark.createDataFrame([(1, 1, at("9:30"))] * 2 + [(2, 1, at("9:00"))],
                          "site_id long, meter_id int, replaced_at timestamp").write.parquet(
        f"{tables}/meter_replacements.parquet")
    got = consumption.consumption_between_resets(spark, tables).orderBy("hour").collect()
    assert [(r.hour, r.heat_pump and round(r.heat_pump, 6), r.household) for r in got] == [
        (9, None, None), (10, 1.4, None), (11, 0.5, None)]


def test_heating_cycles_run_on_over_midnight(spark, tmp_path):
    warm = [(at("10:00"), 44.0, 1.0), (at("10:05"), 44.5, 2.0), (at("10:07"), 85.0, 2.5),
            (at("10:10"), 48.0, 4.0), (at("10:10"), 47.0, 3.0), (at("10:15"), 47.9, 5.0),
            (at("23:50"), 40.0, 6.0), (at("23:55"), 41.5, 7.0), (at("0:00", 5), 43.0, None),
            (at("0:05", 5), 43.2, 8.0)]
    tables = store(spark, tmp_path, [{"time": t, "hot_water_temp": w, "total_energy_1": e}
                                     for t, w, e in warm])
    got = analysis.hot_water_cycles(spark, tables).orderBy("started_at").collect()
    assert [tuple(r)[1:] for r in got] == [
        (at("10:05"), at("10:10"), 44.5, 48.0, 2.0),
        (at("23:50"), at("0:00", 5), 40.0, 43.0, None)]


def test_messages_meet_the_nearest_stored_value(spark, tmp_path):
    tables = store(spark, tmp_path, [{"time": at(t), "flow_temp": v} for t, v in (
        ("10:00:00", 30.0), ("10:01:00", 31.0), ("10:01:00", 32.0), ("10:02:00", None))])
    sent = [(1, at(t), at(t), "A", v) for t, v in (
        ("10:00:30", 30.5), ("10:00:30", 30.5), ("10:02:00", 35.0), ("10:02:01", 1.0),
        ("9:59:00", 30.0), ("10:00:00", None))]
    spark.createDataFrame(sent, "site_id long, time timestamp, received_at timestamp, "
                                "topic string, payload double").write.parquet(
        f"{tables}/sensor_messages.parquet")
    spark.createDataFrame([("A", "flow_temp"), ("A", "flow_temp_raw")],
                          "topic string, measurement string").write.parquet(
        f"{tables}/topic_rules.parquet")
    got = [tuple(r) for r in quality.compare_probe_paths(spark, tables).collect()]
    assert got == [(1, "flow_temp", 4, 3, 3.5 / 3, 3.0)]
