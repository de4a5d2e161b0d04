"""The common time grid, recovered polls and voltage summaries."""

import datetime as dt

import pytest

from tests.frames import duck
from wattgrid.operators.alignment import at_instants
from wattgrid.plans import ingest, reports


def test_values_lie_on_the_line_between_readings(spark):
    # Made up for the test: (minutes after ten, power, energy).
    start = dt.datetime(2024, 11, 1, 10)
    rows = [(10, None, 100.0), (20, 5.0, 101.0), (20, 4.0, None), (30, 7.0, None), (80, None, 107.0),
            (141, None, 200.0), (150, None, 209.0), (150, None, 208.0), (400, None, None)]
    frame = spark.createDataFrame([(1, start + dt.timedelta(minutes=m), *v) for m, *v in rows],
                                  "site_id long, time timestamp, power double, energy double")
    found = {(r["time"] - start).seconds // 60: (r["power"], r["energy"])
             for r in at_instants(frame, ["power", "energy"]).collect()}
    assert found == {15: (None, 100.5), 30: (7.0, 102.0), 45: (None, 103.5), 60: (None, 105.0),
                     75: (None, 106.5), 150: (None, 209.0)}
    assert at_instants(frame.limit(0), ["power"]).count() == 0


def test_recovered_polls_are_new_and_appended(spark, data_root, tmp_path):
    tables, target = f"{data_root}/sf0.01", str(tmp_path / "store")
    recovered = ingest.recover_dropped_polls(spark, tables, target)
    polls = {(r[0], r[1]) for r in recovered.select("site_id", "time").collect()}
    complete = {(r[0], r[1]) for r in ingest.landed_poll_check(spark, tables).where("complete")
                .select("site_id", "time").collect()}
    assert polls and not polls & complete
    assert spark.read.parquet(target).count() == len(polls)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_voltage_quantiles_keep_their_rank_in_months_and_in_all_time(spark, data_root, tmp_path, folder):
    tables, work = f"{data_root}/{folder}", str(tmp_path / "voltages")
    monthly = reports.voltage_report(spark, tables, work).toPandas()
    whole = reports.voltage_quantiles(spark.read.parquet(f"{work}/voltages")).toPandas()
    values = duck(tables, f"""
        SELECT site_id, CAST(date_trunc('month', timezone('Europe/Berlin', time)) AS DATE) AS month,
               signal, value
        FROM (UNPIVOT (SELECT site_id, time, {", ".join(reports.VOLTAGES)} FROM readings)
              ON {", ".join(reports.VOLTAGES)} INTO NAME signal VALUE value)""")
    values["month"] = values["month"].dt.date
    for report, keys in ((monthly, ["site_id", "month", "signal"]), (whole, ["site_id", "signal"])):
        groups = {k: g["value"] for k, g in values.groupby(keys)}
        assert len(report) == len(groups) > 0
        for row in report.to_dict("records"):
            group = groups[tuple(row[k] for k in keys)]
            assert (row["readings"], row["lowest"], row["highest"]) == (
                len(group), group.min(), group.max())
            for name, share in (("p05", 0.05), ("median", 0.5), ("p95", 0.95)):
                assert (group == row[name]).any()
                assert (group < row[name]).mean() <= share + 0.01
                assert (group <= row[name]).mean() >= share - 0.01
