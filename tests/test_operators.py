"""Operators on small hand-built series, with brute-force pandas references."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattgrid.operators.counters import (
    bucket_open,
    consumption_definitions,
    open_to_open,
    regular_intervals,
    row_deltas,
)
from wattgrid.operators.ingest import deltas_against
from wattgrid.operators.series import latest_values, temperature_drift
from wattgrid.operators.stats import linear_fit, with_fitted
from wattgrid.plans.ingest import null_short_intervals

UTC = dt.timezone.utc


def _utc(y, mo, d, h, mi=0, s=0):
    return dt.datetime(y, mo, d, h, mi, s, tzinfo=UTC)


def test_four_consumption_definitions(spark):
    # 10:00 local in winter is 09:00 UTC; a reading every 30 minutes.
    start = _utc(2024, 1, 10, 9)
    values = [100, 101, 103, 106, 110, 115]
    rows = [(1, start + dt.timedelta(minutes=30 * i), float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "site_id long, time timestamp, total_energy_1 double")
    got = consumption_definitions(df).orderBy("hour").collect()
    assert [r.hour for r in got] == [10, 11, 12]
    assert [r.range_kwh for r in got] == [1, 3, 5]
    assert [r.close_to_close_kwh for r in got] == [None, 5, 9]
    assert [r.open_to_open_kwh for r in got] == [3, 7, None]
    assert [r.row_delta_kwh for r in got] == [1, 5, 9]


def test_regular_interval_bounds(spark):
    df = spark.createDataFrame([(g,) for g in (3595.0, 3596.0, 3604.0, 3605.0)], "gap double")
    assert [r.gap for r in regular_intervals(df).orderBy("gap").collect()] == [3596.0, 3604.0]


def _hourly(spark, start, hours, col="l1_energy_2"):
    rows = [(1, start + dt.timedelta(hours=i), float(10 * i)) for i in range(hours)]
    return spark.createDataFrame(rows, f"site_id long, time timestamp, {col} double")


def test_spring_clock_change_drops_the_skipped_hour(spark):
    # 2024-03-31: local 02:00 does not exist; UTC 01:00 is local 03:00.
    df = _hourly(spark, _utc(2024, 3, 30, 22), 6)
    pairs = regular_intervals(open_to_open(bucket_open(df, ["l1_energy_2"]), ["l1_energy_2"]))
    hours = sorted(r.hour for r in pairs.collect())
    assert hours == [0, 3, 4, 23]


def test_autumn_clock_change_merges_the_repeated_hour(spark):
    # 2024-10-27: local 02:00 occurs twice (UTC 00:00 and 01:00).
    df = _hourly(spark, _utc(2024, 10, 26, 22), 6)
    pairs = open_to_open(bucket_open(df, ["l1_energy_2"]), ["l1_energy_2"])
    by_hour = {r.hour: r.l1_energy_2 for r in pairs.collect()}
    assert by_hour[2] == 20.0
    assert by_hour[1] == 10.0


def test_day_of_month_buckets(spark):
    rows = [(1, _utc(2024, 1, 5, 9), 1.0), (1, _utc(2024, 2, 5, 9), 2.0)]
    df = spark.createDataFrame(rows, "site_id long, time timestamp, l1_energy_2 double")
    assert bucket_open(df, ["l1_energy_2"]).count() == 2
    assert bucket_open(df, ["l1_energy_2"], day_key="dom").count() == 1


def test_linear_fit_example_and_degenerate_groups(spark):
    rows = [("a", 0.0, 10.0), ("a", 5.0, 8.0), ("a", 10.0, 3.0), ("b", 1.0, 2.0),
            ("c", 2.0, 1.0), ("c", 2.0, 3.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    fit = {r.g: r for r in linear_fit(df, "x", "y", ["g"]).collect()}
    assert round(fit["a"].correlation, 6) == -0.970725
    assert round(fit["a"].slope, 6) == -0.7 and round(fit["a"].intercept, 6) == 10.5
    assert round(fit["a"].r2, 6) == 0.942308
    assert fit["b"].correlation is None and fit["b"].slope is None
    assert fit["c"].correlation is None and fit["c"].slope is None
    fitted = with_fitted(df.filter("g = 'a'"), "x", "y", ["g"]).collect()
    assert abs(sum(r.residual for r in fitted)) < 1e-9


def test_latest_values_keep_nulls_and_rank_ties(spark):
    t = _utc(2024, 1, 1, 0)
    rows = [(1, t, 5.0, 1.0, 20.0), (1, t + dt.timedelta(minutes=1), None, 2.0, None),
            (2, t, 1.0, None, 7.0), (2, t, 2.0, 3.0, 8.0)]
    df = spark.createDataFrame(
        rows, "site_id long, time timestamp, total_energy_1 double, total_energy_2 double, "
              "outdoor_temp double")
    got = {r.site_id: r for r in latest_values(df, ["time", "outdoor_temp"]).collect()}
    assert got[1].outdoor_temp is None
    assert got[2].outdoor_temp == 8.0


def _random_series(n_sites=3, n=700, seed=3):
    rnd = random.Random(seed)
    rows = []
    for site in range(n_sites):
        t = _utc(2024, 10, 1, 0)
        for _ in range(n):
            t += dt.timedelta(seconds=rnd.choice([0, 30, 60, 60, 60, 600, 4000]))
            y = None if rnd.random() < 0.05 else round(rnd.uniform(40, 60), 3)
            e = None if rnd.random() < 0.05 else float(rnd.randrange(1000))
            rows.append((site, t, y, e, e))
    return rows


def test_row_deltas_match_pandas_shift(spark):
    rows = _random_series()
    df = spark.createDataFrame(rows, "site_id long, time timestamp, hot_water_temp double, "
                                     "total_energy_1 double, total_energy_2 double")
    got = row_deltas(df, ["total_energy_1"], chunk_seconds=900).toPandas()
    pdf = pd.DataFrame(rows, columns=["site_id", "time", "y", "total_energy_1", "e2"])
    pdf = pdf.sort_values(["site_id", "time", "total_energy_1"], na_position="first")
    pdf["want"] = pdf.groupby("site_id")["total_energy_1"].diff()
    merged = got.sort_values(["site_id", "time", "total_energy_1"], na_position="first")
    assert len(merged) == len(pdf)
    a = merged["delta_total_energy_1"].to_numpy()
    b = pdf["want"].to_numpy()
    assert ((a == b) | (pd.isna(a) & pd.isna(b))).all()
    assert merged.groupby("site_id")["elapsed"].sum().tolist() == [
        (g["time"].max() - g["time"].min()).total_seconds() for _, g in pdf.groupby("site_id")]


def test_temperature_drift_matches_pandas_rolling(spark):
    rows = [(s, t, y, e, f) for s, t, y, e, f in _random_series(seed=11)]
    # Distinct times per site, so the row order is fully determined.
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            unique.append(r)
    df = spark.createDataFrame(unique, "site_id long, time timestamp, hot_water_temp double, "
                                       "total_energy_1 double, total_energy_2 double")
    got = temperature_drift(df, chunk_seconds=3600, block_rows=64).toPandas()
    got = got.sort_values(["site_id", "time"]).reset_index(drop=True)
    pdf = pd.DataFrame(unique, columns=["site_id", "time", "value", "e1", "e2"])
    pdf = pdf.sort_values(["site_id", "time"]).reset_index(drop=True)
    parts = []
    for _, g in pdf.groupby("site_id"):
        g = g.copy()
        g["smoothed"] = g["value"].rolling(5, center=True).mean()
        dx = g["time"].diff().dt.total_seconds() / 60.0
        g["slope"] = (g["value"].diff() / dx).where(dx != 0)
        g["masked_slope"] = g["slope"].where(g["slope"].abs() <= 0.1)
        g["smoothed_masked"] = g["masked_slope"].rolling(60, center=True, min_periods=55).mean()
        parts.append(g)
    want = pd.concat(parts).reset_index(drop=True)
    for c in ["smoothed", "slope", "masked_slope", "smoothed_masked"]:
        a, b = got[c].to_numpy(dtype=float), want[c].to_numpy(dtype=float)
        same = (abs(a - b) < 1e-9) | (pd.isna(a) & pd.isna(b))
        assert same.all(), c


def test_rolling_five_needs_all_five(spark):
    t = _utc(2024, 1, 1, 0)
    rows = [(1, t + dt.timedelta(minutes=i), float(i + 1)) for i in range(6)]
    df = spark.createDataFrame(rows, "site_id long, time timestamp, hot_water_temp double")
    got = [r.smoothed for r in temperature_drift(df).orderBy("time").collect()]
    assert got == [None, None, 3.0, 4.0, None, None]


def test_slope_per_minute_and_equal_times(spark):
    t = _utc(2024, 1, 1, 0)
    rows = [(1, t, 40.0), (1, t + dt.timedelta(seconds=120), 41.0),
            (1, t + dt.timedelta(seconds=120), 41.0)]
    df = spark.createDataFrame(rows, "site_id long, time timestamp, hot_water_temp double")
    got = [r.slope for r in temperature_drift(df).orderBy("time", "slope").collect()]
    assert sorted(got, key=lambda v: (v is not None, v)) == [None, None, 0.5]


def test_null_short_intervals_is_idempotent(spark):
    rows = [(1, _utc(2024, 1, 1, 0), 29.0, 1.0, 2.0), (1, _utc(2024, 1, 1, 1), 30.0, 1.0, 2.0),
            (1, _utc(2024, 1, 1, 2), None, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "site_id long, time timestamp, delta_time double, "
                                     "delta_total_energy_1 double, delta_total_energy_2 double")
    once = null_short_intervals(df)
    got = once.orderBy("time").collect()
    assert [r.delta_time for r in got] == [None, 30.0, None]
    assert [r.delta_total_energy_1 for r in got] == [None, 1.0, 1.0]
    assert sorted(null_short_intervals(once).collect()) == sorted(got)


def test_deltas_against_stored_and_new_rows(spark):
    stored = spark.createDataFrame(
        [(1, _utc(2024, 1, 1, 0), 10.0, 5.0), (1, _utc(2024, 1, 1, 0), 11.0, None),
         (1, _utc(2024, 1, 1, 2), 30.0, 9.0), (2, _utc(2024, 1, 1, 0), 1.0, 1.0)],
        "site_id long, time timestamp, total_energy_1 double, total_energy_2 double")
    new = spark.createDataFrame(
        [(1, _utc(2024, 1, 1, 1), 20.0, 7.0), (1, _utc(2024, 1, 1, 3), 40.0, 10.0),
         (3, _utc(2024, 1, 1, 0), 1.0, 1.0)],
        "site_id long, time timestamp, total_energy_1 double, total_energy_2 double")
    got = {(r.site_id, r.time.hour): r for r in deltas_against(new, stored).collect()}
    assert (got[(1, 1)].delta_time, got[(1, 1)].delta_total_energy_1,
            got[(1, 1)].delta_total_energy_2) == (3600.0, 9.0, 2.0)
    assert got[(1, 3)].delta_total_energy_1 == 10.0
    assert got[(3, 0)].delta_time is None
    # With a one-minute look-back, site 1's previous stored row lies outside
    # the window and is found in the rest of the history.
    short = deltas_against(new.filter("site_id = 1"), stored, lookback=dt.timedelta(minutes=1))
    again = {(r.site_id, r.time.hour): r for r in short.collect()}
    assert again[(1, 1)].delta_total_energy_1 == 9.0 and again[(1, 1)].delta_time == 3600.0


def test_no_python_in_batch_plans(spark, sf001):
    from wattgrid.plans import analysis, consumption, quality

    for job in (consumption.hourly_phase_profile, analysis.temperature_drift,
                quality.row_deltas, quality.poll_quality_report):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_row_windows_are_chunked(spark, sf001):
    from wattgrid.plans import quality

    plan = quality.row_deltas(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "_chunk" in plan


def test_trend_filter_reaches_the_scan(spark, sf001):
    from wattgrid.plans import overview

    plan = overview.outdoor_trend_recent(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in plan


@pytest.mark.parametrize("block_rows", [32, 2])
def test_rolling_mean_and_derivative_match_pandas(spark, block_rows):
    from wattgrid.operators.series import derivative, rolling_mean

    rows = [(s, t, y, e, f) for s, t, y, e, f in _random_series(seed=5)]
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            unique.append(r)
    df = spark.createDataFrame(unique, "site_id long, time timestamp, y double, "
                                       "e1 double, e2 double").select("site_id", "time", "y")
    got = rolling_mean(df, "y", 3, 3, 6, chunk_seconds=1800, block_rows=block_rows).toPandas()
    got = got.sort_values(["site_id", "time"]).reset_index(drop=True)
    pdf = pd.DataFrame([(r[0], r[1], r[2]) for r in unique], columns=["site_id", "time", "y"])
    pdf = pdf.sort_values(["site_id", "time"]).reset_index(drop=True)
    want = pdf.groupby("site_id")["y"].transform(
        lambda s: s.rolling(7, center=True, min_periods=6).mean())
    a, b = got["y_mean"].to_numpy(dtype=float), want.to_numpy(dtype=float)
    assert ((abs(a - b) < 1e-9) | (pd.isna(a) & pd.isna(b))).all()
    slopes = derivative(df, "y", chunk_seconds=1800).toPandas().sort_values(["site_id", "time"])
    dx = pdf.groupby("site_id")["time"].diff().dt.total_seconds() / 60
    ref = (pdf.groupby("site_id")["y"].diff() / dx).where(dx != 0).to_numpy(dtype=float)
    s = slopes["slope"].to_numpy(dtype=float)
    assert ((abs(s - ref) < 1e-9) | (pd.isna(s) & pd.isna(ref))).all()


def test_select_series_and_stacking(spark):
    from wattgrid.operators.counters import stack_labelled
    from wattgrid.operators.series import select_series

    df = spark.createDataFrame([(1, _utc(2024, 1, 1, 0), 3.5, 1.0)],
                               "site_id long, time timestamp, outdoor_temp double, x double")
    shown = select_series(df, {"outdoor_temp": "Outdoor °C"})
    assert shown.columns == ["site_id", "time", "Outdoor °C"]
    stacked = stack_labelled({"outdoor": df.select("site_id"), "boiler_room": df.select("site_id")})
    assert sorted(r.location for r in stacked.collect()) == ["boiler_room", "outdoor"]


def test_to_wide_keeps_polls_with_unknown_names_only(spark):
    from wattgrid.operators.decoding import to_wide

    t = _utc(2024, 1, 1, 0)
    rows = [(1, t, "outdoor_temp", 1.0), (1, t, "outdoor_temp", 3.0), (1, t, "outdoor_temp", None),
            (2, t, "not_a_signal", 5.0)]
    df = spark.createDataFrame(rows, "site_id long, time timestamp, measurement string, "
                                     "value double")
    got = {r.site_id: r for r in to_wide(df).collect()}
    assert got[1].outdoor_temp == 3.0 and got[1].flow_temp is None
    assert got[2].outdoor_temp is None


def test_local_buckets_do_not_depend_on_the_session_zone(spark):
    df = _hourly(spark, _utc(2024, 10, 26, 22), 6)
    pairs = open_to_open(bucket_open(df, ["l1_energy_2"]), ["l1_energy_2"])
    before = spark_rows_sorted(pairs)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = spark_rows_sorted(pairs)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def spark_rows_sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_every_window_is_partitioned_by_site(spark, sf001):
    import re

    from wattgrid.plans import analysis, consumption, quality

    jobs = [consumption.hourly_consumption, consumption.hourly_phase_profile,
            consumption.consumption_long_format, consumption.hourly_consumption_definitions,
            analysis.temperature_drift, analysis.temperature_consumption_fitted,
            quality.row_deltas, quality.poll_gaps, quality.poll_quality_report]
    for job in jobs:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        specs = re.findall(r"windowspecdefinition\(([a-z_]+)#", plan)
        assert specs and all(s == "site_id" for s in specs), job.__name__
