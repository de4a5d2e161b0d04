"""Each job against an independent DuckDB statement over the same tables."""

import pytest

from tests.frames import assert_same, duck
from wattgrid.plans import analysis, cleaning, consumption, decoding, ingest, overview, quality, reports

CASES = {
    "readings_on_quarter_hours": (reports.readings_on_quarter_hours,
                                  reports.READINGS_ON_QUARTER_HOURS_SQL),
    "recover_dropped_polls": (ingest.recover_dropped_polls, ingest.RECOVER_DROPPED_POLLS_SQL),
    "clean_readings": (cleaning.clean_readings, cleaning.CLEAN_READINGS_SQL),
    "heat_pump_runs": (analysis.heat_pump_runs, analysis.HEAT_PUMP_RUNS_SQL),
    "setting_change_effect": (analysis.setting_change_effect, analysis.SETTING_CHANGE_EFFECT_SQL),
    "maintain_hourly_totals": (ingest.maintain_hourly_totals, ingest.MAINTAIN_HOURLY_TOTALS_SQL),
    "maintain_latest_rows": (ingest.maintain_latest_rows, ingest.MAINTAIN_LATEST_ROWS_SQL),
    "update_readings_store": (ingest.update_readings_store, ingest.UPDATE_READINGS_STORE_SQL),
    "hourly_phase_profile_total": (consumption.hourly_phase_profile_total,
                                   consumption.HOURLY_PHASE_PROFILE_TOTAL_SQL),
    "consumption_between_resets": (consumption.consumption_between_resets,
                                   consumption.CONSUMPTION_BETWEEN_RESETS_SQL),
    "hot_water_cycles": (analysis.hot_water_cycles, analysis.HOT_WATER_CYCLES_SQL),
    "compare_probe_paths": (quality.compare_probe_paths, quality.COMPARE_PROBE_PATHS_SQL),
    "hourly_consumption": (consumption.hourly_consumption, consumption.HOURLY_CONSUMPTION_SQL),
    "daily_consumption": (consumption.daily_consumption, consumption.DAILY_CONSUMPTION_SQL),
    "hourly_consumption_profile": (consumption.hourly_consumption_profile,
                                   consumption.HOURLY_CONSUMPTION_PROFILE_SQL),
    "consumption_long_format": (consumption.consumption_long_format,
                                consumption.CONSUMPTION_LONG_FORMAT_SQL),
    "daily_range_consumption": (consumption.daily_range_consumption,
                                consumption.DAILY_RANGE_CONSUMPTION_SQL),
    "hourly_phase_profile": (consumption.hourly_phase_profile,
                             consumption.HOURLY_PHASE_PROFILE_SQL),
    "hourly_phase_profile_by_day_of_month": (
        consumption.hourly_phase_profile_by_day_of_month,
        consumption.HOURLY_PHASE_PROFILE_BY_DAY_OF_MONTH_SQL),
    "hourly_consumption_definitions": (consumption.hourly_consumption_definitions,
                                       consumption.HOURLY_CONSUMPTION_DEFINITIONS_SQL),
    "daily_consumption_definitions": (consumption.daily_consumption_definitions,
                                      consumption.DAILY_CONSUMPTION_DEFINITIONS_SQL),
    "daily_gauge_summary": (analysis.daily_gauge_summary, analysis.DAILY_GAUGE_SUMMARY_SQL),
    "daily_temperature_consumption": (analysis.daily_temperature_consumption,
                                      analysis.DAILY_TEMPERATURE_CONSUMPTION_SQL),
    "temperature_consumption_fit": (analysis.temperature_consumption_fit,
                                    analysis.TEMPERATURE_CONSUMPTION_FIT_SQL),
    "temperature_consumption_fitted": (analysis.temperature_consumption_fitted,
                                       analysis.TEMPERATURE_CONSUMPTION_FITTED_SQL),
    "temperature_drift": (analysis.temperature_drift, analysis.TEMPERATURE_DRIFT_SQL),
    "outdoor_trend_recent": (overview.outdoor_trend_recent, overview.OUTDOOR_TREND_RECENT_SQL),
    "temperatures_with_heat_pump_power": (overview.temperatures_with_heat_pump_power,
                                          overview.TEMPERATURES_WITH_HEAT_PUMP_POWER_SQL),
    "daily_extremes": (overview.daily_extremes, overview.DAILY_EXTREMES_SQL),
    "current_values": (overview.current_values, overview.CURRENT_VALUES_SQL),
    "latest_row_per_site": (overview.latest_row_per_site, overview.LATEST_ROW_PER_SITE_SQL),
    "daytime_flagged_temperatures": (overview.daytime_flagged_temperatures,
                                     overview.DAYTIME_FLAGGED_TEMPERATURES_SQL),
    "threshold_bands": (overview.threshold_bands, overview.THRESHOLD_BANDS_SQL),
    "decode_registers": (decoding.decode_registers, decoding.DECODE_REGISTERS_SQL),
    "quantity_series": (decoding.quantity_series, decoding.QUANTITY_SERIES_SQL),
    "decode_buffer_fields": (decoding.decode_buffer_fields, decoding.DECODE_BUFFER_FIELDS_SQL),
    "parse_probe_dumps": (decoding.parse_probe_dumps, decoding.PARSE_PROBE_DUMPS_SQL),
    "expected_signals": (decoding.expected_signals, decoding.EXPECTED_SIGNALS_SQL),
    "match_topics_to_probes": (decoding.match_topics_to_probes,
                               decoding.MATCH_TOPICS_TO_PROBES_SQL),
    "route_messages": (decoding.route_messages, decoding.ROUTE_MESSAGES_SQL),
    "long_to_wide": (decoding.long_to_wide, decoding.LONG_TO_WIDE_SQL),
    "probe_log_lines": (decoding.probe_log_lines, decoding.PROBE_LOG_LINES_SQL),
    "row_deltas": (quality.row_deltas, quality.ROW_DELTAS_SQL),
    "poll_gaps": (quality.poll_gaps, quality.POLL_GAPS_SQL),
    "counter_resets": (quality.counter_resets, quality.COUNTER_RESETS_SQL),
    "poll_schedule_check": (quality.poll_schedule_check, quality.POLL_SCHEDULE_CHECK_SQL),
    "poll_quality_report": (quality.poll_quality_report, quality.POLL_QUALITY_REPORT_SQL),
    "repair_short_intervals": (ingest.repair_short_intervals, ingest.REPAIR_SHORT_INTERVALS_SQL),
    "write_measurement_series": (ingest.write_measurement_series,
                                 ingest.WRITE_MEASUREMENT_SERIES_SQL),
    "landed_poll_check": (ingest.landed_poll_check, ingest.LANDED_POLL_CHECK_SQL),
    "ingest_polls": (ingest.ingest_polls, ingest.INGEST_POLLS_SQL),
    "ingest_measurements": (ingest.ingest_measurements, ingest.INGEST_MEASUREMENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, folder):
    job, sql = CASES[name]
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables, sql))
