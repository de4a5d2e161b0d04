"""Decoding jobs: register frames, byte buffers, probe dumps and long measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.functions.time import LOCAL_ZONE
from wattgrid.operators.catalog import expected_signals as expected
from wattgrid.operators.catalog import match_topics, route
from wattgrid.operators.decoding import (
    decode_fields,
    decode_registers as decode_frames,
    parse_probe_dumps as parse_dumps,
    probe_log_rows,
    select_quantity,
    to_wide,
)
from wattgrid.schema import WIDE_SIGNALS
from wattgrid.session import ensure_utc, new_work_dir
from wattgrid.sources.probe_files import scan_probe_dumps
from wattgrid.sources.sinks import read_daily_log, write_daily_log
from wattgrid.sources.tables import read_table


def decode_registers(spark: SparkSession, tables: str) -> DataFrame:
    """Every captured register frame at a catalogued address, named and decoded."""
    ensure_utc(spark)
    return decode_frames(read_table(spark, tables, "register_frames"),
                         read_table(spark, tables, "registers"))


# Frames with their catalog quantity (NULL outside the catalog) and the
# float32 value of their two words; shared by the decoding and ingest checks.
DECODED_FRAMES_SQL = """
WITH f AS (
  SELECT f.site_id, f.time, f.meter_id, f.address, r.quantity,
         r.quantity || '_' || CAST(f.meter_id AS VARCHAR) AS signal,
         CASE WHEN len(f.registers) = 2 AND f.registers[1] BETWEEN 0 AND 65535
                   AND f.registers[2] BETWEEN 0 AND 65535
              THEN CAST(f.registers[1] AS BIGINT) * 65536 + f.registers[2] END AS bits
  FROM register_frames f LEFT JOIN registers r USING (address)),
v AS (SELECT *, (bits >> 31) AS s, (bits >> 23) & 255 AS e, bits & 8388607 AS m FROM f)
SELECT site_id, time, meter_id, address, quantity, signal,
  CASE WHEN e = 255 THEN NULL
       WHEN e = 0 THEN (1 - 2 * s) * m * pow(2.0, -149)
       ELSE (1 - 2 * s) * (m + 8388608) * pow(2.0, e - 150) END AS value
FROM v
"""

DECODE_REGISTERS_SQL = f"SELECT * FROM ({DECODED_FRAMES_SQL}) WHERE quantity IS NOT NULL"


def quantity_series(spark: SparkSession, tables: str, quantity: str = "total_energy",
                    meter_id: int = 1) -> DataFrame:
    """Time and decoded value of one quantity of one meter for every captured
    frame, as a single-read command reports it."""
    ensure_utc(spark)
    return select_quantity(read_table(spark, tables, "register_frames"),
                           read_table(spark, tables, "registers"), quantity, meter_id)


QUANTITY_SERIES_SQL = f"""
SELECT site_id, time, value FROM ({DECODE_REGISTERS_SQL})
WHERE quantity = 'total_energy' AND meter_id = 1
"""


def decode_buffer_fields(spark: SparkSession, tables: str) -> DataFrame:
    """The named float fields of captured byte payloads, by the field table."""
    ensure_utc(spark)
    return decode_fields(read_table(spark, tables, "buffer_frames"),
                         read_table(spark, tables, "frame_fields"))


DECODE_BUFFER_FIELDS_SQL = """
WITH j AS (
  SELECT b.site_id, b.time, b.meter_id, b.address, f.name, f.type, f.scale,
         CASE WHEN f.offset >= 0 AND octet_length(b.payload) >= f.offset + 4
              THEN ('0x' || substr(hex(b.payload), 2 * f.offset + 1, 8))::BIGINT END AS bits
  FROM buffer_frames b JOIN frame_fields f USING (address)),
v AS (SELECT *, (bits >> 31) AS s, (bits >> 23) & 255 AS e, bits & 8388607 AS m FROM j)
SELECT site_id, time, meter_id, address, name,
  CASE WHEN type <> 'floatbe' OR e = 255 THEN NULL
       WHEN e = 0 THEN (1 - 2 * s) * m * pow(2.0, -149) * scale
       ELSE (1 - 2 * s) * (m + 8388608) * pow(2.0, e - 150) * scale END AS value
FROM v
"""


def parse_probe_dumps(spark: SparkSession, tables: str) -> DataFrame:
    """Raw 1-Wire dumps as labelled temperatures in degrees Celsius."""
    ensure_utc(spark)
    return parse_dumps(read_table(spark, tables, "probe_dumps"),
                       read_table(spark, tables, "sensors"))


PARSE_PROBE_DUMPS_SQL = """
WITH d AS (
  SELECT *, string_split(string_split(raw, chr(10))[2], ' ')[10] AS tok FROM probe_dumps)
SELECT d.site_id, d.time, d.device_id, s.signal,
  CASE WHEN regexp_full_match(tok, 't=-?[0-9]+') THEN CAST(substr(tok, 3) AS DOUBLE) / 1000 END
    AS temperature
FROM d LEFT JOIN sensors s ON s.site_id = d.site_id AND lower(s.device_id) = lower(d.device_id)
"""


def probe_log_lines(spark: SparkSession, tables: str, tz: str = LOCAL_ZONE,
                    root: str | None = None) -> DataFrame:
    """Write the daily probe temperature log and return its lines.

    One text line per dump, ``stamp  device_id  temperature``, appended to
    one log per site and local day under ``root`` (a fresh folder under the
    shared checkpoint folder by default).
    """
    ensure_utc(spark)
    root = root or new_work_dir(spark, "probe-log")
    write_daily_log(probe_log_rows(read_table(spark, tables, "probe_dumps"), tz), root)
    return read_daily_log(spark, root)


PROBE_LOG_LINES_SQL = """
WITH d AS (
  SELECT site_id, device_id, timezone('Europe/Berlin', time) AS lt,
         regexp_extract(list_last(string_split(
           CASE WHEN suffix(raw, chr(10)) THEN raw[1:-2] ELSE raw END, chr(10))),
           '^[^=]*=([^=]*)', 1) AS txt
  FROM probe_dumps),
v AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '-?[0-9]+') THEN CAST(txt AS HUGEINT) END AS milli
  FROM d),
h AS (SELECT *, abs(milli) // 10 AS hund FROM v)
SELECT site_id, CAST(lt AS DATE) AS log_day,
  strftime(lt, '%Y-%m-%d--%H-%M-%S') || '  ' || device_id || '  ' ||
  CASE WHEN milli IS NULL THEN ''
       ELSE (CASE WHEN milli < 0 AND hund > 0 THEN '-' ELSE '' END)
            || CAST(hund // 100 AS VARCHAR) || '.' || lpad(CAST(hund % 100 AS VARCHAR), 2, '0')
  END AS line
FROM h
"""


def scan_probe_dump_files(spark: SparkSession, root: str) -> DataFrame:
    """Site, poll time, device id and raw text of every ``w1_slave`` file under ``root``."""
    ensure_utc(spark)
    return scan_probe_dumps(spark, root)


def expected_signals(spark: SparkSession, tables: str) -> DataFrame:
    """Every meter signal a complete poll contains: each quantity for each meter."""
    return expected(read_table(spark, tables, "registers"), read_table(spark, tables, "meters"))


EXPECTED_SIGNALS_SQL = """
SELECT r.quantity, m.meter_id, r.quantity || '_' || CAST(m.meter_id AS VARCHAR) AS signal,
       r.address, m.label
FROM registers r, meters m
"""


def match_topics_to_probes(spark: SparkSession, tables: str) -> DataFrame:
    """Message topics matched to the site's catalogued probes, either id spelling."""
    return match_topics(read_table(spark, tables, "sensor_messages", ["site_id", "topic"]),
                        read_table(spark, tables, "sensors"))


MATCH_TOPICS_TO_PROBES_SQL = """
WITH t AS (SELECT DISTINCT site_id, topic FROM sensor_messages),
p AS (
  SELECT site_id, device_id, signal, substr(device_id, strpos(device_id, '-') + 1) AS serial
  FROM sensors WHERE strpos(device_id, '-') > 0),
k AS (
  SELECT *, upper(array_to_string(list_reverse(
    [substr(serial, 2 * i + 1, 2) for i in range(CAST(ceil(length(serial) / 2) AS BIGINT))]),
    '')) AS key
  FROM p)
SELECT t.site_id, t.topic, k.device_id, k.signal
FROM t LEFT JOIN k ON k.site_id = t.site_id AND k.key = upper(t.topic)
"""


def route_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Each probe message routed to every rule with exactly its topic."""
    ensure_utc(spark)
    return route(read_table(spark, tables, "sensor_messages"),
                 read_table(spark, tables, "topic_rules"))


ROUTE_MESSAGES_SQL = """
SELECT m.site_id, m.time, m.received_at, m.topic, r.measurement, m.payload AS value
FROM sensor_messages m JOIN topic_rules r ON r.topic = m.topic
"""


def long_to_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Long per-signal measurements as one wide row per site and poll time."""
    ensure_utc(spark)
    return to_wide(read_table(spark, tables, "measurements")).select(
        "site_id", "time", *WIDE_SIGNALS)


LONG_TO_WIDE_SQL = ("SELECT site_id, time, " + ", ".join(
    f"max(CASE WHEN measurement = '{s}' THEN value END) AS {s}" for s in WIDE_SIGNALS)
    + " FROM measurements GROUP BY site_id, time")
