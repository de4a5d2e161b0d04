"""Ingest, repair and series jobs that write to the readings store."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.operators.catalog import match_topics, route
from wattgrid.operators.decoding import decode_fields
from wattgrid.operators.ingest import (
    COUNTERS,
    assemble_measurements,
    complete_polls,
    complete_wide,
    conform,
    deltas_against,
    fold_polls,
    landed_signal_rows,
    not_stored,
    poll_check,
    polls_without_temperatures,
)
from wattgrid.operators.series import nearest_values
from wattgrid.plans.decoding import (
    DECODE_BUFFER_FIELDS_SQL,
    DECODED_FRAMES_SQL,
    LONG_TO_WIDE_SQL,
    MATCH_TOPICS_TO_PROBES_SQL,
)
from wattgrid.schema import DELTAS, ENERGY_COUNTERS, METER_COLUMNS, READINGS_COLUMNS, TEMPERATURES, WIDE_SIGNALS
from wattgrid.session import ensure_utc, has_files, new_work_dir, path_exists, rename
from wattgrid.sources.maintained import (
    TOPS,
    follow,
    last_landing,
    stored_latest,
    stored_totals,
)
from wattgrid.sources.sinks import (
    append_readings,
    publish,
    read_appended_readings,
    read_measurements,
    snapshot,
    stored_readings,
    write_measurements,
)
from wattgrid.sources.tables import read_table, scan_readings, table_path


def _landed(spark, tables):
    return landed_signal_rows(read_table(spark, tables, "register_frames"),
                              read_table(spark, tables, "probe_dumps"),
                              read_table(spark, tables, "registers"),
                              read_table(spark, tables, "sensors"))


def landed_poll_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed poll: decoded meter signals and temperatures, conflicts, and
    whether the poll is complete enough to ingest."""
    ensure_utc(spark)
    return poll_check(fold_polls(_landed(spark, tables)))


def _append_with_deltas(spark: SparkSession, tables: str, polls: DataFrame, job: str,
                        target: str | None, others: DataFrame | None = None) -> DataFrame:
    """Stage new polls, difference them against the store and append them.

    ``others`` are polls that count as stored, whether or not they are yet.

    The new polls are written once to a staging table in the job's work
    folder: the differencing reads them three times, and a written table
    also survives the loss of executors.
    """
    work = new_work_dir(spark, job)
    target = target or f"{work}/readings"
    staged = f"{work}/staged-polls"
    polls.write.parquet(staged)
    history = scan_readings(spark, tables)
    if has_files(target) and target.rstrip("/") != table_path(tables, "readings"):
        history = history.unionByName(read_appended_readings(spark, target),
                                      allowMissingColumns=True)
    if others is not None:
        history = history.unionByName(others, allowMissingColumns=True)
    new = f"{work}/new-readings"
    conform(deltas_against(spark.read.schema(polls.schema).parquet(staged), history)
            ).write.parquet(new)
    rows = read_appended_readings(spark, new)
    append_readings(rows, target)
    return rows


def ingest_polls(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Turn landed register frames and probe dumps into complete readings rows
    with deltas against stored history, append them to ``target`` and return
    the appended rows.

    ``target`` is the readings store to append to; by default a fresh folder
    under the shared checkpoint folder.
    """
    ensure_utc(spark)
    polls = complete_polls(fold_polls(_landed(spark, tables)))
    return _append_with_deltas(spark, tables, polls, "ingest-polls", target)


def ingest_measurements(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Bring long-format sites into the readings table: assemble polls, keep
    complete ones, add deltas against stored and other new rows, append."""
    ensure_utc(spark)
    polls = assemble_measurements(read_table(spark, tables, "measurements"))
    return _append_with_deltas(spark, tables, polls, "ingest-measurements", target)


def recover_dropped_polls(spark: SparkSession, tables: str, target: str | None = None,
                          within: int = 60) -> DataFrame:
    """Save polls that :func:`ingest_polls` drops only because a probe read failed.

    Probes also send messages. A missing temperature is taken from the probe's message
    nearest to the poll, at most ``within`` seconds away. Polls that still lack one stay
    dropped. The others are differenced against the stored readings, the complete polls and
    each other, appended to ``target`` (by default a new folder) and returned.
    """
    ensure_utc(spark)
    work = new_work_dir(spark, "landed-polls")
    folded = written(fold_polls(_landed(spark, tables)), f"{work}/folded")
    dropped = polls_without_temperatures(folded)
    missing = dropped.select("site_id", "time", F.explode(F.array_compact(F.array(*[
        F.when(F.col(t).isNull(), F.lit(t)) for t in TEMPERATURES]))).alias("signal"))

    messages = read_table(spark, tables, "sensor_messages", ["site_id", "time", "topic", "payload"])
    probes = (match_topics(messages, read_table(spark, tables, "sensors"))
              .where(F.col("signal").isin(*TEMPERATURES)).select("site_id", "topic", "signal").distinct())
    payloads = (messages.where("payload IS NOT NULL").join(probes, ["site_id", "topic"])
                .groupBy("site_id", "signal", "time").agg(F.max("payload").alias("value")))
    found = (nearest_values(missing, payloads, ["site_id", "signal"], within).groupBy("site_id", "time")
             .agg(*[F.max(F.when(F.col("signal") == t, F.col("nearest"))).alias(f"_{t}")
                    for t in TEMPERATURES]))
    filled = dropped.join(found, ["site_id", "time"]).select("site_id", "time", *METER_COLUMNS, *[
        F.coalesce(t, f"_{t}").alias(t) for t in TEMPERATURES])
    return _append_with_deltas(spark, tables, complete_wide(filled), "recover-polls", target,
                               complete_polls(folded))


def land_polls(spark: SparkSession, polls: DataFrame, store: str,
               history: DataFrame | None = None) -> None:
    """Add complete polls to the readings dataset ``store``, one row per new site and time.

    Their deltas refer to the latest earlier row in the store, in ``history`` if given, or
    among themselves. Polls that the store holds are left out, so a landing that is
    repeated, or that stopped halfway, adds only what is missing.
    """
    work = new_work_dir(spark, "landing")
    stored = stored_readings(spark, store)
    polls = written(polls, f"{work}/polls")
    new = written(not_stored(polls, stored), f"{work}/new")
    if new.isEmpty():
        return
    if history is not None:
        stored = stored.unionByName(history, allowMissingColumns=True)
    append_readings(written(conform(deltas_against(new, stored)), f"{work}/readings"), store)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as a table at ``path``, for results that later steps read several times."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def landed_polls(spark: SparkSession, tables: str, when: Column) -> DataFrame:
    """Complete polls of both feeds; where both give a poll, the raw payloads' one."""
    raw = complete_polls(fold_polls(_landed(spark, tables).filter(when)))
    long = assemble_measurements(read_table(spark, tables, "measurements").filter(when))
    both = raw.withColumn("_feed", F.lit(1)).unionByName(long.withColumn("_feed", F.lit(2)))
    first = F.min_by(F.struct(*raw.columns), "_feed").alias("_row")
    return both.groupBy("site_id", "time").agg(first).select("_row.*")


def begin_store(spark: SparkSession, readings: DataFrame, store: str) -> None:
    """Start the tables folder ``store`` with a copy of ``readings``, unless it has some.

    The copy is partitioned by day. Hourly totals and latest rows are kept beside it.
    """
    if not path_exists(table_path(store, "readings")):
        attempt = f"{store}/_attempts/{uuid.uuid4().hex}"
        append_readings(readings, attempt)
        rename(attempt, table_path(store, "readings"))
    if last_landing(store) is None:
        follow(spark, stored_readings(spark, table_path(store, "readings")), store, 0)


def _differenced(spark: SparkSession, polls: DataFrame, store: str, work: str) -> DataFrame:
    """The polls that the store does not hold, with deltas.

    Polls newer than their site's latest row are new, and that row is all they are
    compared with. History is read only for late polls and the sites that have some.
    """
    stored = stored_readings(spark, table_path(store, "readings"))
    latest = stored_latest(spark, store)
    polls = polls.join(latest.select("site_id", F.col("time").alias("_latest")), "site_id", "left")
    ahead = F.coalesce(F.col("time") > F.col("_latest"), F.lit(True))
    new, late = polls.where(ahead).drop("_latest"), polls.where(~ahead).drop("_latest")
    before = latest.select("site_id", "time", *[F.col(t).alias(c) for c, t in zip(COUNTERS, TOPS)])
    if late.isEmpty():
        return deltas_against(new, before)
    late = written(not_stored(late, stored), f"{work}/late")
    sites = late.select("site_id").distinct()
    return deltas_against(new.join(sites, "site_id", "left_anti"), before).unionByName(
        deltas_against(new.join(sites, "site_id", "left_semi").unionByName(late), stored))


def extend_store(spark: SparkSession, polls: DataFrame, store: str) -> None:
    """Land complete polls in a store of :func:`begin_store`, one row per new site and time.

    The new rows are published as one numbered landing before anything else changes. A
    landing that stopped halfway is finished by the next call, and repeating one adds
    nothing. One landing runs at a time.
    """
    readings, last = table_path(store, "readings"), last_landing(store)
    if path_exists(f"{store}/landings/{last + 1}"):
        last += 1
        rows = read_appended_readings(spark, f"{store}/landings/{last}")
        append_readings(not_stored(rows, stored_readings(spark, readings)), readings)
        follow(spark, rows, store, last)
    work = new_work_dir(spark, "landing")
    rows = written(conform(_differenced(spark, written(polls, f"{work}/polls"), store, work)),
                   f"{work}/readings")
    if rows.isEmpty():
        return
    publish(rows, f"{store}/landings", str(last + 1))
    append_readings(rows, readings)
    follow(spark, rows, store, last + 1)


def _land_in_two(spark: SparkSession, tables: str, first: Column, work: str | None) -> str:
    """Land the polls for which ``first`` holds, then the others; returns the store."""
    ensure_utc(spark)
    store = f"{work or new_work_dir(spark, 'readings-store')}/store"
    begin_store(spark, scan_readings(spark, tables), store)
    for when in (first, ~first):
        extend_store(spark, landed_polls(spark, tables, when), store)
    return store


def update_readings_store(spark: SparkSession, tables: str, cut: str = "2024-11-24 18:00:00",
                          work: str | None = None) -> DataFrame:
    """One readings table that every landing extends and all analyses read.

    The stored readings are copied to ``work/store``, unless a store is there. Then the
    landed polls before ``cut`` (UTC) are added, and after them the rest. Every analysis
    takes ``work/store`` as its tables folder. Returns the whole store.
    """
    store = _land_in_two(spark, tables, F.col("time") < F.lit(cut).cast("timestamp"), work)
    return stored_readings(spark, table_path(store, "readings")).select(*READINGS_COLUMNS)


def _even_minute() -> Column:
    return F.minute("time") % 2 == 0


def maintain_hourly_totals(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Counter totals per site and local hour that every landing extends.

    Polls of even minutes land first, those of odd ones follow as a backlog. Consumption
    reports on ``work/store`` read these totals and no readings.
    """
    totals = stored_totals(spark, _land_in_two(spark, tables, _even_minute(), work))
    return totals.drop("first_at")


def maintain_latest_rows(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Each site's latest row, kept up to date by every landing; late polls replace none.

    Lands like :func:`maintain_hourly_totals`. New polls are differenced against these
    rows, and current values of ``work/store`` are read from them.
    """
    store = _land_in_two(spark, tables, _even_minute(), work)
    return stored_latest(spark, store).select(*READINGS_COLUMNS)


def null_short_intervals(readings: DataFrame, min_seconds: float = 30) -> DataFrame:
    """Null the three delta columns where ``delta_time < min_seconds``.

    The predicate is evaluated once, on the original ``delta_time``; ``time``
    and all other columns stay, no row is deleted, and the next row's deltas
    are not recomputed. Applying it twice changes nothing.
    """
    short = F.coalesce(F.col("delta_time") < min_seconds, F.lit(False))
    return readings.select(*[
        (F.when(short, F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
         if c in DELTAS else F.col(c)) for c in readings.columns])


def repair_short_intervals(spark: SparkSession, tables: str, min_seconds: float = 30,
                           work: str | None = None) -> DataFrame:
    """Back up the readings table, then write a cleaned copy in which rows
    recorded less than ``min_seconds`` after the previous poll have NULL
    deltas. Returns the cleaned table.

    The backup is written first; the cleaned table is written from the backup
    to a new location, never over its input.
    """
    ensure_utc(spark)
    work = work or new_work_dir(spark, "repair")
    backup, cleaned = f"{work}/backup", f"{work}/cleaned"
    snapshot(scan_readings(spark, tables).select(*READINGS_COLUMNS), backup)
    null_short_intervals(spark.read.parquet(backup), min_seconds).write.parquet(cleaned)
    return spark.read.parquet(cleaned)


REPAIR_SHORT_INTERVALS_SQL = "SELECT " + ", ".join(
    (f"CASE WHEN delta_time < 30 THEN NULL ELSE {c} END AS {c}" if c in DELTAS else c)
    for c in READINGS_COLUMNS) + " FROM readings"


def measurement_series(spark: SparkSession, tables: str) -> DataFrame:
    """The five named series: routed probe temperatures and decoded
    frequency and voltage, without NULL values."""
    ensure_utc(spark)
    routed = route(read_table(spark, tables, "sensor_messages"),
                   read_table(spark, tables, "topic_rules")).select(
        "site_id", "time", "measurement", "value")
    decoded = decode_fields(read_table(spark, tables, "buffer_frames"),
                            read_table(spark, tables, "frame_fields")).select(
        "site_id", "time", F.col("name").alias("measurement"), "value")
    return routed.unionByName(decoded).filter(F.col("value").isNotNull())


def write_measurement_series(spark: SparkSession, tables: str,
                             root: str | None = None) -> DataFrame:
    """Store each series in its own folder under ``root`` and return what was stored."""
    root = root or new_work_dir(spark, "series")
    write_measurements(measurement_series(spark, tables), root)
    return read_measurements(spark, root)


WRITE_MEASUREMENT_SERIES_SQL = f"""
SELECT m.site_id, m.time, r.measurement, m.payload AS value
FROM sensor_messages m JOIN topic_rules r ON r.topic = m.topic
WHERE m.payload IS NOT NULL
UNION ALL
SELECT site_id, time, name AS measurement, value FROM ({DECODE_BUFFER_FIELDS_SQL})
WHERE value IS NOT NULL
"""


# Labelled dump temperatures and all decoded frame values of a landing.
_LANDED_SQL = f"""
fr AS ({DECODED_FRAMES_SQL}),
dm AS (
  SELECT d.site_id, d.time, s.signal,
    CASE WHEN regexp_full_match(
           string_split(string_split(d.raw, chr(10))[2], ' ')[10], 't=-?[0-9]+')
         THEN CAST(substr(string_split(string_split(d.raw, chr(10))[2], ' ')[10], 3) AS DOUBLE)
              / 1000 END AS value
  FROM probe_dumps d JOIN sensors s
    ON s.site_id = d.site_id AND lower(s.device_id) = lower(d.device_id)
  WHERE s.signal IS NOT NULL),
polls AS (SELECT DISTINCT site_id, time FROM register_frames),
sig AS (
  SELECT site_id, time, signal, 'meter' AS kind, count(DISTINCT value) AS nd, max(value) AS v
  FROM fr WHERE signal IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT site_id, time, signal, 'temp', count(DISTINCT value), max(value)
  FROM dm GROUP BY 1, 2, 3)
"""

LANDED_POLL_CHECK_SQL = f"""
WITH {_LANDED_SQL},
c AS (
  SELECT p.site_id, p.time,
    CAST(count(*) FILTER (WHERE kind = 'meter' AND nd >= 1) AS INTEGER) AS meter_signals,
    CAST(count(*) FILTER (WHERE kind = 'meter' AND nd >= 2) AS INTEGER) AS conflicting_signals,
    CAST(count(*) FILTER (WHERE kind = 'temp' AND nd >= 1) AS INTEGER) AS temperatures,
    CAST(count(*) FILTER (WHERE kind = 'temp' AND nd >= 2) AS INTEGER)
      AS conflicting_temperatures
  FROM polls p LEFT JOIN sig USING (site_id, time) GROUP BY 1, 2)
SELECT *, meter_signals = 30 AND temperatures = 6 AND conflicting_signals = 0
          AND conflicting_temperatures = 0 AS complete
FROM c
"""

_SIGNALS = METER_COLUMNS + TEMPERATURES


def _deltas_sql(new_rows: str, stored: str = "readings") -> str:
    """SQL differencing complete new rows against stored ones and each other."""
    return f"""
WITH n AS ({new_rows}),
cand AS (SELECT site_id, time, total_energy_1 AS e1, total_energy_2 AS e2 FROM {stored}
         UNION ALL SELECT site_id, time, total_energy_1, total_energy_2 FROM n),
t AS (SELECT site_id, time, max(e1) AS e1, max(e2) AS e2 FROM cand GROUP BY 1, 2),
p AS (SELECT site_id, time, lag(time) OVER w AS pt, lag(e1) OVER w AS p1, lag(e2) OVER w AS p2
      FROM t WINDOW w AS (PARTITION BY site_id ORDER BY time))
SELECT n.*, epoch(n.time) - epoch(p.pt) AS delta_time,
       round_even(n.total_energy_1 - p.p1, 12) AS delta_total_energy_1,
       round_even(n.total_energy_2 - p.p2, 12) AS delta_total_energy_2
FROM n JOIN p USING (site_id, time)
"""


_RAW_POLLS_SQL = f"""
WITH {_LANDED_SQL},
w AS (
  SELECT site_id, time, count(*) FILTER (WHERE nd = 1) AS good,
  """ + ",\n  ".join(
      f"round_even(max(CASE WHEN signal = '{c}' AND nd = 1 THEN v END), 12) AS {c}"
      for c in WIDE_SIGNALS) + """
  FROM polls JOIN sig USING (site_id, time) GROUP BY 1, 2)
SELECT site_id, time, """ + ", ".join(WIDE_SIGNALS) + f"""
FROM w WHERE good = {len(_SIGNALS)}
"""
_LONG_POLLS_SQL = (
    "SELECT site_id, time, " + ", ".join(f"round_even({c}, 12) AS {c}" for c in WIDE_SIGNALS)
    + f" FROM ({LONG_TO_WIDE_SQL}) WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in WIDE_SIGNALS))

INGEST_POLLS_SQL = _deltas_sql(_RAW_POLLS_SQL)
INGEST_MEASUREMENTS_SQL = _deltas_sql(_LONG_POLLS_SQL)

_RECOVERED_POLLS_SQL = f"""
WITH {_LANDED_SQL},
w AS (
  SELECT site_id, time, """ + ", ".join(
      f"max(CASE WHEN signal = '{c}' THEN v END) AS {c}" for c in WIDE_SIGNALS) + f"""
  FROM polls JOIN sig USING (site_id, time) GROUP BY 1, 2
  HAVING count(*) FILTER (WHERE kind = 'meter' AND nd = 1) = {len(METER_COLUMNS)}
     AND count(*) FILTER (WHERE nd > 1) = 0
     AND count(*) FILTER (WHERE kind = 'temp' AND nd = 1) < {len(TEMPERATURES)}),
b AS (SELECT m.site_id, m.time, k.signal, m.payload
      FROM sensor_messages m JOIN ({MATCH_TOPICS_TO_PROBES_SQL}) k USING (site_id, topic)
      WHERE m.payload IS NOT NULL AND k.signal IS NOT NULL),
near AS (SELECT w.site_id, w.time, b.signal, -min(struct_pack(
           apart := abs(epoch_us(b.time) - epoch_us(w.time)), at := b.time, p := -b.payload)).p AS v
         FROM w JOIN b ON b.site_id = w.site_id
           AND abs(epoch_us(b.time) - epoch_us(w.time)) <= 60000000 GROUP BY 1, 2, 3),
f AS (SELECT w.site_id, w.time, {", ".join("w." + c for c in METER_COLUMNS)}, """ + ", ".join(
    f"coalesce(w.{c}, (SELECT v FROM near n WHERE n.site_id = w.site_id AND n.time = w.time"
    f" AND n.signal = '{c}')) AS {c}" for c in TEMPERATURES) + """ FROM w)
SELECT site_id, time, """ + ", ".join(f"round_even({c}, 12) AS {c}" for c in WIDE_SIGNALS) + """
FROM f WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in TEMPERATURES)
RECOVER_DROPPED_POLLS_SQL = _deltas_sql(_RECOVERED_POLLS_SQL, f"""(
  SELECT site_id, time, total_energy_1, total_energy_2 FROM readings UNION ALL
  SELECT site_id, time, total_energy_1, total_energy_2 FROM ({_RAW_POLLS_SQL}))""")
_LANDED_POLLS_SQL = f"""
  WITH f AS ({_RAW_POLLS_SQL}), l AS ({_LONG_POLLS_SQL})
  SELECT * FROM (SELECT * FROM f UNION ALL SELECT * FROM l ANTI JOIN f USING (site_id, time))
  ANTI JOIN readings USING (site_id, time)
"""
UPDATE_READINGS_STORE_SQL = f"""
SELECT {", ".join(READINGS_COLUMNS)} FROM readings
UNION ALL
SELECT {", ".join(READINGS_COLUMNS)} FROM ({_deltas_sql(_LANDED_POLLS_SQL)})
"""
MAINTAIN_HOURLY_TOTALS_SQL = f"""
SELECT site_id, CAST(timezone('Europe/Berlin', time) AS DATE) AS date,
       CAST(hour(timezone('Europe/Berlin', time)) AS INTEGER) AS hour, count(*) AS rows,
       {", ".join(f"min({c}) AS min_{c}, max({c}) AS max_{c}" for c in ENERGY_COUNTERS)}
FROM ({UPDATE_READINGS_STORE_SQL}) GROUP BY 1, 2, 3
"""
# Polls of even minutes are differenced without the later backlog of odd ones.
_EVEN_POLLS_SQL = f"SELECT * FROM ({_LANDED_POLLS_SQL}) WHERE minute(time) % 2 = 0"
MAINTAIN_LATEST_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {", ".join(READINGS_COLUMNS)} FROM readings
  UNION ALL SELECT {", ".join(READINGS_COLUMNS)} FROM ({_deltas_sql(_EVEN_POLLS_SQL)})
  UNION ALL SELECT {", ".join(READINGS_COLUMNS)} FROM ({_deltas_sql(_LANDED_POLLS_SQL)})
            WHERE minute(time) % 2 = 1)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY time DESC,
  total_energy_1 DESC NULLS LAST, total_energy_2 DESC NULLS LAST) = 1
"""
