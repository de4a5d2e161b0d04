"""The live jobs: decode, route, difference, current values, extremes,
poll assembly, ingest and the probe log, as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wattgrid.functions.time import LOCAL_ZONE, elapsed_seconds
from wattgrid.operators.catalog import route
from wattgrid.operators.decoding import decode_fields, probe_log_rows, to_wide
from wattgrid.operators.ingest import (
    COUNTERS,
    complete_polls,
    fold_polls,
    landed_signal_rows,
)
from wattgrid.operators.sequence import with_previous
from wattgrid.operators.series import LATEST_ORDER
from wattgrid.plans.decoding import DECODE_BUFFER_FIELDS_SQL
from wattgrid.plans.ingest import land_polls
from wattgrid.schema import CURRENT_SIGNALS, READINGS_COLUMNS, READINGS_SCHEMA, WIDE_SIGNALS
from wattgrid.session import ensure_utc
from wattgrid.sources.sinks import publish, read_daily_log, read_measurements
from wattgrid.sources.tables import read_table, stream_table
from wattgrid.streaming.runner import (
    changelog_writer,
    finish,
    latest_versions,
    read_sink,
    start,
    work_paths,
)

WIDE_SCHEMA = T.StructType(READINGS_SCHEMA.fields[:2 + len(WIDE_SIGNALS)])

# ---------------------------------------------------------------- decode


def register_decode_stream(buffers: DataFrame, fields: DataFrame) -> DataFrame:
    """Decoded frequency and voltage values; failed decodes emit nothing."""
    decoded = decode_fields(buffers, fields)
    return decoded.filter(F.col("value").isNotNull())


def start_register_decode(spark: SparkSession, tables: str, sink: str, checkpoint: str,
                          trigger: dict | None = None, max_files: int | None = None
                          ) -> StreamingQuery:
    """Start decoding landed byte frames into the series sink at ``sink``."""
    ensure_utc(spark)
    stream = register_decode_stream(stream_table(spark, tables, "buffer_frames", max_files),
                                    read_table(spark, tables, "frame_fields"))
    return start(stream.writeStream.format("parquet").option("path", sink).outputMode("append"),
                 checkpoint, trigger)


def stream_register_decode(spark: SparkSession, tables: str, work: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Decode landed byte frames as they arrive and append the values to a series sink."""
    sink, checkpoint = work_paths(spark, "stream-register-decode", work)
    finish(start_register_decode(spark, tables, sink, checkpoint, max_files=max_files))
    return spark.read.parquet(sink)

# ---------------------------------------------------------------- route


def route_stream(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Messages routed by exact topic; NULL payloads emit nothing, late ones are kept."""
    routed = route(messages, rules).filter(F.col("value").isNotNull())
    return routed.select("site_id", "time", "measurement", "value")


def start_route_messages(spark: SparkSession, tables: str, sink: str, checkpoint: str,
                         trigger: dict | None = None, max_files: int | None = None
                         ) -> StreamingQuery:
    """Start routing probe messages into one ``sink`` folder per measurement."""
    ensure_utc(spark)
    stream = route_stream(stream_table(spark, tables, "sensor_messages", max_files),
                          read_table(spark, tables, "topic_rules"))
    writer = (stream.writeStream.format("parquet").option("path", sink)
              .partitionBy("measurement").outputMode("append"))
    return start(writer, checkpoint, trigger)


def stream_route_messages(spark: SparkSession, tables: str, work: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Route probe messages to their series, one sink folder per measurement."""
    sink, checkpoint = work_paths(spark, "stream-route-messages", work)
    finish(start_route_messages(spark, tables, sink, checkpoint, max_files=max_files))
    return read_measurements(spark, sink)

# ---------------------------------------------------------------- row deltas

STATE = "site_id long, time timestamp, total_energy_1 double, total_energy_2 double"
DELTAS = "site_id long, time timestamp, delta_time double, " \
         "delta_total_energy_1 double, delta_total_energy_2 double"


def deltas_after(rows: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One batch's rows with their deltas, and the new state of the sites that moved on.

    ``state`` holds each site's latest time and counters. The first row of every later time,
    in counter order, is differenced against the one before it; all other rows (late,
    repeated or equal in time) get NULL deltas and leave the state as it is.
    """
    same_time = Window.partitionBy("site_id", "time").orderBy(*COUNTERS)
    known = state.select("site_id", F.col("time").alias("_known"))
    ranked = (rows.select("site_id", "time", *COUNTERS)
              .withColumn("_rank", F.row_number().over(same_time)).join(known, "site_id", "left")
              .withColumn("_counts", (F.col("_rank") == 1)
                          & F.coalesce(F.col("time") > F.col("_known"), F.lit(True))))
    held = state.join(rows.select("site_id").distinct(), "site_id", "left_semi")
    line = (ranked.filter("_counts").select("site_id", "time", *COUNTERS, F.lit(True).alias("_new"))
            .unionByName(held.withColumn("_new", F.lit(False))))
    counted = with_previous(line, COUNTERS).filter("_new").select(
        "site_id", "time", elapsed_seconds(F.col("prev_time"), F.col("time")).alias("delta_time"),
        *[(F.col(c) - F.col("prev_" + c)).alias("delta_" + c) for c in COUNTERS])
    others = ranked.filter("NOT _counts").select("site_id", "time")
    last = line.groupBy("site_id").agg(
        F.max_by(F.struct("time", *COUNTERS), "time").alias("_last"),
        F.bool_or("_new").alias("_moved")).filter("_moved").select("site_id", "_last.*")
    return counted.unionByName(others, allowMissingColumns=True), last


def start_row_deltas(spark: SparkSession, tables: str, sink: str, checkpoint: str,
                     trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Start the row deltas against each site's state, appended to ``sink``.

    Every batch logs the new state of the sites that it moved on in ``<sink>-state``; of that
    log only the newest era is read.
    """
    ensure_utc(spark)
    states = f"{sink}-state"
    log_states = changelog_writer(states, ["site_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        before = (latest_versions(spark, states, ["site_id"], before=batch_id)
                  if batch_id else spark.createDataFrame([], STATE))
        deltas, after = deltas_after(batch, before)
        log_states(after, batch_id)
        publish(deltas, sink, f"batch_id={batch_id}")

    return start(stream_table(spark, tables, "readings", max_files).writeStream
                 .foreachBatch(write), checkpoint, trigger)


def stream_row_deltas(spark: SparkSession, tables: str, work: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Emit each arriving reading with elapsed seconds and energy increases
    against the site's state."""
    sink, checkpoint = work_paths(spark, "stream-row-deltas", work)
    finish(start_row_deltas(spark, tables, sink, checkpoint, max_files=max_files))
    return read_sink(spark, sink, DELTAS)

# ---------------------------------------------------------------- current values

CURRENT_COLUMNS = ["time", *CURRENT_SIGNALS]


def current_values_stream(readings: DataFrame) -> DataFrame:
    """Each site's latest row as a streaming aggregate; a late row never
    replaces a newer one."""
    picked = F.max_by(F.struct(*CURRENT_COLUMNS), F.struct(*LATEST_ORDER)).alias("_row")
    return readings.groupBy("site_id").agg(picked).select(
        "site_id", *[F.col("_row." + c).alias(c) for c in CURRENT_COLUMNS])


def start_live_current_values(spark: SparkSession, tables: str, sink: str, checkpoint: str,
                              trigger: dict | None = None, max_files: int | None = None
                              ) -> StreamingQuery:
    """Start keeping current values per site as a changelog under ``sink``."""
    ensure_utc(spark)
    stream = current_values_stream(stream_table(spark, tables, "readings", max_files))
    writer = stream.writeStream.outputMode("update").foreachBatch(
        changelog_writer(sink, ["site_id"]))
    return start(writer, checkpoint, trigger)


def live_current_values(spark: SparkSession, tables: str, work: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Keep each site's current values up to date; every trigger writes the
    sites that changed, and the newest version per site is the display."""
    sink, checkpoint = work_paths(spark, "live-current-values", work)
    finish(start_live_current_values(spark, tables, sink, checkpoint, max_files=max_files))
    return latest_versions(spark, sink, ["site_id"])

# ---------------------------------------------------------------- daily extremes


def daily_extremes_stream(readings: DataFrame, lateness: str = "2 hours",
                          col: str = "outdoor_temp") -> DataFrame:
    """Tumbling UTC-day minimum and maximum; a day's state is dropped once
    the watermark passes its end."""
    return (readings.withWatermark("time", lateness)
            .groupBy("site_id", F.window("time", "1 day").alias("_w"))
            .agg(F.min(col).alias("min_outdoor"), F.max(col).alias("max_outdoor"))
            .select("site_id", F.col("_w.start").alias("day"), "min_outdoor", "max_outdoor"))


def start_live_daily_extremes(spark: SparkSession, tables: str, sink: str, checkpoint: str,
                              trigger: dict | None = None, max_files: int | None = None,
                              lateness: str = "2 hours") -> StreamingQuery:
    """Start keeping daily outdoor extremes per site as a changelog under ``sink``."""
    ensure_utc(spark)
    stream = daily_extremes_stream(stream_table(spark, tables, "readings", max_files), lateness)
    writer = stream.writeStream.outputMode("update").foreachBatch(
        changelog_writer(sink, ["site_id", "day"]))
    return start(writer, checkpoint, trigger)


def live_daily_extremes(spark: SparkSession, tables: str, work: str | None = None,
                        max_files: int | None = None, lateness: str = "2 hours") -> DataFrame:
    """Daily outdoor extremes per site, updated every trigger for open days."""
    sink, checkpoint = work_paths(spark, "live-daily-extremes", work)
    finish(start_live_daily_extremes(spark, tables, sink, checkpoint, max_files=max_files,
                                     lateness=lateness))
    return latest_versions(spark, sink, ["site_id", "day"])

# ---------------------------------------------------------------- poll assembly


def assemble_polls_stream(measurements: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Wide polls from long measurements, each emitted once when the watermark passes it."""
    return to_wide(measurements.withWatermark("time", lateness))


def start_assemble_polls(spark: SparkSession, tables: str, sink: str, checkpoint: str,
                         trigger: dict | None = None, max_files: int | None = None,
                         lateness: str = "10 minutes") -> StreamingQuery:
    """Start appending each poll to ``sink`` once, when the watermark passes it."""
    ensure_utc(spark)
    polls = assemble_polls_stream(stream_table(spark, tables, "measurements", max_files), lateness)
    return start(polls.writeStream.format("parquet").option("path", sink).outputMode("append"),
                 checkpoint, trigger)


def assembled_polls(spark: SparkSession, tables: str, sink: str) -> DataFrame:
    """The final polls in ``sink`` and those still open, as far as they have arrived.

    A watermark passes polls in time order, so the open ones are newer than every final one.
    """
    final = read_sink(spark, sink, WIDE_SCHEMA)
    rest = newer_than(read_table(spark, tables, "measurements"), final)
    return final.unionByName(to_wide(rest)).select("site_id", "time", *WIDE_SIGNALS)


def newer_than(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """Rows later than every row of ``judged``; all of them if that is empty."""
    newest = judged.agg(F.max(F.unix_micros("time"))).first()[0]
    return rows if newest is None else rows.filter(
        F.col("time") > F.timestamp_micros(F.lit(newest)))


def stream_assemble_polls(spark: SparkSession, tables: str, work: str | None = None,
                          max_files: int | None = None, lateness: str = "10 minutes"
                          ) -> DataFrame:
    """Assemble long measurements into wide polls as they stream in, each poll once.

    Polls still open when the input ends are returned as well, but stay out of the sink,
    so a later run can complete them.
    """
    sink, checkpoint = work_paths(spark, "stream-assemble-polls", work)
    finish(start_assemble_polls(spark, tables, sink, checkpoint, max_files=max_files,
                                lateness=lateness))
    return assembled_polls(spark, tables, sink)

# ---------------------------------------------------------------- ingest


def landed_stream(spark: SparkSession, tables: str, max_files: int | None = None,
                  lateness: str = "10 minutes") -> DataFrame:
    """Folded landed polls (frames and dumps as file streams, catalogs static).

    Each stream has its own watermark, and the slower one counts: a poll stays open until
    both have passed it, however unevenly their files arrive.
    """
    frames, dumps = (stream_table(spark, tables, name, max_files).withWatermark("time", lateness)
                     for name in ("register_frames", "probe_dumps"))
    return fold_polls(landed_signal_rows(frames, dumps, read_table(spark, tables, "registers"),
                                         read_table(spark, tables, "sensors")))


def start_ingest_polls(spark: SparkSession, tables: str, target: str, checkpoint: str,
                       trigger: dict | None = None, max_files: int | None = None,
                       lateness: str = "10 minutes") -> StreamingQuery:
    """Start adding landed polls to the readings dataset ``target``.

    A poll is judged when the watermark passes it: complete, unconflicted polls are
    differenced against the stored readings and ``target``, and added once. Each batch's
    judged polls go to ``<target>-judged`` first; the differencing then runs as an ordinary
    batch job, since a micro-batch's own plan runs without adaptive execution.
    """
    ensure_utc(spark)
    stored = read_table(spark, tables, "readings").select(*READINGS_COLUMNS)

    def write(folded: DataFrame, batch_id: int) -> None:
        publish(folded, f"{target}-judged", f"batch_id={batch_id}")
        judged = spark.read.schema(folded.schema).parquet(f"{target}-judged/batch_id={batch_id}")
        land_polls(spark, complete_polls(judged), target, stored)

    return start(landed_stream(spark, tables, max_files, lateness).writeStream
                 .outputMode("append").foreachBatch(write), checkpoint, trigger)


def stream_ingest_polls(spark: SparkSession, tables: str, work: str | None = None,
                        max_files: int | None = None, lateness: str = "10 minutes",
                        drain: bool = True) -> DataFrame:
    """Ingest landed frames and dumps continuously into the readings store.

    With ``drain``, polls still open at the end of the input are judged too, and the
    complete ones added. A later run completes the others and repeats none.
    """
    target, checkpoint = work_paths(spark, "stream-ingest-polls", work)
    finish(start_ingest_polls(spark, tables, target, checkpoint, max_files=max_files,
                              lateness=lateness))
    if drain:
        judged = read_sink(spark, f"{target}-judged", "time timestamp")
        rows = landed_signal_rows(newer_than(read_table(spark, tables, "register_frames"), judged),
                                  newer_than(read_table(spark, tables, "probe_dumps"), judged),
                                  read_table(spark, tables, "registers"),
                                  read_table(spark, tables, "sensors"))
        land_polls(spark, complete_polls(fold_polls(rows)), target,
                   read_table(spark, tables, "readings").select(*READINGS_COLUMNS))
    return read_sink(spark, target, READINGS_SCHEMA)

# ---------------------------------------------------------------- probe log


def start_probe_log(spark: SparkSession, tables: str, sink: str, checkpoint: str,
                    trigger: dict | None = None, max_files: int | None = None,
                    tz: str = LOCAL_ZONE) -> StreamingQuery:
    """Start appending probe log lines per site and local day under ``sink``."""
    ensure_utc(spark)
    lines = probe_log_rows(stream_table(spark, tables, "probe_dumps", max_files), tz)
    writer = (lines.select("site_id", "log_day", "line").repartition("site_id", "log_day")
              .writeStream.format("text")
              .option("path", sink).partitionBy("site_id", "log_day").outputMode("append"))
    return start(writer, checkpoint, trigger)


def stream_probe_log(spark: SparkSession, tables: str, work: str | None = None,
                     max_files: int | None = None, tz: str = LOCAL_ZONE) -> DataFrame:
    """Append probe log lines per site and local day as dumps land."""
    sink, checkpoint = work_paths(spark, "stream-probe-log", work)
    finish(start_probe_log(spark, tables, sink, checkpoint, max_files=max_files, tz=tz))
    return read_daily_log(spark, sink)


# What the decode and route streams hold once their whole input has arrived.
STREAM_REGISTER_DECODE_SQL = f"SELECT * FROM ({DECODE_BUFFER_FIELDS_SQL}) WHERE value IS NOT NULL"
STREAM_ROUTE_MESSAGES_SQL = """
SELECT m.site_id, m.time, r.measurement, m.payload AS value
FROM sensor_messages m JOIN topic_rules r ON r.topic = m.topic
WHERE m.payload IS NOT NULL
"""

# Streaming row deltas over the whole table in one batch: the first row of
# each (site, time) in counter order is differenced against the previous
# time's first row; the other rows of that time get NULL deltas.
STREAM_ROW_DELTAS_SQL = """
WITH r AS (
  SELECT site_id, time, total_energy_1 AS e1, total_energy_2 AS e2,
         row_number() OVER (PARTITION BY site_id, time
                            ORDER BY total_energy_1 NULLS FIRST, total_energy_2 NULLS FIRST) AS k
  FROM readings),
f AS (SELECT site_id, time, e1, e2 FROM r WHERE k = 1),
p AS (SELECT site_id, time, epoch(time) - epoch(lag(time) OVER w) AS dt,
             e1 - lag(e1) OVER w AS d1, e2 - lag(e2) OVER w AS d2
      FROM f WINDOW w AS (PARTITION BY site_id ORDER BY time))
SELECT r.site_id, r.time,
       CASE WHEN r.k = 1 THEN p.dt END AS delta_time,
       CASE WHEN r.k = 1 THEN p.d1 END AS delta_total_energy_1,
       CASE WHEN r.k = 1 THEN p.d2 END AS delta_total_energy_2
FROM r JOIN p USING (site_id, time)
"""
