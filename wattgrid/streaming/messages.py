"""Live jobs on probe messages: each one once, and paired with the probe's own dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattgrid.functions.decode import probe_serial_topic, probe_temperature
from wattgrid.session import ensure_utc
from wattgrid.sources.tables import stream_table
from wattgrid.streaming.runner import finish, read_sink, start, work_paths

MESSAGES = "site_id long, time timestamp, topic string, payload double"
PAIRS = "site_id long, device_id string, time timestamp, temperature double, " \
        "message_time timestamp, payload double"


def once_only_stream(messages: DataFrame, within: str = "1 hour") -> DataFrame:
    """Messages without their redeliveries; topics in upper case.

    A redelivery repeats site, time, topic and payload. It is recognised if it is received up
    to ``within`` after the message; state is kept for that long. The watermark follows
    the time of receipt, so messages sent hours late still pass.
    """
    return (messages.withColumn("topic", F.upper("topic")).withWatermark("received_at", within)
            .dropDuplicatesWithinWatermark(["site_id", "time", "topic", "payload"])
            .select("site_id", "time", "topic", "payload"))


def start_land_messages_once(spark: SparkSession, tables: str, sink: str, checkpoint: str,
                             trigger: dict | None = None, max_files: int | None = None,
                             within: str = "1 hour") -> StreamingQuery:
    """Start appending every probe message to ``sink`` once, however often it is delivered."""
    ensure_utc(spark)
    stream = once_only_stream(stream_table(spark, tables, "sensor_messages", max_files), within)
    return start(stream.writeStream.format("parquet").option("path", sink).outputMode("append"),
                 checkpoint, trigger)


def land_messages_once(spark: SparkSession, tables: str, work: str | None = None,
                       max_files: int | None = None, within: str = "1 hour") -> DataFrame:
    """Store probe messages as they arrive, leaving out those the broker delivers again."""
    sink, checkpoint = work_paths(spark, "land-messages-once", work)
    finish(start_land_messages_once(spark, tables, sink, checkpoint, max_files=max_files,
                                    within=within))
    return read_sink(spark, sink, MESSAGES)


LAND_MESSAGES_ONCE_SQL = """
SELECT DISTINCT site_id, time, upper(topic) AS topic, payload FROM sensor_messages
"""


def probe_pairs_stream(dumps: DataFrame, messages: DataFrame, seconds: int = 60,
                       lateness: str = "7 hours") -> DataFrame:
    """Polled probe temperatures beside the messages of the same probe around that time.

    Pairs are at most ``seconds`` apart. Both sides wait for each other for ``lateness``, which
    has to cover the latest message; their state is dropped after that. Failed dumps and
    messages without a value have no pair.
    """
    polled = dumps.select(
        F.col("site_id").alias("_site"), "device_id", F.col("time").alias("_polled"),
        probe_temperature("raw").alias("temperature"), probe_serial_topic("device_id").alias("_topic"))
    sent = messages.select("site_id", F.col("time").alias("message_time"),
                           F.upper("topic").alias("topic"), "payload")
    return (polled.filter("temperature IS NOT NULL").withWatermark("_polled", lateness)
            .join(sent.filter("payload IS NOT NULL").withWatermark("message_time", lateness),
                  F.expr(f"""site_id = _site AND topic = _topic
                             AND message_time >= _polled - INTERVAL {seconds} SECONDS
                             AND message_time <= _polled + INTERVAL {seconds} SECONDS"""))
            .select("site_id", "device_id", F.col("_polled").alias("time"), "temperature",
                    "message_time", "payload"))


def start_pair_probe_readings(spark: SparkSession, tables: str, sink: str, checkpoint: str,
                              trigger: dict | None = None, max_files: int | None = None,
                              seconds: int = 60, lateness: str = "7 hours") -> StreamingQuery:
    """Start appending pairs of polled and sent probe temperatures to ``sink``."""
    ensure_utc(spark)
    dumps, messages = (stream_table(spark, tables, name, max_files)
                       for name in ("probe_dumps", "sensor_messages"))
    pairs = probe_pairs_stream(dumps, messages, seconds, lateness)
    return start(pairs.writeStream.format("parquet").option("path", sink).outputMode("append"),
                 checkpoint, trigger)


def pair_probe_readings(spark: SparkSession, tables: str, work: str | None = None,
                        max_files: int | None = None, seconds: int = 60,
                        lateness: str = "7 hours") -> DataFrame:
    """Compare what a probe reports on its two ways in, while both arrive.

    A probe is polled with its site and also sends messages. Pairs that differ show a
    decoding fault or swapped probes at once. Repeated dumps and messages give one pair.
    """
    sink, checkpoint = work_paths(spark, "pair-probe-readings", work)
    finish(start_pair_probe_readings(spark, tables, sink, checkpoint, max_files=max_files,
                                     seconds=seconds, lateness=lateness))
    return read_sink(spark, sink, PAIRS).distinct()


PAIR_PROBE_READINGS_SQL = """
WITH d AS (
  SELECT *, string_split(string_split(raw, chr(10))[2], ' ')[10] AS tok,
         upper(split_part(device_id, '-', 2)) AS serial FROM probe_dumps),
p AS (
  SELECT site_id, device_id, time, CAST(substr(tok, 3) AS DOUBLE) / 1000 AS temperature,
         serial[11:12] || serial[9:10] || serial[7:8] || serial[5:6] || serial[3:4] || serial[1:2]
           AS topic
  FROM d WHERE regexp_full_match(tok, 't=-?[0-9]+'))
SELECT DISTINCT p.site_id, p.device_id, p.time, p.temperature, m.time AS message_time, m.payload
FROM p JOIN sensor_messages m ON m.site_id = p.site_id AND upper(m.topic) = p.topic
  AND m.time BETWEEN p.time - INTERVAL 60 SECOND AND p.time + INTERVAL 60 SECOND
WHERE m.payload IS NOT NULL
"""
