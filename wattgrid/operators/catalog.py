"""Catalog lookups: expected signals, probe identities and message routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.decode import probe_serial_topic
from wattgrid.operators.decoding import signal_name


def expected_signals(registers: DataFrame, meters: DataFrame) -> DataFrame:
    """Every meter signal a complete poll contains: each quantity for each meter.

    Both inputs are fixed device catalogs of a few rows (15 register
    quantities, 2 meters), so their product is bounded by the catalogs.
    """
    both = registers.select("quantity", "address").crossJoin(
        F.broadcast(meters.select("meter_id", "label")))
    return both.select("quantity", "meter_id",
                       signal_name(F.col("quantity"), F.col("meter_id")).alias("signal"),
                       "address", "label")


def match_topics(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Pair each distinct ``(site_id, topic)`` with the site's probes it names.

    A topic is a probe serial with its byte order reversed; case on either
    side does not matter and the family prefix is ignored. Topics with no
    probe keep one row with NULL ``device_id`` and ``signal``.
    """
    topics = messages.select("site_id", "topic").distinct()
    probes = sensors.select(F.col("site_id").alias("_site"), "device_id", "signal",
                            probe_serial_topic("device_id").alias("_key"))
    joined = topics.join(probes, (topics.site_id == probes._site)
                         & (F.upper(topics.topic) == probes._key), "left")
    return joined.select("site_id", "topic", "device_id", "signal")


def route(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Send each message to every rule with exactly its topic; others are dropped."""
    return messages.join(rules.select("topic", "measurement"), "topic").select(
        "site_id", "time", "received_at", "topic", "measurement",
        F.col("payload").alias("value"))
