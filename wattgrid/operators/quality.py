"""Data-quality checks over stored readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.time import elapsed_seconds
from wattgrid.operators.sequence import with_previous
from wattgrid.schema import METER_COLUMNS, READINGS_COLUMNS

COUNTERS = ["total_energy_1", "total_energy_2"]


def poll_times(readings: DataFrame, keys: Sequence[str] = ("site_id",),
               counters: Sequence[str] = COUNTERS) -> DataFrame:
    """Distinct poll times per key with each counter's largest value there."""
    if not counters:
        return readings.select(*keys, "time").distinct()
    return readings.groupBy(*keys, "time").agg(*[F.max(c).alias(c) for c in counters])


def consecutive_polls(readings: DataFrame, keys: Sequence[str] = ("site_id",),
                      counters: Sequence[str] = COUNTERS) -> DataFrame:
    """Consecutive distinct poll times per key, with ``seconds`` between them."""
    times = poll_times(readings, keys, counters)
    prev = with_previous(times, counters, keys=keys)
    return (prev.filter(F.col("prev_time").isNotNull())
            .withColumn("seconds", elapsed_seconds(F.col("prev_time"), F.col("time"))))


def poll_gaps(readings: DataFrame, min_seconds: int = 3600,
              keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Outages: consecutive distinct polls more than ``min_seconds`` apart."""
    pairs = consecutive_polls(readings.select(*keys, "time"), keys, counters=[])
    return pairs.filter(F.col("seconds") > min_seconds).select(
        *keys, F.col("prev_time").alias("gap_start"), F.col("time").alias("gap_end"),
        F.col("seconds").cast("long").alias("seconds"))


def poll_quality_report(readings: DataFrame, keys: Sequence[str] = ("site_id",),
                        columns: Sequence[str] = READINGS_COLUMNS,
                        short_seconds: float = 30, gap_seconds: float = 3600) -> DataFrame:
    """Per key: rows, repeated rows, time span, short intervals, outages,
    missing values and counter drops.

    The table is reduced once to its distinct rows with their copy counts
    (the shuffle that repeated rows need anyway); every count is then a
    weighted sum over distinct rows, and the poll sequence is taken from the
    same reduction. Rows count as equal when two 64-bit hashes of all ``columns``
    agree, so only the hashes and what the report needs are shuffled.
    """
    keys = list(keys)
    copies = F.col("_copies")
    any_meter_null = F.greatest(*[F.col(c).isNull() for c in METER_COLUMNS])
    # A hash passes over NULLs, so it takes in where they are as well.
    whole_row = [*columns, *[F.col(c).isNull() for c in columns]]
    distinct = readings.select(
        *keys, "time", *COUNTERS, (F.col("delta_time") < short_seconds).alias("_short"),
        F.col("outdoor_temp").isNull().alias("_no_outdoor"), any_meter_null.alias("_incomplete"),
        F.xxhash64(*whole_row).alias("_hash"), F.xxhash64(F.lit(1), *whole_row).alias("_hash_2"))
    distinct = distinct.groupBy(*distinct.columns).agg(F.count(F.lit(1)).alias("_copies"))

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, copies)), F.lit(0)).cast("long")

    rows = distinct.groupBy(*keys).agg(
        F.sum(copies).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        weighted(F.col("_short")).alias("short_intervals"),
        weighted(F.col("_no_outdoor")).alias("null_outdoor"),
        weighted(F.col("_incomplete")).alias("incomplete_meter_rows"),
    )
    times = distinct.groupBy(*keys, "time").agg(*[F.max(c).alias(c) for c in COUNTERS])
    prev = with_previous(times, COUNTERS, keys=keys).filter(F.col("prev_time").isNotNull())
    pairs = prev.withColumn("seconds", elapsed_seconds(F.col("prev_time"), F.col("time")))
    drops = [(F.col(c) < F.col("prev_" + c)) for c in COUNTERS]
    sequence = pairs.groupBy(*keys).agg(
        F.count_if(F.col("seconds") > gap_seconds).alias("gaps_over_hour"),
        F.count_if(drops[0] | drops[1]).alias("counter_drops"),
    )
    report = rows.join(sequence, keys, "left")
    return report.select(
        *keys, "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        "first_time", "last_time", "short_intervals",
        F.coalesce("gaps_over_hour", F.lit(0)).alias("gaps_over_hour"),
        "null_outdoor", "incomplete_meter_rows",
        F.coalesce("counter_drops", F.lit(0)).alias("counter_drops"),
    )


def counter_resets(readings: DataFrame, keys: Sequence[str] = ("site_id",),
                   counters: Sequence[str] = COUNTERS) -> DataFrame:
    """Polls where an energy counter falls below its value at the previous
    distinct poll time (a replaced or reset meter), one row per counter."""
    keys = list(keys)
    pairs = consecutive_polls(readings.select(*keys, "time", *counters), keys, counters)
    drops = [pairs.filter(F.col(c) < F.col("prev_" + c)).select(
        *keys, "time", F.col("prev_time").alias("previous_time"), F.lit(c).alias("counter"),
        F.col("prev_" + c).alias("previous"), F.col(c).alias("value"),
        (F.col("prev_" + c) - F.col(c)).alias("drop")) for c in counters]
    out = drops[0]
    for d in drops[1:]:
        out = out.unionByName(d)
    return out


def poll_schedule(readings: DataFrame, sites: DataFrame, keys: Sequence[str] = ("site_id",),
                  tolerance: float = 0.1) -> DataFrame:
    """Each catalogued site's polling against its nominal period.

    Per site: distinct poll times, first and last poll, the mean interval
    ``(last - first) / (polls - 1)``, and how many consecutive intervals are
    within ``tolerance`` of the nominal ``poll_seconds``, shorter than half of
    it, or longer than one and a half times it. Sites that never reported
    keep a row with zero polls; an unknown period leaves the counts NULL.
    """
    keys = list(keys)
    pairs = consecutive_polls(readings.select(*keys, "time"), keys, counters=[])
    period = F.col("poll_seconds")
    gaps = pairs.join(sites.select(*keys, "poll_seconds"), keys).groupBy(*keys).agg(
        F.count_if(F.abs(F.col("seconds") - period) <= period * tolerance).alias("on_schedule"),
        F.count_if(F.col("seconds") < period * 0.5).alias("short_intervals"),
        F.count_if(F.col("seconds") > period * 1.5).alias("long_intervals"))
    span = poll_times(readings.select(*keys, "time"), keys, counters=[]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("polls"), F.min("time").alias("first_poll"),
        F.max("time").alias("last_poll"))
    out = (sites.select(*keys, "name", "feed", "poll_seconds", "commissioned_at")
           .join(span, keys, "left").join(gaps, keys, "left"))
    polls = F.coalesce(F.col("polls"), F.lit(0))
    mean = F.when(polls >= 2, elapsed_seconds(F.col("first_poll"), F.col("last_poll"))
                  / (polls - 1))
    known = period.isNotNull()
    return out.select(
        *keys, "name", "feed", "poll_seconds", "commissioned_at", polls.alias("polls"),
        "first_poll", "last_poll", mean.alias("mean_interval"),
        *[F.when(known, F.coalesce(F.col(c), F.lit(0))).alias(c)
          for c in ("on_schedule", "short_intervals", "long_intervals")])
