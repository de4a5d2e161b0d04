"""Consumption from cumulative energy counters.

There are four definitions of consumption, and they give different numbers:

* range: maximum minus minimum within a bucket (loses the rise between buckets);
* close-to-close: a bucket's maximum minus the previous bucket's maximum,
  credited to the later bucket (an outage lands in one bucket);
* open-to-open: the next bucket's minimum minus this bucket's minimum,
  credited to the earlier bucket (the last bucket has no value);
* row deltas: each row's value minus the previous row's.

None repairs a counter reset: it shows as a negative value. "Previous" always
means the previous bucket *with rows*; gaps are not filled.

Buckets are aggregated before any window, so bucket windows hold one row per
site and local hour or day: bounded by the time span, not the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.time import LOCAL_ZONE, to_local, wall_seconds
from wattgrid.operators.sequence import CHUNK_SECONDS, with_previous
from wattgrid.schema import ENERGY_COUNTERS


def with_local_calendar(df: DataFrame, tz: str = LOCAL_ZONE, time_col: str = "time") -> DataFrame:
    """Add ``local`` (wall-clock NTZ), ``date``, ``hour`` and ``dom`` (day of month)."""
    return (df.withColumn("local", to_local(time_col, tz))
            .withColumn("date", F.to_date("local"))
            .withColumn("hour", F.hour("local"))
            .withColumn("dom", F.dayofmonth("local")))


def bucket_close(df: DataFrame, counters: Sequence[str], grain: str = "hour",
                 keys: Sequence[str] = ("site_id",), tz: str = LOCAL_ZONE) -> DataFrame:
    """Maximum of each counter per local (date, hour) or per local date."""
    by = ["date", "hour"] if grain == "hour" else ["date"]
    local = with_local_calendar(df.select(*keys, "time", *counters), tz)
    return local.groupBy(*keys, *by).agg(*[F.max(c).alias(c) for c in counters])


def continued_close(df: DataFrame, replacements: DataFrame, counters: dict[int, str],
                    tz: str = LOCAL_ZONE) -> DataFrame:
    """Hourly :func:`bucket_close` of counters that continue over meter replacements.

    ``counters`` names each meter's counter. The distinct ``replaced_at`` times of a site
    and meter cut its readings into segments, and each segment starts from the sum of the
    highest values of those before it. Rows are reduced to one per hour and segment before
    segments are compared; a site's replacement times, a handful, travel as one array.
    """
    cuts = replacements.groupBy("site_id").agg(*[
        F.collect_set(F.when(F.col("meter_id") == m, F.col("replaced_at"))).alias(f"_cuts_{m}")
        for m in counters])
    local = with_local_calendar(df.join(cuts, "site_id", "left"), tz)
    segments = {f"_seg_{m}": F.expr(f"coalesce(size(filter(_cuts_{m}, c -> c <= time)), 0)")
                for m in counters}
    hours = (local.withColumns(segments).groupBy("site_id", "date", "hour", *segments)
             .agg(*[F.max(c).alias(c) for c in counters.values()]))
    long = hours.select("site_id", "date", "hour", F.inline(F.array(*[
        F.struct(F.lit(m).alias("meter"), F.col(f"_seg_{m}").alias("seg"), F.col(c).alias("value"))
        for m, c in counters.items()])))
    before = (Window.partitionBy("site_id", "meter").orderBy("seg")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (long.groupBy("site_id", "meter", "seg").agg(F.max("value").alias("_top"))
              .select("site_id", "meter", "seg",
                      F.coalesce(F.sum("_top").over(before), F.lit(0.0)).alias("_start")))
    return (long.join(starts, ["site_id", "meter", "seg"]).groupBy("site_id", "date", "hour")
            .agg(*[F.max(F.when(F.col("meter") == m, F.col("value") + F.col("_start"))).alias(c)
                   for m, c in counters.items()]))


def close_to_close(buckets: DataFrame, counters: Sequence[str], order: Sequence[str],
                   keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Replace each counter by its rise over the previous existing bucket."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return buckets.select(*keys, *order,
                          *[(F.col(c) - F.lag(c).over(w)).alias(c) for c in counters])


def bucket_open(df: DataFrame, counters: Sequence[str], keys: Sequence[str] = ("site_id",),
                tz: str = LOCAL_ZONE, day_key: str = "date") -> DataFrame:
    """Per local hour bucket: earliest local time ``t_min``, the hour and each
    counter's minimum.

    ``day_key="date"`` buckets by local date and hour. ``day_key="dom"``
    buckets by day of month and hour, so the 5th of October and the 5th of
    November share a bucket.
    """
    local = with_local_calendar(df.select(*keys, "time", *counters), tz)
    return (local.groupBy(*keys, day_key, "hour")
            .agg(F.min("local").alias("t_min"), *[F.min(c).alias(c) for c in counters]))


def open_to_open(buckets: DataFrame, counters: Sequence[str],
                 keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Pairs of consecutive buckets in ``t_min`` order.

    Each pair carries the earlier bucket's ``hour``, the wall-clock ``gap``
    in seconds between the two ``t_min`` values and every counter's rise,
    later minimum minus earlier minimum. A key's first bucket has no pair.
    """
    w = Window.partitionBy(*keys).orderBy("t_min")
    prev_t = F.lag("t_min").over(w)
    pairs = buckets.select(
        *keys,
        F.lag("hour").over(w).alias("hour"),
        wall_seconds(prev_t, F.col("t_min")).alias("gap"),
        *[(F.col(c) - F.lag(c).over(w)).alias(c) for c in counters],
    )
    return pairs.filter(F.col("gap").isNotNull())


def regular_intervals(pairs: DataFrame, period: float = 3600, tolerance: float = 5) -> DataFrame:
    """Keep pairs whose gap lies strictly within ``period ± tolerance``."""
    return pairs.filter((F.col("gap") > period - tolerance) & (F.col("gap") < period + tolerance))


def range_consumption(df: DataFrame, counters: Sequence[str], keys: Sequence[str] = ("site_id",),
                      tz: str = LOCAL_ZONE) -> DataFrame:
    """Per local date, each counter's maximum minus its minimum that day."""
    local = with_local_calendar(df.select(*keys, "time", *counters), tz)
    return local.groupBy(*keys, "date").agg(
        *[(F.max(c) - F.min(c)).alias(c) for c in counters])


def row_deltas(df: DataFrame, counters: Sequence[str], keys: Sequence[str] = ("site_id",),
               time_col: str = "time", chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Add ``elapsed`` seconds and ``delta_<c>`` against each key's previous row.

    The order is time, then the counters, so exact repeats difference to 0.
    A key's first row gets NULLs.
    """
    prev = with_previous(df, counters, keys=keys, time_col=time_col, order=counters,
                         chunk_seconds=chunk_seconds)
    elapsed = (F.unix_micros(F.col(time_col)) - F.unix_micros(F.col("prev_" + time_col))) / 1e6
    return prev.select(
        *[F.col(c) for c in df.columns],
        elapsed.alias("elapsed"),
        *[(F.col(c) - F.col("prev_" + c)).alias("delta_" + c) for c in counters],
    )


def consumption_definitions(df: DataFrame, counter: str = "total_energy_1",
                            keys: Sequence[str] = ("site_id",), tz: str = LOCAL_ZONE,
                            grain: str = "hour") -> DataFrame:
    """All four consumption definitions of one counter per local (date, hour)
    bucket, or per local date with ``grain="day"``."""
    by = ["date", "hour"] if grain == "hour" else ["date"]
    base = row_deltas(df.select(*keys, "time", counter), [counter], keys=keys)
    local = with_local_calendar(base, tz)
    buckets = local.groupBy(*keys, *by).agg(
        F.max(counter).alias("_close"),
        F.min(counter).alias("_open"),
        F.sum("delta_" + counter).alias("row_delta_kwh"),
    )
    w = Window.partitionBy(*keys).orderBy(*by)
    return buckets.select(
        *keys, *by,
        (F.col("_close") - F.col("_open")).alias("range_kwh"),
        (F.col("_close") - F.lag("_close").over(w)).alias("close_to_close_kwh"),
        (F.lead("_open").over(w) - F.col("_open")).alias("open_to_open_kwh"),
        "row_delta_kwh",
    )


def hourly_totals(df: DataFrame, tz: str = LOCAL_ZONE) -> DataFrame:
    """Per site and local (date, hour): ``rows``, the earliest wall-clock time ``first_at``,
    and ``min_<c>`` and ``max_<c>`` of every energy counter. Totals of parts of a table
    merge into those of the whole."""
    local = with_local_calendar(df.select("site_id", "time", *ENERGY_COUNTERS), tz)
    return local.groupBy("site_id", "date", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.min("local").alias("first_at"),
        *[F.expr(f"{low}({c}) AS {low}_{c}") for c in ENERGY_COUNTERS for low in ("min", "max")])


def merge_totals(parts: DataFrame) -> DataFrame:
    """One row per site, date and hour from several :func:`hourly_totals`."""
    return parts.groupBy("site_id", "date", "hour").agg(
        F.sum("rows").alias("rows"), F.min("first_at").alias("first_at"),
        *[F.expr(f"{low}({low}_{c}) AS {low}_{c}") for c in ENERGY_COUNTERS for low in ("min", "max")])


def active_days(daily: DataFrame, use: str = "consumption", temp: str = "temperature",
                min_use: float = 1.0) -> DataFrame:
    """Days with consumption strictly above ``min_use`` and a known temperature."""
    return daily.filter((F.col(use) > min_use) & F.col(temp).isNotNull())


def hour_of_day_profile(buckets: DataFrame, values: Sequence[str],
                        keys: Sequence[str] = ("site_id",), hour: str = "hour") -> DataFrame:
    """Mean of each bucket value per hour of day, across days; NULLs skipped."""
    return buckets.groupBy(*keys, hour).agg(*[F.avg(v).alias(v) for v in values])


def daily_summary(df: DataFrame, gauges: Sequence[str], counters: Sequence[str],
                  keys: Sequence[str] = ("site_id",), tz: str = LOCAL_ZONE) -> DataFrame:
    """Per local date: row count, unweighted mean of each gauge, and the minimum
    and maximum of each counter."""
    local = with_local_calendar(df.select(*keys, "time", *gauges, *counters), tz)
    return local.groupBy(*keys, "date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(g).alias(g) for g in gauges],
        *[agg(c).alias(f"{name}_{c}") for c in counters
          for name, agg in (("min", F.min), ("max", F.max))])


def stack_labelled(frames: dict[str, DataFrame], label_col: str = "location") -> DataFrame:
    """UNION ALL of several frames, each tagged with its constant label."""
    tagged = [df.withColumn(label_col, F.lit(label)) for label, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
