"""Series operators: latest values, extremes, ranges, flags and smoothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.time import LOCAL_ZONE, elapsed_seconds, to_local
from wattgrid.operators.sequence import (
    BLOCK_ROWS,
    CHUNK_SECONDS,
    rolling_frames,
    with_positions,
    with_previous,
)

# Tie-break when rows share the latest time: larger counters win, NULL lowest.
LATEST_ORDER = ["time", "total_energy_1", "total_energy_2"]


def latest_values(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("site_id",),
                  order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """Each key's latest row (by ``order``), with ``cols`` taken from that row.

    A NULL in the latest row stays NULL. ``max_by`` is a partial aggregate, so a
    large key is reduced map-side before the shuffle.
    """
    keys = list(keys)
    picked = F.max_by(F.struct(*cols), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_row." + c).alias(c) for c in cols])


def bucket_extremes(df: DataFrame, col: str, width: str = "1 day",
                    keys: Sequence[str] = ("site_id",), time_col: str = "time",
                    bucket_col: str = "day", names: tuple[str, str] | None = None) -> DataFrame:
    """Minimum and maximum of ``col`` per epoch-aligned bucket of ``width``;
    empty buckets are not filled. ``names`` defaults to ``min_<col>``,
    ``max_<col>`` without a ``_temp`` suffix (``min_outdoor``)."""
    stem = col.removesuffix("_temp")
    lo, hi = names or (f"min_{stem}", f"max_{stem}")
    return (df.groupBy(*keys, F.window(time_col, width).alias("_w"))
            .agg(F.min(col).alias(lo), F.max(col).alias(hi))
            .select(*keys, F.col("_w.start").alias(bucket_col), lo, hi))


def time_range(df: DataFrame, start: Column, end: Column, time_col: str = "time",
               day_col: str = "day") -> DataFrame:
    """Rows with ``start <= time <= end``; literal bounds reach the Parquet scan.

    On a store partitioned by UTC ``day`` the matching day predicate is added,
    so only the partitions in range are listed and read.
    """
    out = df.filter(F.col(time_col).between(start, end))
    if day_col in df.columns:
        out = out.filter(F.col(day_col).between(F.to_date(start), F.to_date(end)))
    return out


def flag_time_of_day(df: DataFrame, start: str = "04:00:00", end: str = "20:00:00",
                     tz: str = LOCAL_ZONE, time_col: str = "time", flag: str = "daytime") -> DataFrame:
    """Flag rows whose local time of day is in ``[start, end)``."""
    def secs(hms: str) -> int:
        h, m, s = (int(p) for p in hms.split(":"))
        return h * 3600 + m * 60 + s

    local = to_local(time_col, tz)
    of_day = F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)
    return df.withColumn(flag, (of_day >= secs(start)) & (of_day < secs(end)))


def band(value: Column, threshold: float = 80.0) -> Column:
    """'red' at or above the threshold, 'green' below, NULL for NULL."""
    return F.when(value >= threshold, F.lit("red")).when(value < threshold, F.lit("green"))


def mask_outliers(c: Column, limit: float = 0.1) -> Column:
    """Keep values with magnitude up to ``limit``; others become NULL (rows stay)."""
    return F.when(F.abs(c) <= limit, c)


def temperature_drift(df: DataFrame, col: str = "hot_water_temp",
                      keys: Sequence[str] = ("site_id",), time_col: str = "time",
                      per_seconds: float = 60.0, limit: float = 0.1,
                      chunk_seconds: int = CHUNK_SECONDS, block_rows: int = BLOCK_ROWS
                      ) -> DataFrame:
    """Smoothed value, slope per minute, masked slope and smoothed masked slope.

    Frames count rows, not time: ``smoothed`` is the centred five-row mean
    (all five present and non-NULL), ``slope`` the backward difference per
    ``per_seconds`` (NULL on the first row and on zero elapsed time),
    ``masked_slope`` the slope where ``|slope| <= limit``, and
    ``smoothed_masked`` the mean over rows i-30 to i+29 when at least 55 are
    non-NULL. Masked rows keep their place in the frames.
    """
    keys = list(keys)
    base = with_positions(df.select(*keys, time_col, F.col(col).alias("value")), keys=keys,
                          time_col=time_col, order=["value"], chunk_seconds=chunk_seconds)

    def slope_stage(w):
        dt = (F.unix_micros(F.col(time_col)) - F.unix_micros(F.lag(time_col).over(w))) / 1e6
        dy = F.col("value") - F.lag("value").over(w)
        slope = F.when(dt != 0, dy / (dt / per_seconds))
        return [slope.alias("slope")]

    def mask_stage(_w):
        return [mask_outliers(F.col("slope"), limit).alias("masked_slope")]

    def frames(w):
        five = w.rowsBetween(-2, 2)
        sixty = w.rowsBetween(-30, 29)
        smoothed = F.when(F.count("value").over(five) == 5, F.avg("value").over(five))
        smoothed_masked = F.when(F.count("masked_slope").over(sixty) >= 55,
                                 F.avg("masked_slope").over(sixty))
        return [smoothed.alias("smoothed"), smoothed_masked.alias("smoothed_masked")]

    out = rolling_frames(base, frames, before=31, after=29, keys=keys, block_rows=block_rows,
                         stages=[slope_stage, mask_stage])
    return out.select(*keys, time_col, "value", "smoothed", "slope", "masked_slope",
                      "smoothed_masked")


def select_series(df: DataFrame, aliases: dict[str, str], time_col: str = "time",
                  keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Project keys, time and signals under display names (any Unicode text,
    spaces included); every other column is dropped."""
    return df.select(*keys, time_col, *[F.col(c).alias(a) for c, a in aliases.items()])


def rolling_mean(df: DataFrame, col: str, before: int, after: int, min_count: int,
                 keys: Sequence[str] = ("site_id",), time_col: str = "time",
                 out: str | None = None, chunk_seconds: int = CHUNK_SECONDS,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Mean of ``col`` over rows i-``before`` to i+``after`` in time order, where
    at least ``min_count`` of them are non-NULL, else NULL.

    A centred five-row mean that needs all five is ``(2, 2, 5)``; a centred
    60-row mean with 55 values is ``(30, 29, 55)``. Frames count rows, not time.
    """
    keys = list(keys)
    out = out or f"{col}_mean"
    base = with_positions(df, keys=keys, time_col=time_col, order=[col],
                          chunk_seconds=chunk_seconds)

    def frames(w):
        f = w.rowsBetween(-before, after)
        return [F.when(F.count(col).over(f) >= min_count, F.avg(col).over(f)).alias(out)]

    return rolling_frames(base, frames, before=before, after=after, keys=keys,
                          block_rows=block_rows).drop("_pos")


def derivative(df: DataFrame, y: str, per_seconds: float = 60.0,
               keys: Sequence[str] = ("site_id",), time_col: str = "time",
               out: str = "slope", chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Backward difference of ``y`` per ``per_seconds`` of true elapsed time;
    NULL on a key's first row, with a NULL operand or zero elapsed time."""
    prev = with_previous(df, [y], keys=keys, time_col=time_col, order=[y],
                         chunk_seconds=chunk_seconds)
    dt_s = (F.unix_micros(F.col(time_col)) - F.unix_micros(F.col("prev_" + time_col))) / 1e6
    slope = F.when(dt_s != 0, (F.col(y) - F.col("prev_" + y)) / (dt_s / per_seconds))
    return prev.withColumn(out, slope).drop("prev_" + time_col, "prev_" + y)


def with_last_mark(rows: DataFrame, mark: str, out: str, chunk_seconds: int = CHUNK_SECONDS
                   ) -> DataFrame:
    """Add ``out``, the site's latest non-NULL ``mark`` (a time) up to and with each row.

    Rows are compared within time chunks; earlier chunks hand on their last mark.
    """
    rows = rows.withColumn("_chunk", F.floor(F.unix_seconds("time") / chunk_seconds))
    earlier = (Window.partitionBy("site_id").orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    handed = (rows.groupBy("site_id", "_chunk").agg(F.max(mark).alias("_last"))
              .select("site_id", "_chunk", F.max("_last").over(earlier).alias("_handed")))
    so_far = (Window.partitionBy("site_id", "_chunk").orderBy("time")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(handed, ["site_id", "_chunk"])
            .withColumn(out, F.coalesce(F.max(mark).over(so_far), "_handed"))
            .drop("_chunk", "_handed"))


def running_periods(times: DataFrame, value: str, carried: str, least: float,
                    most_seconds: int = 3600, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Longest runs of consecutive rows with ``value`` >= ``least``, each at most
    ``most_seconds`` after the one before.

    ``times`` has one row per site and time. Gives each run's first and last time, its
    ``readings``, its highest value as ``peak``, and ``carried`` at both ends.
    """
    rows = with_previous(times, [value], chunk_seconds=chunk_seconds)
    goes_on = ((F.col(f"prev_{value}") >= least)
               & (elapsed_seconds(F.col("prev_time"), F.col("time")) <= most_seconds))
    begins = F.when(~F.coalesce(goes_on, F.lit(False)), F.col("time"))
    rows = rows.where(F.col(value) >= least).withColumn("_begins", begins)
    return (with_last_mark(rows, "_begins", "started_at", chunk_seconds)
            .groupBy("site_id", "started_at")
            .agg(F.max("time").alias("ended_at"), F.count(F.lit(1)).alias("readings"),
                 F.max(value).alias("peak"), F.min(F.struct("time", carried)).alias("_first"),
                 F.max(F.struct("time", carried)).alias("_last"))
            .select("site_id", "started_at", "ended_at", "readings", "peak",
                    F.col(f"_first.{carried}").alias(f"start_{carried}"),
                    F.col(f"_last.{carried}").alias(f"end_{carried}")))


def rising_runs(df: DataFrame, value: str, carried: str, per_minute: float = 0.1,
                min_rise: float = 2.0, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Longest unbroken runs of rises above ``per_minute`` that reach ``min_rise`` together.

    ``df`` has one row per site and time. Each run gives its first and last time, value and
    ``carried`` value. Values are compared in whole thousandths. A run is named by the
    last row before it that did not rise, which is its first reading; where that lies in
    an earlier time chunk, it comes from the chunks' own last such rows.
    """
    rows = with_previous(df.withColumn("_milli", F.round(F.col(value) * 1000)),
                         [value, carried, "_milli"], chunk_seconds=chunk_seconds)
    micros = F.unix_micros("time") - F.unix_micros("prev_time")
    rises = ((F.col("_milli") - F.col("prev__milli")) * 60_000_000
             > F.lit(round(per_minute * 1000)) * micros)
    rows = rows.withColumn("_still", F.when(~F.coalesce(rises, F.lit(False)), F.col("time")))
    runs = (with_last_mark(rows, "_still", "started_at", chunk_seconds)
            .filter(F.col("_still").isNull())
            .groupBy("site_id", "started_at")
            .agg(F.min(F.struct("time", f"prev_{value}", f"prev_{carried}", "prev__milli"))
                 .alias("_first"),
                 F.max(F.struct("time", value, carried, "_milli")).alias("_end")))
    return (runs.filter(F.col("_end._milli") - F.col("_first.prev__milli") >= round(min_rise * 1000))
            .select("site_id", "started_at", F.col("_end.time").alias("ended_at"),
                    F.col(f"_first.prev_{value}").alias("start_value"),
                    F.col(f"_end.{value}").alias("end_value"),
                    F.col(f"_first.prev_{carried}").alias("start_carried"),
                    F.col(f"_end.{carried}").alias("end_carried")))


def nearest_values(events: DataFrame, stored: DataFrame, keys: Sequence[str],
                   within: int = 60) -> DataFrame:
    """Add ``nearest``, the ``stored`` value closest in time to each distinct event.

    ``stored`` has one ``value`` per ``keys`` and ``time``. At most ``within`` seconds may
    lie between the two; of equally near times the earlier wins; NULL without one. Both
    sides are joined by time slots of ``within`` seconds, an event with its own slot and
    the two beside it, so no task holds more than a few slots of one key.
    """
    slot = F.floor(F.unix_seconds("time") / within)
    near = F.explode(F.array(slot - 1, slot, slot + 1)).alias("_slot")
    kept = stored.select(*keys, slot.alias("_slot"), F.col("time").alias("_at"),
                         F.col("value").alias("_stored"))
    apart = F.abs(F.unix_micros("time") - F.unix_micros("_at"))
    close = apart <= within * 1_000_000
    return (events.select("*", near).join(kept, [*keys, "_slot"], "left")
            .groupBy(*events.columns)
            .agg(F.min(F.when(close, F.struct(apart.alias("apart"), "_at", "_stored"))).alias("_n"))
            .select(*events.columns, F.col("_n._stored").alias("nearest")))
