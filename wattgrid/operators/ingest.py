"""Poll assembly, completeness and differencing against stored history.

A poll is a ``(site_id, time)``. Landed register frames and probe dumps are
decoded, labelled and folded into one wide row per poll. A poll is complete
when each of the 30 meter signals and six temperatures has exactly one
distinct non-NULL value. New rows are then differenced against the site's
latest strictly earlier row among the stored readings and the other new rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.decode import probe_temperature, register_value
from wattgrid.functions.numeric import quantize
from wattgrid.functions.time import elapsed_seconds
from wattgrid.operators.decoding import signal_name, to_wide
from wattgrid.operators.sequence import with_previous
from wattgrid.schema import METER_COLUMNS, READINGS_COLUMNS, TEMPERATURES, WIDE_SIGNALS

COUNTERS = ["total_energy_1", "total_energy_2"]


def landed_signal_rows(frames: DataFrame, dumps: DataFrame, registers: DataFrame,
                       sensors: DataFrame) -> DataFrame:
    """Long rows ``(site_id, time, signal, value, from_frame)`` of a landing.

    Frames at addresses outside the catalog keep a NULL signal, so that their
    poll is still seen; dumps of probes without a catalogued signal are
    dropped.
    """
    meter = (frames.join(registers.select("address", "quantity"), "address", "left")
             .select("site_id", "time",
                     F.when(F.col("quantity").isNotNull(),
                            signal_name(F.col("quantity"), F.col("meter_id"))).alias("signal"),
                     register_value("registers").alias("value"),
                     F.lit(True).alias("from_frame")))
    catalog = sensors.filter(F.col("signal").isNotNull()).select(
        F.col("site_id").alias("_site"), F.lower("device_id").alias("_dev"), "signal")
    temps = (dumps.join(catalog, (dumps.site_id == catalog._site)
                        & (F.lower(dumps.device_id) == catalog._dev))
             .select("site_id", "time", "signal", probe_temperature("raw").alias("value"),
                     F.lit(False).alias("from_frame")))
    return meter.unionByName(temps)


def fold_polls(rows: DataFrame, signals: Sequence[str] = WIDE_SIGNALS) -> DataFrame:
    """Per poll and signal: minimum and maximum of the non-NULL values.

    A signal is present when its minimum is not NULL, and has two distinct
    values when ``min != max``; both work as a streaming aggregate. The
    36-signal expressions are written as SQL expression text, one call per
    aggregate.
    """
    aggs = ["max(from_frame) AS _polled"]
    for s in signals:
        v = f"CASE WHEN signal = '{s}' THEN value END"
        aggs += [f"min({v}) AS _lo_{s}", f"max({v}) AS _hi_{s}"]
    return rows.groupBy("site_id", "time").agg(*[F.expr(a) for a in aggs])


def _count_sql(signals: Sequence[str], test: str) -> str:
    return " + ".join(f"CAST(coalesce({test.format(s=s)}, false) AS INT)" for s in signals)


def poll_check(folded: DataFrame) -> DataFrame:
    """Signal counts, conflicts and completeness of each folded poll."""
    present, conflict = "_lo_{s} IS NOT NULL", "_lo_{s} != _hi_{s}"
    out = folded.filter("_polled").selectExpr(
        "site_id", "time",
        f"CAST({_count_sql(METER_COLUMNS, present)} AS INT) AS meter_signals",
        f"CAST({_count_sql(METER_COLUMNS, conflict)} AS INT) AS conflicting_signals",
        f"CAST({_count_sql(TEMPERATURES, present)} AS INT) AS temperatures",
        f"CAST({_count_sql(TEMPERATURES, conflict)} AS INT) AS conflicting_temperatures")
    complete = ((F.col("meter_signals") == len(METER_COLUMNS))
                & (F.col("temperatures") == len(TEMPERATURES))
                & (F.col("conflicting_signals") == 0) & (F.col("conflicting_temperatures") == 0))
    return out.withColumn("complete", complete)


def complete_polls(folded: DataFrame, signals: Sequence[str] = WIDE_SIGNALS) -> DataFrame:
    """Wide rows of polls whose every signal has exactly one distinct value,
    rounded half-to-even to 12 decimals."""
    single = " AND ".join(f"_lo_{s} = _hi_{s}" for s in signals)
    return folded.filter(f"_polled AND {single}").selectExpr(
        "site_id", "time", *[f"bround(_lo_{s}, 12) AS {s}" for s in signals])


def polls_without_temperatures(folded: DataFrame) -> DataFrame:
    """Wide rows of polls that are incomplete only because temperatures are missing."""
    meters = " AND ".join(f"_lo_{s} = _hi_{s}" for s in METER_COLUMNS)
    agree = " AND ".join(f"coalesce(_lo_{s} = _hi_{s}, true)" for s in TEMPERATURES)
    lacking = " OR ".join(f"_lo_{s} IS NULL" for s in TEMPERATURES)
    return folded.filter(f"_polled AND {meters} AND {agree} AND ({lacking})").selectExpr(
        "site_id", "time", *[f"_lo_{s} AS {s}" for s in WIDE_SIGNALS])


def complete_wide(wide: DataFrame, signals: Sequence[str] = WIDE_SIGNALS) -> DataFrame:
    """Keep polls with every signal non-NULL, rounded to 12 decimals."""
    known = " AND ".join(f"{s} IS NOT NULL" for s in signals)
    return wide.filter(known).selectExpr(
        "site_id", "time", *[f"bround({s}, 12) AS {s}" for s in signals])


def assemble_measurements(measurements: DataFrame) -> DataFrame:
    """Complete wide polls from long measurements."""
    return complete_wide(to_wide(measurements))


def _last_before(stored: DataFrame, first_new: DataFrame, keys: list[str],
                 counters: Sequence[str]) -> DataFrame:
    """Per key, the latest stored time strictly before its first new row, with
    each counter's largest value at that time."""
    return (stored.join(first_new, keys).filter(F.col("time") < F.col("_first_new"))
            .groupBy(*keys).agg(F.max("time").alias("time"),
                                *[F.max_by(c, F.struct("time", c)).alias(c) for c in counters]))


def not_stored(new: DataFrame, stored: DataFrame, keys: Sequence[str] = ("site_id", "time")
               ) -> DataFrame:
    """Rows of ``new`` whose site and time ``stored`` does not hold yet; only the part of
    ``stored`` from the earliest new row on is read."""
    earliest = new.agg(F.min(F.unix_micros("time"))).first()[0]
    if earliest is None:
        return new
    return new.join(since(stored, earliest).select(*keys), list(keys), "left_anti")


def since(stored: DataFrame, start: int) -> DataFrame:
    """Stored rows from ``start`` (epoch microseconds) on; a store partitioned by UTC
    ``day`` lists only those days. Rows without a ``day`` come from other stores."""
    bound = F.timestamp_micros(F.lit(start))
    rows = stored.filter(F.col("time") >= bound)
    if "day" not in stored.columns:
        return rows
    return rows.filter(F.col("day").isNull() | (F.col("day") >= F.to_date(bound)))


def deltas_against(new: DataFrame, stored: DataFrame, keys: Sequence[str] = ("site_id",),
                   counters: Sequence[str] = COUNTERS,
                   lookback: dt.timedelta = dt.timedelta(days=2)) -> DataFrame:
    """Add ``delta_time`` and ``delta_<counter>`` against the latest strictly
    earlier row among ``stored`` and the other rows of ``new``.

    Where several rows share that time, each counter uses its largest value
    there. Only the part of ``stored`` that can precede a new row is read:
    rows from ``lookback`` before the earliest new row on, a range filter that
    reaches the scan. Sites whose previous stored row is older than that are
    looked up again in the rest of the history, for those sites only.
    """
    keys = list(keys)
    first_new = new.groupBy(*keys).agg(F.min("time").alias("_first_new"))
    earliest = first_new.agg(F.min(F.unix_micros("_first_new"))).first()[0]
    history = stored.select(*keys, "time", *counters, *[c for c in stored.columns if c == "day"])
    if earliest is None:
        window = history.limit(0)
        older = _last_before(window, first_new, keys, counters)
    else:
        start = earliest - lookback // dt.timedelta(microseconds=1)
        window = since(history, start)
        older = _last_before(window, first_new, keys, counters)
        missing = first_new.join(older.select(*keys), keys, "left_anti")
        if missing.take(1):
            far = history.filter(F.col("time") < F.timestamp_micros(F.lit(start)))
            older = older.unionByName(_last_before(far, missing, keys, counters))
    recent = (window.join(first_new, keys).filter(F.col("time") >= F.col("_first_new"))
              .select(*keys, "time", *counters))
    timeline = (older.unionByName(recent).unionByName(new.select(*keys, "time", *counters))
                .groupBy(*keys, "time").agg(*[F.max(c).alias(c) for c in counters]))
    prev = with_previous(timeline, counters, keys=keys).select(
        *keys, "time", "prev_time", *[F.col("prev_" + c) for c in counters])
    joined = new.join(prev, [*keys, "time"], "left")
    deltas = [elapsed_seconds(F.col("prev_time"), F.col("time")).alias("delta_time")] + [
        quantize(F.col(c) - F.col("prev_" + c)).alias("delta_" + c) for c in counters]
    return joined.select(*[F.col(c) for c in new.columns], *deltas)


def conform(df: DataFrame, columns: Sequence[str] = READINGS_COLUMNS,
            types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Fit rows to the readings column list by name; absent columns are NULL,
    and a missing poll time defaults to the current time, as an insert
    without a time column would stamp it."""
    types = types or {}
    have = set(df.columns)
    out = []
    for c in columns:
        t = types.get(c, T.LongType() if c == "site_id" else
                      T.TimestampType() if c == "time" else T.DoubleType())
        source = f"`{c}`" if c in have else "NULL"
        if c == "time":
            source = f"coalesce({source}, current_timestamp())"
        out.append(f"CAST({source} AS {t.simpleString()}) AS `{c}`")
    return df.selectExpr(*out)
