"""Decoding and reshaping jobs over captured payloads and long measurements.

The collector decodes one value at a time next to the device; these jobs
decode whole tables of landed payloads with column expressions, joined to
the device catalogs. The catalogs are small tables; the planner broadcasts
them when their measured size is under the broadcast threshold and falls
back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.decode import (
    float32_from_bytes,
    log_temperature_text,
    probe_temperature,
    register_value,
)
from wattgrid.functions.time import LOCAL_ZONE, log_stamp, to_local
from wattgrid.schema import WIDE_SIGNALS


def signal_name(quantity, meter_id):
    """``<quantity>_<meter_id>``, e.g. ``l1_energy_2``."""
    return F.concat_ws("_", quantity, meter_id.cast("string"))


def decode_registers(frames: DataFrame, registers: DataFrame) -> DataFrame:
    """Name and decode every frame whose address is in the register catalog."""
    labelled = frames.join(registers.select("address", "quantity"), "address")
    return labelled.select(
        "site_id", "time", "meter_id", "address", "quantity",
        signal_name(F.col("quantity"), F.col("meter_id")).alias("signal"),
        register_value("registers").alias("value"),
    )


def select_quantity(frames: DataFrame, registers: DataFrame, quantity: str,
                    meter_id: int) -> DataFrame:
    """Time and decoded value of one quantity of one meter for every frame."""
    address = registers.filter(F.col("quantity") == quantity).select("address")
    return (frames.filter(F.col("meter_id") == meter_id)
            .join(address, "address")
            .select("site_id", "time", register_value("registers").alias("value")))


def decode_fields(buffers: DataFrame, spec: DataFrame) -> DataFrame:
    """Extract the named fields of byte payloads by ``(address, name, type, offset, scale)``.

    Only ``floatbe`` (big-endian float32) is defined; other types give NULL.
    """
    joined = buffers.join(spec, "address")
    value = F.when(F.col("type") == "floatbe",
                   float32_from_bytes(F.col("payload"), F.col("offset")) * F.col("scale"))
    return joined.select("site_id", "time", "meter_id", "address", "name", value.alias("value"))


def parse_probe_dumps(dumps: DataFrame, sensors: DataFrame) -> DataFrame:
    """Temperatures of 1-Wire dumps, labelled by the site's sensor catalog.

    Device ids match ignoring letter case. A dump with no catalog match keeps
    a NULL signal; each further match adds a row.
    """
    catalog = sensors.select(
        F.col("site_id").alias("_site"), F.lower("device_id").alias("_dev"), "signal")
    joined = dumps.join(catalog, (dumps.site_id == catalog._site)
                        & (F.lower(dumps.device_id) == catalog._dev), "left")
    return joined.select("site_id", "time", "device_id", "signal",
                         probe_temperature("raw").alias("temperature"))


def probe_log_rows(dumps: DataFrame, tz: str = LOCAL_ZONE) -> DataFrame:
    """Daily probe log lines: ``stamp  device_id  temperature`` per dump."""
    local = to_local("time", tz)
    line = F.concat_ws("  ", log_stamp(local), F.col("device_id"), log_temperature_text("raw"))
    return dumps.select("site_id", F.to_date(local).alias("log_day"), line.alias("line"),
                        "time")


def to_wide(long: DataFrame, signals: Sequence[str] = WIDE_SIGNALS,
            keys: Sequence[str] = ("site_id", "time")) -> DataFrame:
    """One row per poll: each signal's largest non-NULL value, NULL if none.

    Written as one conditional ``max`` per signal rather than ``pivot`` so the
    same plan runs on streams. Other measurement names add nothing, but a poll
    holding only such names still yields its (all-NULL) row.
    """
    return long.groupBy(*keys).agg(
        *[F.expr(f"max(CASE WHEN measurement = '{s}' THEN value END) AS {s}") for s in signals])


def to_long(wide: DataFrame, ids: Sequence[str], values: dict[str, str],
            name_col: str = "loc", value_col: str = "kwh") -> DataFrame:
    """Stack columns into ``(name_col, value_col)`` rows, keeping NULL values."""
    renamed = wide.select(*ids, *[F.col(src).alias(label) for label, src in values.items()])
    return renamed.unpivot(list(ids), list(values), name_col, value_col)
