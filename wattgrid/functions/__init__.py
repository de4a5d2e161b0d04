"""Column expressions: zone conversion, calendar parts, decoding and text."""

from wattgrid.functions.decode import (
    float32_from_bytes,
    token,
    float32_from_words,
    log_temperature_text,
    probe_serial_topic,
    probe_temperature,
    register_value,
)
from wattgrid.functions.numeric import quantize
from wattgrid.functions.time import (
    LOCAL_ZONE,
    elapsed_seconds,
    format_time,
    hour_label,
    log_stamp,
    mean_time_of_day,
    row_stamp,
    to_local,
    utc_wall_clock,
    wall_seconds,
)

__all__ = [
    "LOCAL_ZONE", "elapsed_seconds", "float32_from_bytes", "float32_from_words",
    "hour_label", "log_stamp", "log_temperature_text", "probe_serial_topic",
    "probe_temperature", "quantize", "register_value", "to_local", "wall_seconds",
    "format_time", "mean_time_of_day", "row_stamp", "token", "utc_wall_clock",
]
