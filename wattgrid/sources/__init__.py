"""Table scans, file archives and sinks."""

from wattgrid.sources.tables import read_table, scan_readings
from wattgrid.sources.sinks import (
    append_readings,
    snapshot,
    write_daily_log,
    write_measurements,
)
from wattgrid.sources.probe_files import scan_probe_dumps

__all__ = ["append_readings", "read_table", "scan_probe_dumps", "scan_readings", "snapshot",
           "write_daily_log", "write_measurements"]
