"""DataFrame operators for meter and probe telemetry.

Every operator takes and returns DataFrames and groups or partitions by
``keys`` (``["site_id"]`` by default), so one code path serves one building
or a fleet.
"""
