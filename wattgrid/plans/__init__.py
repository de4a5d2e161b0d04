"""End-to-end jobs over a tables folder.

Each job takes ``(spark, tables)``, where ``tables`` is a folder holding the
telemetry tables as ``<table>.parquet``, plus keyword parameters whose
defaults are the monitoring setup's own values (zone Europe/Berlin,
thresholds, lateness allowances). Jobs return lazy DataFrames; jobs that
write (ingest, repair, logs, series) write under the session's shared
checkpoint folder unless given an explicit target and return what they wrote.
"""
