"""wattgrid: meter and temperature-probe telemetry as Spark DataFrame jobs.

The package turns stored wide readings, landed register frames, byte buffers,
probe dumps and long measurements into the tables a heating-monitoring team
needs: consumption per local hour and day, the dependence of consumption on
temperature, smoothed series, current values, daily extremes, data-quality
reports, and the ingest and repair jobs that keep the readings table whole.

Layout:

* ``functions``  column expressions (time zones, float decoding, probe text).
* ``operators``  DataFrame -> DataFrame building blocks, keyed by ``site_id``.
* ``sources``    table scans, file archives and sinks.
* ``plans``      the end-to-end jobs, each taking ``(spark, tables)``.
* ``streaming``  Structured Streaming versions of the live jobs.

The few functions that run in Python workers are pickled by value, so executors
need pandas and pyarrow but not an installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
