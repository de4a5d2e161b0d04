"""Structured Streaming versions of the live jobs.

Each job has a ``*_stream`` builder (streaming DataFrame in, streaming
DataFrame out), a ``start_*`` function that starts it against a sink and a
checkpoint with any trigger, and a function of ``(spark, tables)`` that runs
it over the input available now and returns what the sink holds. Every sink
is exactly-once across restarts: file sinks commit through their metadata
log, ``foreachBatch`` sinks move each batch's rows into place in one step and
skip a replayed batch, and the readings store takes each poll once.
"""
