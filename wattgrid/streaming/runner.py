"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattgrid.session import child_names, new_work_dir, path_exists
from wattgrid.sources.sinks import publish

BATCHES_PER_ERA = 100


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start with a checkpoint; the default trigger processes what is available, then stops."""
    trigger = trigger or {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input."""
    query.awaitTermination()
    return query


def work_paths(spark: SparkSession, job: str, work: str | None) -> tuple[str, str]:
    """Sink and checkpoint folders of one run."""
    work = work or new_work_dir(spark, job)
    return f"{work}/sink", f"{work}/checkpoint"


def read_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    """What a stream has written so far, in the columns of ``schema``."""
    if not path_exists(sink):
        return spark.createDataFrame([], schema)
    names = T.StructType.fromDDL(schema).names if isinstance(schema, str) else schema.names
    return spark.read.schema(schema).parquet(sink).select(*names)


def _newest(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    columns = [c for c in df.columns if c not in (*keys, version)]
    picked = F.max_by(F.struct(*columns), F.col(version)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_row." + c).alias(c)
                                                         for c in columns])


def changelog_writer(sink: str, keys: list[str], per_era: int = BATCHES_PER_ERA):
    """A ``foreachBatch`` function that logs each batch's changed keys under ``sink``.

    Batches are kept in eras of ``per_era``. An era's first batch also takes over every
    key's newest version from the era before, so readers need the last era only.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        era, step = divmod(batch_id, per_era)
        if era and not step:
            before = _era(batch.sparkSession, sink, era - 1)
            batch = _newest(batch.withColumn("batch_id", F.lit(batch_id)).unionByName(before),
                            keys, "batch_id")
        publish(batch, sink, f"era={era}/batch_id={batch_id}")
    return write


def _era(spark: SparkSession, sink: str, era: int) -> DataFrame:
    return spark.read.parquet(f"{sink}/era={era}")


def latest_versions(spark: SparkSession, sink: str, keys: list[str],
                    per_era: int = BATCHES_PER_ERA, before: int | None = None) -> DataFrame:
    """The newest version of every key in a log of :func:`changelog_writer`.

    With ``before``, later batches are left out: what a replayed batch found the first time.
    """
    eras = [int(name.removeprefix("era=")) for name in child_names(sink) if name.startswith("era=")]
    whole = max(e for e in eras if (before is None or e * per_era < before)
                and path_exists(f"{sink}/era={e}/batch_id={e * per_era}"))
    log = _era(spark, sink, whole)
    return _newest(log if before is None else log.filter(F.col("batch_id") < before),
                   keys, "batch_id")
