"""Tables between steps: written once to the shared folder, own columns kept apart."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.session import new_work_dir


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The table outlives the executors that computed it and cuts the lineage.
    """
    path = f"{new_work_dir(frame.sparkSession, name)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def set_aside(frame: DataFrame, names: Collection[str]) -> DataFrame:
    """Rename the columns of ``frame`` called like ``names``, which a step is about to add."""
    return frame.select(*[F.col(c).alias(f"_own_{c}" if c.lower() in names else c)
                          for c in frame.columns])


def put_back(frame: DataFrame, columns: Collection[str]) -> DataFrame:
    """Select ``columns`` under the names and with the values from before ``set_aside``."""
    return frame.select(*[F.col(f"_own_{c}").alias(c) if f"_own_{c}" in frame.columns else F.col(c)
                          for c in columns])
