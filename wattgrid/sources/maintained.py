"""Small tables that are kept beside a readings store, so that reports need no history.

A store is a tables folder with ``readings.parquet``. Beside it lie

* ``hourly_totals``: per site and local hour, the lowest and highest value of every
  energy counter. Every landing adds the totals of its own rows, and readers merge them;
* ``latest_rows``: each site's latest row, written anew by every landing.

Both are numbered by landing and published whole, so a landing that is repeated after
a failure counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.operators.counters import hourly_totals, merge_totals
from wattgrid.operators.ingest import COUNTERS
from wattgrid.operators.series import LATEST_ORDER
from wattgrid.schema import READINGS_COLUMNS
from wattgrid.session import child_names, path_exists
from wattgrid.sources.sinks import publish
from wattgrid.sources.tables import scan_readings

#: Landings whose totals are read side by side before the next one takes them all over.
LANDINGS_PER_ERA = 50
#: Highest counters at a site's latest time, where several rows may share it.
TOPS = [f"top_{c}" for c in COUNTERS]


def _numbers(folder: str, prefix: str) -> list[int]:
    return sorted(int(name.removeprefix(prefix)) for name in child_names(folder)
                  if name.startswith(prefix))


def last_landing(store: str) -> int | None:
    """Number of the last landing that all tables of the store hold; None for a plain folder."""
    return max(_numbers(f"{store}/latest_rows", "landing="), default=None)


def stored_totals(spark: SparkSession, store: str) -> DataFrame | None:
    """One row per site, local date and hour of the store; None if it keeps no totals."""
    if last_landing(store) is None:
        return None
    folder = f"{store}/hourly_totals"
    era = max(e for e in _numbers(folder, "era=")
              if path_exists(f"{folder}/era={e}/landing={e * LANDINGS_PER_ERA}"))
    return merge_totals(spark.read.parquet(f"{folder}/era={era}").drop("landing"))


def stored_latest(spark: SparkSession, store: str) -> DataFrame | None:
    """Each site's latest row, and its highest counters at that time; None if not kept."""
    last = last_landing(store)
    return None if last is None else spark.read.parquet(f"{store}/latest_rows/landing={last}")


def latest_or_all(spark: SparkSession, tables: str, columns: list[str]) -> DataFrame:
    """Rows among which every site's latest one is: the kept ones, or else all readings."""
    latest = stored_latest(spark, tables)
    return scan_readings(spark, tables, columns) if latest is None else latest.select(*columns)


def latest_with_tops(rows: DataFrame) -> DataFrame:
    """Each site's latest row with the highest counters among its rows of that time."""
    newest = rows.groupBy("site_id").agg(F.max("time").alias("time"))
    rows = rows.join(newest, ["site_id", "time"]).select(*READINGS_COLUMNS, *TOPS)
    return (rows.groupBy("site_id")
            .agg(F.max_by(F.struct(*READINGS_COLUMNS[1:]), F.struct(*LATEST_ORDER)).alias("_row"),
                 *[F.max(c).alias(c) for c in TOPS])
            .select("site_id", "_row.*", *TOPS))


def follow(spark: SparkSession, rows: DataFrame, store: str, landing: int) -> None:
    """Bring the kept tables up to ``landing``, from its new ``rows`` alone.

    The latest rows come last and mark the landing as done.
    """
    era, step = divmod(landing, LANDINGS_PER_ERA)
    totals = hourly_totals(rows)
    if landing and not step:
        totals = merge_totals(totals.unionByName(stored_totals(spark, store)))
    publish(totals, f"{store}/hourly_totals", f"era={era}/landing={landing}")
    rows = rows.select(*READINGS_COLUMNS, *[F.col(c).alias(t) for c, t in zip(COUNTERS, TOPS)])
    before = stored_latest(spark, store)
    publish(latest_with_tops(rows if before is None else rows.unionByName(before)),
            f"{store}/latest_rows", f"landing={landing}")
