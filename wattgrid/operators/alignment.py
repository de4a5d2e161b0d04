"""Values of irregular series at regular instants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.time import elapsed_seconds


def at_instants(rows: DataFrame, columns: Sequence[str], step: int = 900, widest: int = 3600
                ) -> DataFrame:
    """Each of ``columns`` per site at every full ``step`` seconds of UTC, by linear interpolation.

    A value at an instant is taken as it is (the largest of several). Otherwise the value
    before and the one after the instant may be at most ``widest`` seconds apart; else it
    is NULL. Instants without any value have no row. NULLs are skipped, per column.

    Only the first and the last value of a slot between two instants can be next to an
    instant. So rows are shuffled once by site and slot, and what is left of a slot is
    handed to the few instants within reach. No group holds more than a slot of one site.
    """
    slots = rows.select("site_id", "time", F.floor(F.unix_seconds("time") / step).alias("_slot"),
                        *columns).repartition("site_id", "_slot")
    single = slots.groupBy("site_id", "_slot", "time").agg(*[F.max(c).alias(c) for c in columns])
    ends = []
    for c in columns:
        at = F.when(F.col(c).isNotNull(), F.col("time"))
        ends += [F.min(at).alias(f"_first_at_{c}"), F.min_by(c, at).alias(f"_first_{c}"),
                 F.max(at).alias(f"_last_at_{c}"), F.max_by(c, at).alias(f"_last_{c}")]
    ends = single.groupBy("site_id", "_slot").agg(*ends)

    # A slot's first values follow the instants up to its start, its last ones precede later ones.
    reach = -(-widest // step)
    handed = ends.select("*", F.explode(F.sequence(F.lit(1 - reach), F.lit(reach))).alias("_by"))
    follows = F.col("_by") <= 0
    beside = []
    for c in columns:
        after, before = F.when(follows, F.col(f"_first_at_{c}")), F.when(~follows, F.col(f"_last_at_{c}"))
        beside += [F.min(after).alias(f"_after_at_{c}"),
                   F.min_by(f"_first_{c}", after).alias(f"_after_{c}"),
                   F.max(before).alias(f"_before_at_{c}"),
                   F.max_by(f"_last_{c}", before).alias(f"_before_{c}")]
    instants = handed.groupBy(
        "site_id", F.timestamp_seconds((F.col("_slot") + F.col("_by")) * step).alias("time")).agg(*beside)

    def value(c: str):
        after_at, after, before_at, before = (
            F.col(f"_{x}_{c}") for x in ("after_at", "after", "before_at", "before"))
        apart = elapsed_seconds(before_at, after_at)
        between = before + (after - before) * elapsed_seconds(before_at, F.col("time")) / apart
        return F.when(after_at == F.col("time"), after).when(apart <= widest, between).alias(c)

    return instants.select("site_id", "time", *map(value, columns)).where(
        F.coalesce(*columns).isNotNull())
