"""Joins on keys of which a few may hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it has more than one in so many rows; there are at most so many such keys.
MOST_FREQUENT = 1000


def join_counted(rows: DataFrame, groups: DataFrame, keys: Sequence[str], n: str = "n") -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per key.

    Column ``n`` of ``groups`` counts the rows of each key. Those of frequent keys stay where
    they are and get a broadcast copy of their group, so no task receives them all; the
    rest is shuffled. Both tables are read twice and should be stored ones.
    """
    frequent = F.col(n) * MOST_FREQUENT > rows.count()
    few = F.broadcast(groups.where(frequent))
    rest = rows.join(few.select(*keys), list(keys), "left_anti")
    return rows.join(few, list(keys)).unionByName(rest.join(groups.where(~frequent), list(keys)))
