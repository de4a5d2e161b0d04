"""Nearest vectors by collision-counting hashing.

A vector's hashes are its projections on random directions, kept as one sorted
array per direction. A query looks at the window around its own projection in
every array; vectors that fall into enough windows are verified by their exact
distance. Windows widen step by step until the nearest vectors found lie within
the radius that the windows cover, so nothing has to be hashed again.

The index is cut into blocks that tasks search side by side, and every block
returns its own nearest few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Random directions, and the share of windows that a vector must fall into.
DIRECTIONS, COLLISIONS = 48, 0.62
#: Half a window's width as a multiple of the radius it covers.
HALF_WIDTH = 1.4
#: Growth of the radius from one round to the next.
WIDEN = 1.3
#: Vectors in one block, and the fewest blocks.
BLOCK_ROWS, LEAST_BLOCKS = 8192, 24


class _Block:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int):
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], DIRECTIONS))
        projected = (vectors @ self.directions).T
        self.order = np.argsort(projected, axis=1, kind="stable")
        self.sorted = np.take_along_axis(projected, self.order, axis=1)
        centre = vectors.mean(axis=0)
        self.radius = float(np.sqrt(((vectors - centre) ** 2).sum(axis=1).mean())) / 4

    def nearest(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, ties to smaller ids."""
        others = len(self.ids) - np.count_nonzero(self.ids == own_id)
        if not others:
            return self.ids[:0], np.empty(0)
        at, radius = query @ self.directions, self.radius or 1.0
        distances = np.full(len(self.ids), np.inf)
        checked = self.ids == own_id
        while True:
            half = HALF_WIDTH * radius
            windows = [order[np.searchsorted(values, p - half):np.searchsorted(values, p + half, "right")]
                       for order, values, p in zip(self.order, self.sorted, at, strict=True)]
            collisions = np.bincount(np.concatenate(windows), minlength=len(self.ids))
            new = np.flatnonzero((collisions >= COLLISIONS * DIRECTIONS) & ~checked)
            distances[new] = np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))
            checked[new] = True
            if np.count_nonzero(distances <= radius) >= min(k, others) or checked.all():
                break
            radius *= WIDEN
        found = np.flatnonzero(np.isfinite(distances))
        best = found[np.lexsort((self.ids[found], distances[found]))[:k]]
        return self.ids[best], distances[best]


def usable(vector: Column) -> Column:
    """True for a vector of finite components that is not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: Column, id_col: str = "vec_id",
                    vector_col: str = "embedding", k: int = 10, seed: int = 0) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``queries`` holds.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``, the Euclidean
    distance in double precision. Equal distances rank by smaller id.

    Vectors that are null, all zero, or hold null or non-finite components take no
    part, nor do rows without an id. Only vectors of equal length are compared.
    Queries with fewer than ``k`` candidates get them all; an empty table gives no
    rows. Of several vectors with one id, the smallest by its components in order counts.
    """
    usable_rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks")).alias("row"))
    good = (usable_rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
            .withColumn("length", F.size("vector")))
    blocks = max(LEAST_BLOCKS, math.ceil(vectors.count() / BLOCK_ROWS))
    indexed = good.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(max(1, blocks // LEAST_BLOCKS))).cast("int")
    parts = F.sequence(F.lit(0), F.lit(max(1, blocks // LEAST_BLOCKS) - 1))
    asked = good.where("asks").withColumns({
        "part": part, "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    searched = indexed.withColumn("part", F.explode(parts))

    def search(key: tuple, index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(index) and len(queries):
            block = _Block(index["id"].to_numpy(), np.stack(index["vector"].to_numpy()), seed)
            for own_id, query in zip(queries["id"], queries["vector"], strict=True):
                ids, distances = block.nearest(own_id, query, k)
                found.append(pd.DataFrame({"query_id": own_id, "id": ids, "score": distances}))
        return pd.concat(found) if found else pd.DataFrame(
            {"query_id": pd.Series(dtype="int64"), "id": pd.Series(dtype="int64"),
             "score": pd.Series(dtype="float64")})

    keys = ["length", "block", "part"]
    found = (searched.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInPandas(search, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    return nearest_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"),
                           F.col("vec_id") % 100 == 0)
