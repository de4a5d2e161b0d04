"""Correlation and least-squares lines per group.

Built from ``regr_*`` aggregates, so a group's statistics merge from partial
aggregates and never need the group in one place. Degenerate groups give
NULL instead of raising: a constant column has no correlation, and a
constant ``x`` has no slope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _fit_columns(x: str, y: str, over: Window | None = None) -> dict[str, Column]:
    def agg(c: Column) -> Column:
        return c.over(over) if over is not None else c

    n = agg(F.regr_count(y, x))
    sxx, syy, sxy = agg(F.regr_sxx(y, x)), agg(F.regr_syy(y, x)), agg(F.regr_sxy(y, x))
    mx, my = agg(F.regr_avgx(y, x)), agg(F.regr_avgy(y, x))
    slope = F.when(sxx > 0, sxy / sxx)
    corr = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return {"n": n, "correlation": corr, "slope": slope,
            "intercept": F.when(sxx > 0, my - slope * mx), "r2": corr * corr}


def linear_fit(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Per group: n, Pearson correlation, slope, intercept and r2 of ``y`` on ``x``."""
    cols = _fit_columns(x, y)
    stats = df.groupBy(*by).agg(
        cols["n"].alias("n"), cols["correlation"].alias("correlation"),
        cols["slope"].alias("slope"), cols["intercept"].alias("intercept"))
    return stats.withColumn("r2", F.col("correlation") * F.col("correlation"))


def with_fitted(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Add ``fitted`` and ``residual`` from each group's least-squares line.

    The fit runs as window aggregates over the group, which suits inputs
    that are already reduced to one row per day.
    """
    w = Window.partitionBy(*by)
    cols = _fit_columns(x, y, over=w)
    fitted = cols["intercept"] + cols["slope"] * F.col(x)
    return (df.withColumn("fitted", fitted)
            .withColumn("residual", F.col(y) - F.col("fitted")))


#: Size of a quantile summary; ranks read from it are off by about 0.0035 at most.
SUMMARY_SIZE = 800


def value_summaries(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Count, range and a mergeable quantile summary of each column's values per ``keys``.

    One row per ``keys`` and ``signal`` (the column's name) that has a value.
    """
    aggs = [F.struct(F.lit(c).alias("signal"), F.count(c).alias("readings"), F.min(c).alias("lowest"),
                     F.max(c).alias("highest"),
                     F.kll_sketch_agg_double(c, SUMMARY_SIZE).alias("summary")).alias(c) for c in columns]
    return (rows.groupBy(*keys).agg(*aggs).select(*keys, F.inline(F.array(*columns)))
            .where("readings > 0"))


def merged_summaries(summaries: DataFrame, keys: Sequence[str], shares: dict[str, float]) -> DataFrame:
    """Merge rows of :func:`value_summaries` per ``keys`` and read off a quantile per share."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("readings").alias("readings"), F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"), F.kll_merge_agg_double("summary").alias("summary"))
    return merged.select(*keys, "readings", "lowest", *[
        F.kll_sketch_get_quantile_double("summary", F.lit(share)).alias(name)
        for name, share in shares.items()], "highest")
