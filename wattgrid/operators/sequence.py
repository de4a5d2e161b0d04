"""Ordered-sequence primitives that do not put a whole site in one task.

A row-level window partitioned only by ``site_id`` sends a site's entire
history to one task; one large site can hold a third of a fleet's rows.
These helpers partition by site *and* a time chunk (a UTC day by default), so
a window group holds at most one site-day of polls, a number bounded by the
poll rate rather than by the table size (86,400 rows at one poll a second). What crosses chunk edges is resolved with a
small per-chunk summary table:

* :func:`with_previous` attaches the preceding row's columns (``lag`` by one),
  handing each chunk its predecessor as a bridge row.
* :func:`with_positions` numbers a site's rows 0, 1, 2, ... in order.
* :func:`rolling_frames` evaluates row frames such as ``rowsBetween(-30, 29)``
  over blocks of positions with a halo copied from the neighbouring blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_SECONDS = 86400
BLOCK_ROWS = 4096


def _chunk(time_col: str, chunk_seconds: int) -> Column:
    return F.floor(F.unix_seconds(F.col(time_col)) / F.lit(chunk_seconds))


def _total_order(time_col: str, order: Sequence[str], cols: Sequence[str]) -> list[str]:
    out = [time_col, *order]
    return out + [c for c in cols if c not in out]


def with_previous(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("site_id",),
                  time_col: str = "time", order: Sequence[str] = (),
                  chunk_seconds: int = CHUNK_SECONDS, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for ``time_col`` and each of ``cols``: the values of
    the row before, per ``keys``, in ``(time_col, *order)`` order.

    A key's first row gets NULLs. Rows tied on the whole order are
    interchangeable for the carried columns, because those columns complete
    the sort order.

    Each chunk's last row is found by a partial aggregate and handed to the
    next chunk of its key as a bridge row. Bridge rows join the data in the
    same shuffle and sort first in their chunk, so one ``lag`` over
    ``(key, chunk)`` partitions sees the previous row everywhere, with no join.
    """
    keys = list(keys)
    carry = list(dict.fromkeys([time_col, *cols]))
    sort = _total_order(time_col, order, carry)
    staged = df.withColumn("_chunk", _chunk(time_col, chunk_seconds))

    last = (staged.groupBy(*keys, "_chunk")
            .agg(F.max_by(F.struct(*carry), F.struct(*sort)).alias("_last")))
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    handed = (last.select(*keys, "_chunk", F.lag("_last").over(wc).alias("_prev"))
              .filter(F.col("_prev").isNotNull()))
    bridges = handed.select(
        *[F.col(c) if c in keys else
          F.col(f"_prev.{c}").alias(c) if c in carry else
          F.lit(None).cast(df.schema[c].dataType).alias(c) for c in df.columns],
        "_chunk", F.lit(True).alias("_bridge"))
    rows = staged.withColumn("_bridge", F.lit(False)).unionByName(bridges)

    w = Window.partitionBy(*keys, "_chunk").orderBy(F.col("_bridge").desc(), *sort)
    lagged = rows.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in carry])
    return lagged.filter(~F.col("_bridge")).drop("_chunk", "_bridge")


def with_positions(df: DataFrame, keys: Sequence[str] = ("site_id",), time_col: str = "time",
                   order: Sequence[str] = (), chunk_seconds: int = CHUNK_SECONDS,
                   pos_col: str = "_pos") -> DataFrame:
    """Number each key's rows from 0 in ``(time_col, *order)`` order.

    Ties beyond ``order`` are numbered in an arbitrary but single order. Row
    counts per chunk come from a partial aggregate; each chunk's starting
    offset then travels as a marker row in the same shuffle as the data and
    sorts first in its chunk, so no join is needed.
    """
    keys = list(keys)
    staged = df.withColumn("_chunk", _chunk(time_col, chunk_seconds))
    counts = staged.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    marks = counts.select(
        *[F.col(c) if c in keys else F.lit(None).cast(df.schema[c].dataType).alias(c)
          for c in df.columns],
        "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.lit(True).alias("_mark"))
    rows = (staged.withColumn("_offset", F.lit(None).cast("long"))
            .withColumn("_mark", F.lit(False)).unionByName(marks))
    w = Window.partitionBy(*keys, "_chunk").orderBy(F.col("_mark").desc(), time_col, *order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = rows.select("*", F.row_number().over(w).alias("_rn"),
                           F.first("_offset").over(upto).alias("_base"))
    return (numbered.filter(~F.col("_mark"))
            .withColumn(pos_col, F.col("_base") + F.col("_rn") - 2)
            .drop("_chunk", "_offset", "_mark", "_rn", "_base"))


def rolling_frames(df: DataFrame, build: Callable[[Window], list[Column]],
                   before: int, after: int, keys: Sequence[str] = ("site_id",),
                   pos_col: str = "_pos", block_rows: int = BLOCK_ROWS,
                   stages: Sequence[Callable[[Window], list[Column]]] = ()) -> DataFrame:
    """Evaluate row-frame windows over positions without whole-key partitions.

    ``df`` carries ``pos_col`` from :func:`with_positions`. ``build`` receives
    the window ``partitionBy(*keys, block).orderBy(pos)`` and returns the
    columns to add; frames must stay within ``before`` rows back and ``after``
    rows ahead. Optional ``stages`` run first, in order, for columns that
    later frames read (their values are exact for rows whose own frames fit
    in the halo). Each block gets copies of the ``before`` rows preceding it
    and the ``after`` rows following it; only the block's own rows are kept. Blocks have
    ``block_rows`` rows, or as many as the frame reaches if that is more.
    """
    block_rows = max(block_rows, before, after)
    keys = list(keys)
    pos = F.col(pos_col)
    block = F.floor(pos / F.lit(block_rows))
    offset = pos - block * block_rows
    targets = F.array_compact(F.array(
        F.struct(block.alias("_blk"), F.lit(True).alias("_own")),
        F.when(offset < after, F.struct((block - 1).alias("_blk"), F.lit(False).alias("_own"))),
        F.when(offset >= block_rows - before,
               F.struct((block + 1).alias("_blk"), F.lit(False).alias("_own"))),
    ))
    spread = df.select("*", F.inline(targets))
    w = Window.partitionBy(*keys, "_blk").orderBy(pos_col)
    for stage in stages:
        spread = spread.select("*", *stage(w))
    return spread.select("*", *build(w)).filter(F.col("_own")).drop("_blk", "_own")
