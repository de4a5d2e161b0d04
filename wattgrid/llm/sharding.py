"""Shards of bounded size by extendible hashing.

Documents hash to a string of bits, and a shard is a bit prefix. The directory
lists every prefix of its current length; only a bucket over the byte limit is
split on another bit, so small buckets keep short prefixes and cover several
directory entries. All steps work on sums per prefix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.staging import staged

SHARD_BYTES = 32 << 20
#: Bits of the hash string: the first ID_BITS come from the id, the rest from the row.
HASH_BITS, ID_BITS = 62, 32
#: Bits that a directory gains for the buckets that are still too large.
MORE_BITS = 8


def _prefix(bits: int) -> Column:
    return F.shiftright("_hash", HASH_BITS - bits)


def _directory(rows: DataFrame, bits: int, deeper: int, limit: int) -> DataFrame:
    """One row per prefix of ``deeper`` bits that has rows.

    ``_depth`` is the length of the shortest prefix of at least ``bits`` bits whose
    rows fit ``limit``, null if none does.
    """
    entries = rows.groupBy(_prefix(deeper).alias("_entry")).agg(
        F.sum("_bytes").alias("_bytes"), F.sum("_rows").alias("_rows"))
    depths = F.explode(F.sequence(F.lit(bits), F.lit(deeper)))
    shorter = F.expr(f"shiftright(_entry, {deeper} - _depth)").alias("_bucket")
    by_depth = entries.withColumn("_depth", depths).select("*", shorter)
    buckets = (by_depth.groupBy("_depth", "_bucket")
               .agg(F.sum("_bytes").alias("shard_bytes"), F.sum("_rows").alias("_all"))
               .where((F.col("shard_bytes") <= limit) | (F.col("_all") == 1)))
    shortest = (by_depth.select("_entry", "_depth", "_bucket")
                .join(buckets.drop("_all"), ["_depth", "_bucket"])
                .groupBy("_entry").agg(F.min(F.struct("_depth", "_bucket", "shard_bytes")).alias("_leaf")))
    return entries.select("_entry").join(shortest, "_entry", "left")


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    limit: int = SHARD_BYTES) -> DataFrame:
    """Deal documents into shards of at most ``limit`` bytes of text.

    Returns the documents with ``n_bytes`` (of the UTF-8 text), ``shard`` (``b`` and the
    bits of its prefix) and ``shard_bytes`` (all text of the shard).

    A text larger than the limit gets a shard of its own. Null texts have no
    bytes, and null ids hash alike. Rows with equal ids share a shard while they
    fit; beyond that their places in the input part them, so the input must read
    in the same order again, as stored tables do. An empty table gives no rows.
    """
    own = {"n_bytes", "shard", "shard_bytes"}
    row = F.xxhash64(F.monotonically_increasing_id())
    low = (1 << (HASH_BITS - ID_BITS)) - 1
    hashed = docs.select(*[c for c in docs.columns if c not in own]).withColumns({
        "n_bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"),
        "_hash": F.shiftleft(F.xxhash64(id_col).bitwiseAND((1 << ID_BITS) - 1),
                             HASH_BITS - ID_BITS).bitwiseOR(row.bitwiseAND(low))})
    sizes = staged(hashed.select("_hash", F.col("n_bytes").alias("_bytes"),
                                 F.lit(1).alias("_rows")), "shard-sizes")

    total = sizes.agg(F.sum("_bytes")).first()[0] or 0
    bits, deeper = 0, min(ID_BITS, math.ceil(math.log2(max(1, total / limit))) + 3)
    rest, dealt, leaf = sizes, hashed, F.lit(None)
    while True:
        directory = staged(_directory(rest, bits, deeper, limit), "shard-directory")
        name = f"_leaf{deeper}"
        entry = directory.select(F.col("_entry").alias(f"_at{deeper}"), F.col("_leaf").alias(name))
        dealt = dealt.join(entry, _prefix(deeper) == F.col(f"_at{deeper}"), "left")
        leaf = F.col(name) if bits == 0 else F.coalesce(leaf, F.col(name))
        large = directory.where("_leaf IS NULL").select("_entry")
        if deeper == HASH_BITS or large.isEmpty():
            break
        rest = rest.join(large, _prefix(deeper) == F.col("_entry"), "left_semi")
        bits, deeper = deeper + 1, min(HASH_BITS, deeper + MORE_BITS)
    label = F.when(leaf["_depth"] == 0, "b").otherwise(
        F.concat(F.lit("b"), F.lpad(F.bin(leaf["_bucket"]), leaf["_depth"], F.lit("0"))))
    return dealt.select(*[c for c in hashed.columns if c != "_hash"], label.alias("shard"),
                        leaf["shard_bytes"].alias("shard_bytes"))


def hash_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, for output files of at most 32 MiB of text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return shard_documents(docs).drop("text")
