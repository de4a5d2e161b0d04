"""Exact duplicates by progressive refinement.

Texts are compared without white space. Length and a hash of the first
characters are cheap and split nearly all different texts; only texts that
agree in both get a hash of their full content. What is shuffled is one narrow row
per text; the texts themselves move only where too many share a length and prefix to
broadcast those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.counted_join import join_counted
from wattgrid.llm.staging import staged

#: Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Leading characters that the second refinement hashes.
PREFIX_CHARACTERS = 256
#: Most shared lengths and prefixes that are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def without_white_space(text: Column) -> Column:
    """The text, null as empty, without any of ``WHITE_SPACE``."""
    result = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        result = F.replace(result, F.lit(character), F.lit(""))
    return result


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: Sequence[str] = (), hash_col: str | None = None) -> DataFrame:
    """Group texts that are equal but for white space.

    Returns one row per input row: the id column, the ``carry`` columns,
    ``keep_id`` (of each group the row with the most code points in its original
    text stays, then the smallest id), ``group_size`` and ``kept``. If ``hash_col`` names one
    of the carried columns, it holds a hash of each text's content that is not taken again.

    A null text equals an empty one. Of repeated rows with the id that stays,
    each is marked as kept. A null id stays only if no other row ties with it.
    An empty table gives no rows.
    """
    plain = without_white_space(F.col(text_col))
    keys = docs.select(
        F.col(id_col).alias("_id"), F.struct(*carry).alias("_carried") if carry
        else F.lit(None).cast("string").alias("_carried"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("_chars"), plain.alias("_plain"),
    ).withColumns({"_length": F.length("_plain"),
                   "_prefix": F.xxhash64(F.substring("_plain", 1, PREFIX_CHARACTERS))})
    shared = staged(keys.groupBy("_length", "_prefix").agg(F.count(F.lit(1)).alias("_n"))
                    .where("_n > 1"), "shared-prefixes")
    full = F.col("_carried")[hash_col] if hash_col else F.sha2("_plain", 256)
    hashed = (keys.join(F.broadcast(shared) if shared.count() <= BROADCAST_ROWS else shared,
                        ["_length", "_prefix"], "left")
              .select("_id", "_carried", "_chars", "_length", "_prefix",
                      F.when(F.col("_n").isNotNull(), full).otherwise("").alias("_content")))
    hashed = staged(hashed, "text-hashes")

    content = ["_length", "_prefix", "_content"]
    groups = staged(hashed.groupBy(*content).agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("_chars")).alias("c"), F.col("_id").isNull().alias("n"),
                       F.col("_id").alias("id"))).alias("_first")), "text-groups")
    return (join_counted(hashed, groups, content, "group_size")
            .select(F.col("_id").alias(id_col), *[F.col("_carried")[c].alias(c) for c in carry],
                    F.col("_first.id").alias("keep_id"), "group_size",
                    F.col("_id").eqNullSafe(F.col("_first.id")).alias("kept")))


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the copy that stays for it and its text's SHA-256."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    digest = F.sha2(without_white_space(F.col("text")), 256)
    return (exact_duplicates(docs.withColumn("text_sha256", digest), carry=["text_sha256"],
                             hash_col="text_sha256")
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


#: What ``exact_duplicate_groups`` returns.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH plain AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS plain
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (
           PARTITION BY plain ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY plain) AS group_size,
       doc_id = first_value(doc_id) OVER (
           PARTITION BY plain ORDER BY chars DESC, doc_id) AS kept,
       sha256(plain) AS text_sha256
FROM plain
"""
