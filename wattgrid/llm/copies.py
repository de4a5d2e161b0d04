"""Leave one row of every group of copies, also where ids or whole rows repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.staging import staged


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The id, and a hash of the text that tells rows with one id apart; null ids sort last."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                    F.xxhash64(text_col).alias("text"))


def keep_one(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay for their group.

    ``groups`` has one row per document: its ``row_key`` as ``key``, and as ``stays`` the
    key of the row that stays for it. Of rows with equal id and text one stays.
    """
    groups = staged(groups.select("key", "stays"), "copies")
    gone = groups.where("key <> stays").select("key").distinct()
    rest = docs.join(gone, row_key(id_col, text_col) == gone["key"], "left_anti")
    repeated = groups.where("key = stays").groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if repeated.isEmpty():
        return rest
    repeated = staged(repeated, "copies")
    same = row_key(id_col, text_col) == repeated["key"]
    return rest.join(repeated, same, "left_anti").unionByName(
        rest.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col]))
