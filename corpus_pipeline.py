"""From raw documents to packed training sequences.

Low-quality documents go first, then exact copies, then near copies; what is left
is mixed by source and packed. Every stage reads what the stage before it kept.

Stages keep all columns of the documents. They take null texts as empty ones, and
rows that repeat an id, or all their values, as documents of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import exact_duplicates, mixing, near_duplicates, packing, quality
from wattgrid.llm.copies import keep_one, row_key
from wattgrid.llm.staging import put_back, set_aside, staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a model of the labelled ones does not reject."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~quality.held_out())
    model = quality.fit_quality_model(docs, labels)
    scored = quality.score_quality(set_aside(docs, quality.ADDED), model)
    return put_back(scored.where("predicted = 1"), docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One of each group of documents that are equal but for white space."""
    groups = exact_duplicates.exact_duplicates(docs.select(row_key().alias("key"), "text"), "key")
    return keep_one(docs, groups.withColumnRenamed("keep_id", "stays"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first of each group of documents linked by 80% of their five-word shingles."""
    groups = near_duplicates.near_duplicates(docs.select(row_key().alias("key"), "text"), "key")
    return keep_one(docs, groups.withColumnRenamed("component_id", "stays"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or left out until every source has its weight."""
    return mixing.mixed_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences of at most 4096 ids, one row per piece of a document."""
    return packing.pack_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables), "corpus")
    return STAGES[-1][1](spark, docs, tables)
