"""Score the quality of documents from the make-up of their text.

Features are counts of kinds of characters and words over the whole text. A
generalised additive model learns from a bounded sample of labelled documents;
its lookup tables are small and fixed in size, and go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.llm.additive_model import AdditiveModel
from wattgrid.llm.words import Powers, hash_words

#: Most labelled documents that a model learns from.
MOST_EXAMPLES = 20_000
#: Columns that scoring adds to the documents.
ADDED = ("score", "predicted")
#: Kinds of characters, as bytes of UTF-8.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".,;:",
    "loud": b"!?",
    "symbol": b"#$%&*+/<=>@\\^_`{|}~",
    "quote": b"\"'()[]-",
    "line": b"\n",
    "other": bytes(range(128, 256)),
}


def text_features(texts: pa.Array, powers: Powers) -> np.ndarray:
    """One row of features per text; a null or empty text has zeros."""
    rows = []
    for words in hash_words(texts, powers):
        n = len(words.first) - 1
        owner = np.repeat(np.arange(n), np.diff(words.first))
        count = np.diff(words.first)
        length = np.bincount(owner, words.ends - words.starts, n)
        order = np.lexsort((words.hashes, owner))
        same = ((words.hashes[order][1:] == words.hashes[order][:-1])
                & (owner[order][1:] == owner[order][:-1]))
        repeats = np.bincount(owner[order][1:][same], minlength=n)
        # Bytes between the first and last word hold all characters that count.
        starts = np.append(words.starts, 0)[words.first[:-1]]
        ends = np.append(words.ends, 0)[words.first[1:] - 1]
        kinds = [np.log1p(length), np.log1p(count), length / np.maximum(count, 1),
                 repeats / np.maximum(count, 1)]
        for characters in KINDS.values():
            member = np.isin(np.arange(256), list(characters))[words.data]
            sums = np.concatenate([[0], np.cumsum(member, dtype=np.int32)])
            kinds.append(np.where(count > 0, sums[ends] - sums[starts], 0) / np.maximum(length, 1))
        rows.append(np.stack(kinds, axis=1))
    return np.concatenate(rows) if rows else np.empty((0, len(KINDS) + 4))


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", label_col: str = "quality",
                      most_examples: int = MOST_EXAMPLES) -> AdditiveModel:
    """Fit a model to at most ``most_examples`` of the labelled documents.

    Documents are drawn by a hash of their id, so the sample does not depend on
    row order. Rows without an id, a label of 0 or 1, or a document are left out.
    """
    sample = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id", "label").limit(most_examples))
    width = len(KINDS) + 4

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            rows = text_features(batch.column(1), powers)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))],
                names=["label", "features"])

    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .join(F.broadcast(sample), "_id").select("label", "_text")
            .mapInArrow(features, "label double, features array<double>").toPandas())
    rows = rows.sort_values("label", kind="stable")
    matrix = np.stack(rows["features"]) if len(rows) else np.empty((0, width))
    order = np.lexsort((*matrix.T, rows["label"].to_numpy()))
    return AdditiveModel(matrix[order], rows["label"].to_numpy()[order])


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on) to documents.

    Null and empty texts are scored like any other; repeated rows score alike.
    An empty table gives no rows.
    """
    kept = docs.select(*[c for c in docs.columns if c.lower() not in ADDED])
    schema = T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())])
    place = kept.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            scores = model.scores(text_features(batch.column(place), powers))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "score"])

    return kept.mapInArrow(score, schema).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(id_col: str = "doc_id"):
    """True for the third of documents whose labels are kept for measuring accuracy."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = fit_quality_model(docs, labels.where(~held_out()))
    return (score_quality(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score", "predicted"))
