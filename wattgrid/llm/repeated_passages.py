"""Remove passages that occur elsewhere, found block by block.

The whole corpus is cut into overlapping blocks at places that depend on the words
alone: every window of consecutive words belongs to the block of its smallest group
of words. Equal passages are therefore cut alike wherever they stand, and whole
blocks tell most repeats. Where a repeat ends inside a block, only that block's
windows are compared one by one.

Blocks and windows are compared by hashes of 128 bits in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.counted_join import join_counted
from wattgrid.llm.staging import staged
from wattgrid.llm.words import Powers, hash_words, span_hashes, window_hashes

#: Words of the shortest passage that counts.
PASSAGE_WORDS = 35
#: Words in the groups that place the cuts.
GROUP_WORDS = 12


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in every run of ``width`` values."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = at[:-step], at[step:]
        at = np.where(values[left] <= values[right], left, right)
        size += step
    return at


def _blocks(hashes: np.ndarray, first: np.ndarray, length: int, group: int,
            powers: Powers) -> tuple[np.ndarray, ...]:
    """Blocks of all texts: text, first and last window start there, block and group hash."""
    if len(hashes) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    groups = window_hashes(hashes, group, powers)
    at = first_smallest(groups, length - group + 1)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    windows = np.flatnonzero(owner[:len(at)] == owner[length - 1:])
    if not len(windows):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    at = at[windows]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (np.diff(windows) > 1)]))
    starts, ends = windows[new], windows[np.append(new[1:], len(windows)) - 1]
    text = owner[starts]
    return (text, starts - first[text], ends - first[text],
            span_hashes(hashes, starts, ends + length, powers), groups[at[new]])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = PASSAGE_WORDS) -> DataFrame:
    """Remove every word that lies in a passage of ``length`` words which occurs elsewhere.

    "Elsewhere" is any other place, in the same document too, and all occurrences
    go, the first one included. Words are what white space separates. Returns one row per input
    row: the id column, ``n_words``, ``n_removed`` and ``kept_text`` (the words left, joined by
    one space).

    Null, empty and short texts lose nothing. Repeated rows are each other's
    copies and lose all their windows. An empty table gives no rows.
    """
    group = min(GROUP_WORDS, length)
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    texts = docs.select(key.alias("key"), F.coalesce(text_col, F.lit("")).alias("text"))
    key_type = texts.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            done = 0
            for words in hash_words(batch.column(1), powers):
                text, start, end, block, anchor = _blocks(
                    words.hashes, words.first, length, group, powers)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + done)), pa.array(start, pa.int32()),
                     pa.array(end, pa.int32()), _signed(block), _signed(anchor)],
                    names=["key", "start", "end", "block", "anchor"])
                done += len(words.first) - 1

    blocks = staged(texts.mapInArrow(
        cut, f"key {key_type}, start int, end int, block long, anchor long"), "passage-blocks")
    shared = staged(blocks.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("block") != F.max("block")).alias("differs"))
        .where("n > 1"), "passage-anchors")
    candidates = staged(join_counted(blocks, shared, ["anchor"]).drop("n"), "passage-candidates")
    contents = staged(candidates.groupBy("anchor", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "start")).alias("shown")),
        "passage-contents")
    factors = join_counted(candidates, contents, ["anchor", "block"])
    whole = factors.where("n > 1").select("key", "start", "end")
    # Of equal blocks one stands for all when its windows are compared with other blocks.
    partly = (factors.where("differs").where((F.col("n") == 1) | (
        F.struct("key", "start") == F.col("shown")))
        .groupBy("key").agg(F.collect_list(F.struct("start", "end", "anchor")).alias("parts")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            done = 0
            for words in hash_words(batch.column(1), powers):
                n = len(words.first) - 1
                parts = batch.column(2).slice(done, n)
                owner = np.repeat(np.arange(n), pa.compute.list_value_length(parts).to_numpy())
                start, end, anchor = (x.to_numpy() for x in parts.flatten().flatten())
                count = end - start + 1
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(start, count) + within
                text = np.repeat(owner, count)
                begin = words.first[text] + at
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + done)), pa.array(at, pa.int32()),
                     _signed(span_hashes(words.hashes, begin, begin + length, powers)),
                     pa.array(np.repeat(anchor, count), pa.int64())],
                    names=["key", "start", "window", "anchor"])
                done += n

    single = staged(texts.join(partly, "key").select("key", "text", "parts").mapInArrow(
        windows, f"key {key_type}, start int, window long, anchor long"), "passage-windows")
    again = single.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    covered = whole.unionByName(single.join(again.drop("n"), ["anchor", "window"]).select(
        "key", "start", F.col("start").alias("end")))
    spans = covered.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept_texts, counts, removed = [], [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                words = text.as_buffer().to_pybytes().split()
                counts.append(len(words))
                if found.is_valid:
                    start, end = (x.to_numpy() for x in found.values.flatten())
                    change = (np.bincount(start, minlength=len(words) + 1)
                              - np.bincount(end + length, minlength=len(words) + 1))
                    keep = np.flatnonzero(np.cumsum(change)[:-1] == 0)
                    words = [words[i] for i in keep]
                removed.append(counts[-1] - len(words))
                kept_texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept_texts, pa.binary()).cast(pa.string())],
                names=["key", "n_words", "n_removed", "kept_text"])

    return (texts.join(spans, "key", "left").select("key", "text", "spans")
            .mapInArrow(remove, f"key {key_type}, n_words long, n_removed long, kept_text string")
            .select(F.col("key.id").alias(id_col), "n_words", "n_removed", "kept_text"))


def unrepeated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words removed from every document as repeated passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
