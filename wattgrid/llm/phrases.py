"""Phrase collocations, counted over the whole corpus one phrase length after the other.

Every shard counts all its phrases of one length by their 64-bit hashes, and the counts of
all shards are added up. Phrases that reach the support together are the frequent ones. So
what the shards report follows the words of the corpus: it is never more, and no shard
needs to know how many others there are. Longer phrases are counted only where both
phrases of one word less are frequent.

A last pass finds the words behind the hashes. Each frequent phrase is read from texts with
one mark only, since else every shard would name all phrases it has.

Frequent phrases travel to the tasks as a bitmap of fixed size. Phrases that share a bit
with one are counted or named needlessly and fall out when the counts are compared.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.llm.staging import staged
from wattgrid.llm.words import Powers, hash_words, mix

#: Characters that no phrase crosses, and those between the words of a phrase.
PIECE_ENDS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
#: Bytes of one shard; a longer partition makes several, a longer text one of its own.
#: Tasks need some 10 times this memory.
SHARD_BYTES = 1 << 25
#: Words whose phrases are hashed in one step, which keeps the arrays small.
STEP_WORDS = 1 << 18
#: Factors that make a phrase's hash depend on the order of its words.
_ORDER = [np.uint64(pow(0xD6E8FEB86659FD93, i, 1 << 64)) for i in range(64)]
#: Bits of the bitmap of frequent phrases.
BITMAP_BITS = 1 << 27
#: Bits of a text's hash that are its mark. They lie within a position of the bitmap.
_MARK = np.uint64(BITMAP_BITS - (1 << 11))


class _Shard(NamedTuple):
    """Words of some texts. A phrase from word i may have up to ``room[i]`` words.

    ``mark[i]`` follows from all words of the text that word i is in.
    """

    hashes: np.ndarray
    room: np.ndarray
    language: np.ndarray
    mark: np.ndarray
    languages: list[str]
    starts: np.ndarray
    ends: np.ndarray
    data: bytes


def _room(words, text_of: np.ndarray) -> np.ndarray:
    """Words from each one to the end of its piece."""
    ends_piece = np.isin(np.arange(256), list(PIECE_ENDS))
    crossed = np.concatenate([[0], np.cumsum(ends_piece[words.data])])
    n = len(words.starts)
    new = np.ones(n + 1, bool)
    new[1:n] = ((crossed[words.starts[1:]] != crossed[words.ends[:-1]])
                | (text_of[1:] != text_of[:-1]))
    bounds = np.flatnonzero(new)
    return (np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)).astype(np.int32)


def _shards(batches: Iterator[pa.RecordBatch], powers: Powers, size: int,
            with_texts: bool = False) -> Iterator[_Shard]:
    """Cut a partition's (language, text) rows into shards of some ``size`` bytes.

    Without texts, ``starts``, ``ends`` and ``data`` are empty.
    """
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    codes: dict[str, int] = {}
    parts, texts, offset = [[] for _ in range(7)], 0, 0
    shown = None if with_texts else 0

    def shard() -> _Shard:
        data = b"".join(parts.pop())
        starts, ends, hashes, room, mark, language = (np.concatenate(parts.pop()) for _ in range(6))
        return _Shard(hashes, room, language, mark, list(codes), starts, ends, data)

    for batch in batches:
        language = np.array([codes.setdefault(x, len(codes)) for x in batch.column(0).to_pylist()],
                            np.int32)
        done = 0
        for words in hash_words(batch.column(1), powers, True, PIECE_ENDS + BLANKS):
            n = len(words.first) - 1
            text_of = np.repeat(np.arange(n), np.diff(words.first))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes)])[words.first]
            marks = (mix(np.diff(sums)) & _MARK).astype(np.uint32)
            for part, values in zip(parts, (
                    language[done:][text_of], marks[text_of], _room(words, text_of), words.hashes,
                    (words.ends[:shown] + offset).astype(np.int32),
                    (words.starts[:shown] + offset).astype(np.int32),
                    fold[words.data[:shown]].tobytes()), strict=True):
                part.append(values)
            done, texts, offset = done + n, texts + n, offset + len(words.data)
            if offset >= size:
                yield shard()
                parts, texts, offset = [[] for _ in range(7)], 0, 0
    if texts:
        yield shard()


def _in_steps(step: Callable[[np.ndarray], np.ndarray], values: np.ndarray, dtype) -> np.ndarray:
    """Apply ``step`` to the values bit by bit, so that what it makes on the way stays small."""
    result = np.empty(len(values), dtype)
    for i in range(0, len(values), STEP_WORDS):
        result[i:i + STEP_WORDS] = step(values[i:i + STEP_WORDS])
    return result


def _phrases(shard: _Shard, lengths: Iterable[int], passes: Callable[[np.ndarray, int], np.ndarray]
             ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length, where phrases that pass stand, and their keys.

    After the first length, a phrase is looked at only if both phrases of one word less
    inside it have passed.
    """
    salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
                      for x in shard.languages], np.uint64)
    alive = np.ones(len(shard.hashes) + 1, bool)
    for n in lengths:
        def hashed(at: np.ndarray, n: int = n) -> np.ndarray:
            words = [shard.hashes[at + i] * _ORDER[i] for i in range(n)]
            return mix(functools.reduce(np.add, words)) ^ salts[shard.language[at]]

        at = np.flatnonzero((shard.room >= n) & alive[:-1] & (alive[1:] if n > 1 else True)
                            ).astype(np.int32)
        keys = _in_steps(hashed, at, np.uint64)
        good = passes(keys, n)
        at, keys = at[good], keys[good]
        alive = np.zeros(len(shard.hashes) + 1, bool)
        alive[at] = True
        yield n, at, keys


def _in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    def look(keys: np.ndarray) -> np.ndarray:
        bits = keys % np.uint64(BITMAP_BITS)
        return (bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1
    return _in_steps(look, keys, bool)


def _bitmap(frequent: DataFrame, position: str) -> np.ndarray:
    """Bitmap with the lowest bits of the expression ``position`` set for each row."""
    found = (frequent.select(F.expr(f"({position}) & {BITMAP_BITS - 1}").alias("bit"))
             .groupBy(F.expr("bit div 64").alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")).toArrow())
    bitmap = np.zeros(BITMAP_BITS >> 6, np.uint64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def _shard_counts(texts: DataFrame, length: int, shorter: Broadcast) -> DataFrame:
    """How often each shard has each phrase of one length whose shorter phrases are frequent.

    ``mark`` is that of one of the texts with the phrase.
    """
    def passes(keys: np.ndarray, n: int) -> np.ndarray:
        return _in_bitmap(shorter.value, keys) if n < length else np.ones(len(keys), bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for shard in _shards(batches, powers, SHARD_BYTES):
            *_, (_, at, keys) = _phrases(shard, range(max(1, length - 1), length + 1), passes)
            found, first, counts = np.unique(keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(counts, pa.int64()),
                 pa.array(shard.mark[at[first]].astype(np.int32))], ["key", "count", "mark"])

    return texts.mapInArrow(count, "key long, count long, mark int")


def _frequent(texts: DataFrame, support: int, longest: int) -> tuple[DataFrame, np.ndarray]:
    """Hashes, lengths and counts of the frequent phrases, each with a mark, and their bitmap."""
    bitmap, levels = np.zeros(BITMAP_BITS >> 6, np.uint64), []
    for length in range(1, longest + 1):
        shorter = texts.sparkSession.sparkContext.broadcast(bitmap)
        levels.append(staged(
            _shard_counts(texts, length, shorter).groupBy("key")
            .agg(F.sum("count").alias("count"), F.min("mark").alias("mark"))
            .where(F.col("count") >= support).withColumn("words", F.lit(length)), "phrase-counts"))
        shorter.unpersist()
        found = _bitmap(levels[-1], "key")
        if not found.any():
            break
        bitmap = bitmap | found
    return functools.reduce(DataFrame.union, levels), bitmap


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  support: int = 100, longest: int = 5) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``support`` times or more in a language.

    Returns ``lang``, ``phrase`` (words in lower case, one space between them), ``words``
    and ``count``. One row per language with an empty phrase and 0 words has the number
    of all its words. A null language is ``und``; null and empty texts have no words.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text"))
    frequent, bitmap = _frequent(texts, support, longest)
    context = docs.sparkSession.sparkContext
    known, marked = context.broadcast(bitmap), context.broadcast(_bitmap(frequent, "key ^ mark"))

    def is_frequent(keys: np.ndarray, _: int) -> np.ndarray:
        return _in_bitmap(known.value, keys)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        # Any cut gives the same phrases, so smaller shards save memory here.
        for shard in _shards(batches, powers, SHARD_BYTES // 4, with_texts=True):
            languages = np.array(shard.languages, object)
            totals = np.bincount(shard.language, minlength=len(languages))
            none = np.zeros(len(languages), np.uint64)
            yield _named(languages, [""] * len(languages), 0, none, totals)
            for n, at, keys in _phrases(shard, range(1, longest + 1), is_frequent):
                here = _in_bitmap(marked.value, keys ^ shard.mark[at])
                keys, first = np.unique(keys[here], return_index=True)
                first = at[here][first]
                spans = zip(shard.starts[first].tolist(), shard.ends[first + n - 1].tolist(),
                            strict=True)
                phrases = [b" ".join(shard.data[a:b].split()).decode() for a, b in spans]
                yield _named(languages[shard.language[first]], phrases, n, keys, np.zeros(len(keys)))

    named = (texts.mapInArrow(name, "lang string, phrase string, words int, key long, total long")
             .groupBy("lang", "phrase", "words", "key").agg(F.sum("total").alias("total")))
    return (named.join(frequent, ["words", "key"], "left")
            .select("lang", "phrase", "words", F.coalesce("count", "total").alias("count"))
            .where("count > 0"))


def _named(languages: np.ndarray, phrases: list[str], words: int, keys: np.ndarray,
           totals: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(languages, pa.string()), pa.array(phrases, pa.string()),
         pa.array(np.full(len(phrases), words, np.int32)), pa.array(keys.view(np.int64)),
         pa.array(totals.astype(np.int64))],
        names=["lang", "phrase", "words", "key", "total"])


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 support: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases per language whose parts occur together far above chance.

    A phrase of 2 to ``longest`` words with ``a`` >= ``support`` occurrences is cut in two
    where floor(1000 * a * n / (l * r)) is lowest; ``l`` and ``r`` count the parts, ``n`` all
    words of the language. Equal scores go to the shortest first part. Phrases that never
    occur outside a longer one are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Languages
    without such a phrase have no rows, nor has an empty table. Repeated rows count as often
    as they occur, and columns with other names play no part.
    """
    counts = staged(count_phrases(docs, text_col, lang_col, support, longest), "phrases")
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    known = counts.where("words > 0").select("lang", "phrase", F.col("count").alias("of"))
    longer = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))

    cut = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cut = cut.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    parts = (cut.join(known.select("lang", F.col("phrase").alias("first"), F.col("of").alias("l")),
                      ["lang", "first"])
             .join(known.select("lang", F.col("phrase").alias("rest"), F.col("of").alias("r")),
                   ["lang", "rest"]).join(totals, "lang"))
    parts = parts.withColumn("score", F.expr(
        "(1000 * CAST(a AS decimal(19,0)) * CAST(n AS decimal(19,0)))"
        " div (CAST(l AS decimal(19,0)) * CAST(r AS decimal(19,0)))"))
    scored = parts.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Inside a longer phrase that is as frequent there is also one with a single word more.
    inside = longer.where("words > 2").select("lang", F.col("a").alias("within"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"),
        F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)"))).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.col("within").isNull() | (F.col("within") < F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest 2,000 collocations of every language of the documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
