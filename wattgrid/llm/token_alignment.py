"""Align the tokens of two tokenizers by coalescing their byte intervals.

All tokens of both sides are sorted by where they start. A running maximum of the
ends tells where nothing reaches across: there one group of tokens ends and the
next begins. Every token of one side in a group is linked with every one of the other.

Neither vocabulary joins characters across the start of a word, so texts are cut there,
and each different word is encoded and aligned once per task. Per block of texts, one
table lists its linked id pairs with the number of texts that hold them. Those
tables, not the texts' links, are added up and read again with corpus-wide counts.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from wattgrid.llm.staging import staged
from wattgrid.llm.tokens import byte_symbols

#: Characters of the texts in one block.
BLOCK_CHARACTERS = 1 << 22
#: Words that a task remembers; beyond that it keeps those of the current block.
MOST_WORDS = 250_000
#: More ids than either vocabulary has. A pair is written as id A * PAIR_BASE + id B.
PAIR_BASE = 1 << 16
#: Spaces that start a word: both vocabularies keep other white space with what follows.
_WORD_START = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
#: How the byte-level vocabulary splits a text before it joins bytes.
_PIECES = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class Word(NamedTuple):
    """An aligned word: its groups as text, and its links as pairs."""

    groups: str
    links: bytes
    n_a: int
    n_b: int
    n_groups: int


def coalesce_intervals(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the intervals by start, and for each in that order the group it belongs to.

    A group breaks where an interval starts at or beyond everything that came before.
    """
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = starts[order][1:] >= reached[:-1]
    return order, np.concatenate([[0], np.cumsum(breaks)])[:len(order)]


class WordAligner(dict):
    """Maps a word, without the space before it, to its :class:`Word`.

    A word of which a tokenizer does not give back the bytes maps to None.
    """

    def __init__(self, tokenizer_json: str, model: bytes):
        super().__init__()
        self._a = Tokenizer.from_str(tokenizer_json)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model)
        values = {symbol: value for value, symbol in enumerate(byte_symbols())}
        tokens = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes = (
            [bytes([values[symbol] for symbol in token if symbol in values]) for token in tokens],
            [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
             for i, piece in enumerate(pieces)])
        self._lengths = [np.array([len(x) for x in side]) for side in self._bytes]
        self._names = [f"{i}{sign}" for sign in ",|;" for i in range(PAIR_BASE)]
        # The same vocabulary in a faster encoder, for words that need no Unicode tables.
        ranks = {data: i for i, data in enumerate(self._bytes[0]) if data}
        self._fast = Encoding("words", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})

    def learn(self, words: list[str]) -> None:
        """Encode and align words, all in one sorted pass."""
        plain = [word for word in words if word.isascii()]
        other = [word for word in words if not word.isascii()]
        a = [self._fast.encode_ordinary(f" {word}") for word in plain]
        a += [e.ids for e in self._a.encode_batch([f" {w}" for w in other], add_special_tokens=False)]
        self._check(plain + other, a, self._b.encode(plain + other, num_threads=1))

    def _check(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> None:
        """Align the words that both sides give back, found by halving where they do not."""
        ids = [list(itertools.chain.from_iterable(side)) for side in (a, b)]
        lengths = [self._lengths[side][np.array(ids[side], np.int64)] for side in (0, 1)]
        owner = [np.repeat(np.arange(len(words)), [len(x) for x in side]) for side in (a, b)]
        sizes = [np.bincount(owner[side], lengths[side], len(words)) for side in (0, 1)]
        data = [b"".join(map(self._bytes[side].__getitem__, ids[side])) for side in (0, 1)]
        if (data[0] == data[1] == f" {' '.join(words)}".encode() and (sizes[0] == sizes[1]).all()):
            self._align(words, ids, lengths, owner)
        elif len(words) == 1:
            self[words[0]] = None
        else:
            half = len(words) // 2
            self._check(words[:half], a[:half], b[:half])
            self._check(words[half:], a[half:], b[half:])

    def _align(self, words: list[str], ids: list[list[int]], lengths: list[np.ndarray],
               owner: list[np.ndarray]) -> None:
        ends = np.concatenate([np.cumsum(x) for x in lengths])
        order, group = coalesce_intervals(ends - np.concatenate(lengths), ends)
        side = np.repeat([0, 1], [len(x) for x in ids])[order]
        place = np.argsort(2 * group + side, kind="stable")  # A's tokens of a group, then B's.
        ids, owner = np.array(ids[0] + ids[1])[order][place], np.concatenate(owner)[order][place]
        group, side = group[place], side[place]

        n_groups = group[-1] + 1
        n_a, n_b = (np.bincount(group[side == x], minlength=n_groups) for x in (0, 1))
        a, b = ids[side == 0], ids[side == 1]
        times = np.repeat(n_b, n_a)
        first = np.repeat(np.repeat(np.cumsum(n_b) - n_b, n_a), times)
        within = np.arange(len(first)) - np.repeat(np.cumsum(times) - times, times)
        links = (np.repeat(a, times) * np.int64(PAIR_BASE) + b[first + within]).tobytes()

        # What follows each token: a comma, a bar between the sides, or the next group.
        follows = np.zeros(len(ids), np.int64)
        follows[:-1] = np.diff(side) != 0
        follows[np.cumsum(n_a + n_b) - 1] = 2
        names = list(map(self._names.__getitem__, (follows * PAIR_BASE + ids).tolist()))
        group_owner = owner[np.cumsum(n_a + n_b) - 1]
        sums = [np.bincount(group_owner, x, len(words)).astype(np.int64)
                for x in (n_a, n_b, np.ones(n_groups), 8 * n_a * n_b)]
        at = link = 0
        for word, *counts, size in zip(words, *[x.tolist() for x in sums], strict=True):
            end = at + counts[0] + counts[1]
            self[word] = Word("".join(names[at:end]), links[link:link + size], *counts)
            at, link = end, link + size


class _Places(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = len(self)
        return self[key]


def _expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, in a row."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _aligned_block(texts: list[str], aligner: WordAligner
                   ) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
    """Per text its counts, groups and links; the block's pairs, and how many texts hold each.

    A text's links are positions in the block's pairs, and how often each occurs.
    """
    places = _Places()
    at = [list(map(places.__getitem__, _WORD_START.split(text))) if text else [] for text in texts]
    if len(aligner) + len(places) > MOST_WORDS:
        known = {word: aligner[word] for word in places if word in aligner}
        aligner.clear()
        aligner.update(known)
    new = [word for word in places if word not in aligner]
    for i in range(0, len(new), 10_000):
        aligner.learn(new[i:i + 10_000])
    words = [aligner[word] for word in places]
    bad = {i for i, word in enumerate(words) if word is None}
    if bad:
        at = [[] if not bad.isdisjoint(own) else own for own in at]
        words = [word or Word("", b"", 0, 0, 0) for word in words]

    pairs, links = np.unique(np.frombuffer(b"".join([w.links for w in words]), np.int64),
                             return_inverse=True)
    sizes = np.array([len(w.links) // 8 for w in words], np.int64)
    which = np.fromiter(itertools.chain.from_iterable(at), np.int64)
    text = np.repeat(np.arange(len(texts)), [len(own) for own in at])

    def total(values: Iterable[int]) -> pa.Array:
        each = np.fromiter(values, np.int64, len(words))
        return pa.array(np.bincount(text, each[which], len(texts)).astype(np.int64))

    held = links[_expand((np.cumsum(sizes) - sizes)[which], sizes[which])]
    keys, often = np.unique(np.repeat(text, sizes[which]) << 32 | held, return_counts=True)
    bounds = pa.array(np.searchsorted(keys >> 32, np.arange(len(texts) + 1)), pa.int32())
    pair = keys & 0xFFFFFFFF
    groups = [w.groups for w in words]
    digests = [hashlib.sha256("".join([groups[i] for i in own])[:-1].encode()).hexdigest()
               if own else "" for own in at]
    rows = [total(w.n_a for w in words), total(w.n_b for w in words), total(w.n_groups for w in words),
            total(sizes), pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(bounds, pa.array(pair, pa.int32())),
            pa.ListArray.from_arrays(bounds, pa.array(often, pa.int32()))]
    return rows, pairs, np.bincount(pair, minlength=len(pairs))


def align_tokenizers(docs: DataFrame, tokenizer_json: str, model_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Groups and links between the tokens of a byte-level and a piece vocabulary.

    ``tokenizer_json`` is the path of a byte-level BPE tokenizer, which encodes a space and
    the text, ``model_file`` that of a piece model that adds the space itself. Strings of
    special tokens are ordinary text. Returns one row per input row: the id column, the
    numbers of tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    whose pair is in as many texts as any pair of its A token), ``count_sum`` (over links,
    the texts that hold the pair) and ``groups_sha256``.

    Null and empty texts, and those that a tokenizer does not give back byte by byte, have
    zeros and an empty digest. Repeated rows count as texts of their own.
    """
    with open(tokenizer_json, encoding="utf-8") as a, open(model_file, "rb") as b:
        vocabulary = a.read(), b.read()
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"block long, id {id_type}, n_a long, n_b long, n_groups long, n_links long, "
              "groups_sha256 string, pair array<int>, often array<int>, "
              "pairs array<long>, held array<long>")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = WordAligner(*vocabulary)
        block = TaskContext.get().partitionId() << 32
        types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())]
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            ends = np.cumsum([len(text) for text in texts]) // BLOCK_CHARACTERS
            bounds = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
            for low, high in zip(bounds, bounds[1:], strict=False):
                n = high - low
                rows, pairs, held = _aligned_block(texts[low:high], aligner)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, block)), batch.column(0).slice(low, n), *rows,
                     pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int64()))],
                    names=names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.nulls(1, batch.column(0).type), *[pa.nulls(1, t) for t in types],
                     pa.array([pairs], pa.list_(pa.int64())), pa.array([held], pa.list_(pa.int64()))],
                    names=names)
                block += 1

    names = [part.split()[0] for part in schema.split(", ")]
    done = staged(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                  .mapInArrow(align, schema), "aligned-texts")
    listed = done.where("pairs IS NOT NULL").select(
        "block", F.posexplode(F.arrays_zip("pairs", "held")).alias("at", "x")).select(
        "block", "at", F.col("x.pairs").alias("code"), F.col("x.held").alias("held"))
    counts = listed.groupBy("code").agg(F.sum("held").alias("count"))
    # An A token has at most as many partners as B has ids.
    partners = Window.partitionBy(F.floor(F.col("code") / PAIR_BASE))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(partners))
    known = listed.drop("held").join(counts, "code").select(
        F.col("block").alias("of"), "at", "count", "best")

    out = f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, " \
          "count_sum long, groups_sha256 string"
    out_names = [part.split()[0] for part in out.split(", ")]

    def look_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        at = pairs["at"].to_numpy()
        count[at], best[at] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
        pair, often = (texts[c].combine_chunks() for c in ("pair", "often"))
        ends = np.concatenate([[0], np.cumsum(pair.value_lengths().to_numpy())])
        pair, often = pair.flatten().to_numpy(), often.flatten().to_numpy()
        sums = [np.concatenate([[0], np.cumsum(x[pair] * often)]) for x in (best, count)]
        n_best, count_sum = (pa.array(x[ends[1:]] - x[ends[:-1]]) for x in sums)
        return pa.Table.from_arrays(
            [*[texts[c] for c in out_names[:5]], n_best, count_sum, texts["groups_sha256"]],
            names=out_names)

    texts = done.where("pairs IS NULL").drop("pairs", "held")
    return (texts.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(look_up, out)
            .withColumnRenamed("id", id_col))


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's alignment between the byte-level and the piece vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{tables}/documents.parquet"),
                            os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
