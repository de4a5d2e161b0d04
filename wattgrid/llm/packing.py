"""Harmonic packing of token sequences.

Pieces of one capacity class all have length capacity / j, and each of the
class's sequences takes exactly j of them, so a sequence is full without any
search for a fitting gap. Documents are cut into such pieces, with j a power
of two: the longest class that still fits comes first. Every task fills its
own sequences while it reads its part of the documents; nothing is shuffled.
What a task has left at its end fills further sequences from the largest piece
down, and its last tokens close sequences whose lengths are powers of two,
which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.llm.tokens import WordEncoder, pack_ids

CAPACITY = 4096
END_OF_DOCUMENT = 2


def _binary_parts(n: int, capacity: int) -> list[int]:
    """``n`` as full capacities followed by falling powers of two."""
    rest = n % capacity
    return [capacity] * (n // capacity) + [
        1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


class _Packer:
    """Fills the sequences of one task; a piece is (id, start, length, doc_tokens, ids)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.sequence = first_sequence
        self.waiting: dict[int, list[tuple]] = {}
        self.packed: list[tuple] = []

    def add(self, key, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        for size in _binary_parts(total, self.capacity):
            pieces = self.waiting.setdefault(size, [])
            pieces.append((key, start, size, total, ids[4 * start:4 * (start + size)]))
            start += size
            if len(pieces) == self.capacity // size:
                self._close(pieces)
                self.waiting[size] = []

    def finish(self) -> None:
        pieces = [p for size in sorted(self.waiting, reverse=True) for p in self.waiting[size]]
        self.waiting = {}
        taken = 0
        for length in _binary_parts(sum(p[2] for p in pieces), self.capacity):
            first = taken
            while length:
                length -= pieces[taken][2]
                taken += 1
            self._close(pieces[first:taken])

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.packed.append((*piece, self.sequence, offset))
            offset += piece[2]
        self.sequence += 1

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.packed, strict=True)) or [()] * len(schema)
        self.packed = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = CAPACITY,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenize every document and pack it into sequences of at most ``capacity`` ids.

    Returns one row per piece of a document: the id column, ``start`` (its
    document's ids before it), ``length``, ``doc_tokens`` (the document's ids
    with the closing ``end_id``), ``ids`` (little-endian uint32, packed),
    ``sequence_id`` and ``offset`` there. A sequence is full or has a power of
    two as its length.

    A null or empty text is a document of the closing id alone. Rows with equal
    ids are separate documents, a null id stays null, and other columns are
    ignored. An empty table gives no rows. ``tokenizer_path`` is read on the
    driver; ``capacity`` must be a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as file:
        kept = docs.sparkSession.sparkContext.broadcast({"vocabulary": file.read()})
    result = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    end = pack_ids([end_id])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A broadcast value lives as long as its Python worker, and so do the encoded words.
        state = kept.value
        encoder = state.setdefault("encoder", None) or WordEncoder(state["vocabulary"])
        state["encoder"] = encoder
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("id", batch.schema.field(0).type), ("start", pa.int64()),
                ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()),
                ("sequence_id", pa.int64()), ("offset", pa.int64())]).with_metadata(None)
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(),
                                     strict=True):
                    packer.add(key, encoder.encode(text) + end)
                yield _named(packer.take(schema), result)
        if schema is not None:
            packer.finish()
            yield _named(packer.take(schema), result)

    return docs.select(id_col, text_col).mapInArrow(pack, result)


def _named(batch: pa.RecordBatch, schema: T.StructType) -> pa.RecordBatch:
    return batch.rename_columns(schema.fieldNames())


def packed_documents(spark: SparkSession, tables: str,
                     tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences.

    ``ids_crc32`` is the checksum of the piece's packed ids. The vocabulary
    defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
