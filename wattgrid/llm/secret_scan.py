"""Secrets in texts, found with a trigram inverted index.

What every match of a rule must contain is derived from its regular expression as a
Boolean query over trigrams. Each batch of texts is indexed by those trigrams, the
postings are intersected, and the rule itself runs only on the texts that remain.
Rules from which no trigram follows run on all texts.

Postings live as long as their batch: no text or index is shuffled or written.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator, Sequence
from re import _constants as kinds
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret. Matches whose ``group`` has under ``shortest`` characters are dropped."""

    kind: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    shortest: int = 0

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


#: Secrets by their assignment, or by form alone.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", ignore_case=True, group=2, shortest=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Forms of well-known issuers.
ISSUER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + ISSUER_RULES

#: Most strings that one stretch of a pattern is spelled out into.
MOST_STRINGS = 64

#: All clauses must hold; a clause holds if a text has all trigrams of one of its sets.
Clause = frozenset[frozenset[bytes]]


def _joined(parts: Iterable[set[str] | None]) -> set[str] | None:
    """Every way to put one string of each part in a row; None if these are too many."""
    result = {""}
    for part in parts:
        if part is None or len(result) * len(part) > MOST_STRINGS:
            return None
        result = {a + b for a in result for b in part}
    return result


def _strings(op, value) -> set[str] | None:
    """All strings that one item of a parsed pattern matches, if they are few."""
    if op is kinds.LITERAL:
        return {chr(value)}
    if op in (kinds.AT, kinds.ASSERT, kinds.ASSERT_NOT):
        return {""}
    if op is kinds.IN:
        found = set()
        for kind, x in value:
            low, high = x if kind is kinds.RANGE else (x, x)
            if kind not in (kinds.LITERAL, kinds.RANGE) or high - low > MOST_STRINGS:
                return None
            found |= {chr(c) for c in range(low, high + 1)}
        return found if len(found) <= 8 else None
    if op is kinds.SUBPATTERN:
        return _joined(_strings(*item) for item in value[-1])
    if op is kinds.BRANCH:
        options = [_joined(_strings(*item) for item in option) for option in value[1]]
        return None if None in options else set().union(*options)
    if op in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and value[1] <= 4:
        once = _joined(_strings(*item) for item in value[2])
        counts = [_joined([once] * n) for n in range(value[0], value[1] + 1)]
        return None if None in counts else set().union(*counts)
    return None


def _trigrams(text: str) -> frozenset[bytes]:
    data = text.encode().lower()
    return frozenset(data[i:i + 3] for i in range(len(data) - 2))


def _clause(strings: set[str]) -> list[Clause]:
    options = {_trigrams(s) for s in strings}
    smallest = frozenset(o for o in options if not any(other < o for other in options))
    return [] if frozenset() in smallest else [smallest]


def _clauses(items) -> list[Clause]:
    """What a row of items demands: strings are spelled out as far as they go, then cut."""
    clauses, run = [], {""}
    for op, value in items:
        strings = _strings(op, value)
        longer = _joined([run, strings])
        if longer is not None:
            run = longer
            continue
        clauses += _clause(run)
        run = strings or {""}
        if strings is None and op is kinds.SUBPATTERN:
            clauses += _clauses(value[-1])
        elif strings is None and op in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and value[0]:
            clauses += _clauses(value[2])
        elif strings is None and op is kinds.BRANCH:
            options = [_clauses(option) for option in value[1]]
            if all(options):
                clauses.append(frozenset().union(*[option[0] for option in options]))
    return clauses + _clause(run)


def trigram_query(pattern: str) -> list[Clause]:
    """Trigrams, in lower case, that every match of ``pattern`` contains; empty if none follow."""
    return list(dict.fromkeys(_clauses(parser.parse(pattern))))


class TrigramIndex:
    """Postings of the given trigrams: the texts of one batch that hold each, in order."""

    def __init__(self, texts: pa.Array, trigrams: Sequence[bytes]):
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32
        low = int(offsets[0])
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[low:int(offsets[-1])]
        slots = np.zeros(1 << 24, np.uint8 if len(trigrams) < 256 else np.uint32)
        for i, t in enumerate(trigrams):
            slots[int.from_bytes(t, "big")] = i + 1
        found = [np.empty(0, np.int64)]
        for start in range(0, len(data) - 2, 1 << 20):
            part = fold[data[start:start + (1 << 20) + 2]].astype(np.uint32)
            slot = slots[(part[:-2] << 16) | (part[1:-1] << 8) | part[2:]]
            at = np.flatnonzero(slot)
            text = np.searchsorted(offsets, at + start + low, "right") - 1
            whole = at + start + low + 3 <= offsets[text + 1]
            found.append(np.unique(slot[at[whole]].astype(np.int64) * len(texts) + text[whole]))
        keys = np.unique(np.concatenate(found))
        bounds = np.searchsorted(keys, np.arange(1, len(trigrams) + 2) * len(texts))
        self._postings = {t: keys[bounds[i]:bounds[i + 1]] - (i + 1) * len(texts)
                          for i, t in enumerate(trigrams)}

    def search(self, query: Sequence[Clause]) -> np.ndarray:
        """Positions of the texts that satisfy ``query``."""
        clauses = [functools.reduce(np.union1d, [
            functools.reduce(np.intersect1d, [self._postings[t] for t in option])
            for option in clause]) for clause in query]
        return functools.reduce(np.intersect1d, clauses)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Where secrets stand in every text.

    Returns one row per input row: the id column and ``spans``, an array of ``kind``,
    ``start`` and ``end`` (code points, end exclusive) by start, then in the order of
    ``rules``. Matches of one rule do not overlap; those of different rules may.

    Null and empty texts have no spans, an empty table gives no rows, and repeated ids
    are rows of their own.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for clause in query for option in clause for t in option})
    spans_type = "array<struct<kind: string, start: long, end: long>>"
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [rule.compiled() for rule in rules]
        for batch in batches:
            texts = batch.column(1).to_pylist()
            index = TrigramIndex(batch.column(1), trigrams)
            found: dict[int, list[tuple[int, int, int]]] = {}
            for i, (rule, pattern, query) in enumerate(zip(rules, patterns, queries, strict=True)):
                for at in index.search(query).tolist() if query else range(len(texts)):
                    for match in pattern.finditer(texts[at]):
                        if match.end(rule.group) - match.start(rule.group) >= rule.shortest:
                            found.setdefault(at, []).append((match.start(), i, match.end()))
            spans = [[{"kind": rules[i].kind, "start": start, "end": end}
                      for start, i, end in sorted(found.get(at, []))] for at in range(len(texts))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, pa.list_(pa.struct(
                    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})))],
                names=["id", "spans"])

    return (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .mapInArrow(scan, f"id {id_type}, spans {spans_type}")
            .withColumnRenamed("id", id_col))


def _of_kinds(names: list[str]) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(names))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: their number by kind, a digest of the base ones and all spans."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    base = _of_kinds([rule.kind for rule in BASE_RULES])
    return found.select(
        "doc_id", *[F.size(_of_kinds([rule.kind])).cast("long").alias(f"n_{rule.kind}")
                    for rule in BASE_RULES],
        F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
