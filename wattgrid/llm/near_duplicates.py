"""Link texts whose word shingles overlap, exactly and without comparing all pairs.

Two sets that overlap enough differ in at most H shingles. Deal the universe of
shingles into more than H segments by hash: the sets then agree in whole
segments. Sizes fall into bands with their own H, and a text is indexed in its
band and, if it can match smaller texts, in the band below. There are a few
segments more than the pigeonhole needs, and each text leaves out as many: those
that most texts share and that would cost most to compare.

Texts that share a segment, a small part of the corpus, are indexed once more by
their rarest shingles and verified on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.llm.components import connected_components
from wattgrid.llm.staging import staged
from wattgrid.llm.words import Powers, Words, hash_words, mix, span_hashes

#: Slots of the table that tells common shingles from rare ones.
SLOTS = 1 << 17
#: Most ids that are broadcast to pick texts; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Segments beyond the H + 1 that the pigeonhole needs: so many, and one per so many of H.
SPARE, SPARE_SHARE = 2, 8


class Bands:
    """Size bands for sets that share at least ``percent`` of their union."""

    def __init__(self, percent: int, most: int = 1 << 40):
        self.percent = percent
        edges = [1]
        while edges[-1] < most:
            edges.append(max(edges[-1] + 1, edges[-1] * 100 * 100 // percent ** 2))
        self.edges = np.array(edges)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, sizes, "right") - 1

    def reach(self, band: np.ndarray) -> np.ndarray:
        """Largest set that can match one of the band."""
        return (self.edges[band + 1] - 1) * 100 // self.percent

    def difference(self, band: np.ndarray) -> np.ndarray:
        """Most shingles that only one of two matching sets has."""
        return (self.edges[band + 1] - 1) * (100 - self.percent) // self.percent

    def spare(self, band: np.ndarray) -> np.ndarray:
        return SPARE + self.difference(band) // SPARE_SHARE

    def segments(self, band: np.ndarray) -> np.ndarray:
        return self.difference(band) + 1 + self.spare(band)


def shingle_sets(words: Words, length: int, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted by text and hash, and each text's set size.

    A text with fewer than ``length`` words has all its words as its one shingle.
    """
    count = np.diff(words.first)
    n = np.where(count >= length, count - length + 1, np.minimum(count, 1))
    owner = np.repeat(np.arange(len(count)), n)
    start = words.first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    hashes = span_hashes(words.hashes, start, np.minimum(start + length, words.first[owner + 1]),
                         powers)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(count))


def set_hashes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash per set, whatever its order; 0 for an empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    ends = np.cumsum(sizes)
    return np.where(sizes > 0, mix(sums[ends] - sums[ends - sizes]), np.uint64(0))


def _segment_hashes(hashes: np.ndarray, owner: np.ndarray, band: np.ndarray,
                    segments: np.ndarray) -> np.ndarray:
    """Hash of what each set has in each of its segments, sets one after another."""
    first = np.cumsum(segments) - segments
    at = first[owner] + ((hashes >> np.uint64(20)) % segments[owner].astype(np.uint64)).astype(int)
    value = mix(hashes)
    low, high = (np.bincount(at, half.astype(float), segments.sum()).astype(np.uint64)
                 for half in (value & np.uint64(0xFFFFFFFF), value >> np.uint64(32)))
    place = np.arange(segments.sum()) - np.repeat(first, segments)
    place = (place.astype(np.uint64) << np.uint64(8)) + np.repeat(band, segments).astype(np.uint64)
    return mix(low + (high << np.uint64(32)) + mix(place))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
        pa.array(values.view(np.int64)))


def indexed_sets(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Per row of ``id`` and ``text``: its set's hash and size, and its segments' hashes.

    ``same`` are the segments of the set's own band, ``below`` those of the band below.
    """
    bands = Bands(percent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            done = 0
            for words in hash_words(batch.column(1), powers, fold_case=True):
                hashes, sizes = shingle_sets(words, shingle_words, powers)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                band = bands.of(np.maximum(sizes, 1))
                lower = np.maximum(band - 1, 0)
                here = np.where(sizes > 0, bands.segments(band), 0)
                there = np.where((band > 0) & (sizes <= bands.reach(lower)), bands.segments(lower), 0)
                wide = there[owner] > 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(sizes)),
                     pa.array(set_hashes(hashes, sizes).view(np.int64)), pa.array(sizes, pa.int64()),
                     pa.array(bands.spare(band), pa.int64()), pa.array(bands.spare(lower), pa.int64()),
                     _lists(_segment_hashes(hashes, owner, band, here), here),
                     _lists(_segment_hashes(hashes[wide], owner[wide], lower, there), there)],
                    names=["id", "node", "size", "same_spare", "below_spare", "same", "below"])
                done += len(sizes)

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        index, f"id {id_type}, node long, size long, same_spare long, below_spare long, "
               "same array<long>, below array<long>")


def shared_segments(sets: DataFrame) -> DataFrame:
    """``segment``, ``node`` and ``size`` wherever different sets may match.

    Matching sets share more segments than are spare. If each set leaves out its
    spare ones in one common order, they still share one; left out are those that
    most sets have.
    """
    rows = [sets.select("node", "size", F.lit(kind).alias("kind"), F.col(f"{kind}_spare").alias("spare"),
                        F.explode(kind).alias("segment")) for kind in ("same", "below")]
    rows = rows[0].unionByName(rows[1])
    repeated = rows.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = staged(rows.join(repeated.select("segment"), "segment").distinct(), "near-segments")
    common = shared.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    costly = Window.partitionBy("node", "kind").orderBy(F.desc("n"), F.desc("segment"))
    return (shared.join(common, "segment").withColumn("place", F.row_number().over(costly))
            .where("place > spare").select("segment", "node", "size"))


def candidate_sets(docs: DataFrame, sets: DataFrame, nodes: DataFrame,
                   shingle_words: int) -> DataFrame:
    """Shingles of every ``node`` listed, read again from one text of each."""
    shown = staged(sets.join(nodes, "node").groupBy("node").agg(F.min("id").alias("shown"))
                   .select("shown"), "near-shown")
    if shown.count() <= BROADCAST_ROWS:
        shown = F.broadcast(shown)
    texts = docs.join(shown, docs["id"].eqNullSafe(shown["shown"]), "left_semi")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for words in hash_words(batch.column(0), powers, fold_case=True):
                hashes, sizes = shingle_sets(words, shingle_words, powers)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_hashes(hashes, sizes).view(np.int64)), _lists(hashes, sizes)],
                    names=["node", "shingles"])

    found = texts.select("text").mapInArrow(shingles, "node long, shingles array<long>")
    return staged(found.where("size(shingles) > 0").dropDuplicates(["node"]), "near-sets")


def rare_shingles(found: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of every set, of which matching sets must share one.

    The order is by how often a shingle's slot in a table of SLOTS counts occurs,
    then by hash. ``central`` is the mean count of a set's shingles, which is high for
    the text that others were copied from.
    """
    slot = F.explode(F.transform("shingles", lambda s: F.pmod(s, F.lit(SLOTS)))).alias("slot")
    counted = found.select(slot).groupBy("slot").count().toPandas()
    counts = np.zeros(SLOTS, np.int64)
    counts[counted["slot"].to_numpy(np.int64)] = counted["count"]
    table = found.sparkSession.sparkContext.broadcast(counts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pa.compute.list_value_length(batch.column(1)).to_numpy()
            shingles = batch.column(1).flatten().to_numpy()
            owner = np.repeat(np.arange(len(size)), size)
            count = table.value[shingles % SLOTS]
            order = np.lexsort((shingles, count, owner))
            place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
            # Matching sets share at least percent of the larger one.
            keep = np.flatnonzero(place < (size - -(-size * percent // 100) + 1)[owner])
            central = np.bincount(owner, count, len(size)) / size
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[order][keep]), batch.column(0).take(pa.array(owner[keep])),
                 pa.array(size[owner[keep]], pa.int64()), pa.array(place[keep], pa.int64()),
                 pa.array(central[owner[keep]])],
                names=["shingle", "node", "size", "place", "central"])

    index = found.select("node", "shingles").mapInArrow(
        choose, "shingle long, node long, size long, place long, central double")
    shared = index.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return index.join(shared.drop("n"), "shingle")


def _may_match(percent: int) -> Column:
    """Whether sets can still match whose first common shingle has these places.

    They share none of the shingles before it, so at most the shorter rest.
    """
    rest = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    return rest * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent


def verified(pairs: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` whose sets share at least ``percent`` of their union."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sets = {side: found.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}"))
            for side in ("a", "b")}
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - F.col("both")
    return (pairs.join(sets["a"], "a").join(sets["b"], "b").withColumn("both", both)
            .where(F.col("both") * 100 >= either * percent).select("a", "b"))


def _side(rows: DataFrame, side: str, *more: str) -> DataFrame:
    names = [F.col(c).alias(f"{c}_{side}") for c in ("size", "place", *more)]
    return rows.select("shingle", F.col("node").alias(side), *names)


def linked_nodes(found: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` of every set that links, directly or not, to another.

    First every set is compared with the most central one that shares a rare
    shingle. Most copies of one text then are in one component, and only pairs
    across components remain to be compared.
    """
    index = staged(rare_shingles(found, percent), "near-index")
    centre = index.groupBy("shingle").agg(F.max(F.struct("central", "node", "size", "place")).alias("c"))
    links = staged(verified(
        _side(index, "a").join(_side(centre.select("shingle", "c.*"), "b"), "shingle")
        .where(F.col("a") != F.col("b")).where(_may_match(percent)), found, percent), "near-links")
    roots = connected_components(links)

    members = staged(index.drop("central").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")), "near-members")
    largest = (members.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("shingle").agg(F.max(F.struct("n", "root")).alias("most"),
                                       F.count(F.lit(1)).alias("roots"))
               .where("roots > 1").select("shingle", F.col("most.root").alias("most")))
    mixed = members.join(largest, "shingle")
    one = _side(mixed.where("root <> most"), "a", "root").withColumnRenamed("shingle", "shingle_a")
    two = _side(mixed, "b", "root", "most").withColumnRenamed("shingle", "shingle_b")
    across = one.join(two, F.expr("shingle_a = shingle_b AND root_a <> root_b "
                                  "AND (root_b = most_b OR a < b)") & _may_match(percent))
    more = staged(verified(across, found, percent), "near-links")
    return connected_components(links.unionByName(more)) if not more.isEmpty() else roots


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked by near-equal sets of word shingles.

    Two texts link when their sets share at least ``percent`` of their union. A set holds
    all runs of ``shingle_words`` words, A-Z in lower case; a shorter text has all its
    words as one shingle. Returns one row per input row: the id column, ``n_shingles``
    and ``component_id``, the smallest id that links reach, itself included.

    Null texts and texts without words have an empty set and link with nothing.
    Repeated rows link with each other. Null ids take part, but never name a
    component that has another id. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = staged(indexed_sets(texts, shingle_words, percent), "near-texts")
    nodes = staged(shared_segments(sets).select("node").distinct(), "near-nodes")
    found = candidate_sets(texts, sets, nodes, shingle_words)
    roots = linked_nodes(found, percent)
    rows = sets.select("id", "size", "node").join(roots, "node", "left").select(
        "id", "size", F.when(F.col("size") > 0, F.coalesce("root", "node")).alias("root"))
    names = rows.where("size > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    return rows.join(names, "root", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share 90% of their three-word shingles."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return near_duplicates(docs, shingle_words=3, percent=90)
