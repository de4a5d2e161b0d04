"""Mix sources to target weights with Sainte-Laguë apportionment.

The mix is made of equal blocks of words. Sources, and within them shards of
their documents, get whole numbers of blocks: each next block goes to the
highest quotient votes / (2 * blocks + 1). A shard takes its blocks from the
start of its documents in a seeded order, and runs through them again when its
quota exceeds them.

Quotas depend on sums alone, so the plan has one short row per shard, and a
document finds its share by comparing its own hash with its shard's cut. Texts
are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.llm.staging import put_back, set_aside, staged

#: Words in one block of the mix. Blocks of one word give the smallest source its share too.
BLOCK_WORDS = 1
#: Words in one shard, unless that would make more than MAX_SHARDS.
SHARD_WORDS = 100_000
MAX_SHARDS = 10_000
#: Most rows of the plan that are broadcast to the documents; longer ones are joined by a shuffle.
BROADCAST_ROWS = 100_000
#: Columns that the mix adds to the documents.
ADDED = ("size", "source_size", "target", "taken")
#: Weights of the sources in code-point order, repeating.
WEIGHT_CYCLE = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weights_in_order(sources: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Give each ``source`` a ``weight`` from a repeating cycle, in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in cycle]), (place % len(cycle) + 1).cast("int")))


def source_targets(sources: DataFrame, share: float, most: int) -> DataFrame:
    """Add ``target``: the words that each source gives to the mix.

    ``sources`` has one row per source with ``source_size`` and ``weight``. Together
    they give ``share`` times all sizes by weight; no target exceeds ``most`` times
    its source, and the excess goes to the others by weight. Sources reach their
    bound in the order of bound per weight, so running sums find the level that
    the rest share.
    """
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("_bound") / F.col("weight"),
                               F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("_bound").over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("_bound", F.col("source_size") * float(most))
            .withColumn("_level", (F.sum("source_size").over(everything) * share - before) / weights)
            .withColumn("_level", F.max(F.when(
                F.col("_level") * F.col("weight") <= F.col("_bound"), F.col("_level")))
                .over(everything))
            .withColumn("target", F.least("_bound", F.col("_level") * F.col("weight")))
            .drop("_bound", "_level"))


def apportion(parties: DataFrame, votes: str, seats: str, within: list[str],
              key: list[str]) -> DataFrame:
    """Add ``quota``: the ``seats`` of each ``within`` group split in proportion to ``votes``.

    Sainte-Laguë rounds votes / divisor. A divisor slightly too large gives all
    but the last few seats at once, never one too many; those few go one by one
    to the highest quotients, and equal quotients go in the order of ``key``.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    begun = parties.withColumns({
        "_part": F.coalesce(F.try_divide(F.col(votes), F.sum(votes).over(group)), F.lit(0.0)),
        "_n": F.count(F.lit(1)).over(group)})
    begun = begun.withColumn("_first", F.floor(
        F.col("_part") * F.greatest(F.col(seats) - F.col("_n") / 2, F.lit(0.0)) + 0.5))
    begun = begun.withColumn("_left", F.col(seats) - F.sum("_first").over(group))
    last = F.ceil(F.col("_part") * F.col("_n")).cast("int") + 2
    quotient = F.when(F.col("_seat") > 0, F.col("_part") / (
        2 * (F.col("_first") + F.col("_seat")) - 1))
    place = F.row_number().over(group.orderBy(F.col("_quotient").desc_nulls_last(), *key))
    won = (F.col("_quotient") > 0) & (F.col("_place") <= F.col("_left"))
    return (begun.withColumn("_seat", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("_quotient", quotient).withColumn("_place", place)
            .groupBy(*parties.columns, "_first").agg(F.count_if(won).alias("_won"))
            .withColumn("quota", F.col("_first") + F.col("_won")).drop("_first", "_won"))


def with_order(docs: DataFrame, id_col: str, seed: int) -> DataFrame:
    """Add ``_order``, the document's place in its source's seeded order."""
    return docs.withColumn("_order", F.struct(
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("hash"), F.col(id_col).alias("id")))


def _shard_of(order: str, shards: Column) -> Column:
    return F.pmod(F.shiftright(F.col(order)["hash"], 20), shards)


def plan_mix(sized: DataFrame, share: float = 1.5, most: int = 2,
             block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per shard: what its documents give to the mix.

    ``sized`` has ``source``, ``size`` and ``_order`` for every document. Each document
    of a shard is taken ``_passes`` times whole; those before ``_cut`` are taken
    once more, and those at the cut give ``_part`` words.
    """
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    sources = source_targets(weights_in_order(sources), share, most)
    everything = Window.partitionBy(F.lit(0))
    load = F.col("source_size") + F.col("_rows")
    sources = sources.withColumns({
        "_blocks": F.round(F.sum("target").over(everything) / block_words),
        "_shards": F.ceil(load / F.greatest(
            F.lit(SHARD_WORDS), F.sum(load).over(everything) / MAX_SHARDS))})
    sources = apportion(sources, "target", "_blocks", [], ["source"]).select(
        "source", "source_size", "target", "_shards", F.col("quota").alias("_blocks"))

    same_source = F.col("s.source").eqNullSafe(F.col("d.source"))
    dealt = (sized.alias("d").join(sources.alias("s"), same_source)
             .select("s.*", "size", "_order")
             .withColumn("_shard", _shard_of("_order", F.col("_shards"))))
    shard = ["source", "source_size", "target", "_shards", "_shard"]
    shards = dealt.groupBy(*shard, "_blocks").agg(F.sum("size").alias("_words"))
    blocks = F.greatest(F.ceil(F.col("_words") / block_words), F.lit(1))
    quota = F.least(F.col("quota"), blocks * most)
    shards = (apportion(shards, "_words", "_blocks", ["source"], ["_shard"])
              .withColumn("_passes", F.floor(quota / blocks))
              .withColumn("_rest", F.least(F.col("_words"), F.pmod(quota, blocks) * block_words))
              .select(*shard, "_passes", "_rest"))

    within = Window.partitionBy("source", "_shard")
    placed = dealt.where("size > 0").select(
        "source", "_shard", "_order",
        F.sum("size").over(within.orderBy("_order")).alias("_upto"),
        F.sum("size").over(Window.partitionBy("source", "_shard", "_order")).alias("_here"),
        F.count(F.lit(1)).over(Window.partitionBy("source", "_shard", "_order")).alias("_ties"))
    same_shard = F.col("s.source").eqNullSafe(F.col("p.source")) & (
        F.col("s._shard") == F.col("p._shard"))
    at_cut = (F.col("_upto") - F.col("_here") < F.col("_rest")) & (F.col("_rest") <= F.col("_upto"))
    return (shards.alias("s").join(placed.alias("p"), same_shard & at_cut, "left")
            .groupBy(*[F.col(f"s.{c}") for c in shard], "_passes")
            .agg(F.min("_order").alias("_cut"), F.min(F.floor(
                (F.col("_rest") - F.col("_upto") + F.col("_here")) / F.col("_ties"))).alias("_part")))


def take_share(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to documents that have ``_order`` and ``size``.

    The plan has at most MAX_SHARDS rows more than there are sources.
    """
    small = plan.count() <= BROADCAST_ROWS
    sources = plan.select("source", "source_size", "target", "_shards").distinct()
    same_source = F.col("s.source").eqNullSafe(F.col("d.source"))
    dealt = (docs.alias("d").join((F.broadcast(sources) if small else sources).alias("s"), same_source)
             .select("d.*", "source_size", "target",
                     _shard_of("_order", F.col("_shards")).alias("_shard")))
    shares = plan.select(F.col("source").alias("_source"), F.col("_shard").alias("_of"),
                         "_passes", "_cut", "_part")
    same_shard = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_of"))
    more = (F.when(F.col("_order") < F.col("_cut"), F.col("size"))
            .when(F.col("_order") == F.col("_cut"), F.least("_part", "size")).otherwise(0))
    return (dealt.join(F.broadcast(shares) if small else shares, same_shard)
            .withColumn("taken", F.col("_passes") * F.col("size") + more)
            .drop("_source", "_of", "_shard", "_passes", "_cut", "_part"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", share: float = 1.5, most: int = 2,
                  seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Decide how many words of every document go into the mix.

    Returns the documents with ``size`` (words), ``source_size``, ``target`` (of the
    source) and ``taken`` (words, repeats counted): every document whole some
    number of times, and of one document per shard a leading part.

    Null texts have no words and give none. A null source is a source of its own,
    last in the order of weights. Rows with one id share its place in the order,
    and at a cut they give equal parts. An empty table gives no rows. Equal input
    and seed give equal results.
    """
    own = {"_order", *ADDED}
    kept = docs.select(*[c for c in docs.columns if c.lower() not in own])
    sized = with_order(kept.withColumn("size", word_count(F.col(text_col))), id_col, seed)
    narrow = staged(sized.select(F.col(source_col).alias("source"), "size", "_order"), "mix-sizes")
    plan = staged(plan_mix(narrow, share, most, block_words), "mix-plan")
    if source_col != "source":
        sized = sized.withColumn("source", F.col(source_col))
    return take_share(sized, plan).drop("_order")


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken.

    Takes the options of ``mix_documents`` and returns the columns of ``docs``. A document
    that is taken in part has its first words, joined by one space; ``n_chars``, if
    there is such a column, is that text's length. Other columns keep their values,
    whatever their names. Documents that give no words are left out.
    """
    added = {*ADDED, "source"} - {source_col}
    share = mix_documents(set_aside(docs, added), id_col, text_col, source_col, **options)
    copies = share.where("taken > 0").withColumn("_copy", F.explode(F.sequence(
        F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = F.least("size", F.col("taken") - (F.col("_copy") - 1) * F.col("size")).cast("int")
    part = F.array_join(F.slice(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0)), 1, words), " ")
    cut = words < F.col("size")
    texts = copies.withColumn(text_col, F.when(cut, part).otherwise(F.col(text_col)))
    if "n_chars" in docs.columns:
        texts = texts.withColumn("n_chars", F.when(cut, F.length(text_col).cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return put_back(texts, docs.columns)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words that every document gives to a mix of 150% of the corpus, weighted by source."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    return mix_documents(docs).select("doc_id", "size", "source_size", "target", "taken")
