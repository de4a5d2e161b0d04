"""Source shares and equal texts at the settings that jobs use; all texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from wattgrid.llm import counted_join, exact_duplicates, mixing


def test_sources_of_a_few_words_get_their_share(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(["w"] * draw.randrange(1, 4)), f"s{n:02}") for n in range(1, 21)
            for i in range(100 * n, 100 * n + n // 2 + 1)]
    rows += [(5000, "w " * 3000, "big"), (5001, None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_documents(docs).toPandas()
    assert (found["taken"] <= 2 * found["size"]).all()
    sources = found.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (sources["taken"] - sources["target"]).abs().max() <= 2


@pytest.mark.parametrize("seats", [0, 1, 7, 1000])
def test_quotas_equal_the_highest_quotients(spark, seats):
    draw = random.Random(seats)
    votes = [(i, float(draw.choice([0, 1, 2, 2, 40, 333]))) for i in range(12)]
    seated = dict.fromkeys(range(12), 0)
    for _ in range(seats):
        winner = min(votes, key=lambda v: (-v[1] / (2 * seated[v[0]] + 1), v[0]))[0]
        seated[winner] += 1
    parties = spark.createDataFrame(votes, "party long, votes double").withColumn("seats", F.lit(seats))
    found = mixing.apportion(parties, "votes", "seats", [], ["party"])
    assert {r["party"]: r["quota"] for r in found.collect()} == seated


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_only_shared_lengths_and_prefixes_need_a_full_hash(spark, monkeypatch, most):
    monkeypatch.setattr(exact_duplicates, "BROADCAST_ROWS", most)
    long = "x" * 300
    texts = [long + "a", long + " a", long + "b", long + "cc", "short", None, "", "other"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # A hash that is the same for all texts: only those that need it can fall together.
    found = exact_duplicates.exact_duplicates(docs.withColumn("same", F.lit("h")), carry=["same"],
                                              hash_col="same")
    assert {r["doc_id"]: r["keep_id"] for r in found.collect()} == {
        0: 1, 1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7}
    exact = exact_duplicates.exact_duplicates(docs)
    assert {r["doc_id"]: r["keep_id"] for r in exact.collect()} == {
        0: 1, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7}


def test_frequent_keys_join_like_others(spark, monkeypatch):
    rows = spark.createDataFrame([(k, i) for k in range(6) for i in range(4 ** k)], "k int, i int")
    groups = rows.groupBy("k").agg(F.count("*").alias("n"), F.max("i").alias("last"))
    expected = sorted(map(tuple, rows.join(groups, "k").collect()))
    for most in (1, 5, 10_000):
        monkeypatch.setattr(counted_join, "MOST_FREQUENT", most)
        assert sorted(map(tuple, counted_join.join_counted(rows, groups, ["k"]).collect())) == expected
