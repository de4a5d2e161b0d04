"""The stages from raw documents to packed sequences; all texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wattgrid.llm import mixing

SCHEMA = ("doc_id long, text string, source string, n_chars int, size string, score string, "
          "predicted string, key string")


def _rows(numbered):
    return [(i, t, s, len(t or ""), "own", "own", "own", "own") for i, t, s in numbered]


@pytest.fixture(scope="module")
def words():
    draw = random.Random(5)
    return [[draw.choice("river stone cloud lamp seven window garden paper tower salt".split())
             + str(draw.randrange(50)) for _ in range(80)] for _ in range(6)]


def _ids(frame):
    return sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "") for r in frame.collect())


def test_exact_copies_leave_one_row(spark):
    docs = spark.createDataFrame(_rows([
        (1, "a b", "x"), (2, "a  b", "y"), (2, "other", "y"), (3, "c", "x"), (3, "c", "x"),
        (None, "c", None), (None, "d", None), (None, "d", None), (5, None, "x"), (6, "", None)]), SCHEMA)
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert kept.columns == docs.columns
    # The longest original stays, then the smallest id; one row stays of those that repeat.
    assert _ids(kept) == [(False, 2, "a  b"), (False, 2, "other"), (False, 3, "c"),
                          (False, 5, ""), (True, 0, "d")]


def test_near_copies_leave_one_row(spark, words):
    text = [" ".join(w) for w in words]
    near = " ".join([*words[0][:-1], "changed"])
    docs = spark.createDataFrame(_rows([
        (1, text[0], "x"), (2, near, "x"), (2, text[1], "y"), (3, text[2], "y"), (3, text[2], "y"),
        (4, None, None), (5, "", None), (None, text[0].upper(), "x")]), SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert _ids(kept) == sorted([(False, 1, text[0]), (False, 2, text[1]), (False, 3, text[2]),
                                 (False, 4, ""), (False, 5, "")])


def test_mix_repeats_and_cuts_texts_but_keeps_other_columns(spark, words):
    docs = spark.createDataFrame(_rows([(i, " ".join(w), "ab"[i % 2]) for i, w in enumerate(words)]
                                       + [(9, None, None)]), SCHEMA)
    share = {r["doc_id"]: r["taken"] for r in mixing.mix_documents(docs).collect()}
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    for doc_id, own in enumerate(words):
        texts = [r["text"].split() for r in mixed if r["doc_id"] == doc_id]
        assert sum(map(len, texts)) == share[doc_id]
        assert all(t == own[:len(t)] for t in texts)
    assert {r["doc_id"] for r in mixed} == {i for i, n in share.items() if n}
    assert all(r["n_chars"] == len(r["text"]) and r["size"] == r["key"] == "own" for r in mixed)


@pytest.mark.parametrize("keep", [0, 40])
def test_whole_pipeline_packs_what_the_stages_keep(spark, tmp_path, keep):
    draw = random.Random(8)
    good = [" ".join(draw.choice(["The", "old", "house", "was", "warm", "and", "quiet,", "so", "we",
                                  f"stayed{i}."]) for _ in range(60)) for i in range(30)]
    bad = ["$$$ BUY!!! " * 30 + str(i) for i in range(8)]
    texts = [*good, good[0], None, *bad][:keep]
    docs = spark.createDataFrame(_rows([(i, t, "x") for i, t in enumerate(texts)]), SCHEMA)
    labels = docs.select("doc_id", (~F.coalesce(F.col("text"), F.lit("")).contains("BUY"))
                         .cast("int").alias("quality"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "packing"
    kept = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.where("score <> 'own'").isEmpty()
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed["doc_id"]) <= set(range(30))
    assert len(set(packed["doc_id"])) >= (20 if keep else 0)
    assert (packed["ids"].map(len) == 4 * packed["length"]).all()
