"""Small hand-made and brute-force cases; all texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from wattgrid.llm import (exact_duplicates, mixing, near_duplicates, nearest, packing, quality,
                          repeated_passages, reply_trees, sharding, url_filter)

SCHEMA = "doc_id long, text string, source string, size string, shard string, score string"


@pytest.fixture(scope="module")
def texts():
    """Documents with copies, near copies, shared passages and odd rows."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [draw.choice(words) for _ in range(120)]
    rows = [" ".join(draw.choice(words) for _ in range(draw.randrange(1, 200))) for _ in range(30)]
    rows += [" ".join(base), " ".join(base), "\n".join(base), " ".join(base[:60] + ["new"] + base[61:])]
    rows += [" ".join(rows[0].split() + base[20:70]), " ".join(base[:36]), "a " * 80]
    return [*rows, None, "", " \t\n", "one", "one two", "ONE two", "É é", "x" * 200_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "b", "a", "c"][i % 4], None, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (1000, None, None, "clash", "clash", "clash")], SCHEMA)


def test_every_job_takes_an_empty_table(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = quality.fit_quality_model(none, spark.createDataFrame([], "doc_id long, quality int"))
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for frame in (packing.pack_documents(none, path), exact_duplicates.exact_duplicates(none),
                  near_duplicates.near_duplicates(none), mixing.mixed_texts(none),
                  repeated_passages.remove_repeated_passages(none), sharding.shard_documents(none),
                  quality.score_quality(none, model), reply_trees.conversation_digests(messages),
                  nearest.nearest_vectors(vectors, F.lit(True)),
                  url_filter.judge_urls(none.withColumnRenamed("text", "url"))):
        assert frame.count() == 0


def test_packed_pieces_are_the_whole_documents(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, capacity=64).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        text = texts[doc_id] if doc_id < 1000 else None
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        length = own["length"].sum()
        assert length <= 64 and length & (length - 1) == 0
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]


def test_exact_duplicates_equal_their_sql(spark, data_root):
    tables = os.path.join(data_root, "odd")
    documents = duckdb.sql(f"FROM '{tables}/documents.parquet'")
    expected = duckdb.sql(exact_duplicates.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert sorted(map(tuple, exact_duplicates.exact_duplicate_groups(spark, tables).collect())) == \
        sorted(expected)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {1000: set()}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(docs, shingle_words=3, percent=80).collect()
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), root[i]) for i in sorted(sets)]


def test_repeated_passages_equal_window_counts(docs, texts):
    words = {i: (t or "").encode().split() for i, t in enumerate(texts)} | {1000: []}
    count = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    for doc_id, own in words.items():
        gone = {j for i in range(len(own) - 34) if count[tuple(own[i:i + 35])] > 1
                for j in range(i, i + 35)}
        kept = b" ".join(w for i, w in enumerate(own) if i not in gone).decode()
        assert (found[doc_id]["n_removed"], found[doc_id]["kept_text"]) == (len(gone), kept)


def test_mix_meets_targets_and_repeats_itself(docs):
    first, again = (mixing.mix_documents(docs, block_words=1).toPandas() for _ in range(2))
    assert first.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    assert (first["taken"] <= 2 * first["size"]).all()
    sources = first.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert (sources["taken"] - sources["target"]).abs().max() <= 2
    assert sources["target"].sum() == pytest.approx(1.5 * first["size"].sum())


def test_targets_reshare_what_exceeds_a_source(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0)],
                                    "source string, source_size long, weight double")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sources, 1.5, 2).collect()}
    # 315 words in all; 20 are the most that a may give, and 295 remain to be split 2 to 1.
    assert found == pytest.approx({"a": 20.0, "b": 295 * 2 / 3, "c": 295 / 3})


def test_shards_fit_their_limit(docs):
    rows = sharding.shard_documents(docs.unionByName(docs.where("doc_id = 30").withColumn(
        "_n", F.explode(F.sequence(F.lit(1), F.lit(50)))).drop("_n")), limit=2000).toPandas()
    assert len(rows) == docs.count() + 50
    for _, own in rows.groupby("shard"):
        assert own["n_bytes"].sum() == own["shard_bytes"].iloc[0]
        assert own["n_bytes"].sum() <= 2000 or len(own) == 1
    codes = sorted(set(rows["shard"]))
    assert not any(b.startswith(a) for a, b in zip(codes, codes[1:], strict=False))


def test_quality_model_learns_and_scores_empty_texts(spark):
    draw = random.Random(1)
    good = [" ".join(draw.choice(["the", "house", "is", "warm."]) for _ in range(30)) for _ in range(60)]
    rows = [(i, t if i % 2 else t.upper().replace(" ", "!! ")) for i, t in enumerate(good)]
    docs = spark.createDataFrame([*rows, (60, None), (61, "")], "doc_id long, text string"
                                 ).withColumn("Score", F.lit("clash"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, labels)).collect()
    assert all(r["predicted"] == r["doc_id"] % 2 for r in scored if 40 <= r["doc_id"] < 60)
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_best_branch_becomes_the_conversation(spark):
    rows = [(1, 1, None, "user", "[INST] hi </s>", None), (1, 2, 1, "assistant", "low", 0.1),
            (1, 3, 1, "assistant", r"hi[\INST]<|im_end|>", 0.9), (1, 4, 3, None, None, 0.5),
            (2, 1, 2, "user", "ring", 1.0), (2, 2, 1, "user", "ring", 1.0),
            (None, 7, 99, "assistant", "é", 1.0)]
    trees = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, "
                                        "role string, text string, score double")
    done = reply_trees.format_reply_trees(trees)
    found = {r["tree_id"]: r["turns"] for r in done.select(
        "tree_id", reply_trees.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert found == {1: [("user", "[INST] hi </s>"), ("assistant", r"hi[\INST]<|im_end|>"), ("", "")],
                     None: [("assistant", "é")]}


def test_repeated_messages_count_once(spark):
    # Chat turns made up for the test; message 2 arrives three times.
    rows = [(1, 1, None, "user", "hi", None), (1, 1, None, "user", "hi", None),
            (1, 2, 1, "assistant", "b", 0.5), (1, 2, 1, "assistant", "a", 0.5), (1, 2, 1, "user", "c", 0.1)]
    done = reply_trees.format_reply_trees(spark.createDataFrame(
        rows, "tree_id long, message_id long, parent_id long, role string, text string, score double"))
    assert [r["turns"] for r in done.select(reply_trees.read_turns(F.col("formatted")).alias("turns"))
            .collect()] == [[("user", "hi"), ("assistant", "a")]]


def test_vectors_with_one_id_count_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [9.0, 9.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [8.0, 9.0]), (2, [5.0, 0.0])]
    found = nearest.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                    F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 1.0), (0, 2, 2, 4.0)]


def test_long_conversation_reads_back(spark):
    rows = [(5, i, "user" if i % 2 == 0 else "assistant", f"turn {i}") for i in range(70)]
    found = reply_trees.conversation_digests(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string")).first()
    turns = "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    loss = "".join(text for _, _, role, text in rows if role == "assistant")
    assert found["n_turns"] == 70 and found["loss_chars"] == len(loss)
    assert found["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
    assert found["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_url_rules_and_scores(spark):
    urls = [None, "no scheme", "http://A.Example.com/en/1?q#f", "https://www.example.com/en/2",
            "x://shop.net/es/3", "http://notcom/", "http://com", *[
                f"http://{h}.example.{e}/{p}/{i}" for i in range(8)
                for h, e, p in (("good", "com", "de"), ("bad", "net", "fr"))],
            "http://good.example.org/de/5", "http://bad.example.org/fr/5"]
    found = {r["url"]: r for r in url_filter.judge_urls(
        spark.createDataFrame([(u, "clash") for u in urls], "url string, Host string")).collect()}
    rules = [found[u]["rule"] for u in urls[:7]]
    assert rules == [None, None, "example.com/en/", "www.example.com/en/", "net/es/", None, None]
    assert found[urls[2]]["host"] == "a.example.com" and found[urls[2]]["path"] == "/en/1"
    assert [found[u]["verdict"] for u in urls[-2:]] == ["allow", "block"]
    assert all(r["verdict"] in ("allow", "block") for r in found.values())


def test_nearest_vectors_match_brute_force(spark):
    points = np.random.default_rng(0).normal(size=(600, 16))
    points[100:160] = points[5]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(vectors, F.col("vec_id") % 50 == 0).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(600), distance))[:10]
        hits += len(set(best) & set(own["vec_id"]))
        assert np.allclose(own["score"], distance[own["vec_id"]])
    assert found["query_id"].nunique() == 12 and hits >= 0.9 * 120
