"""Models and directories against plain versions of themselves; all rows are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from wattgrid.llm import additive_model, sharding, url_filter


def test_url_scores_equal_a_plain_character_model(spark):
    rows = [("a.com", "/en/x", True), ("b.com", "/en/", True), ("a.net", "/es/x", False),
            ("", "", None), ("é.org", "/en/a", None)]
    order = url_filter.ORDER
    runs = {True: [], False: [], None: []}
    for host, path, allowed in rows:
        text = "\x02" * order + host + path + "\x03"
        runs[allowed] += [text[i - order:i + 1] for i in range(order, len(text))]
    seen = {c: Counter(r[-n:] for r in runs[c] for n in range(1, order + 2)) for c in (True, False)}
    # A context of no characters precedes every one.
    before = {c: Counter(r[-n:-1] for r in runs[c] for n in range(1, order + 2)) for c in (True, False)}

    def log_chance(run, kind, less=0):
        p = 1 / url_filter.ALPHABET
        for n in range(1, order + 2):
            p = ((max(seen[kind][run[-n:]] - less, 0) + url_filter.SMOOTHING * p)
                 / (max(before[kind][run[-n:-1]] - less, 0) + url_filter.SMOOTHING))
        return math.log(p)

    found = url_filter.character_scores(
        spark.createDataFrame(rows, "host string, path string, allowed boolean")).collect()
    assert {r["run"] for r in found} == set(sum(runs.values(), []))
    for r in found:
        good, bad = log_chance(r["run"], True), log_chance(r["run"], False)
        assert r["score"] == pytest.approx(good - bad)
        assert r["as_allowed"] == pytest.approx(log_chance(r["run"], True, 1) - bad)
        assert r["as_blocked"] == pytest.approx(good - log_chance(r["run"], False, 1))


def test_only_oversized_buckets_are_split(spark):
    draw = random.Random(2)
    docs = spark.createDataFrame([(i, "x" * draw.choice([0, 1, 30, 400])) for i in range(300)],
                                 "doc_id long, text string")
    rows = sharding.shard_documents(docs, limit=1000).select("shard", "n_bytes").collect()
    assert len(rows) == 300
    split = {r["shard"][:n] for r in rows for n in range(1, len(r["shard"]))}
    assert split
    for bucket in split:
        inside = [r["n_bytes"] for r in rows if r["shard"].startswith(bucket)]
        assert sum(inside) > 1000 and len(inside) > 1


def test_first_cut_is_the_best_of_all():
    draw = np.random.default_rng(4)
    for _ in range(50):
        gradient, weight = draw.normal(size=9), draw.random(9)

        def gain(cut, g=gradient, w=weight):
            return sum(x.sum() ** 2 / (y.sum() + additive_model.RIDGE)
                       for x, y in ((g[:cut], w[:cut]), (g[cut:], w[cut:])))

        best = max(range(9), key=gain)
        table = additive_model._tree(gradient, weight, depth=1)
        for part in (slice(0, best), slice(best, 9)):
            assert table[part] == pytest.approx(
                gradient[part].sum() / (weight[part].sum() + additive_model.RIDGE))


def test_pairs_explain_what_single_features_cannot():
    draw = np.random.default_rng(5)
    features = draw.random((4000, 3))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 2] > 0.5)).astype(int)
    model = additive_model.AdditiveModel(features[:3000], labels[:3000])
    assert model.pairs[0] == (0, 2)
    assert np.mean((model.scores(features[3000:]) >= 0.5) == labels[3000:]) > 0.9
