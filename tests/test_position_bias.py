"""Position biases against expectation maximisation, and against biases planted in made-up lists."""

import os

import numpy as np
from pyspark.sql import functions as F

from gapwise.jobs import evaluation
from gapwise.plans import position_bias as pb

SCHEMA = "list_id long, masked_ngram string, hints array<string>, picked_word string"


def by_maximisation(n, k, rounds=20_000):
    """The mean log-likelihood that expectation maximisation reaches."""
    bias, appeal = np.full(n.shape[1], 0.5), np.full((len(n), 1), 0.5)
    bias[0] = 1
    for _ in range(rounds):
        chance = np.minimum(bias * appeal, 1 - 1e-12)
        read = k + (n - k) * bias * (1 - appeal) / (1 - chance)
        liked = k + (n - k) * appeal * (1 - bias) / (1 - chance)
        bias = np.append(1, (read.sum(axis=0) / n.sum(axis=0))[1:])
        appeal = (liked.sum(axis=1) / n.sum(axis=1))[:, None]
    return mean(n, k, bias, appeal)


def mean(n, k, bias, appeal):
    return pb.log_likelihood(k.astype(float), (n - k).astype(float), appeal * bias).sum() / n.sum()


def test_biases_are_the_likeliest(spark):
    rng = np.random.default_rng(5)
    planted = np.array([1, 0.6, 0.35, 0.2])
    appeal = rng.random((40, 1)) * 0.8
    n = rng.integers(1, 4000, (40, 4))
    k = rng.binomial(n, appeal * planted)
    few = rng.integers(1, 4, (60, 4))
    cases = {"many": (n, k), "few": (few, rng.binomial(few, rng.random((60, 1)) * planted))}
    for name, (n, k) in cases.items():
        rows = [("g", str(i), a.tolist(), b.tolist()) for i, (a, b) in enumerate(zip(n, k))]
        bias = pb.learn_biases(spark.createDataFrame(rows, "masked_ngram string, word string, n array<long>, k array<long>"))
        assert bias[0] == 1 and bias.min() >= 0 and bias.max() <= 1
        best = pb.best_appeals(k.astype(float), (n - k).astype(float), bias)[:, None]
        assert mean(n, k, bias, best) >= by_maximisation(n, k) - 1e-6
        if name == "many":
            assert np.abs(bias - planted).max() < 0.02


def test_what_counts_as_shown_and_picked(spark):
    # Made-up lists: copies, nulls, equal words in a list, and words that writers typed themselves.
    rows = [
        (1, "a # b", ["New", None, "new ", "old"], " NEW"), (1, "a # b", ["New", None, "new ", "old"], " NEW"),
        (2, "a # b", ["old", "new"], "typed"), (3, "a # b", [], None), (4, "a # b", None, "old"), (5, "c # d", ["old"], None),
        (6, "a # b", ["x", "old"], "old"),
    ]
    found = {(r.masked_ngram, r.word): (r.n, r.k) for r in pb.shown_hints(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        ("a # b", "new"): ([1, 1, 1, 0], [1, 0, 0, 0]), ("a # b", "old"): ([1, 1, 0, 1], [0, 1, 0, 0]),
        ("a # b", "x"): ([1, 0, 0, 0], [0, 0, 0, 0]), ("c # d", "old"): ([1, 0, 0, 0], [0, 0, 0, 0]),
    }
    assert pb.position_bias(spark.createDataFrame([], SCHEMA)).collect() == []
    assert pb.position_bias(spark.createDataFrame(rows[3:6], SCHEMA)).first()["appeal"] == 0


def test_job(spark, data_root):
    for name in ("sf0.001", "odd"):
        found = evaluation.hint_position_bias(spark, os.path.join(data_root, name)).cache()
        assert found.select("position_bias").distinct().count() == 1
        assert found.where((F.col("appeal") < 0) | (F.col("appeal") > 1) | F.isnan("appeal")).isEmpty()
        assert found.where("n_picked = 0 and appeal > 0 or n_picked > n_shown").isEmpty()
