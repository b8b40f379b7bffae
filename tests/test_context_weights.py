"""Context weights against the share of likelihood that expectation maximisation reaches."""

import os

import numpy as np

from gapwise.jobs import evaluation
from gapwise.plans import context_weights as cw


def by_maximisation(x, n, rounds=200_000):
    w = np.full(x.shape[1], 1 / x.shape[1])
    for _ in range(rounds):
        slope = (n / n.sum()) @ (x / (x @ w)[:, None])
        if slope.max() - 1 < 1e-8:
            break
        w = w * slope
    return w, (n / n.sum()) @ np.log(x @ w)


def test_fit_reaches_the_best_value(spark):
    rng = np.random.default_rng(4)
    for zeros in (0.0, 0.5, 0.9):
        x = rng.random((300, 4)) ** 3 * (rng.random((300, 4)) >= zeros)
        x[:, 3] = rng.random(300) * 1e-4 + 1e-7
        n = rng.integers(1, 50, 300)
        rows = spark.createDataFrame([(*map(float, r), int(k)) for r, k in zip(x, n)], [*cw.ESTIMATES, "n"])
        weights, value = cw.fit(rows)
        assert weights.min() >= 0 and abs(weights.sum() - 1) < 1e-12
        assert value >= by_maximisation(x, n)[1] - 1e-6


def test_estimates(spark):
    known = [("a # b", "x", 3), ("a # b", "y", 1), ("a # c", "x", 2), ("d # b", "y", 4)]
    held = [("a # b", "x", 2), ("a # z", "y", 1), ("q # q", "new", 1)]
    columns = "masked_ngram string, word string, numerator long"
    found = cw.estimated(spark.createDataFrame(held, columns), spark.createDataFrame(known, columns), 5)
    assert sorted(map(tuple, found.collect())) == [
        (0.0, 0.0, 0.0, 1 / 15, 1), (0.0, 1 / 6, 0.0, 6 / 15, 1), (3 / 4, 5 / 6, 3 / 8, 6 / 15, 2)]


def test_job(spark, data_root):
    found = evaluation.learn_context_weights(spark, os.path.join(data_root, "sf0.001")).collect()
    assert [r["estimate"] for r in found] == ["both", "left", "right", "word"]
    assert abs(sum(r["weight"] for r in found) - 1) < 1e-9 and len({r["mean_log_prob"] for r in found}) == 1


def test_no_rows(spark):
    assert cw.fit(spark.createDataFrame([], "both double, left double, right double, word double, n long")) is None
