"""How far to trust what a model knows: weights for four estimates of a word, fitted on later text.

A word between two neighbours can be predicted from both, from either one, or from its frequency alone.
The weights of their sum are those that make later text likeliest. That is a concave problem of four
numbers. Each step asks Spark for sums over the whole text and solves the rest on the driver, until the
sums prove how close the best value is.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ESTIMATES = ("both", "left", "right", "word")
#: How far the mean log-probability may be from the best one.
TOLERANCE = 2e-7
#: Shares of a Newton step that are tried at once.
STEPS = tuple(2.0**-k for k in range(12))


def estimated(held: DataFrame, filler: DataFrame, vocab_size: int) -> DataFrame:
    """``(both, left, right, word, n)``: the estimates of held-out words, and how often each set of them occurs.

    ``held`` and ``filler`` count n-grams of three words as ``(masked_ngram, word, numerator)``; the estimates
    come from ``filler``.
    """

    def parted(df: DataFrame) -> DataFrame:
        parts = F.split("masked_ngram", " ")
        return df.select(parts[0].alias("a"), parts[2].alias("b"), F.col("word").alias("w"), F.col("numerator").alias("n"))

    known, rows = parted(filler), parted(held)
    for name, keys in (("both", ["a", "b"]), ("left", ["a"]), ("right", ["b"])):
        counts = known.groupBy(*keys, "w").agg(F.sum("n").alias("c"))
        share = F.col("c") / F.sum("c").over(Window.partitionBy(*keys))
        rows = rows.join(counts.select(*keys, "w", share.alias(name)), [*keys, "w"], "left")
    total = known.agg(F.sum("n")).first()[0] or 0
    words = known.groupBy("w").agg(F.sum("n").alias("c"))
    rows = rows.join(words, "w", "left").withColumn(
        "word", (F.coalesce("c", F.lit(0)) + 1.0) / F.lit(float(total + vocab_size))
    )
    shares = [F.coalesce(name, F.lit(0.0)).alias(name) for name in ESTIMATES]
    return rows.select(*shares, "n").groupBy(*ESTIMATES).agg(F.sum("n").alias("n"))


def mixed(weights: np.ndarray) -> Column:
    return sum((F.col(name) * float(w) for name, w in zip(ESTIMATES, weights, strict=True)), F.lit(0.0))


def mean_log(weights: np.ndarray) -> Column:
    p = mixed(weights)
    return F.sum(F.col("n") * F.when(p > 0, F.log(p)).otherwise(float("-inf"))) / F.sum("n")


def newton_target(weights: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
    """The weights that are best for the second-order model around ``weights``."""
    best, value = weights, 0.0
    pull = slope + bend @ weights
    for size in range(1, len(weights) + 1):
        for used in map(list, combinations(range(len(weights)), size)):
            system = np.ones((size + 1, size + 1))
            system[:size, :size], system[size, size] = bend[np.ix_(used, used)], 0
            found = np.linalg.lstsq(system, np.append(pull[used], 1.0), rcond=None)[0][:size]
            if found.min() < 0 or not found.sum():
                continue
            target = np.zeros(len(weights))
            target[used] = found / found.sum()
            step = target - weights
            gain = slope @ step - step @ bend @ step / 2
            if gain > value:
                best, value = target, gain
    return best


def fit(rows: DataFrame) -> tuple[np.ndarray, float] | None:
    """The best weights and their mean log-probability; None without rows.

    No weights can beat the mean by more than the largest slope exceeds 1, which ends the search.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    weights = np.full(len(ESTIMATES), 1 / len(ESTIMATES))
    pairs = [(i, j) for i in range(len(ESTIMATES)) for j in range(i, len(ESTIMATES))]
    while True:
        ratio = [F.col(name) / mixed(weights) for name in ESTIMATES]
        slopes = [F.sum(F.col("n") * r) / F.sum("n") for r in ratio]
        bends = [F.sum(F.col("n") * ratio[i] * ratio[j]) / F.sum("n") for i, j in pairs]
        found = rows.agg(mean_log(weights), *slopes, *bends).first()
        if found[0] is None:
            break
        slope = np.array(found[1 : len(ESTIMATES) + 1])
        if slope.max() - 1 <= TOLERANCE:
            break
        bend = np.zeros((len(ESTIMATES), len(ESTIMATES)))
        for (i, j), value in zip(pairs, found[len(ESTIMATES) + 1 :], strict=True):
            bend[i, j] = bend[j, i] = value
        step = newton_target(weights, slope, bend) - weights
        # Scaling by the slopes always gains a little, should no share of the step gain more.
        tried = [weights * slope / (weights * slope).sum(), *(weights + share * step for share in STEPS)]
        weights = tried[int(np.argmax(rows.agg(*map(mean_log, tried)).first()))]
    rows.unpersist()
    return None if found[0] is None else (weights, found[0])
