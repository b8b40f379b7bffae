"""Telling good hints from hints that were merely high in the list.

A hint is picked if its place is read and its word appeals. The chance is the product of the place's bias and
the word's appeal in its gap. For given biases each word's best appeal follows from its own picks alone. So
only the few biases are searched for: each step asks Spark for sums over all words and solves the rest on
the driver. In logarithms the problem is concave, so the slopes prove how close the best value is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: How far the mean log-likelihood may be from the best one.
TOLERANCE = 1e-6
#: Halvings of the range in which an appeal lies.
HALVINGS = 60
#: Shares of a Newton step that are tried at once.
STEPS = tuple(2.0**-k for k in range(12))


def shown_hints(lists: DataFrame) -> DataFrame:
    """``(masked_ngram, word, n, k)``: how often a word was shown and picked at each place of the list.

    Words are compared trimmed and in lower case. Only the first of equal words can be picked. ``n`` and ``k``
    have an element for each place up to the last in use. ``lists`` repeats a ``list_id`` only in copies.
    """

    def plain(word: Column) -> Column:
        return F.lower(F.trim(word))

    rows = lists.dropDuplicates(["list_id"]).select(
        "masked_ngram", plain(F.col("picked_word")).alias("picked"), F.transform("hints", plain).alias("words")
    )
    first = F.when(F.col("picked").isNotNull(), F.array_position("words", F.col("picked")))
    shown = (
        rows.withColumn("first", first)
        .select("masked_ngram", "first", F.posexplode("words").alias("place", "word"))
        .where("word is not null")
        .groupBy("masked_ngram", "word", "place")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("first") == F.col("place") + 1).alias("k"))
    )
    last = shown.agg(F.max("place")).first()[0] or 0

    def by_place(count: str) -> Column:
        places = F.map_from_entries(F.collect_list(F.struct("place", count)))
        every = F.sequence(F.lit(0), F.lit(last))
        return F.transform(every, lambda p: F.coalesce(F.try_element_at(places, p), F.lit(0)))

    return shown.groupBy("masked_ngram", "word").agg(by_place("n").alias("n"), by_place("k").alias("k"))


def slopes(picked: np.ndarray, passed: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """How the log-likelihood changes with the logarithm of each chance."""
    odds = np.divide(chance, 1 - chance, out=np.full_like(chance, np.inf), where=chance < 1)
    return picked - np.multiply(passed, odds, out=np.zeros_like(chance), where=passed > 0)


def best_appeals(picked: np.ndarray, passed: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """The likeliest appeal of each row's word; 0 without picks."""
    low, high = np.zeros(len(picked)), np.ones(len(picked))
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        rising = slopes(picked, passed, middle[:, None] * bias).sum(axis=1) > 0
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    full = slopes(picked, passed, np.tile(bias, (len(picked), 1))).sum(axis=1) >= 0
    return np.where(picked.sum(axis=1) == 0, 0.0, np.where(full, 1.0, high))


def log_likelihood(picked: np.ndarray, passed: np.ndarray, chance: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        hits = np.where(picked > 0, picked * np.log(chance), 0)
        return (hits + np.where(passed > 0, passed * np.log1p(-chance), 0)).sum(axis=1)


def counts_of(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    picked = np.stack(frame["k"].to_numpy()).astype(float)
    return picked, np.stack(frame["n"].to_numpy()) - picked


def summed(kinds: DataFrame, biases: list[np.ndarray]) -> np.ndarray:
    """For each choice of biases: the log-likelihood, its slopes and its bends, over all ``kinds`` of words."""
    size = len(biases[0])

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(biases), 1 + size + size * size))
        for frame in frames:
            if frame.empty:
                continue
            (picked, passed), times = counts_of(frame), frame["times"].to_numpy()
            for total, bias in zip(sums, biases, strict=True):
                appeal = best_appeals(picked, passed, bias)
                chance = appeal[:, None] * bias
                slope = slopes(picked, passed, chance)
                rest = np.where(passed > 0, 1 - chance, 1)
                bend = np.where(passed > 0, passed * chance / rest**2, 0)
                # An appeal of 1 stays where it is when a bias changes a little; others give way.
                free = np.where(appeal < 1, 1 / np.maximum(bend.sum(axis=1), 1e-300), 0)
                total[0] += times @ log_likelihood(picked, passed, chance)
                total[1 : size + 1] += times @ slope
                curved = np.diag(times @ bend) - (bend * (times * free)[:, None]).T @ bend
                total[size + 1 :] += curved.ravel()
        yield pd.DataFrame({"choice": range(len(biases)), "sums": list(sums)})

    found = kinds.mapInPandas(add_up, "choice int, sums array<double>").select("choice", F.posexplode("sums").alias("at", "x"))
    total = np.zeros((len(biases), 1 + size + size * size))
    # A few numbers for each choice, however many words there are.
    for choice, at, x in found.groupBy("choice", "at").agg(F.sum("x")).collect():
        total[choice, at] = x
    return total


def learn_biases(words: DataFrame) -> np.ndarray:
    """The likeliest bias of each place, that of the first place being 1; empty without words."""
    # Many words were shown equally often at each place; they are solved once.
    kinds = words.groupBy("n", "k").agg(F.count(F.lit(1)).alias("times")).persist(StorageLevel.MEMORY_AND_DISK)
    places = kinds.select("times", F.posexplode(F.arrays_zip("n", "k")).alias("at", "c"))
    totals = places.groupBy("at").agg(F.sum(F.col("c.n") * F.col("times")), F.sum(F.col("c.k") * F.col("times")))
    totals = np.array([(n, k) for _, n, k in sorted(totals.collect())], float).reshape(-1, 2)
    shown, picked = totals[:, 0].sum(), totals[:, 1]
    # A place without a pick is best never read.
    bias = np.where(picked > 0, 0.5, 0.0)
    bias[:1] = 1
    moving = np.flatnonzero(picked * (np.arange(len(bias)) > 0))
    while len(moving):
        value, *rest = summed(kinds, [bias])[0]
        slope = np.array(rest[: len(bias)])[moving]
        bend = np.array(rest[len(bias) :]).reshape(len(bias), -1)[np.ix_(moving, moving)]
        at = np.log(bias[moving])
        # No better biases lie below this, since each pick alone would cost more than all does now.
        lowest = np.minimum(value / picked[moving], at)
        if np.maximum(-slope * at, slope * (lowest - at)).sum() <= TOLERANCE * shown:
            break
        free = (at < 0) | (slope < 0)
        step = np.zeros(len(at))
        step[free] = np.linalg.lstsq(bend[np.ix_(free, free)], slope[free], rcond=None)[0]
        tried = []
        # Where the bends mislead, a short step along the slopes still gains.
        for change in [s * step for s in STEPS] + [s * slope / np.abs(slope).max() for s in STEPS]:
            tried.append(bias.copy())
            tried[-1][moving] = np.exp(np.clip(at + change, lowest, 0))
        values = summed(kinds, tried)[:, 0]
        if values.max() <= value:
            break
        bias = tried[int(values.argmax())]
    kinds.unpersist()
    return bias


def position_bias(lists: DataFrame) -> DataFrame:
    """``(masked_ngram, word, n_shown, n_picked, appeal, position_bias)`` for every word shown in a gap."""
    words = shown_hints(lists).persist(StorageLevel.MEMORY_AND_DISK)
    bias = learn_biases(words)

    def appeal(n: pd.Series, k: pd.Series) -> pd.Series:
        return pd.Series(best_appeals(*counts_of(pd.DataFrame({"n": n, "k": k})), bias) if len(n) else [], dtype=float)

    def total(counts: str) -> Column:
        return F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)

    return words.select(
        "masked_ngram",
        "word",
        total("n").alias("n_shown"),
        total("k").alias("n_picked"),
        F.pandas_udf(appeal, DoubleType())("n", "k").alias("appeal"),
        F.array(*[F.lit(float(b)) for b in bias]).cast("array<double>").alias("position_bias"),
    )
