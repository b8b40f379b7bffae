"""Short vectors for words, so that words used in similar gaps lie close together.

How much more often a word fills a gap than chance would have it gives a large sparse table of words by gaps. Two
words are alike as far as their rows agree, and the vectors are those of a given length whose products come closest
to that. They are found by sending a few random columns through the table and back until they
settle (subspace iteration). Spark joins and adds up; the driver only sees sums of a fixed number of columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIZE = 50
#: Further columns, which let the first ones settle sooner and tell how much is left out at least.
SPARE = 14
COLUMNS = [f"q{i}" for i in range(SIZE + SPARE)]
#: What the columns become on their way through the table and back.
IMAGES = [f"b{i}" for i in range(SIZE + SPARE)]
#: Entries of the table in a block of contexts, about.
BLOCK_ENTRIES = 2_000_000
#: The search ends when a step gains less than a tenth of these shares of what is left out and of what is covered.
LEFT_OUT, COVERED = 0.01, 1e-6


def surprise(filler: DataFrame) -> DataFrame:
    """``(context, word, m)``: the logarithm of how much more often a word fills a gap than by chance, if above 0.

    ``filler`` has ``masked_ngram``, ``word`` and the count ``numerator``.
    """
    counts = filler.select(F.col("masked_ngram").alias("context"), "word", F.col("numerator").cast("double").alias("c"))
    total = counts.agg(F.sum("c")).first()[0] or 0.0
    by_word = counts.groupBy("word").agg(F.sum("c").alias("word_total"))
    context_total = F.sum("c").over(Window.partitionBy("context"))
    m = F.log(F.col("c") * F.lit(total) / (F.col("context_total") * F.col("word_total")))
    totals = counts.withColumn("context_total", context_total).join(by_word, "word")
    return totals.select("context", "word", m.alias("m")).where("m > 0")


def in_blocks(table: DataFrame, blocks: int) -> DataFrame:
    """``(block, words, context, word, m)``: one row for all entries of a block of contexts, as arrays of numbers."""

    def pack(rows: pa.Table) -> pa.Table:
        context, word = (rows[k].combine_chunks().dictionary_encode() for k in ("context", "word"))
        numbers = [context.indices.to_numpy(), word.indices.to_numpy(), rows["m"].to_numpy()]
        packed = [pa.array([word.dictionary.to_pylist()]), *[pa.array([n.tobytes()]) for n in numbers]]
        return pa.table([rows["block"][:1], *packed], ["block", "words", "context", "word", "m"])

    block = F.pmod(F.xxhash64("context"), F.lit(blocks)).cast("int")
    packed = table.withColumn("block", block).groupBy("block").applyInArrow(
        pack, "block int, words array<string>, context binary, word binary, m binary"
    )
    return packed.repartition(blocks, "block")


def products(rows: DataFrame, others: list[str] = COLUMNS) -> np.ndarray:
    """The inner products of each column with each of the others."""

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(COLUMNS), len(others)))
        for frame in frames:
            total += frame[COLUMNS].to_numpy().T @ frame[others].to_numpy()
        yield pd.DataFrame({"sums": [total.ravel()]})

    columns = dict.fromkeys([*COLUMNS, *others])
    sums = rows.select(*columns).mapInPandas(add_up, "sums array<double>").select(F.posexplode("sums").alias("at", "x"))
    found = np.zeros(len(COLUMNS) * len(others))
    for at, x in sums.groupBy("at").agg(F.sum("x")).collect():
        found[at] = x
    return found.reshape(len(COLUMNS), -1)


def turned(rows: DataFrame, matrix: np.ndarray) -> DataFrame:
    """``(word, vector)``: each row's columns times ``matrix``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([c.to_numpy() for c in batch.columns[1:]]) @ matrix
            ends = np.arange(len(batch) + 1, dtype=np.int32) * matrix.shape[1]
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(ends, values.ravel())], ["word", "vector"])

    return rows.select("word", *COLUMNS).mapInArrow(run, "word string, vector array<double>")


def at_right_angles(rows: DataFrame) -> DataFrame:
    """Columns of length 1 at right angles that span the same; 0 where the rows have fewer dimensions."""
    sizes, axes = np.linalg.eigh(products(rows))
    scale = np.where(sizes > sizes.max() * 1e-13, 1 / np.sqrt(np.maximum(sizes, 1e-300)), 0)
    spanned = turned(rows, axes * scale)
    return spanned.select("word", *[F.get("vector", i).alias(c) for i, c in enumerate(COLUMNS)])


def through(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with further columns ``IMAGES``: their columns sent from the words to the contexts and back.

    A block of contexts gets the rows of its words once and returns one sum for each. What is sent so grows with
    the blocks and their words, not with the entries of the table.
    """

    def run(block: pa.Table, rows: pa.Table) -> pa.Table:
        context, word = (np.frombuffer(block[k][0].as_buffer(), np.int32) for k in ("context", "word"))
        m, at = np.frombuffer(block["m"][0].as_buffer()), rows["at"].to_numpy()
        sums = []
        for column in COLUMNS:
            values = np.empty(len(at))
            values[at] = rows[column].to_numpy()
            reached = np.bincount(context, m * values[word])
            sums.append(np.bincount(word, m * reached[context])[at])
        return pa.table([rows["word"], *sums], ["word", *IMAGES])

    places = table.select(F.col("block").alias("to"), F.posexplode("words").alias("at", "word"))
    parts = table.groupBy("block").cogroup(places.join(rows, "word").groupBy("to")).applyInArrow(
        run, ", ".join(["word string", *[f"{c} double" for c in IMAGES]])
    )
    return rows.join(parts.groupBy("word").agg(*[F.sum(c).alias(c) for c in IMAGES]), "word")


def word_vectors(filler: DataFrame) -> DataFrame:
    """``(word, vector)`` for every word of ``filler``; words that no gap prefers get zeros."""
    table = in_blocks(surprise(filler), 1 + filler.count() // BLOCK_ENTRIES).checkpoint()
    random = [(F.xxhash64("word", F.lit(i)) / F.lit(2.0**63)).alias(c) for i, c in enumerate(COLUMNS)]
    basis = at_right_angles(table.select(F.explode("words").alias("word")).distinct().select("word", *random))
    covered = 0.0
    while True:
        both = through(table, basis).checkpoint()
        likeness = products(both, IMAGES)
        sizes, axes = np.linalg.eigh((likeness + likeness.T) / 2)
        sizes, axes = np.maximum(sizes[::-1], 0), axes[:, ::-1]
        now, rest = (sizes[:SIZE] ** 2).sum(), (sizes[SIZE:] ** 2).sum()
        if now - covered <= (LEFT_OUT * rest + COVERED * now) / 10:
            break
        covered = now
        basis = at_right_angles(both.select("word", *[F.col(b).alias(q) for q, b in zip(COLUMNS, IMAGES, strict=True)]))
    vectors = turned(both, axes[:, :SIZE] * np.sqrt(sizes[:SIZE]))
    zeros = F.array_repeat(F.lit(0.0), SIZE)
    words = filler.select("word").distinct()
    return words.join(vectors, "word", "left").select("word", F.coalesce("vector", zeros).alias("vector"))
