"""Mixing sources to target weights by repeating documents.

Each source gets a share of the mix by its weight. A source's repetition rate is its target
divided by its size; a document is taken ``floor(rate)`` times, plus once more with the
fraction as probability. The extra copies are drawn systematically over documents sorted by
size, from a hash-seeded start, so that a source's total stays close to its target even where
a few documents hold much of it.

Defined results: a null or empty text has size 0 and is repeated like any other document of
its source; a null source is a source of its own; a source without words has target 0 and
none of its documents is taken. Every row counts on its own, also where rows share an id or have
none. The draw depends on the seed, the document ids (or texts, where the id is null) and sizes
only, so reruns agree. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwise.llm.common import WORD, numbered, stored, table, unit_hash

#: Weights of the sources in code-point order, repeating; the null source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a multiple of all words.
BUDGET = 1.5
#: A source is repeated at most so often.
MAX_RATE = 2.0
SEED = 17
#: Documents that one task sorts together; a large source spans many such blocks.
BLOCK_ROWS = 5000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """``(source, source_size, source_rows, target)`` from ``(source, size)`` rows.

    Shares follow the weights; what exceeds ``max_rate`` times a source's size is shared anew
    among the others. That settles at one level for all uncapped sources, which a running sum
    over the sources, ordered by how soon they reach their cap, finds directly.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    k = (F.row_number().over(by_name) - 1) % len(weights) + 1
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows")
    )
    weighted = totals.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), k)).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_rate))
    )
    soonest = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    rest = soonest.rowsBetween(0, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) * F.lit(float(budget))
        - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.sum("w").over(rest)
    settled = F.when(F.col("level") <= F.col("cap") / F.col("w"), F.col("level"))
    return (
        weighted.withColumn("level", level)
        # The level only falls from the first source that it doesn't cap; that one sets it.
        .withColumn("settled", F.max(settled).over(everything))
        .select(
            "source",
            "source_size",
            "source_rows",
            F.least("cap", F.coalesce(F.col("settled") * F.col("w"), "cap")).alias("target"),
        )
    )


def copies(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_rate: float = MAX_RATE,
    seed: int = SEED,
) -> DataFrame:
    """How often the mix takes each row: ``(key, doc_id, size, source_size, target, copies)``.

    ``sizes`` is what :func:`sized` gives. Only these narrow rows are shuffled.
    """
    targets = source_targets(sizes, weights, budget, max_rate).withColumnRenamed("source", "s")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("source_rows") / F.lit(BLOCK_ROWS))
    rated = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("whole", F.floor(rate + 1e-12))
        .withColumn("part", F.greatest(rate - F.col("whole"), F.lit(0.0)))
        .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "drawn_by"), blocks))
    )
    in_block = Window.partitionBy("source", "block").orderBy(
        "size", F.xxhash64(F.lit(seed + 1), "drawn_by"), "drawn_by"
    )
    at = F.row_number().over(in_block)
    start = unit_hash(seed + 2, "source", "block")
    extra = F.floor(at * F.col("part") + start) - F.floor((at - 1) * F.col("part") + start)
    return rated.select(
        "key", "doc_id", "size", "source_size", "target", (F.col("whole") + extra).cast("long").alias("copies")
    )


def mix(docs: DataFrame, **params) -> DataFrame:
    """The documents as the mix takes them: every row as often as its source's rate asks.

    Needs columns ``doc_id``, ``source`` and ``text``; returns the columns of ``docs``.
    """
    rows = numbered(docs)
    sizes = sized(rows.select("key", "row.doc_id", "row.source", "row.text"), F.col("key"))
    taken = copies(sizes, **params).where("copies > 0").select("key", "copies")
    return (
        rows.join(taken, "key")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .select("row.*")
    )


def sized(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """``(key, doc_id, drawn_by, source, size)``, stored: the texts are read for this once."""
    key = F.lit(None).cast("long") if key is None else key
    drawn_by = F.coalesce("doc_id", F.xxhash64("text"))
    size = word_count(F.col("text"))
    return stored(
        docs.select(key.alias("key"), "doc_id", drawn_by.alias("drawn_by"), "source", size.alias("size")), "sizes"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return copies(sized(table(spark, data_dir, "documents"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
