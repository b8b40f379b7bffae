"""Words that can stand for each other: those that fill the same gaps.

The similarity of two words is the share of contexts that both fill among those that either fills.
Counting it pair by pair inside each context would build every pair of a hot context's words again
and again. Instead the words are dealt into blocks, and a task gets the contexts that have words in both of two
blocks. It counts the common contexts of all their word pairs in one matrix of fixed size, a batch of contexts at a
time, and returns each word's best partners only. So pairs never leave a task, a context that nearly all words fill
is split over all tasks, and a context with few words reaches few tasks, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Substitutes that are kept for each word.
TOP = 10
#: Words in a block, about.
BLOCK_WORDS = 2_000
#: The least number of blocks; all pairs of blocks are tasks.
LEAST_BLOCKS = 8
#: Word pairs that are counted at once.
CHUNK = 4_000_000


def add_common(counts: np.ndarray, left: pa.ListArray, right: pa.ListArray) -> None:
    """Add to ``counts`` one for each pair of a left and a right word of the same context.

    Both sides give each context's words as numbers, the rows and columns of ``counts``.
    """
    (ends, words), (right_ends, partners) = (
        (np.cumsum(x.value_lengths().fill_null(0).to_numpy()), x.flatten().to_numpy().astype(np.int64)) for x in (left, right)
    )
    context = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    sizes = np.diff(right_ends, prepend=0)[context]
    starts, ends = right_ends[context] - sizes, sizes.cumsum()
    cells, at = counts.reshape(-1), 0
    while at < len(sizes):
        until = max(at + 1, int(ends.searchsorted(ends[at] - sizes[at] + CHUNK, "right")))
        part = slice(at, until)
        n = sizes[part]
        to = np.arange(n.sum()) + np.repeat(starts[part] - (n.cumsum() - n), n)
        np.add.at(cells, np.repeat(words[part] * counts.shape[1], n) + partners[to], np.int32(1))
        at = until


def best_partners(batches: Iterator[pa.RecordBatch], widest: int, top: int = TOP) -> Iterator[pa.RecordBatch]:
    """Each word's best partners between two blocks.

    ``batches`` have ``i, j, left, right``, the numbers of a context's words in either block, and one row with
    ``left_words, right_words``, the blocks' words in ascending order with their numbers of contexts. No block has
    more than ``widest`` words.
    """
    counts, sides, same = np.zeros((widest, widest), np.int32), [], False
    for batch in batches:
        same = batch["i"][0] == batch["j"][0]
        add_common(counts, batch["left"], batch["right"])
        for row in np.flatnonzero(batch["left_words"].is_valid().to_numpy(zero_copy_only=False)):
            for side in ("left_words", "right_words"):
                words = batch[side][int(row)].values
                sides.append((words.field("word"), words.field("size").to_numpy()))
    (a, a_size), (b, b_size) = sides
    both = counts[: len(a), : len(b)]
    for one, size, other, other_size, common in [(a, a_size, b, b_size, both), (b, b_size, a, a_size, both.T)][: 1 if same else 2]:
        similarity = common / (size[:, None] + other_size - common)
        if same:
            np.fill_diagonal(similarity, 0)
        # The words are in ascending order, which decides ties.
        best = np.argsort(-similarity, axis=1, kind="stable")[:, :top]
        at, place = np.nonzero(np.take_along_axis(similarity, best, axis=1))
        partner = best[at, place]
        columns = [one.take(pa.array(at)), other.take(pa.array(partner)), pa.array(similarity[at, partner])]
        yield pa.record_batch(columns, ["word", "substitute", "similarity"])


def meetings(rows: DataFrame, words: DataFrame) -> DataFrame:
    """``(i, j, left, right)``: each context's words in any two blocks, for contexts that relate words of these.

    ``rows`` has ``context, word``, and ``words`` gives each word's block and its number ``at`` there.
    """
    contexts = (
        rows.join(words.select("word", "block", "at"), "word")
        .repartition("context")
        .groupBy("context", "block")
        .agg(F.collect_list("at").alias("words"))
        .groupBy("context")
        .agg(F.collect_list(F.struct("block", "words")).alias("sides"))
        .where((F.size("sides") > 1) | (F.size(F.col("sides")[0]["words"]) > 1))
    )
    one = contexts.select("sides", F.explode("sides").alias("a"))
    two = one.select("a", F.explode(F.filter("sides", lambda b: b["block"] >= F.col("a.block"))).alias("b"))
    # A word that is alone in its block has no partner there.
    return two.where((F.col("a.block") < F.col("b.block")) | (F.size("a.words") > 1)).select(
        F.col("a.block").alias("i"), F.col("b.block").alias("j"), F.col("a.words").alias("left"), F.col("b.words").alias("right")
    )


def substitutes(candidates: DataFrame, top: int = TOP) -> DataFrame:
    """``(word, rank, substitute, similarity)`` from rows ``(masked_ngram, word)`` that don't repeat.

    Ties are decided by the substitute, ascending. Words that share no context with another have no row.
    """
    rows = candidates.select(F.col("masked_ngram").alias("context"), "word").persist(StorageLevel.MEMORY_AND_DISK)
    sizes = rows.groupBy("word").agg(F.count(F.lit(1)).alias("size")).persist(StorageLevel.MEMORY_AND_DISK)
    blocks = max(LEAST_BLOCKS, -(-sizes.count() // BLOCK_WORDS))
    block = F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int")
    in_block = Window.partitionBy("block").orderBy("word")
    words = sizes.withColumn("block", block).withColumn("at", F.row_number().over(in_block) - 1)
    lists = words.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("word", "size"))).alias("words"))
    widest = lists.agg(F.max(F.size("words"))).first()[0] or 0
    a, b = (lists.select(F.col("block").alias(k), F.col("words").alias(f"{side}_words")) for k, side in (("i", "left"), ("j", "right")))
    named = a.join(b, F.col("i") <= F.col("j"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return best_partners(batches, widest, top)

    pairs = meetings(rows, words).unionByName(named, allowMissingColumns=True).groupBy("i", "j")
    found = pairs.applyInArrow(run, "word string, substitute string, similarity double")
    best = Window.partitionBy("word").orderBy(F.desc("similarity"), "substitute")
    return (
        found.withColumn("rank", F.row_number().over(best).cast("int"))
        .where(F.col("rank") <= top)
        .select("word", "rank", "substitute", "similarity")
    )
