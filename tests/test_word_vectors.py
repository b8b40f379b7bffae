"""Word vectors against an exact decomposition of the whole table of likenesses."""

import os

import numpy as np

from gapwise.jobs import analysis, model
from gapwise.operators import scoring as sc
from gapwise.plans import word_vectors as wv


def exact_table(rows):
    """Words, and how much more often than by chance each fills each context."""
    words, contexts = (sorted({r[k] for r in rows}) for k in ("word", "masked_ngram"))
    c = np.zeros((len(words), len(contexts)))
    at_word, at_context = ({v: i for i, v in enumerate(x)} for x in (words, contexts))
    for r in rows:
        c[at_word[r["word"]], at_context[r["masked_ngram"]]] = r["numerator"]
    with np.errstate(divide="ignore"):
        return words, np.maximum(np.log(c * c.sum() / np.outer(c.sum(axis=1), c.sum(axis=0))), 0)


def check(found, rows):
    words, table = exact_table(rows)
    vectors = {r["word"]: r["vector"] for r in found.collect()}
    assert sorted(vectors) == words and {len(v) for v in vectors.values()} == {wv.SIZE}
    vectors = np.array([vectors[w] for w in words])
    likeness = table @ table.T
    least = (np.sort(np.linalg.eigvalsh(likeness))[: -wv.SIZE] ** 2).sum()
    error = ((likeness - vectors @ vectors.T) ** 2).sum()
    assert error <= 1.01 * least + 1e-6 * (likeness**2).sum()


def test_job(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = sc.filter_special_words(model.model(spark, data_dir).filler).collect()
    check(analysis.word_vectors(spark, data_dir), rows)


def test_fewer_words_than_numbers(spark):
    # Made-up counts; "odd" fills every gap as often as by chance, or less.
    analysis.checkpoint_root(spark)
    counts = [("a # b", "x", 9), ("a # b", "odd", 1), ("c # d", "y", 4), ("c # d", "odd", 1), ("e # f", "x", 2), ("e # f", "y", 2)]
    filler = spark.createDataFrame(counts, "masked_ngram string, word string, numerator long")
    check(wv.word_vectors(filler), filler.collect())
    assert wv.word_vectors(filler.limit(0)).collect() == []


def test_blocks_return_one_sum_per_word(spark):
    # Made-up entries: 12 words in 60 gaps.
    entries = [(f"c{c}", f"w{w:02}", 1.0 + (c * w) % 5) for c in range(60) for w in range(12) if (c + w) % 3]
    table = np.zeros((12, 60))
    for context, word, m in entries:
        table[int(word[1:]), int(context[1:])] = m
    blocks = wv.in_blocks(spark.createDataFrame(entries, "context string, word string, m double"), 4)
    assert sorted(len(set(r["words"])) == len(r["words"]) for r in blocks.collect()) == [True] * 4
    values = np.random.default_rng(1).normal(size=(12, len(wv.COLUMNS)))
    rows = spark.createDataFrame([(f"w{i:02}", *v) for i, v in enumerate(values.tolist())], ["word", *wv.COLUMNS])
    found = wv.through(blocks, rows).orderBy("word").select(wv.IMAGES).collect()
    assert np.allclose(np.array(found), table @ table.T @ values)
