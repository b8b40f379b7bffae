"""Counts under one shared vocabulary, broken down by a key such as account or month.

The corpus is collapsed to ``(key..., subject, weight)`` once; the same weighted rows give
the global vocabulary (summed over keys) and the keyed n-gram counts, so the text is
tokenized once per distinct key and subject.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.operators import grams as ngo
from gapwise.operators import vocab as vc
from gapwise.params import DEFAULT, ModelParams
from gapwise.plans.training import weighted_subjects


@dataclass
class KeyedCounts:
    tokens: DataFrame  # (key..., weight, tokens)
    vocab: DataFrame  # (token, count): global
    vocab_size: int
    filler: DataFrame  # (key..., masked_ngram, word, numerator)


def keyed_counts(
    corpus: DataFrame,
    key_cols: Sequence[str],
    params: ModelParams = DEFAULT,
    text_col: str = "subject",
) -> KeyedCounts:
    tokens = weighted_subjects(corpus, params, text_col, key_cols)
    vocab = vc.build_vocabulary(tokens, params, weight_col="weight").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    broadcastable = params.max_vocab_size <= params.broadcast_vocab_rows
    windows = ngo.mapped_windows(
        tokens, vocab, params, keep=(*key_cols, "weight"), broadcastable=broadcastable
    )
    filler = ngo.filler_counts(windows, params, weight_col="weight", group_cols=key_cols)
    return KeyedCounts(tokens, vocab, vocab.count(), filler)


def oov_by_key(
    tokens: DataFrame, vocab: DataFrame, key_cols: Sequence[str], params: ModelParams = DEFAULT
) -> DataFrame:
    """``(key..., n_tokens, n_oov)`` from weighted token rows."""
    exploded = tokens.select(*key_cols, "weight", F.explode("tokens").alias("token"))
    broadcastable = params.max_vocab_size <= params.broadcast_vocab_rows
    mapped = vc.map_to_vocab(exploded, ["token"], vocab, params, broadcastable=broadcastable)
    return mapped.groupBy(*key_cols).agg(
        F.sum("weight").cast("long").alias("n_tokens"),
        F.sum(F.when(F.col("token") == params.unk, F.col("weight")).otherwise(0))
        .cast("long")
        .alias("n_oov"),
    )
