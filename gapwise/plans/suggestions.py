"""Scoring plan: a table of drafts against a model's vocabulary and hint table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.operators import suggest as sg
from gapwise.operators import vocab as vc
from gapwise.params import DEFAULT, ModelParams
from gapwise.sources import model_store as store

IDS = ("draft_id", "revision")


def mapped_draft_grams(
    drafts: DataFrame,
    vocab: DataFrame,
    params: ModelParams = DEFAULT,
    *,
    broadcastable: bool = True,
    id_cols: Sequence[str] = IDS,
    text_col: str = "subject",
) -> DataFrame:
    """``(ids..., orig_ngram, orig_word, replaced_ngram, masked_ngram)`` for every draft."""
    grams = sg.subject_distinct_trigrams(drafts, params, id_cols, text_col)
    # Built once and reused by the lookup of every n-gram position.
    token_set = vc.prediction_vocab(vocab, params).persist(StorageLevel.MEMORY_AND_DISK)
    return sg.oov_replace_ngram(grams, token_set, params, broadcastable=broadcastable)


def suggest_words(
    drafts: DataFrame,
    vocab: DataFrame,
    hints: DataFrame,
    params: ModelParams = DEFAULT,
    *,
    broadcastable: bool = True,
    id_cols: Sequence[str] = IDS,
    text_col: str = "subject",
) -> DataFrame:
    """The report: for each distinct n-gram of each draft, the hints of its context or ``n/a``."""
    mapped = mapped_draft_grams(
        drafts, vocab, params, broadcastable=broadcastable, id_cols=id_cols, text_col=text_col
    )
    return sg.hint_report(sg.hint_lookup(mapped, hints), id_cols)


def suggest_with_stored_model(
    spark: SparkSession,
    drafts: DataFrame,
    model_dir: str,
    id_cols: Sequence[str] = IDS,
    text_col: str = "subject",
) -> DataFrame:
    """Score drafts against a model saved by :func:`gapwise.plans.training.train_and_save`."""
    model = store.load_model(spark, model_dir)
    return suggest_words(
        drafts,
        model.vocab,
        model.hints,
        model.params,
        broadcastable=model.broadcastable,
        id_cols=id_cols,
        text_col=text_col,
    )


def back_off(report: DataFrame, left_hints: DataFrame) -> DataFrame:
    """Fill rows without hints from the hints for the word before the gap alone.

    ``report`` is the output of :func:`suggest_words` for trigrams, ``left_hints`` the hint table
    of a ``BIGRAM`` model. Adds ``source``: 'exact', 'backoff', or 'none' where both lack hints.
    """
    left = left_hints.select(F.col("masked_ngram").alias("_left"), F.col("hint_words").alias("_left_hints"))
    # Empty, and so without a match, unless the context has a word on either side of the gap.
    before_gap = F.regexp_extract("masked_ngram", "^([^ ]+ #) [^ ]+$", 1)
    exact = F.col("hint_words") != "n/a"
    joined = report.withColumn("_before_gap", before_gap).join(left, F.col("_before_gap") == F.col("_left"), "left")
    source = F.when(exact, "exact").when(F.col("_left_hints").isNotNull(), "backoff").otherwise("none")
    hints = F.when(exact, F.col("hint_words")).otherwise(F.coalesce("_left_hints", F.lit("n/a")))
    return joined.select(
        *[c for c in report.columns if c != "hint_words"], hints.alias("hint_words"), source.alias("source")
    )
