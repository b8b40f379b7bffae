"""Scoring operators: add-k probability, marker filter, per-context top-k and hint strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwise.functions.grams import shortest_double_string
from gapwise.params import DEFAULT, ModelParams


def smoothed_probability(
    numerator: Column, denominator: Column, vocab_size: Column | int, k: float
) -> Column:
    """``(numerator + k) / (denominator + k * V)`` in doubles."""
    v = vocab_size if isinstance(vocab_size, Column) else F.lit(int(vocab_size))
    kk = F.lit(float(k))
    return (numerator.cast("double") + kk) / (denominator.cast("double") + kk * v.cast("double"))


def filter_special_words(df: DataFrame, params: ModelParams = DEFAULT, word_col: str = "word") -> DataFrame:
    """Drop rows whose word is one of the three markers; nothing is renormalized."""
    return df.where(~F.col(word_col).isin(*params.markers))


def hints_top_k(
    candidates: DataFrame,
    params: ModelParams = DEFAULT,
    group_cols: Sequence[str] = (),
    score_col: str = "probability",
) -> DataFrame:
    """Rank each context's candidates by descending score, ties by ascending word; keep ``num_hints``.

    The rank filter lets Spark insert a partial group limit before the shuffle, so a hot
    context ships at most ``num_hints`` rows per input partition.
    """
    order = Window.partitionBy(*group_cols, "masked_ngram").orderBy(
        F.desc(score_col), F.asc("word")
    )
    return (
        candidates.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= params.num_hints)
    )


def hint_text(word: Column, probability: Column) -> Column:
    return F.concat(word, F.lit(":"), shortest_double_string(probability))


def hint_format(ranked: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return ranked.select(
        *group_cols, "masked_ngram", "rank", hint_text(F.col("word"), F.col("probability")).alias("hint")
    )


def hint_concat(formatted: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per context: its hints best first, joined by a comma and a space."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "hint")))
    return formatted.groupBy(*group_cols, "masked_ngram").agg(
        F.array_join(F.transform(ordered, lambda e: e["hint"]), ", ").alias("hint_words")
    )


def hint_words_list(hint_words: Column) -> Column:
    """The words of a stored ``hint_words`` string, best first, without probabilities."""
    return F.transform(F.split(hint_words, ", "), lambda h: F.substring_index(h, ":", 1))


def hint_pairs(hint_words: Column) -> Column:
    """``array<struct<word, probability>>`` parsed from a stored ``hint_words`` string."""
    return F.transform(
        F.split(hint_words, ", "),
        lambda h: F.struct(
            F.substring_index(h, ":", 1).alias("word"),
            F.substring_index(h, ":", -1).cast("double").alias("probability"),
        ),
    )
