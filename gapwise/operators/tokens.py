"""Row-level text operators: tokenize, length filter, padding and n-gram generation.

Each keeps the caller's other columns, so ids travel with the tokens and nothing is regrouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.functions import grams as ng
from gapwise.functions import text as tx
from gapwise.params import DEFAULT, ModelParams


def add_tokens(df: DataFrame, text_col: str = "subject", out: str = "tokens") -> DataFrame:
    """Add the token array of ``text_col``; null text gives a null array."""
    return df.withColumn(out, tx.tokens_of(F.col(text_col)))


def filter_min_tokens(
    df: DataFrame, params: ModelParams = DEFAULT, tokens_col: str = "tokens"
) -> DataFrame:
    """Keep rows with at least ``min_tokens`` tokens; a null array is dropped.

    Rows that fail explode to nothing. A filter would be pushed below the tokenizer's
    projection, which would then run again for the filter.
    """
    kept = F.when(F.size(tokens_col) >= params.min_tokens, F.array(tokens_col))
    others = [c for c in df.columns if c != tokens_col]
    return df.select(*others, F.explode(kept).alias(tokens_col)).select(*df.columns)


def tokenize(
    df: DataFrame,
    params: ModelParams = DEFAULT,
    text_col: str = "subject",
    out: str = "tokens",
) -> DataFrame:
    """Clean, split and length-filter a text column; the text column is dropped.

    Per-row use; plans that reuse tokens go through the cached, deduplicated subjects of
    :func:`gapwise.plans.training.weighted_subjects` instead.
    """
    return filter_min_tokens(add_tokens(df, text_col, out), params, out).drop(text_col)


def pad_tokens(
    df: DataFrame, params: ModelParams = DEFAULT, tokens_col: str = "tokens", out: str = "padded"
) -> DataFrame:
    return df.withColumn(out, ng.pad(F.col(tokens_col), params))


def window_rows(
    df: DataFrame, tokens: F.Column, n: int, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per run of ``n`` adjacent elements of ``tokens``: the kept columns, ``_pos``
    (1-based start) and one column ``p0..p{n-1}`` per position."""
    return (
        df.select(*keep, tokens.alias("_arr"))
        .select(*keep, "_arr", F.explode(ng.window_starts(F.col("_arr"), n)).alias("_pos"))
        .select(
            *keep,
            "_pos",
            *[F.element_at("_arr", F.col("_pos") + k).alias(f"p{k}") for k in range(n)],
        )
    )


def ngram_generate(
    df: DataFrame,
    params: ModelParams = DEFAULT,
    tokens_col: str = "padded",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per run of ``n`` adjacent tokens: ``position`` (1-based) and the space-joined ``ngram``."""
    rows = window_rows(df, F.col(tokens_col), params.n, keep)
    parts = [F.col(f"p{k}") for k in range(params.n)]
    return rows.select(
        *keep, F.col("_pos").cast("int").alias("position"), F.concat_ws(" ", *parts).alias("ngram")
    )


def distinct_grams(
    df: DataFrame,
    params: ModelParams = DEFAULT,
    tokens_col: str = "padded",
    keep: Sequence[str] = (),
) -> DataFrame:
    """The distinct n-grams of each row (repeats within a row collapse); no shuffle."""
    windows = ng.ngram_windows(F.col(tokens_col), params.n)
    joined = F.array_distinct(F.transform(windows, lambda w: F.array_join(w, " ")))
    return df.select(*keep, F.explode(joined).alias("orig_ngram"))
