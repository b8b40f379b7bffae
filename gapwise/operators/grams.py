"""Training n-grams: padded windows mapped to the vocabulary, their counts and context totals.

The mapped window of every subject is exploded into one column per position and each position
is looked up in the vocabulary plus the start and end markers. Because the tokenizer removes
``<`` and ``>`` from all text, this equals mapping unknown tokens before padding, and it avoids
regrouping exploded tokens into arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwise.functions import grams as ng
from gapwise.operators.vocab import map_to_vocab
from gapwise.params import DEFAULT, ModelParams


def position_cols(params: ModelParams) -> list[str]:
    return [f"p{i}" for i in range(params.n)]


def marker_tokens(vocab: DataFrame, params: ModelParams, group_cols: Sequence[str] = ()) -> DataFrame:
    """The vocabulary plus the start and end markers, which are never mapped to ``unk``."""
    tokens = vocab.select(*group_cols, "token")
    if group_cols:
        groups = vocab.select(*group_cols).distinct()
        markers = groups.withColumn(
            "token", F.explode(F.array(F.lit(params.sos), F.lit(params.eos)))
        )
    else:
        markers = vocab.sparkSession.createDataFrame(
            [(params.sos,), (params.eos,)], "token string"
        )
    return tokens.unionByName(markers)


def mapped_windows(
    tokens_df: DataFrame,
    vocab: DataFrame,
    params: ModelParams = DEFAULT,
    *,
    tokens_col: str = "tokens",
    keep: Sequence[str] = (),
    group_cols: Sequence[str] = (),
    broadcastable: bool = True,
) -> DataFrame:
    """One row per n-gram occurrence with position columns ``p0..p{n-1}`` mapped to the vocabulary."""
    from gapwise.operators.tokens import window_rows

    cols = position_cols(params)
    exploded = window_rows(
        tokens_df, ng.pad(F.col(tokens_col), params), params.n, (*group_cols, *keep)
    ).drop("_pos")
    lookup = marker_tokens(vocab, params, group_cols)
    return map_to_vocab(
        exploded,
        cols,
        lookup,
        params,
        broadcastable=broadcastable,
        group_cols=group_cols,
        keep_null=False,
    )


def with_ngram_strings(df: DataFrame, params: ModelParams = DEFAULT) -> DataFrame:
    """Add ``ngram``, ``masked_ngram`` and ``word`` from the position columns."""
    parts = [F.col(c) for c in position_cols(params)]
    return df.withColumns(
        {
            "ngram": F.concat_ws(" ", *parts),
            "masked_ngram": ng.context_of(parts, params),
            "word": ng.center_word_of(parts, params),
        }
    )


def filler_counts(
    occurrences: DataFrame,
    params: ModelParams = DEFAULT,
    *,
    weight_col: str | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count occurrences per context and centre word: ``(group..., masked_ngram, word, numerator)``.

    The aggregate combines map-side, so a hot context such as ``<unk> # <unk>`` reaches the
    shuffle as at most one row per distinct filler and input partition.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    parts = [F.col(c) for c in position_cols(params)]
    return (
        occurrences.select(
            *group_cols,
            ng.context_of(parts, params).alias("masked_ngram"),
            ng.center_word_of(parts, params).alias("word"),
            weight.cast("long").alias("_w"),
        )
        .groupBy(*group_cols, "masked_ngram", "word")
        .agg(F.sum("_w").alias("numerator"))
    )


def ngram_of(masked: str, word: str, params: ModelParams) -> F.Column:
    """Rebuild the n-gram string from its context and centre word."""
    return F.array_join(
        F.transform(
            F.split(F.col(masked), " "),
            lambda x, i: F.when(i == params.mask_offset, F.col(word)).otherwise(x),
        ),
        " ",
    )


def ngram_counts(filler: DataFrame, params: ModelParams = DEFAULT, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., ngram, count)`` from filler counts; the n-gram determines context and word."""
    return filler.select(
        *group_cols,
        ngram_of("masked_ngram", "word", params).alias("ngram"),
        F.col("numerator").alias("count"),
    )


def context_totals(filler: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each context over all centre words, ``unk`` included."""
    return filler.groupBy(*group_cols, "masked_ngram").agg(
        F.sum("numerator").cast("long").alias("denominator")
    )


def attach_context_totals(filler: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Each context/filler row with its context's total, as a window over the context."""
    ctx = Window.partitionBy(*group_cols, "masked_ngram")
    return filler.withColumn("denominator", F.sum("numerator").over(ctx).cast("long"))
