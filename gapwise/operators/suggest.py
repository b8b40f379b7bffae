"""Scoring drafts against a model: distinct padded n-grams, OOV mapping, masking and lookup.

N-grams are built from the raw tokens before any mapping, so an empty leading token leaves a
double space (``<sos>  now``); such an n-gram splits into fewer than ``n`` parts, gets no
``#`` and never finds hints.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.functions import grams as ng
from gapwise.functions import text as tx
from gapwise.operators import tokens as tk
from gapwise.operators.vocab import map_to_vocab
from gapwise.params import DEFAULT, ModelParams


def subject_distinct_trigrams(
    drafts: DataFrame,
    params: ModelParams = DEFAULT,
    id_cols: Sequence[str] = ("draft_id", "revision"),
    text_col: str = "subject",
) -> DataFrame:
    """``(ids..., orig_ngram)``: each row's distinct padded n-grams; exact copies collapse first.

    Too-short rows get a null padded array, which yields no n-grams. Gating inside the
    projection instead of filtering keeps Catalyst from pushing the regex chain into the
    scan as a second evaluation below the deduplication.
    """
    rows = drafts.select(*id_cols, text_col).dropDuplicates([*id_cols, text_col])
    toks = rows.select(*id_cols, tx.tokens_of(F.col(text_col)).alias("_toks"))
    padded = F.when(F.size("_toks") >= params.min_tokens, ng.pad(F.col("_toks"), params))
    return tk.distinct_grams(toks.select(*id_cols, padded.alias("padded")), params, "padded", keep=id_cols)


def oov_replace_ngram(
    grams: DataFrame,
    token_set: DataFrame,
    params: ModelParams = DEFAULT,
    *,
    broadcastable: bool = True,
    as_of: str | None = None,
) -> DataFrame:
    """Add ``orig_word``, ``replaced_ngram`` and ``masked_ngram`` to rows with ``orig_ngram``.

    The n-gram is split at runs of spaces (a leading empty part is kept); each part outside
    ``token_set`` becomes ``unk``; a missing position stays missing. ``as_of`` as in
    :func:`gapwise.operators.vocab.map_to_vocab`.
    """
    parts = F.split(F.rtrim(F.col("orig_ngram")), " +")
    cols = [f"_q{i}" for i in range(params.n)]
    df = grams.withColumns(
        {
            "orig_word": F.regexp_extract(
                "orig_ngram", ng.ngram_pattern(params), params.mask_index
            ),
            "_n_parts": F.size(parts),
            **{c: F.get(parts, i) for i, c in enumerate(cols)},
        }
    )
    df = map_to_vocab(df, cols, token_set, params, broadcastable=broadcastable, as_of=as_of)
    mapped = [F.col(c) for c in cols]
    return df.withColumns(
        {
            "replaced_ngram": F.concat_ws(" ", *mapped),
            "masked_ngram": F.when(
                F.col("_n_parts") == params.n, ng.context_of(mapped, params)
            ).otherwise(F.concat_ws(" ", *mapped)),
        }
    ).drop("_n_parts", *cols)


def hint_lookup(df: DataFrame, hints: DataFrame) -> DataFrame:
    """Exact-match left join on ``masked_ngram``; no back-off. Skewed contexts on the draft
    side are split by adaptive execution."""
    return df.join(hints.select("masked_ngram", "hint_words"), "masked_ngram", "left")


def hint_report(df: DataFrame, id_cols: Sequence[str] = ("draft_id", "revision")) -> DataFrame:
    return df.select(
        *id_cols,
        "orig_ngram",
        "masked_ngram",
        "orig_word",
        F.coalesce(F.col("hint_words"), F.lit("n/a")).alias("hint_words"),
    )
