"""Suggesting whole phrases: an index of the word runs that stood between two neighbours.

The index is built from every run of a corpus and cut to each neighbour pair's most frequent phrases
before drafts are looked up in it, so that common neighbours bring a few rows and not all their phrases.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwise.functions import grams as ng
from gapwise.functions import text as tx
from gapwise.operators import grams as ngo
from gapwise.operators import tokens as tk
from gapwise.operators import vocab as vc
from gapwise.params import DEFAULT, ModelParams

#: Lengths of the phrases, in words.
LENGTHS = (2, 3)
#: Phrases offered for a span.
TOP = 5


def phrase_index(
    tokens: DataFrame,
    vocab: DataFrame,
    params: ModelParams = DEFAULT,
    *,
    lengths: Sequence[int] = LENGTHS,
    top: int = TOP,
    broadcastable: bool = False,
) -> DataFrame:
    """``(left, right, phrase, count)``: the most frequent phrases between two neighbours.

    ``tokens`` has distinct subjects with their ``weight``. One phrase more than ``top`` is kept, since a span
    is not offered its own text.
    """

    def runs(length: int) -> DataFrame:
        sized = params.with_(n=length + 2, mask_index=1)
        left, *inside, right = ngo.position_cols(sized)
        windows = ngo.mapped_windows(tokens, vocab, sized, keep=("weight",), broadcastable=broadcastable)
        known = reduce(lambda a, b: a & b, [~F.col(c).isin(*params.markers) for c in inside])
        return windows.where(known).select(
            F.col(left).alias("left"), F.col(right).alias("right"), F.concat_ws(" ", *inside).alias("phrase"), "weight"
        )

    counted = (
        reduce(DataFrame.unionByName, map(runs, lengths))
        .groupBy("left", "right", "phrase")
        .agg(F.sum("weight").alias("count"))
    )
    best = Window.partitionBy("left", "right").orderBy(F.desc("count"), "phrase")
    return counted.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= top + 1).drop("_place")


def draft_spans(
    drafts: DataFrame,
    params: ModelParams = DEFAULT,
    *,
    lengths: Sequence[int] = LENGTHS,
    id_cols: Sequence[str] = ("draft_id", "revision"),
    text_col: str = "subject",
) -> DataFrame:
    """``(ids..., before, original, after)``: every distinct run of a draft with its neighbours."""
    rows = drafts.select(*id_cols, text_col).dropDuplicates([*id_cols, text_col])
    toks = rows.select(*id_cols, tx.tokens_of(F.col(text_col)).alias("_toks"))
    padded = F.when(F.size("_toks") >= params.min_tokens, ng.pad(F.col("_toks"), params))
    kept = toks.select(*id_cols, padded.alias("_padded"))

    def runs(length: int) -> DataFrame:
        left, *inside, right = (f"p{k}" for k in range(length + 2))
        own = reduce(lambda a, b: a & b, [~F.col(c).isin(params.sos, params.eos) for c in inside])
        return (
            tk.window_rows(kept, F.col("_padded"), length + 2, id_cols)
            .where(own)
            .select(
                *id_cols, F.col(left).alias("before"), F.concat_ws(" ", *inside).alias("original"), F.col(right).alias("after")
            )
        )

    return reduce(DataFrame.unionByName, map(runs, lengths)).distinct()


def suggest_phrases(
    spans: DataFrame,
    index: DataFrame,
    vocab: DataFrame,
    params: ModelParams = DEFAULT,
    *,
    top: int = TOP,
    broadcastable: bool = False,
) -> DataFrame:
    """The phrases of each span's neighbours, most frequent first, without the span's own text."""
    neighbours = spans.withColumns({"left": F.col("before"), "right": F.col("after")})
    known = vc.prediction_vocab(vocab, params)
    mapped = vc.map_to_vocab(neighbours, ["left", "right"], known, params, broadcastable=broadcastable)
    offered = mapped.join(index, ["left", "right"]).where("phrase != original").drop("left", "right")
    best = Window.partitionBy(*spans.columns).orderBy(F.desc("count"), "phrase")
    ranked = offered.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= top)
    return ranked.select(*spans.columns, "rank", "phrase", "count")
