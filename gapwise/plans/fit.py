"""How well words fit their neighbours: the model's smoothed probability of each draft word,
from the training counts of its mapped n-gram and of its context."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.functions.grams import MASK
from gapwise.operators.scoring import smoothed_probability
from gapwise.plans import suggestions as sug
from gapwise.plans.training import HintModel


def word_fit(
    drafts: DataFrame, model: HintModel, id_cols: Sequence[str] = sug.IDS
) -> DataFrame:
    """``(ids..., orig_ngram, masked_ngram, word, fit)`` for every full n-gram of every draft.

    N-grams with fewer than ``n`` parts (an empty leading token) carry no mask and are left
    out. Unseen n-grams count 0 and unseen contexts 0, so they score ``k / (k * V)``.
    """
    p = model.keep_counts().params
    mapped = sug.mapped_draft_grams(drafts, model.vocab, p, broadcastable=model.broadcastable, id_cols=id_cols)
    parts = F.split(F.col("masked_ngram"), " ")
    full = mapped.where((F.size(parts) == p.n) & (F.get(parts, p.mask_offset) == F.lit(MASK)))
    full = full.withColumn("word", F.get(F.split(F.col("replaced_ngram"), " "), p.mask_offset))
    counts = model.filler.select("masked_ngram", "word", "numerator")
    scored = full.join(counts, ["masked_ngram", "word"], "left").join(
        model.totals, "masked_ngram", "left"
    )
    fit = smoothed_probability(
        F.coalesce(F.col("numerator"), F.lit(0)),
        F.coalesce(F.col("denominator"), F.lit(0)),
        int(model.vocab_size),
        p.k,
    )
    return scored.select(*id_cols, "orig_ngram", "masked_ngram", "word", fit.alias("fit"))


def subject_fit(fits: DataFrame, id_cols: Sequence[str] = sug.IDS) -> DataFrame:
    return fits.groupBy(*id_cols).agg(
        F.count(F.lit(1)).cast("long").alias("n_scored"),
        F.avg(F.log(F.col("fit"))).alias("mean_log_fit"),
        F.min("fit").alias("min_fit"),
    )
