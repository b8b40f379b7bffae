"""Correcting misspelt words to the vocabulary word that was probably meant.

Comparing every rare token with every vocabulary word would grow with the product of both. But two words at
most two edits apart have beginnings that become equal once at most two letters are taken out of each. So
both sides are indexed by what such deletions leave of their beginnings, and only words that meet there are
measured. Where several words are as near, the neighbours of the misspelt one decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwise.functions import grams as ng
from gapwise.functions import text as tx
from gapwise.operators import grams as ngo
from gapwise.operators import tokens as tk
from gapwise.operators import vocab as vc
from gapwise.plans.training import HintModel

#: Letters to insert, delete or replace, at most; less than half of the misspelt word.
MOST_EDITS = 2
#: Letters at the beginning of a word that are indexed.
BEGINNING = 8
LETTERS = "^[a-zA-Z]+$"


def deletions(word: Column) -> Column:
    """What is left of a word's beginning without at most two letters; the word has two letters or more."""

    def without_one(text: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(text)),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
        )

    start = F.substring(word, 1, BEGINNING)
    once = without_one(start)
    return F.array_distinct(F.concat(F.array(start), once, F.flatten(F.transform(once, without_one))))


def nearest_words(rare: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(rare, word, count)``: the vocabulary words of letters with the fewest edits to each rare token."""
    words = vocab.select(F.col("token").alias("word"), "count").where(F.col("word").rlike(LETTERS) & (F.length("word") > 1))
    left = rare.where(F.length("rare") > 2).select("rare", F.explode(deletions(F.col("rare"))).alias("rest"))
    met = (
        left.join(words.select("*", F.explode(deletions(F.col("word"))).alias("rest")), "rest")
        .where(F.abs(F.length("rare") - F.length("word")) <= MOST_EDITS)
        .select("rare", "word", "count")
        .distinct()
    )
    edits = F.levenshtein("rare", "word", MOST_EDITS)
    near = met.withColumn("edits", edits).where((F.col("edits") > 0) & (F.col("edits") * 2 < F.length("rare")))
    fewest = F.min("edits").over(Window.partitionBy("rare"))
    return near.withColumn("fewest", fewest).where("edits = fewest").select("rare", "word", "count")


def correct_rare_tokens(lines: DataFrame, model: HintModel, text_col: str = "subject") -> DataFrame:
    """The kept ``lines`` with ``tokens``, misspelt ones corrected, and ``n_corrected`` instead of their text.

    ``model`` must be trained on these lines. Of the nearest words the one seen most often between the same
    neighbours is taken; ties go to the more frequent word, then to the first in order.
    """
    p = model.params
    seen = model.tokens.select(F.explode("tokens").alias("rare")).distinct().where(F.col("rare").rlike(LETTERS))
    rare = seen.join(model.vocab.select(F.col("token").alias("rare")), "rare", "left_anti")
    # Stored, as both the places and their corrections need it.
    near = nearest_words(rare, model.vocab).checkpoint()

    cols = ngo.position_cols(p)
    around = [c for i, c in enumerate(cols) if i != p.mask_offset]
    texts = lines.select(F.col(text_col).alias("text")).where("text is not null").distinct()
    texts = texts.select("text", tx.tokens_of(F.col("text")).alias("tokens")).where(F.size("tokens") >= p.min_tokens)
    places = (
        tk.window_rows(texts, ng.pad(F.col("tokens"), p), p.n, ["text"])
        .withColumn("rare", F.col(cols[p.mask_offset]))
        .join(near.select("rare").distinct(), "rare", "left_semi")
    )
    known = ngo.marker_tokens(model.vocab, p)
    places = vc.map_to_vocab(places, around, known, p, broadcastable=model.broadcastable).select(
        "text",
        (F.col("_pos") - 1 + p.mask_offset - p.num_start).alias("idx"),
        "rare",
        ng.context_of([F.col(c) for c in cols], p).alias("masked_ngram"),
    )
    best = F.min(F.struct(-F.coalesce("numerator", F.lit(0)), -F.col("count"), "word"))
    meant = (
        places.select("masked_ngram", "rare")
        .distinct()
        .join(near, "rare")
        .join(model.filler.select("masked_ngram", "word", "numerator"), ["masked_ngram", "word"], "left")
        .groupBy("masked_ngram", "rare")
        .agg(best["word"].alias("meant"))
    )
    corrections = (
        places.join(meant, ["masked_ngram", "rare"])
        .groupBy("text")
        .agg(F.map_from_entries(F.collect_list(F.struct("idx", "meant"))).alias("meant"))
    )
    kept = tk.tokenize(lines.withColumn("text", F.col(text_col)), p, text_col)
    corrected = F.transform("tokens", lambda t, i: F.coalesce(F.try_element_at("meant", i), t))
    return kept.join(corrections, "text", "left").select(
        *[c for c in kept.columns if c not in ("text", "tokens")],
        F.when(F.col("meant").isNull(), F.col("tokens")).otherwise(corrected).alias("tokens"),
        F.coalesce(F.size("meant"), F.lit(0)).alias("n_corrected"),
    )
