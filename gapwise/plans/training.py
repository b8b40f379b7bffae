"""Training plan: corpus -> vocabulary -> mapped n-gram counts -> ranked, formatted hints.

Shape of the plan (global vocabulary):

1. Collapse repeated subject texts into ``(subject, weight)`` with a map-side combined count,
   then tokenize each distinct text once. The corpus repeats subjects heavily, so this shrinks
   every later stage, and a subject sent a third of the time is still one row after the
   partial aggregate.
2. Count tokens (weighted), filter the candidates and cap them; V is one number.
3. Explode padded windows into position columns and map each through one broadcast lookup
   table (the capped vocabulary plus the markers).
4. Count by context and centre word: the first shuffle on n-gram keys.
5. Totals and top-k per context as windows over one partitioning by context: the second
   shuffle. Format, and concatenate per context.

With ``group_cols`` (one model per locale or account) every aggregate and lookup is keyed by
the group as well, and vocabulary lookups become shuffle joins because the vocabularies
together are no longer bounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.functions import grams as ng
from gapwise.functions import text as tx
from gapwise.operators import grams as ngo
from gapwise.operators import scoring as sc
from gapwise.operators import tokens as tk
from gapwise.operators import vocab as vc
from gapwise.params import DEFAULT, ModelParams


@dataclass
class HintModel:
    """A trained model: lazy DataFrames for every intermediate that other jobs reuse."""

    params: ModelParams
    group_cols: tuple[str, ...]
    tokens: DataFrame  # (group..., weight, tokens): distinct kept subjects
    vocab: DataFrame  # (group..., token, count)
    vocab_size: int | None  # V for a global model
    vocab_sizes: DataFrame | None  # (group..., vocab_size) for grouped models
    filler: DataFrame  # (group..., masked_ngram, word, numerator)
    totals: DataFrame  # (group..., masked_ngram, denominator)
    ranked: DataFrame  # (group..., masked_ngram, rank, word, numerator, denominator, probability)
    hints: DataFrame  # (group..., masked_ngram, hint_words)

    @property
    def broadcastable(self) -> bool:
        return not self.group_cols and self.params.max_vocab_size <= self.params.broadcast_vocab_rows

    def keep_counts(self) -> HintModel:
        """Cache the n-gram counts, for uses that derive several tables from them."""
        self.filler.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def release(self) -> None:
        """Drop the cached tables (results stay correct, recomputed)."""
        for df in (self.tokens, self.vocab, self.filler):
            if df is not None:
                df.unpersist()

    def v_col(self):
        return F.col("vocab_size") if self.group_cols else F.lit(int(self.vocab_size))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match (a null group is a group of its own)."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def distinct_subjects(
    corpus: DataFrame,
    params: ModelParams = DEFAULT,
    text_col: str = "subject",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Distinct subjects with their number of copies: ``(group..., weight, tokens)``.

    ``tokens`` is null for subjects under ``min_tokens`` tokens; every consumer explodes the
    array, so such rows contribute nothing. Gating inside the projection rather than
    filtering matters: Catalyst would push a length filter below the aggregate with the
    regex chain inlined several times, running it repeatedly in the scan stage.
    """
    distinct = (
        corpus.where(F.col(text_col).isNotNull())
        .groupBy(*group_cols, text_col)
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    # Two projections: the optimizer keeps them apart rather than inline the regex chain
    # into both the gate's condition and its value.
    toks = distinct.select(*group_cols, "weight", tx.tokens_of(F.col(text_col)).alias("tokens"))
    gated = F.when(F.size("tokens") >= params.min_tokens, F.col("tokens"))
    return toks.select(*group_cols, "weight", gated.alias("tokens"))


def weighted_subjects(
    corpus: DataFrame,
    params: ModelParams = DEFAULT,
    text_col: str = "subject",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """:func:`distinct_subjects`, cached for the vocabulary and n-gram passes, which both read it.

    Release it with ``unpersist()`` (or :meth:`HintModel.release`) when done.
    """
    return distinct_subjects(corpus, params, text_col, group_cols).persist(StorageLevel.MEMORY_AND_DISK)


def train(
    corpus: DataFrame,
    params: ModelParams = DEFAULT,
    text_col: str = "subject",
    group_cols: Sequence[str] = (),
    vocab: DataFrame | None = None,
    tokens: DataFrame | None = None,
) -> HintModel:
    """Train the fill-in-the-blank model on a table with a text column.

    ``vocab`` may be given to reuse a vocabulary already built (for example one read back
    from storage, so that it is evaluated once), and ``tokens`` to reuse the weighted
    distinct subjects of :func:`weighted_subjects`.
    """
    group_cols = tuple(group_cols)
    if tokens is None:
        tokens = weighted_subjects(corpus, params, text_col, group_cols)
    vocab_sizes = None
    if group_cols:
        if vocab is None:
            vocab = vc.build_vocabulary(tokens, params, weight_col="weight", group_cols=group_cols)
        vocab = vocab.persist(StorageLevel.MEMORY_AND_DISK)
        vocab_size, vocab_sizes = None, vc.vocab_size(vocab, group_cols)
    elif vocab is None:
        counts = vc.token_counts(tokens, weight_col="weight")
        candidates = vc.filter_vocab_candidates(counts, params).persist(StorageLevel.MEMORY_AND_DISK)
        vocab, vocab_size = vc.capped_vocabulary(candidates, params.max_vocab_size)
    else:
        vocab = vocab.persist(StorageLevel.MEMORY_AND_DISK)
        vocab_size = vocab.count()
    broadcastable = not group_cols and params.max_vocab_size <= params.broadcast_vocab_rows
    if group_cols:
        # Per-group vocabularies cannot be broadcast: map each token once with a shuffle
        # join on (group, token), regroup the rows, then window the mapped arrays. That
        # shuffles token rows twice instead of every n-gram window once per position.
        mapped = vc.oov_replace_tokens(
            tokens.where(F.col("tokens").isNotNull()),
            vocab,
            params,
            broadcastable=False,
            group_cols=group_cols,
        )
        windows = tk.window_rows(
            mapped, ng.pad(F.col("tokens"), params), params.n, (*group_cols, "weight")
        ).drop("_pos")
    else:
        windows = ngo.mapped_windows(
            tokens, vocab, params, keep=("weight",), broadcastable=broadcastable
        )
    filler = ngo.filler_counts(windows, params, weight_col="weight", group_cols=group_cols)
    return finish_model(params, group_cols, tokens, vocab, vocab_size, vocab_sizes, filler)


def finish_model(
    params: ModelParams,
    group_cols: tuple[str, ...],
    tokens: DataFrame | None,
    vocab: DataFrame,
    vocab_size: int | None,
    vocab_sizes: DataFrame | None,
    filler: DataFrame,
) -> HintModel:
    """Totals, ranking and hint strings from filler counts (shared with incremental training)."""
    totals = ngo.context_totals(filler, group_cols)
    # Totals and ranks are windows over the same partitioning by context, so the counts are
    # computed and shuffled once. Within a context the probability is monotone in the count.
    candidates = sc.filter_special_words(ngo.attach_context_totals(filler, group_cols), params)
    ranked = sc.hints_top_k(candidates, params, group_cols, score_col="numerator")
    v = F.col("vocab_size") if group_cols else F.lit(int(vocab_size))
    if group_cols:
        ranked = join_null_safe(ranked, vocab_sizes, list(group_cols))
    ranked = ranked.withColumn(
        "probability", sc.smoothed_probability(F.col("numerator"), F.col("denominator"), v, params.k)
    ).select(*group_cols, "masked_ngram", "rank", "word", "numerator", "denominator", "probability")
    hints = sc.hint_concat(sc.hint_format(ranked, group_cols), group_cols)
    return HintModel(
        params, group_cols, tokens, vocab, vocab_size, vocab_sizes, filler, totals, ranked, hints
    )


def scored_fillers(model: HintModel) -> DataFrame:
    """Every observed context and centre word with count, total and probability."""
    joined = ngo.attach_context_totals(model.filler, model.group_cols)
    if model.group_cols:
        joined = join_null_safe(joined, model.vocab_sizes, list(model.group_cols))
    return joined.withColumn(
        "probability",
        sc.smoothed_probability(F.col("numerator"), F.col("denominator"), model.v_col(), model.params.k),
    )


def train_and_save(
    spark,
    corpus_path: str,
    model_dir: str,
    params: ModelParams = DEFAULT,
    text_col: str = "subject",
    num_files: int | None = None,
) -> HintModel:
    """Read a corpus, write its vocabulary, then train on that stored vocabulary and write hints.

    Reading the vocabulary back means it is evaluated once, for storage and for use alike.
    Each save is a new version of the model folder (see :mod:`gapwise.sources.model_store`);
    the parameters are written last and make the version the one readers load.
    """
    from gapwise.sources import corpus as src
    from gapwise.sources import model_store as store

    version = store.next_version(spark, model_dir)
    corpus = src.corpus_scan(spark, corpus_path, text_col)
    tokens = weighted_subjects(corpus, params, text_col)
    vocab = vc.build_vocabulary(tokens, params, weight_col="weight")
    vocab_path = store.version_path(model_dir, "vocabulary", version)
    store.vocab_write(vocab, vocab_path, num_files)
    stored_vocab = spark.read.parquet(vocab_path)
    model = train(corpus, params, text_col, vocab=stored_vocab, tokens=tokens)
    store.hints_write(model.hints, store.version_path(model_dir, "hints", version), num_files)
    store.write_params(
        spark, params, model.vocab_size, store.version_path(model_dir, "params", version)
    )
    model.release()
    return model
