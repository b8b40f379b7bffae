"""Vocabulary operators: token counts, candidate filter, the frequency cap, V and OOV mapping.

The vocabulary is capped (``max_vocab_size``), which bounds every lookup table built from it;
lookups are broadcast only while that bound is below ``broadcast_vocab_rows`` and fall back to
shuffle joins above it, or when one vocabulary is kept per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwise.params import DEFAULT, ModelParams

# A vocabulary token is made only of ASCII letters and sentence punctuation.
VOCAB_TOKEN_PATTERN = r"^[a-zA-Z.?!]+$"


def token_counts(
    tokens_df: DataFrame,
    tokens_col: str = "tokens",
    weight_col: str | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Occurrences of every token; ``weight_col`` counts a row that many times."""
    weight = F.col(weight_col) if weight_col else F.lit(1)
    exploded = tokens_df.select(
        *group_cols, F.explode(tokens_col).alias("token"), weight.cast("long").alias("w")
    )
    return exploded.groupBy(*group_cols, "token").agg(F.sum("w").alias("count"))


def filter_vocab_candidates(counts: DataFrame, params: ModelParams = DEFAULT) -> DataFrame:
    """Tokens wholly of letters and ``. ? !`` seen at least ``min_term_freq`` times."""
    return counts.where(
        F.col("token").rlike(VOCAB_TOKEN_PATTERN) & (F.col("count") >= params.min_term_freq)
    )


def vocab_top_n(
    candidates: DataFrame, cap: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the ``cap`` most frequent tokens (per group), ties by ascending token.

    Without groups the cut is found from a histogram of counts, so no task ever sorts the
    whole candidate list: tokens above the threshold count are kept as they are and only the
    tied tokens at the threshold are ordered. Per group, groups under the cap are not ranked.
    """
    if group_cols:
        largest = candidates.groupBy(*group_cols).count().agg(F.max("count")).first()[0]
        if largest is None or largest <= cap:
            return candidates
        order = Window.partitionBy(*group_cols).orderBy(F.desc("count"), F.asc("token"))
        return (
            candidates.withColumn("_rn", F.row_number().over(order))
            .where(F.col("_rn") <= cap)
            .drop("_rn")
        )
    total = candidates.count()
    if total <= cap:
        return candidates
    hist = candidates.groupBy("count").agg(F.count("*").alias("n_tokens"))
    running = Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        hist.withColumn("through", F.sum("n_tokens").over(running))
        .where(F.col("through") >= cap)
        .orderBy(F.desc("count"))
        .select("count", (F.lit(cap) - F.col("through") + F.col("n_tokens")).alias("take"))
        .first()
    )
    threshold, take = int(cut["count"]), int(cut["take"])
    above = candidates.where(F.col("count") > threshold)
    at = candidates.where(F.col("count") == threshold).orderBy("token").limit(take)
    return above.unionByName(at)


def capped_vocabulary(candidates: DataFrame, cap: int) -> tuple[DataFrame, int]:
    """The capped vocabulary and V, with a single count when the cap does not bind."""
    total = candidates.count()
    if total <= cap:
        return candidates, total
    return vocab_top_n(candidates, cap), cap


def build_vocabulary(
    tokens_df: DataFrame,
    params: ModelParams = DEFAULT,
    tokens_col: str = "tokens",
    weight_col: str | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Token counts, candidate filter and cap: ``(group..., token, count)``."""
    counts = token_counts(tokens_df, tokens_col, weight_col, group_cols)
    return vocab_top_n(filter_vocab_candidates(counts, params), params.max_vocab_size, group_cols)


def vocab_size(vocab: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """V: the number of vocabulary tokens (per group)."""
    return vocab.groupBy(*group_cols).agg(F.count_distinct("token").cast("long").alias("vocab_size"))


def prediction_vocab(vocab: DataFrame, params: ModelParams = DEFAULT) -> DataFrame:
    """Vocabulary tokens plus the markers and punctuation kept as themselves when scoring."""
    spark = vocab.sparkSession
    extra = spark.createDataFrame([(t,) for t in params.prediction_extras], "token string")
    return vocab.select("token").unionByName(extra).distinct()


def _lookup_side(vocab_tokens: DataFrame, params: ModelParams, broadcastable: bool) -> DataFrame:
    return F.broadcast(vocab_tokens) if broadcastable else vocab_tokens


def map_to_vocab(
    df: DataFrame,
    columns: Sequence[str],
    vocab_tokens: DataFrame,
    params: ModelParams = DEFAULT,
    *,
    broadcastable: bool = True,
    group_cols: Sequence[str] = (),
    keep_null: bool = True,
    as_of: str | None = None,
) -> DataFrame:
    """Replace each named column's value by ``unk`` unless it is in ``vocab_tokens``.

    One left join per column against the same lookup table; a broadcast hash join when the
    table's size is bounded, otherwise a shuffle join (the only choice when the vocabulary is
    kept per group, which is joined on the group columns too). Null stays null. ``as_of`` names
    a column of ``df``: a token then counts only where its ``since`` isn't above that column.
    """
    hit_value = F.col("since") if as_of else F.lit(True)
    side = vocab_tokens.select(*group_cols, "token", hit_value.alias("_hit"))
    side = _lookup_side(side, params, broadcastable and not group_cols)
    out = df
    for i, c in enumerate(columns):
        hit = f"__vh{i}"
        right = side.select(
            *[F.col(g).alias(f"__vg{i}_{g}") for g in group_cols],
            F.col("token").alias(f"__vt{i}"),
            F.col("_hit").alias(hit),
        )
        cond = out[c] == right[f"__vt{i}"]
        for g in group_cols:
            cond = cond & (out[g].eqNullSafe(right[f"__vg{i}_{g}"]))
        out = out.join(right, cond, "left")
        known = F.col(hit) <= F.col(as_of) if as_of else F.col(hit)
        mapped: Column = F.when(known, F.col(c)).otherwise(F.lit(params.unk))
        if keep_null:
            mapped = F.when(F.col(c).isNull(), F.lit(None).cast("string")).otherwise(mapped)
        out = out.withColumn(c, mapped).drop(f"__vt{i}", hit, *[f"__vg{i}_{g}" for g in group_cols])
    return out


def oov_replace_tokens(
    tokens_df: DataFrame,
    vocab: DataFrame,
    params: ModelParams = DEFAULT,
    tokens_col: str = "tokens",
    *,
    broadcastable: bool = True,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Map tokens outside the vocabulary to ``unk``, keeping order and length.

    Tokens are exploded with their position, looked up, and regrouped by a per-row id that
    carries the row's other columns; the regroup is keyed by a unique id so it cannot skew.
    With ``group_cols`` each row is looked up in its own group's vocabulary. Empty arrays
    stay empty.
    """
    others = [c for c in tokens_df.columns if c != tokens_col]
    exploded = tokens_df.withColumn("_row", F.monotonically_increasing_id()).select(
        "_row", *others, F.posexplode_outer(tokens_col).alias("_pos", "_tok")
    )
    # A row's other columns travel with its first token only, so that its text isn't held once for each token.
    once = [c for c in others if c not in group_cols]
    exploded = exploded.withColumns({c: F.when(F.coalesce("_pos", F.lit(0)) == 0, F.col(c)) for c in once})
    mapped = map_to_vocab(
        exploded, ["_tok"], vocab, params, broadcastable=broadcastable, group_cols=group_cols
    )
    pairs = F.array_sort(
        F.filter(F.collect_list(F.struct("_pos", "_tok")), lambda p: p["_pos"].isNotNull())
    )
    return mapped.groupBy("_row").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in others],
        F.transform(pairs, lambda p: p["_tok"]).alias(tokens_col),
    ).drop("_row")
