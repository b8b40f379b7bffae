"""Corpus analysis jobs: hot keys, context statistics, out-of-vocabulary tokens, breakdowns by
account and month, vocabulary drift and comparisons between a quarter and the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwise.functions.grams import utc_instant, utc_month
from gapwise.jobs.model import corpus, model, token_counts, vocabulary
from gapwise.operators import grams as ngo
from gapwise.operators import scoring as sc
from gapwise.operators import vocab as vc
from gapwise.params import DEFAULT
from gapwise.plans import keyed
from gapwise.plans import substitutes as sb
from gapwise.plans import training as tr
from gapwise.plans import word_vectors as wv
from gapwise.sources.corpus import accounts, subject_lines
from gapwise.sources.workspace import checkpoint_root
from gapwise.jobs import reference_sql as rs

# The first quarter of sends ends here (UTC).
QUARTER_END = "2026-04-01"
TOP_ROWS = 100


def _ranked_top(df: DataFrame, order, n: int = TOP_ROWS) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``; the limit is the report size."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def hot_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = model(spark, data_dir).totals
    top = _ranked_top(totals, [F.desc("denominator"), F.asc("masked_ngram")])
    return top.select("rank", "masked_ngram", "denominator")


def word_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words most interchangeable with each word, judged by the gaps that both can fill."""
    return sb.substitutes(sc.filter_special_words(model(spark, data_dir).filler))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vector of 50 numbers for each word; words used in similar gaps lie close together."""
    checkpoint_root(spark)
    return wv.word_vectors(sc.filter_special_words(model(spark, data_dir).keep_counts().filler))


def context_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    filler = model(spark, data_dir).filler
    unk = DEFAULT.unk
    return filler.groupBy("masked_ngram").agg(
        F.sum("numerator").cast("long").alias("denominator"),
        F.count(F.lit(1)).cast("long").alias("n_fillers"),
        F.count(F.when(~F.col("word").isin(*DEFAULT.markers), 1)).cast("long").alias("n_candidates"),
        (
            F.coalesce(F.sum(F.when(F.col("word") == unk, F.col("numerator"))), F.lit(0)).cast("double")
            / F.sum("numerator").cast("double")
        ).alias("unk_share"),
    )


def top_oov_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = token_counts(spark, data_dir)
    vocab = vocabulary(spark, data_dir).select("token")
    # The capped vocabulary is broadcast only while its cap is within the broadcast bound.
    if DEFAULT.max_vocab_size <= DEFAULT.broadcast_vocab_rows:
        vocab = F.broadcast(vocab)
    oov = counts.join(vocab, "token", "left_anti")
    top = _ranked_top(oov, [F.desc("count"), F.asc("token")])
    return top.select("rank", "token", "count")


def oov_rate_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = subject_lines(spark, data_dir, "account_id", "subject")
    tokens = tr.weighted_subjects(lines, DEFAULT, group_cols=("account_id",))
    # Summed over accounts, the same weighted rows give the global vocabulary.
    vocab = vc.build_vocabulary(tokens, DEFAULT, weight_col="weight")
    rates = keyed.oov_by_key(tokens, vocab, ["account_id"], DEFAULT)
    acc = accounts(spark, data_dir, "account_id", "industry")
    return rates.join(acc, "account_id", "left").select(
        "account_id",
        "industry",
        "n_tokens",
        "n_oov",
        (F.col("n_oov").cast("double") / F.col("n_tokens").cast("double")).alias("oov_rate"),
    )


def ngram_counts_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = subject_lines(spark, data_dir, "account_id", "subject")
    counts = keyed.keyed_counts(lines, ["account_id"], DEFAULT)
    filler = counts.filler.where(F.col("account_id").isNotNull())
    return ngo.ngram_counts(filler, DEFAULT, ["account_id"])


def ngram_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = subject_lines(spark, data_dir, "sent_at", "subject").select(
        utc_month(F.col("sent_at")).alias("month"), "subject"
    )
    counts = keyed.keyed_counts(lines, ["month"], DEFAULT)
    return ngo.ngram_counts(counts.filler, DEFAULT, ["month"])


def vocabulary_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = subject_lines(spark, data_dir, "sent_at", "subject").select(
        utc_month(F.col("sent_at")).alias("month"), "subject"
    )
    tokens = tr.weighted_subjects(lines, DEFAULT, group_cols=("month",))
    vocab = vc.build_vocabulary(tokens, DEFAULT, weight_col="weight", group_cols=("month",))
    cur = vocab.select("month", "token", F.lit(True).alias("in_cur"))
    prev = vocab.select(
        F.add_months("month", 1).alias("month"), "token", F.lit(True).alias("in_prev")
    )
    months = lines.select("month").distinct()
    both = cur.join(prev, ["month", "token"], "full_outer").join(months, "month", "left_semi")
    changes = both.groupBy("month").agg(
        F.count(F.when(F.col("in_cur"), 1)).cast("long").alias("vocab_size"),
        F.count(F.when(F.col("in_cur") & F.col("in_prev").isNull(), 1)).cast("long").alias("entering"),
        F.count(F.when(F.col("in_prev") & F.col("in_cur").isNull(), 1)).cast("long").alias("leaving"),
    )
    # A month with sends but an empty vocabulary still gets a row.
    return months.join(changes, "month", "left").select(
        "month",
        F.coalesce("vocab_size", F.lit(0)).cast("long").alias("vocab_size"),
        F.coalesce("entering", F.lit(0)).cast("long").alias("entering"),
        F.coalesce("leaving", F.lit(0)).cast("long").alias("leaving"),
    )


def _first_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = subject_lines(spark, data_dir, "sent_at", "subject")
    return lines.where(F.col("sent_at") < utc_instant(QUARTER_END)).select("subject")


def compare_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    before = vc.build_vocabulary(
        tr.weighted_subjects(_first_quarter(spark, data_dir), DEFAULT), DEFAULT, weight_col="weight"
    ).select("token", F.col("count").alias("count_before"))
    after = vocabulary(spark, data_dir).select("token", F.col("count").alias("count_after"))
    return before.join(after, "token", "full_outer").select(
        "token",
        F.when(F.col("count_before").isNull(), "added")
        .when(F.col("count_after").isNull(), "removed")
        .otherwise("kept")
        .alias("status"),
        "count_before",
        "count_after",
    )


def _word_lists(ranked: DataFrame, name: str) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct("rank", "word")))
    return ranked.groupBy("masked_ngram").agg(F.transform(ordered, lambda e: e["word"]).alias(name))


def compare_hint_models(spark: SparkSession, data_dir: str) -> DataFrame:
    before = _word_lists(tr.train(_first_quarter(spark, data_dir), DEFAULT).ranked, "words_before")
    after = _word_lists(tr.train(corpus(spark, data_dir), DEFAULT).ranked, "words_after")
    joined = before.join(after, "masked_ngram", "full_outer")
    return joined.where(
        F.col("words_before").isNull()
        | F.col("words_after").isNull()
        | (F.col("words_before") != F.col("words_after"))
    ).select(
        "masked_ngram",
        F.when(F.col("words_before").isNull(), "added")
        .when(F.col("words_after").isNull(), "removed")
        .otherwise("changed")
        .alias("status"),
        "words_before",
        "words_after",
    )


def vocab_size_by_min_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = token_counts(spark, data_dir).where(F.col("token").rlike(vc.VOCAB_TOKEN_PATTERN))
    thresholds = range(1, 11)
    sizes = counts.agg(
        *[F.count(F.when(F.col("count") >= m, 1)).alias(f"m{m}") for m in thresholds]
    )
    cap = DEFAULT.max_vocab_size
    stacked = ", ".join(f"{m}, m{m}" for m in thresholds)
    return sizes.selectExpr(f"stack({len(thresholds)}, {stacked}) as (min_term_freq, vocab_size)").select(
        F.col("min_term_freq").cast("int"),
        F.least(F.col("vocab_size"), F.lit(cap)).cast("long").alias("vocab_size"),
    )


# Reference SQL (DuckDB) for the analysis jobs.
_BOTH_PERIODS = (
    "(SELECT 'before' AS part, * FROM subject_lines WHERE "
    + rs.utc_before("sent_at", QUARTER_END)
    + " UNION ALL SELECT 'after' AS part, * FROM subject_lines)"
)
HOT_CONTEXTS_SQL = rs.with_model(
    "SELECT rank::INTEGER AS rank, masked_ngram, denominator FROM (SELECT *, row_number() OVER "
    "(ORDER BY denominator DESC, masked_ngram) AS rank FROM totals) WHERE rank <= 100"
)
CONTEXT_STATS_SQL = rs.with_model(
    "SELECT masked_ngram, sum(numerator)::BIGINT AS denominator, count(*)::BIGINT AS n_fillers, "
    "count(*) FILTER (WHERE word NOT IN ('<unk>', '<sos>', '<eos>'))::BIGINT AS n_candidates, "
    "coalesce(sum(numerator) FILTER (WHERE word = '<unk>'), 0)::DOUBLE / sum(numerator)::DOUBLE AS unk_share "
    "FROM filler GROUP BY masked_ngram"
)
TOP_OOV_TOKENS_SQL = rs.with_model(
    "SELECT rank::INTEGER AS rank, token, count FROM (SELECT *, row_number() OVER (ORDER BY count DESC, token) "
    "AS rank FROM tok_counts WHERE token NOT IN (SELECT token FROM vocab)) WHERE rank <= 100"
)
OOV_RATE_BY_ACCOUNT_SQL = rs.with_model(
    "SELECT p.account_id, a.industry, p.n_tokens, p.n_oov, p.n_oov::DOUBLE / p.n_tokens::DOUBLE AS oov_rate "
    "FROM (SELECT k.account_id, count(*)::BIGINT AS n_tokens, count(*) FILTER (WHERE v.token IS NULL)::BIGINT AS n_oov "
    "FROM pos JOIN kept k ON k.rid = pos.rid LEFT JOIN vocab v ON v.token = pos.t GROUP BY k.account_id) p "
    "LEFT JOIN accounts a ON a.account_id = p.account_id"
)
NGRAM_COUNTS_BY_ACCOUNT_SQL = rs.with_model(
    "SELECT k.account_id, q0 || ' ' || q1 || ' ' || q2 AS ngram, count(*)::BIGINT AS count "
    "FROM grams JOIN kept k ON k.rid = grams.rid WHERE k.account_id IS NOT NULL GROUP BY ALL"
)
NGRAM_COUNTS_BY_MONTH_SQL = rs.with_model(
    "SELECT date_trunc('month', k.sent_utc)::DATE AS month, q0 || ' ' || q1 || ' ' || q2 AS ngram, "
    "count(*)::BIGINT AS count FROM grams JOIN kept k ON k.rid = grams.rid GROUP BY ALL"
)
VOCABULARY_DRIFT_BY_MONTH_SQL = rs.with_model(
    "SELECT m.g AS month, "
    "(SELECT count(*) FROM vocab c WHERE c.g = m.g)::BIGINT AS vocab_size, "
    "(SELECT count(*) FROM vocab c WHERE c.g = m.g AND c.token NOT IN "
    "(SELECT token FROM vocab p WHERE p.g = m.g - INTERVAL 1 MONTH))::BIGINT AS entering, "
    "(SELECT count(*) FROM vocab p WHERE p.g = m.g - INTERVAL 1 MONTH AND p.token NOT IN "
    "(SELECT token FROM vocab c WHERE c.g = m.g))::BIGINT AS leaving "
    "FROM (SELECT DISTINCT date_trunc('month', sent_at AT TIME ZONE 'UTC')::DATE AS g FROM subject_lines) m",
    key="date_trunc('month', sent_at AT TIME ZONE 'UTC')::DATE",
)
COMPARE_VOCABULARIES_SQL = rs.with_model(
    "SELECT coalesce(b.token, a.token) AS token, CASE WHEN b.token IS NULL THEN 'added' "
    "WHEN a.token IS NULL THEN 'removed' ELSE 'kept' END AS status, b.count AS count_before, a.count AS count_after "
    "FROM (SELECT * FROM vocab WHERE g = 'before') b FULL OUTER JOIN (SELECT * FROM vocab WHERE g = 'after') a "
    "ON a.token = b.token",
    key="part",
    table=_BOTH_PERIODS,
)
COMPARE_HINT_MODELS_SQL = rs.with_model(
    "SELECT coalesce(b.masked_ngram, a.masked_ngram) AS masked_ngram, CASE WHEN b.w IS NULL THEN 'added' "
    "WHEN a.w IS NULL THEN 'removed' ELSE 'changed' END AS status, b.w AS words_before, a.w AS words_after "
    "FROM (SELECT masked_ngram, list(word ORDER BY rank) AS w FROM ranked WHERE g = 'before' GROUP BY 1) b "
    "FULL OUTER JOIN (SELECT masked_ngram, list(word ORDER BY rank) AS w FROM ranked WHERE g = 'after' GROUP BY 1) a "
    "ON a.masked_ngram = b.masked_ngram WHERE b.w IS NULL OR a.w IS NULL OR a.w <> b.w",
    key="part",
    table=_BOTH_PERIODS,
)
VOCAB_SIZE_BY_MIN_FREQ_SQL = rs.with_model(
    "SELECT m::INTEGER AS min_term_freq, least((SELECT count(*) FROM tok_counts WHERE "
    "regexp_full_match(token, '[a-zA-Z.?!]+') AND count >= m), 1000000)::BIGINT AS vocab_size "
    "FROM range(1, 11) r(m)"
)
WORD_SUBSTITUTES_SQL = rs.with_model(
    """, fills AS (SELECT masked_ngram, word FROM filler WHERE word NOT IN ('<unk>', '<sos>', '<eos>')),
sizes AS (SELECT word, count(*) AS n FROM fills GROUP BY word),
shared AS (
  SELECT a.word, b.word AS substitute, count(*) AS n FROM fills a JOIN fills b USING (masked_ngram)
  WHERE a.word <> b.word GROUP BY a.word, b.word
),
alike AS (
  SELECT shared.word, substitute, shared.n::DOUBLE / (x.n + y.n - shared.n) AS similarity
  FROM shared JOIN sizes x ON x.word = shared.word JOIN sizes y ON y.word = substitute
)
SELECT word, rank::INTEGER AS rank, substitute, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY similarity DESC, substitute) AS rank FROM alike
) WHERE rank <= 10"""
)
