"""Approximate jobs for corpora too large for exact counting: heavy-hitter tokens, subject
length quantiles per account and count-min n-gram counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.jobs.model import model
from gapwise.operators import grams as ngo
from gapwise.operators import tokens as tk
from gapwise.params import DEFAULT
from gapwise.plans import sketches
from gapwise.sources.corpus import subject_lines

# Tokens making up at least this share of the corpus are heavy hitters.
HEAVY_SHARE = 0.001
QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most 1 / accuracy of each group's rows.
QUANTILE_ACCURACY = 1_000


def approx_heavy_hitter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass over the tokenized rows with a bounded summary per task."""
    rows = tk.tokenize(subject_lines(spark, data_dir, "subject"), DEFAULT)
    tokens = rows.select(F.explode("tokens").alias("token"))
    return sketches.heavy_hitters(tokens, HEAVY_SHARE)


def approx_subject_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = subject_lines(spark, data_dir, "account_id", "subject").where(
        F.col("account_id").isNotNull()
    )
    lengths = tk.tokenize(lines, DEFAULT).select("account_id", F.size("tokens").alias("n_tokens"))
    q = F.percentile_approx("n_tokens", list(QUANTILES), QUANTILE_ACCURACY)
    agg = lengths.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), q.alias("_q")
    )
    return agg.select(
        "account_id",
        "n_rows",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    trained = model(spark, data_dir)
    windows = ngo.mapped_windows(
        trained.tokens, trained.vocab, DEFAULT, keep=("weight",), broadcastable=trained.broadcastable
    )
    occurrences = ngo.with_ngram_strings(windows, DEFAULT)
    return sketches.count_min_estimates(occurrences, "ngram", weight_col="weight").select(
        "ngram", "est_count"
    )
