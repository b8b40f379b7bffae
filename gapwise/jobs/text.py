"""Jobs over the corpus text: each cleaning step on its own, tokenize, padding and n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.functions import text as tx
from gapwise.operators import tokens as tk
from gapwise.params import DEFAULT
from gapwise.sources.corpus import subject_lines
from gapwise.jobs import reference_sql as rs


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_lines(spark, data_dir, "line_id", "subject")


def text_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("line_id", tx.lowercase("subject").alias("text"))


def text_strip_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    text = tx.strip_placeholder(tx.lowercase("subject"))
    return _lines(spark, data_dir).select("line_id", text.alias("text"))


def text_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    text = tx.scrub(tx.strip_placeholder(tx.lowercase("subject")))
    return _lines(spark, data_dir).select("line_id", text.alias("text"))


def text_detach_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("line_id", tx.clean_text("subject").alias("text"))


def text_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("line_id", tx.tokens_of("subject").alias("tokens"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.tokenize(_lines(spark, data_dir), DEFAULT).select("line_id", "tokens")


def filter_min_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize(spark, data_dir).select(
        "line_id", F.size("tokens").cast("int").alias("n_tokens")
    )


def pad_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.pad_tokens(tokenize(spark, data_dir), DEFAULT).select("line_id", "padded")


def ngram_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.ngram_generate(pad_tokens(spark, data_dir), DEFAULT, "padded", keep=("line_id",))


# Reference SQL (DuckDB) for the text jobs, over the table views.
TEXT_LOWERCASE_SQL = f"SELECT line_id, {rs.lowered_sql('subject')} AS text FROM subject_lines"
TEXT_STRIP_PLACEHOLDER_SQL = f"SELECT line_id, {rs.stripped_sql('subject')} AS text FROM subject_lines"
TEXT_SCRUB_SQL = f"SELECT line_id, {rs.scrubbed_sql('subject')} AS text FROM subject_lines"
TEXT_DETACH_PUNCTUATION_SQL = f"SELECT line_id, {rs.cleaned_sql('subject')} AS text FROM subject_lines"
TEXT_SPLIT_SQL = (
    f"SELECT line_id, CASE WHEN subject IS NULL THEN NULL ELSE {rs.tokens_sql('subject')} END AS tokens "
    "FROM subject_lines"
)
TOKENIZE_SQL = (
    f"SELECT line_id, tokens FROM (SELECT line_id, {rs.tokens_sql('subject')} AS tokens "
    "FROM subject_lines WHERE subject IS NOT NULL) WHERE len(tokens) >= 3"
)
FILTER_MIN_TOKENS_SQL = f"SELECT line_id, len(tokens)::INTEGER AS n_tokens FROM ({TOKENIZE_SQL})"
PAD_TOKENS_SQL = f"SELECT line_id, ['<sos>'] || tokens || ['<eos>'] AS padded FROM ({TOKENIZE_SQL})"
NGRAM_GENERATE_SQL = (
    "SELECT line_id, j::INTEGER AS position, array_to_string(padded[j:j + 2], ' ') AS ngram "
    f"FROM (SELECT line_id, padded, unnest(range(1, len(padded) - 1)) AS j FROM ({PAD_TOKENS_SQL}))"
)
