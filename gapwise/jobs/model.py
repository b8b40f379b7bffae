"""Jobs that build the vocabulary and the hint model, and expose each training stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.operators import grams as ngo
from gapwise.operators import scoring as sc
from gapwise.operators import tokens as tk
from gapwise.operators import vocab as vc
from gapwise.params import DEFAULT, ModelParams
from gapwise.plans import corrections
from gapwise.plans import training as tr
from gapwise.sources import model_store as store
from gapwise.sources.corpus import corpus_scan as src_corpus_scan
from gapwise.sources.corpus import subject_lines, table_path
from gapwise.sources.workspace import checkpoint_root, new_work_dir
from gapwise.jobs import reference_sql as rs

# The cap used by the capped-vocabulary job: small enough to bind on real corpora.
TOP_N_CAP = 1_000


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_lines(spark, data_dir, "subject")


def weighted_tokens(spark: SparkSession, data_dir: str, params: ModelParams = DEFAULT) -> DataFrame:
    return tr.weighted_subjects(corpus(spark, data_dir), params)


def model(spark: SparkSession, data_dir: str, params: ModelParams = DEFAULT) -> tr.HintModel:
    return tr.train(corpus(spark, data_dir), params)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vc.token_counts(weighted_tokens(spark, data_dir), weight_col="weight")


def filter_vocab_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return vc.filter_vocab_candidates(token_counts(spark, data_dir), DEFAULT)


def vocab_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    return vc.vocab_top_n(filter_vocab_candidates(spark, data_dir), TOP_N_CAP)


def vocabulary(spark: SparkSession, data_dir: str, params: ModelParams = DEFAULT) -> DataFrame:
    return vc.build_vocabulary(weighted_tokens(spark, data_dir, params), params, weight_col="weight")


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the vocabulary and store it (replacing earlier output); return the stored table."""
    out = new_work_dir(spark, "vocabulary")
    tokens = weighted_tokens(spark, data_dir)
    store.vocab_write(vc.build_vocabulary(tokens, DEFAULT, weight_col="weight"), out)
    tokens.unpersist()
    return spark.read.parquet(out)


def vocab_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return vc.vocab_size(vocabulary(spark, data_dir))


def prediction_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return vc.prediction_vocab(vocabulary(spark, data_dir), DEFAULT)


def oov_replace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept line's tokens as the model sees them; a text that was sent many times is mapped once."""
    lines = subject_lines(spark, data_dir, "line_id", "subject")
    texts = lines.select("subject", F.col("subject").alias("text")).distinct()
    mapped = vc.oov_replace_tokens(tk.tokenize(texts, DEFAULT), vocabulary(spark, data_dir), DEFAULT)
    return lines.join(mapped, F.col("subject") == F.col("text")).select("line_id", "tokens")


def correct_rare_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept line's tokens, misspelt words corrected to the vocabulary word that was probably meant."""
    checkpoint_root(spark)
    lines = subject_lines(spark, data_dir, "line_id", "subject")
    return corrections.correct_rare_tokens(lines, model(spark, data_dir).keep_counts())


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ngo.ngram_counts(model(spark, data_dir).filler, DEFAULT)


def ngram_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    filler = model(spark, data_dir).filler
    return filler.select(ngo.ngram_of("masked_ngram", "word", DEFAULT).alias("ngram"), "masked_ngram")


def ngram_center_word(spark: SparkSession, data_dir: str) -> DataFrame:
    filler = model(spark, data_dir).filler
    return filler.select(ngo.ngram_of("masked_ngram", "word", DEFAULT).alias("ngram"), "word")


def context_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).totals


def attach_context_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    attached = ngo.attach_context_totals(model(spark, data_dir).filler)
    return attached.select(
        ngo.ngram_of("masked_ngram", "word", DEFAULT).alias("ngram"),
        "masked_ngram",
        "word",
        "numerator",
        "denominator",
    )


def smoothed_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.scored_fillers(model(spark, data_dir)).select("masked_ngram", "word", "probability")


def filter_special_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.filter_special_words(smoothed_probability(spark, data_dir), DEFAULT)


def hints_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).ranked.select("masked_ngram", "rank", "word", "probability")


def hint_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.hint_format(model(spark, data_dir).ranked)


def train_hint_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the corpus, store vocabulary and hints, and return the stored hint table."""
    out = new_work_dir(spark, "hint-model")
    tr.train_and_save(spark, table_path(data_dir, "subject_lines"), out, DEFAULT)
    return store.load_model(spark, out).hints


def corpus_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training input: the corpus table read with only its text column."""
    return src_corpus_scan(spark, table_path(data_dir, "subject_lines"))


def vocab_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the vocabulary as a single file (replacing earlier output) and read it back."""
    out = new_work_dir(spark, "vocabulary")
    store.vocab_write(vocabulary(spark, data_dir), out, num_files=1)
    return spark.read.parquet(out)


def hints_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hint table (replacing earlier output) and read it back."""
    out = new_work_dir(spark, "hints")
    store.hints_write(model(spark, data_dir).hints, out)
    return store.hints_read(spark, out)


def vocab_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of a stored vocabulary, as scoring loads them."""
    out = new_work_dir(spark, "vocabulary")
    store.vocab_write(vocabulary(spark, data_dir), out)
    return store.vocab_read(spark, out)


def hints_read(spark: SparkSession, data_dir: str) -> DataFrame:
    model_dir = train_model_dir(spark, data_dir)
    v = store.latest_version(spark, model_dir)
    return store.hints_read(spark, store.version_path(model_dir, "hints", v))


def hint_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked, formatted hints joined per context, best first."""
    return sc.hint_concat(sc.hint_format(model(spark, data_dir).ranked))


def train_model_dir(spark: SparkSession, data_dir: str, params: ModelParams = DEFAULT) -> str:
    """Train and store a model for scoring jobs; returns its folder."""
    out = new_work_dir(spark, "hint-model")
    tr.train_and_save(spark, table_path(data_dir, "subject_lines"), out, params)
    return out


# Reference SQL (DuckDB) for the vocabulary and training stages.
TOKEN_COUNTS_SQL = rs.with_model("SELECT token, count FROM tok_counts")
FILTER_VOCAB_CANDIDATES_SQL = rs.with_model("SELECT token, count FROM candidates")
VOCAB_TOP_N_SQL = rs.with_model(
    "SELECT token, count FROM (SELECT *, row_number() OVER (ORDER BY count DESC, token) AS rn "
    f"FROM candidates) WHERE rn <= {TOP_N_CAP}"
)
BUILD_VOCABULARY_SQL = rs.with_model("SELECT token, count FROM vocab")
VOCAB_SIZE_SQL = rs.with_model("SELECT count(*)::BIGINT AS vocab_size FROM vocab")
PREDICTION_VOCAB_SQL = rs.with_model(
    "SELECT token FROM vocab UNION SELECT unnest(['<sos>', '<eos>', '.', '?', '!', '$']) AS token"
)
OOV_REPLACE_TOKENS_SQL = rs.with_model(
    "SELECT k.line_id, list(m.m ORDER BY m.i) AS tokens FROM mapped m JOIN kept k ON k.rid = m.rid "
    "GROUP BY m.rid, k.line_id"
)
NGRAM_COUNTS_SQL = rs.with_model("SELECT ngram, numerator AS count FROM filler")
NGRAM_MASK_SQL = rs.with_model("SELECT ngram, masked_ngram FROM filler")
NGRAM_CENTER_WORD_SQL = rs.with_model("SELECT ngram, word FROM filler")
CONTEXT_TOTALS_SQL = rs.with_model("SELECT masked_ngram, denominator FROM totals")
ATTACH_CONTEXT_TOTALS_SQL = rs.with_model(
    "SELECT ngram, masked_ngram, word, numerator, denominator FROM scored"
)
SMOOTHED_PROBABILITY_SQL = rs.with_model("SELECT masked_ngram, word, probability FROM scored")
FILTER_SPECIAL_WORDS_SQL = rs.with_model(
    "SELECT masked_ngram, word, probability FROM scored WHERE word NOT IN ('<unk>', '<sos>', '<eos>')"
)
HINTS_TOP_K_SQL = rs.with_model(
    "SELECT masked_ngram, rank::INTEGER AS rank, word, probability FROM ranked"
)
HINT_FORMAT_SQL = rs.with_model(
    f"SELECT masked_ngram, rank::INTEGER AS rank, word || ':' || ({rs.java_double_sql('probability')}) AS hint "
    "FROM ranked"
)
TRAIN_HINT_MODEL_SQL = rs.with_model("SELECT masked_ngram, hint_words FROM hints")
CORPUS_SCAN_SQL = "SELECT subject FROM subject_lines"
VOCAB_WRITE_SQL = BUILD_VOCABULARY_SQL
HINTS_WRITE_SQL = TRAIN_HINT_MODEL_SQL
VOCAB_READ_SQL = rs.with_model("SELECT token FROM vocab")
HINTS_READ_SQL = TRAIN_HINT_MODEL_SQL
HINT_CONCAT_SQL = TRAIN_HINT_MODEL_SQL
CORRECT_RARE_TOKENS_SQL = rs.with_model(
    """, near AS (
  SELECT t, token, count, levenshtein(t, token) AS d
  FROM (SELECT DISTINCT t FROM pos WHERE regexp_full_match(t, '[a-zA-Z]+') AND t NOT IN (SELECT token FROM vocab)), vocab
  WHERE regexp_full_match(token, '[a-zA-Z]+') AND abs(length(t) - length(token)) <= 2
),
nearest AS (SELECT * FROM near WHERE d <= 2 AND 2 * d < length(t) QUALIFY d = min(d) OVER (PARTITION BY t)),
places AS (SELECT pos.rid, i, t, p[i] || ' # ' || p[i + 2] AS gap FROM pos JOIN padded USING (rid)),
fixed AS (
  SELECT rid, i, token FROM places JOIN nearest USING (t) LEFT JOIN filler ON masked_ngram = gap AND word = token
  QUALIFY row_number() OVER (PARTITION BY rid, i ORDER BY coalesce(numerator, 0) DESC, nearest.count DESC, token) = 1
)
SELECT line_id, list(coalesce(f.token, pos.t) ORDER BY pos.i) AS tokens, count(f.token)::INTEGER AS n_corrected
FROM pos JOIN kept USING (rid) LEFT JOIN fixed f ON f.rid = pos.rid AND f.i = pos.i GROUP BY pos.rid, line_id"""
)
