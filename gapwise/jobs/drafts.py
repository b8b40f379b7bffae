"""Jobs that score the drafts table against a model trained on the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.functions.grams import utc_day
from gapwise.jobs.model import build_vocabulary, model, train_model_dir
from gapwise.jobs.variants import BIGRAM_HINTS_SQL, bigram_hints
from gapwise.operators import suggest as sg
from gapwise.plans import daily_models as dm
from gapwise.plans import phrases as ph
from gapwise.plans import suggestions as sug
from gapwise.sources import model_store as store
from gapwise.sources.corpus import draft_subjects, subject_lines
from gapwise.sources.workspace import new_work_dir
from gapwise.streaming import counts_store as cs
from gapwise.jobs import reference_sql as rs


def drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    return draft_subjects(spark, data_dir, "draft_id", "revision", "subject")


def _mapped(spark: SparkSession, data_dir: str):
    model = store.load_model(spark, train_model_dir(spark, data_dir))
    mapped = sug.mapped_draft_grams(
        drafts(spark, data_dir), model.vocab, model.params, broadcastable=model.broadcastable
    )
    return model, mapped


def oov_replace_ngram(spark: SparkSession, data_dir: str) -> DataFrame:
    mapped = sug.mapped_draft_grams(drafts(spark, data_dir), build_vocabulary(spark, data_dir))
    return mapped.select("draft_id", "revision", "orig_ngram", "orig_word", "replaced_ngram")


def hint_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    model, mapped = _mapped(spark, data_dir)
    return sg.hint_lookup(mapped, model.hints).select(
        "draft_id", "revision", "orig_ngram", "masked_ngram", "hint_words"
    )


def hint_coverage_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per writing account: how many distinct draft n-grams were scored and what share found
    stored hints, to see whose wording the model serves poorly.

    Columns: account_id, n_grams, n_with_hints, coverage (a double). A revision's account is
    taken from its own rows (copies agree).
    """
    report = suggest_words(spark, data_dir)
    owners = draft_subjects(spark, data_dir, "draft_id", "revision", "account_id").dropDuplicates(
        ["draft_id", "revision"]
    )
    joined = report.join(owners, ["draft_id", "revision"])
    hit = F.count(F.when(F.col("hint_words") != "n/a", 1)).cast("long")
    n = F.count(F.lit(1)).cast("long")
    return joined.groupBy("account_id").agg(
        n.alias("n_grams"),
        hit.alias("n_with_hints"),
        (hit.cast("double") / n.cast("double")).alias("coverage"),
    )


def subject_distinct_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each draft revision's distinct padded trigrams, before any mapping."""
    return sg.subject_distinct_trigrams(drafts(spark, data_dir))


def hint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report columns with 'n/a' for contexts without hints (the scoring output)."""
    model, mapped = _mapped(spark, data_dir)
    return sg.hint_report(sg.hint_lookup(mapped, model.hints))


def suggest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the model, read it back, and score every draft revision."""
    model_dir = train_model_dir(spark, data_dir)
    return sug.suggest_with_stored_model(spark, drafts(spark, data_dir), model_dir)


def hint_backoff_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hints for every draft n-gram, from the word before the gap where its context has none."""
    return sug.back_off(suggest_words(spark, data_dir), bigram_hints(spark, data_dir))


def suggest_with_daily_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each draft with the model as it stood when the draft was saved, from all lines ingested before that day."""
    day = F.unix_date(utc_day(F.col("ingested_at"))).alias("day_id")
    counts = cs.batch_counts(subject_lines(spark, data_dir, "subject", "ingested_at").select("subject", day), key_cols=("day_id",))
    path = new_work_dir(spark, "daily-counts")
    counts.write.parquet(path)
    rows = draft_subjects(spark, data_dir, "draft_id", "revision", "subject", "created_at")
    dated = rows.withColumn("day_id", F.unix_date(utc_day(F.col("created_at"))))
    return dm.suggest_with_daily_model(dated, spark.read.parquet(path))


def suggest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every run of two or three words of a draft, phrases that stood between the same neighbours."""
    trained = model(spark, data_dir)
    index = ph.phrase_index(trained.tokens, trained.vocab, trained.params, broadcastable=trained.broadcastable)
    spans = ph.draft_spans(drafts(spark, data_dir), trained.params)
    return ph.suggest_phrases(spans, index, trained.vocab, trained.params, broadcastable=trained.broadcastable)


# Reference SQL (DuckDB) for scoring drafts.
OOV_REPLACE_NGRAM_SQL = rs.with_report(
    "SELECT draft_id, revision, orig_ngram, orig_word, replaced_ngram FROM dmapped"
)
HINT_LOOKUP_SQL = rs.with_report(
    "SELECT draft_id, revision, orig_ngram, masked_ngram, raw_hints AS hint_words FROM report"
)
SUGGEST_WORDS_SQL = rs.with_report(
    "SELECT draft_id, revision, orig_ngram, masked_ngram, orig_word, hint_words FROM report"
)
HINT_COVERAGE_BY_ACCOUNT_SQL = rs.with_report(
    "SELECT o.account_id, count(*)::BIGINT AS n_grams, count(*) FILTER (WHERE r.hint_words <> 'n/a')::BIGINT "
    "AS n_with_hints, (count(*) FILTER (WHERE r.hint_words <> 'n/a'))::DOUBLE / count(*) AS coverage "
    "FROM report r JOIN (SELECT DISTINCT draft_id, revision, account_id FROM draft_subjects) o "
    "ON o.draft_id = r.draft_id AND o.revision = r.revision GROUP BY o.account_id"
)
SUBJECT_DISTINCT_TRIGRAMS_SQL = rs.with_report("SELECT draft_id, revision, orig_ngram FROM dgrams")
HINT_REPORT_SQL = SUGGEST_WORDS_SQL
HINT_BACKOFF_LOOKUP_SQL = rs.with_report(
    "SELECT r.draft_id, r.revision, r.orig_ngram, r.masked_ngram, r.orig_word, "
    "CASE WHEN r.hint_words <> 'n/a' THEN r.hint_words ELSE coalesce(b.hint_words, 'n/a') END AS hint_words, "
    "CASE WHEN r.hint_words <> 'n/a' THEN 'exact' WHEN b.hint_words IS NOT NULL THEN 'backoff' ELSE 'none' END "
    f"AS source FROM report r LEFT JOIN ({BIGRAM_HINTS_SQL}) b ON len(string_split(r.masked_ngram, ' ')) = 3 "
    "AND split_part(r.masked_ngram, ' ', 2) = '#' AND b.masked_ngram = split_part(r.masked_ngram, ' ', 1) || ' #'"
)
SUGGEST_PHRASES_SQL = rs.with_report(
    """, runs AS (
  SELECT p[j] AS l, p[j + n + 1] AS r, p[j + 1:j + n] AS w
  FROM (SELECT p, n, unnest(range(1, len(p) - n)) AS j FROM padded, (SELECT unnest([2, 3]) AS n))
),
phrases AS (
  SELECT l, r, array_to_string(w, ' ') AS phrase, count(*)::BIGINT AS count FROM runs
  WHERE NOT list_has_any(w, ['<unk>', '<sos>', '<eos>']) GROUP BY l, r, w
),
spans AS (
  SELECT DISTINCT draft_id, revision, p[j] AS before, array_to_string(p[j + 1:j + n], ' ') AS original, p[j + n + 1] AS after
  FROM (SELECT *, unnest(range(1, len(p) - n)) AS j FROM dpad, (SELECT unnest([2, 3]) AS n))
)
SELECT draft_id, revision, before, original, after, rank::INTEGER AS rank, phrase, count FROM (
  SELECT s.*, phrase, count, row_number() OVER (PARTITION BY draft_id, revision, before, original, after ORDER BY count DESC, phrase) AS rank
  FROM spans s JOIN phrases f ON phrase <> original
    AND l = CASE WHEN before IN (SELECT token FROM pred) THEN before ELSE '<unk>' END
    AND r = CASE WHEN after IN (SELECT token FROM pred) THEN after ELSE '<unk>' END
) WHERE rank <= 5"""
)
