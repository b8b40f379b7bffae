"""Jobs that judge the model: word and subject fit, best alternatives, agreement with writers'
picks, hit rate on later sends, the choice of K, and a pick-aware re-ranking of hints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwise.functions import text as tx
from gapwise.functions.grams import utc_instant
from gapwise.jobs.drafts import drafts, suggest_words
from gapwise.jobs.model import model
from gapwise.operators import grams as ngo
from gapwise.operators import scoring as sc
from gapwise.params import DEFAULT
from gapwise.plans import context_weights as cw
from gapwise.plans import fit as ft
from gapwise.plans import position_bias as pb
from gapwise.plans import training as tr
from gapwise.sources.corpus import hint_lists, subject_lines, word_picks
from gapwise.jobs import reference_sql as rs

# Sends before this instant (UTC) train; later sends are held out.
HOLDOUT_START = "2026-05-01"
# Smoothing constants compared by the tuning job.
K_GRID = (0.01, 0.1, 0.5, 1.0, 2.0)


def word_fit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    fits = ft.word_fit(drafts(spark, data_dir), model(spark, data_dir))
    return fits.select("draft_id", "revision", "orig_ngram", "word", "fit")


def subject_fit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.subject_fit(ft.word_fit(drafts(spark, data_dir), model(spark, data_dir)))


def top_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    report = suggest_words(spark, data_dir).where(F.col("hint_words") != "n/a")
    others = F.filter(sc.hint_pairs(F.col("hint_words")), lambda h: h["word"] != F.col("orig_word"))
    best = report.withColumn("_best", F.get(others, 0)).where(F.col("_best").isNotNull())
    return best.select(
        "draft_id",
        "revision",
        "orig_ngram",
        "orig_word",
        F.col("_best.word").alias("alternative"),
        F.col("_best.probability").alias("probability"),
    )


def _evaluated_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picks with a chosen word that match a report row with hints; adds the hit rank (0 = miss)."""
    report = suggest_words(spark, data_dir).where(F.col("hint_words") != "n/a")
    picks = word_picks(spark, data_dir, "draft_id", "revision", "orig_ngram", "picked_word").where(
        F.col("picked_word").isNotNull()
    )
    joined = picks.join(report, ["draft_id", "revision", "orig_ngram"])
    picked = F.lower(tx.trim_space(F.col("picked_word")))
    return joined.withColumns(
        {
            "picked": picked,
            "hit_rank": F.array_position(sc.hint_words_list(F.col("hint_words")), picked).cast("int"),
        }
    )


def hint_hit_rate_on_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    evaluated = _evaluated_picks(spark, data_dir)
    n = F.count(F.lit(1)).cast("long")
    hits = F.count(F.when(F.col("hit_rank") > 0, 1)).cast("long")
    return evaluated.agg(
        n.alias("n_evaluated"),
        hits.alias("n_hits"),
        F.try_divide(hits.cast("double"), n.cast("double")).alias("hit_rate"),
        F.avg(F.when(F.col("hit_rank") > 0, 1.0 / F.col("hit_rank")).otherwise(0.0)).alias("mrr"),
    )


def learn_hint_reranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank each context's hints by how often writers picked them, then by model rank.

    Picks are counted per context and word over every evaluated pick (matched n-gram with
    hints and a chosen word). Each stored hint keeps its probability; contexts nobody picked
    in keep their order. Columns: masked_ngram, hint_words (re-ranked, stored format),
    n_picks (picks in that context that chose one of its hints), changed.
    """
    evaluated = _evaluated_picks(spark, data_dir).where(F.col("hit_rank") > 0)
    pick_counts = evaluated.groupBy("masked_ngram", F.col("picked").alias("word")).agg(
        F.count(F.lit(1)).cast("long").alias("n_picked")
    )
    hints = model(spark, data_dir).ranked.select("masked_ngram", "rank", "word", "probability")
    joined = hints.join(pick_counts, ["masked_ngram", "word"], "left").withColumn(
        "n_picked", F.coalesce(F.col("n_picked"), F.lit(0))
    )
    order = Window.partitionBy("masked_ngram").orderBy(F.desc("n_picked"), F.asc("rank"))
    reranked = joined.withColumn("new_rank", F.row_number().over(order))
    ordered = F.array_sort(
        F.collect_list(F.struct("new_rank", sc.hint_text(F.col("word"), F.col("probability")).alias("h"), "rank"))
    )
    return reranked.groupBy("masked_ngram").agg(
        F.array_join(F.transform(ordered, lambda e: e["h"]), ", ").alias("hint_words"),
        F.sum("n_picked").cast("long").alias("n_picks"),
        F.exists(ordered, lambda e: e["new_rank"] != e["rank"]).alias("changed"),
    )


def _split_by_time(spark: SparkSession, data_dir: str):
    lines = subject_lines(spark, data_dir, "sent_at", "subject")
    start = utc_instant(HOLDOUT_START)
    return (
        lines.where(F.col("sent_at") < start).select("subject"),
        lines.where(F.col("sent_at") >= start).select("subject"),
    )


def _held_out_counts(held: DataFrame, trained: tr.HintModel) -> DataFrame:
    """Occurrences of held-out n-grams under the training vocabulary: (masked_ngram, word, numerator)."""
    p = trained.params
    tokens = tr.weighted_subjects(held, p)
    windows = ngo.mapped_windows(tokens, trained.vocab, p, keep=("weight",), broadcastable=trained.broadcastable)
    return ngo.filler_counts(windows, p, weight_col="weight")


def holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    train_rows, held = _split_by_time(spark, data_dir)
    trained = tr.train(train_rows, DEFAULT).keep_counts()
    occ = _held_out_counts(held, trained).where(F.col("word") != DEFAULT.unk)
    with_hints = trained.hints.select("masked_ngram", F.lit(True).alias("_has"))
    hits = trained.ranked.select("masked_ngram", "word", F.lit(True).alias("_hit"))
    joined = occ.join(with_hints, "masked_ngram", "left").join(hits, ["masked_ngram", "word"], "left")
    n_pos = F.coalesce(F.sum("numerator"), F.lit(0)).cast("long")
    n_hits = F.coalesce(F.sum(F.when(F.col("_hit"), F.col("numerator"))), F.lit(0)).cast("long")
    return joined.agg(
        n_pos.alias("n_positions"),
        F.coalesce(F.sum(F.when(F.col("_has"), F.col("numerator"))), F.lit(0)).cast("long").alias("n_with_hints"),
        n_hits.alias("n_hits"),
        F.try_divide(n_hits.cast("double"), n_pos.cast("double")).alias("hit_rate"),
    )


def tune_smoothing_k(spark: SparkSession, data_dir: str) -> DataFrame:
    train_rows, held = _split_by_time(spark, data_dir)
    trained = tr.train(train_rows, DEFAULT).keep_counts()
    occ = _held_out_counts(held, trained).withColumnRenamed("numerator", "n_occ")
    counts = trained.filler.select("masked_ngram", "word", F.col("numerator").alias("c"))
    joined = occ.join(counts, ["masked_ngram", "word"], "left").join(
        trained.totals.withColumnRenamed("denominator", "t"), "masked_ngram", "left"
    )
    c = F.coalesce(F.col("c"), F.lit(0)).cast("double")
    t = F.coalesce(F.col("t"), F.lit(0)).cast("double")
    v = float(trained.vocab_size)
    sums = joined.agg(
        F.sum("n_occ").cast("double").alias("n"),
        *[
            F.sum(F.col("n_occ") * F.log((c + F.lit(k)) / (t + F.lit(k * v)))).alias(f"s{i}")
            for i, k in enumerate(K_GRID)
        ],
    )
    stacked = ", ".join(f"cast({k!r} as double), s{i}" for i, k in enumerate(K_GRID))
    per_k = sums.selectExpr("n", f"stack({len(K_GRID)}, {stacked}) as (k, s)").select(
        "k", F.try_divide(F.col("s"), F.col("n")).alias("mean_log_prob")
    )
    best = Window.orderBy(F.desc_nulls_last("mean_log_prob"), F.asc("k"))
    return per_k.withColumn("chosen", F.row_number().over(best) == 1)


def learn_context_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far to trust the exact context, each neighbour alone and plain frequency, learned from later sends."""
    train_rows, held = _split_by_time(spark, data_dir)
    trained = tr.train(train_rows, DEFAULT).keep_counts()
    # Without training occurrences there is nothing to weigh.
    rows = cw.estimated(_held_out_counts(held, trained), trained.filler, trained.vocab_size)
    found = None if trained.filler.isEmpty() else cw.fit(rows)
    trained.release()
    weights = [] if found is None else [
        (name, float(w), found[1]) for name, w in zip(cw.ESTIMATES, found[0], strict=True)
    ]
    return spark.createDataFrame(weights, "estimate string, weight double, mean_log_prob double")


def hint_position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each place of a hint list is read, and how much each word appeals in its gap."""
    return pb.position_bias(hint_lists(spark, data_dir, "list_id", "masked_ngram", "hints", "picked_word"))


# Reference SQL (DuckDB) for the evaluation jobs.
_FIT_ROWS = (
    "SELECT r.draft_id, r.revision, r.orig_ngram, r.m[2] AS word, "
    "(coalesce(f.numerator, 0)::DOUBLE + 1.0) / (coalesce(t.denominator, 0)::DOUBLE + (SELECT v FROM vsize)::DOUBLE) AS fit "
    "FROM report r LEFT JOIN filler f ON f.ngram = r.replaced_ngram "
    "LEFT JOIN totals t ON t.masked_ngram = r.masked_ngram "
    "WHERE len(r.m) = 3 AND split_part(r.masked_ngram, ' ', 2) = '#'"
)
WORD_FIT_SCORES_SQL = rs.with_report(_FIT_ROWS)
SUBJECT_FIT_SCORE_SQL = rs.with_report(
    "SELECT draft_id, revision, count(*)::BIGINT AS n_scored, avg(ln(fit)) AS mean_log_fit, min(fit) AS min_fit "
    f"FROM ({_FIT_ROWS}) GROUP BY draft_id, revision"
)
TOP_ALTERNATIVES_SQL = rs.with_report(
    "SELECT draft_id, revision, orig_ngram, orig_word, split_part(h, ':', 1) AS alternative, "
    "split_part(h, ':', 2)::DOUBLE AS probability FROM ("
    "SELECT *, list_filter(string_split(hint_words, ', '), lambda x: split_part(x, ':', 1) <> orig_word)[1] AS h "
    "FROM report WHERE hint_words <> 'n/a') WHERE h IS NOT NULL"
)
HINT_HIT_RATE_ON_PICKS_SQL = rs.with_report(
    "SELECT count(*)::BIGINT AS n_evaluated, count(*) FILTER (WHERE pos > 0)::BIGINT AS n_hits, "
    "CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE pos > 0))::DOUBLE / count(*) END AS hit_rate, "
    "avg(CASE WHEN pos > 0 THEN 1.0 / pos ELSE 0.0 END) AS mrr FROM ("
    "SELECT list_position(list_transform(string_split(r.hint_words, ', '), lambda x: split_part(x, ':', 1)), "
    "lower(trim(p.picked_word))) AS pos FROM word_picks p JOIN report r ON r.draft_id = p.draft_id "
    "AND r.revision = p.revision AND r.orig_ngram = p.orig_ngram "
    "WHERE p.picked_word IS NOT NULL AND r.hint_words <> 'n/a')"
)
HOLDOUT_HIT_RATE_SQL = (
    "WITH "
    + rs.model_ctes(where=rs.utc_before("sent_at", HOLDOUT_START))
    + rs.held_out_ctes("NOT " + rs.utc_before("sent_at", HOLDOUT_START))
    + "\nSELECT count(*)::BIGINT AS n_positions, "
    "count(*) FILTER (WHERE h.masked_ngram IS NOT NULL)::BIGINT AS n_with_hints, "
    "count(*) FILTER (WHERE r.word IS NOT NULL)::BIGINT AS n_hits, "
    "(count(*) FILTER (WHERE r.word IS NOT NULL))::DOUBLE / count(*) AS hit_rate "
    "FROM hgrams o LEFT JOIN hints h ON h.masked_ngram = o.masked_ngram "
    "LEFT JOIN ranked r ON r.masked_ngram = o.masked_ngram AND r.word = o.word WHERE o.word <> '<unk>'"
)
TUNE_SMOOTHING_K_SQL = (
    "WITH "
    + rs.model_ctes(where=rs.utc_before("sent_at", HOLDOUT_START))
    + rs.held_out_ctes("NOT " + rs.utc_before("sent_at", HOLDOUT_START))
    + ",\nper_k AS (SELECT k, avg(ln((coalesce(f.numerator, 0)::DOUBLE + k) / "
    "(coalesce(t.denominator, 0)::DOUBLE + k * (SELECT v FROM vsize)::DOUBLE))) AS mean_log_prob "
    "FROM hgrams o LEFT JOIN filler f ON f.ngram = o.ngram LEFT JOIN totals t ON t.masked_ngram = o.masked_ngram, "
    "(SELECT unnest([0.01, 0.1, 0.5, 1.0, 2.0]::DOUBLE[]) AS k) ks GROUP BY k)\n"
    "SELECT k, mean_log_prob, row_number() OVER (ORDER BY mean_log_prob DESC, k) = 1 AS chosen FROM per_k"
)
