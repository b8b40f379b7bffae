"""Suggestion reports that grow with the drafts table.

* :func:`start_suggest_stream` scores drafts as they are saved against a fixed stored model,
  appending each epoch's rows under its epoch id and skipping revisions already reported.
* :func:`upsert_latest` keeps one report per draft holding only its latest revision: a
  ``heads`` table records each draft's highest revision seen, so an older revision arriving
  late never replaces a newer one, and merging the same input again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.plans import suggestions as sug
from gapwise.sources import model_store as store
from gapwise.sources import versioned as vt

REPORT_COLS = ("draft_id", "revision", "orig_ngram", "masked_ngram", "orig_word", "hint_words")


class FixedModel:
    """A stored model read once and kept for the whole run."""

    def __init__(self, spark: SparkSession, model_dir: str):
        m = store.load_model(spark, model_dir)
        self.params = m.params
        self.broadcastable = m.broadcastable
        self.vocab = m.vocab.persist(StorageLevel.MEMORY_AND_DISK)
        self.hints = m.hints.persist(StorageLevel.MEMORY_AND_DISK)

    def score(self, drafts: DataFrame) -> DataFrame:
        return sug.suggest_words(
            drafts, self.vocab, self.hints, self.params, broadcastable=self.broadcastable
        ).select(*REPORT_COLS)


def _reported_keys(spark: SparkSession, root: str, below: int) -> DataFrame | None:
    v = vt.latest_version(spark, root, below=below)
    if v is None:
        return None
    return spark.read.parquet(f"{root}/revisions").where(F.col("v") <= v).select("draft_id", "revision")


def suggest_batch(spark: SparkSession, model: FixedModel, batch: DataFrame, root: str, epoch: int) -> None:
    revisions = batch.select("draft_id", "revision").distinct()
    seen = _reported_keys(spark, root, epoch)
    fresh = batch if seen is None else batch.join(seen, ["draft_id", "revision"], "left_anti")
    vt.write_version(model.score(fresh), root, "report", epoch)
    new_revisions = revisions if seen is None else revisions.join(seen, ["draft_id", "revision"], "left_anti")
    vt.write_version(new_revisions, root, "revisions", epoch)
    vt.commit(spark, root, epoch, note="draft suggestions")


def start_suggest_stream(
    spark: SparkSession, stream: DataFrame, model_dir: str, root: str, checkpoint: str
):
    model = FixedModel(spark, model_dir)

    def each(batch: DataFrame, epoch: int) -> None:
        suggest_batch(spark, model, batch.select("draft_id", "revision", "subject"), root, int(epoch))

    return (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def appended_report(spark: SparkSession, root: str) -> DataFrame:
    v = vt.latest_version(spark, root)
    return spark.read.parquet(f"{root}/report").where(F.col("v") <= v).select(*REPORT_COLS)


def upsert_latest(
    spark: SparkSession,
    model: FixedModel,
    drafts: DataFrame,
    root: str,
    id_cols: Sequence[str] = ("draft_id",),
) -> int:
    """Merge a batch of draft revisions into the stored latest-revision report.

    Returns the new version. Drafts whose head does not move keep their stored rows; drafts
    whose head moves get the new revision's rows only (none if it is too short to score).
    """
    prev = vt.latest_version(spark, root)
    version = 0 if prev is None else prev + 1
    incoming = drafts.select(*id_cols, "revision", "subject").dropDuplicates([*id_cols, "revision"])
    inc_heads = incoming.groupBy(*id_cols).agg(F.max("revision").alias("revision"))
    if prev is None:
        old_heads = None
        moved = inc_heads
    else:
        old_heads = vt.read_version(spark, root, "heads", prev)
        cand = inc_heads.join(
            old_heads.withColumnRenamed("revision", "_old"), list(id_cols), "left"
        )
        moved = cand.where(F.col("_old").isNull() | (F.col("revision") > F.col("_old"))).drop("_old")
    moved = moved.persist(StorageLevel.MEMORY_AND_DISK)
    new_rows = model.score(incoming.join(moved, [*id_cols, "revision"], "left_semi"))
    if old_heads is None:
        heads, report = moved, new_rows
    else:
        kept_heads = old_heads.join(moved, list(id_cols), "left_anti")
        heads = kept_heads.unionByName(moved)
        old_report = vt.read_version(spark, root, "report", prev)
        report = old_report.join(moved.select(*id_cols), list(id_cols), "left_anti").unionByName(
            new_rows
        )
    vt.write_version(heads, root, "heads", version)
    vt.write_version(report, root, "report", version)
    vt.commit(spark, root, version, note="latest revision upsert")
    return version


def latest_report(spark: SparkSession, root: str) -> DataFrame:
    v = vt.latest_version(spark, root)
    return vt.read_version(spark, root, "report", v).select(*REPORT_COLS)
