"""Incremental jobs: batch splits, restarts and out-of-order merges give the batch result."""

import pytest
from pyspark.sql import functions as F
from gapwise.streaming import reports, wording_changes
from gapwise.plans import training as training


def _ts(day, hour=12):
    from datetime import datetime, timezone

    return datetime(2026, 1, day, hour, tzinfo=timezone.utc)


# Made-up subject lines over three sending days; line 5 is ingested late.
LINES = [
    (1, "Check your account today", _ts(1), _ts(1, 13)),
    (2, "Check your balance today", _ts(1), _ts(2, 1)),
    (2, "Check your balance today", _ts(1), _ts(2, 1)),
    (3, "Save $ now!", _ts(2), _ts(2, 14)),
    (4, "Hi there", _ts(2), _ts(2, 15)),
    (5, "Check your account today", _ts(1), _ts(9)),
    (6, None, _ts(3), _ts(3, 13)),
    (7, "{{dynamic}} now!", _ts(3), _ts(4, 1)),
] + [(10 + i, "Check your account today", _ts(3), _ts(3, 18)) for i in range(6)]
SCHEMA = "line_id long, subject string, sent_at timestamp, ingested_at timestamp"


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def _write_batches(lines, folder, n_batches):
    with_part = lines.withColumn("_b", F.col("line_id") % n_batches)
    for b in range(n_batches):
        with_part.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/batch={b}")


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def _hints(df):
    return {(r["masked_ngram"], r["hint_words"]) for r in df.collect()}


def test_changed_wording_is_found_in_any_order_of_arrival(spark, scratch_dir):
    # Made-up lines: from the 41st day on "sale" stands in half of them instead of a tenth.
    rows = spark.range(90 * 40).select(
        "id",
        F.timestamp_seconds(F.lit(1767225600) + F.col("id") / 40 * 86400).alias("sent_at"),
        F.when(F.col("id") % F.when(F.col("id") < 1600, 10).otherwise(2) == 0, "the sale is on").otherwise("the news is out")
        .alias("subject"),
    ).withColumn("ingested_at", F.col("sent_at"))
    straggler = F.col("id") % 7 == 3
    splits = {
        "whole": [F.lit(True)],
        "by time": [F.col("id") < 1700, F.col("id") >= 1700],
        "out of order": [~straggler, straggler],
    }
    found = {}
    for name, batches in splits.items():
        root = f"{scratch_dir}/{name}"
        for epoch, part in enumerate(batches):
            wording_changes.process_batch(spark, rows.where(part), root, epoch)
        # A batch that is replayed after a stop changes nothing.
        wording_changes.process_batch(spark, rows.where(batches[-1]), root, len(batches) - 1)
        assert wording_changes.reported(spark, root).where("token = 'sale'").count() == 1
        found[name] = sorted(map(tuple, wording_changes.at_end_of_input(spark, root).collect()))
    sale = next(r for r in found["whole"] if r[0] == "sale")
    assert str(sale[1]) in ("2026-02-10", "2026-02-11") and sale[2] == "rise" and 0.09 < sale[3] < 0.15
    assert found["whole"] == found["by time"] == found["out of order"]


def _unix_day(day):
    return int(_ts(day).timestamp()) // 86400


def test_upsert_keeps_latest_revision_in_any_order(spark, scratch_dir):
    corpus = spark.createDataFrame([(s,) for s in ["Check your account today"] * 6], "subject string")
    model_dir = f"{scratch_dir}/model"
    corpus.write.parquet(f"{scratch_dir}/corpus")
    training.train_and_save(spark, f"{scratch_dir}/corpus", model_dir)
    model = reports.FixedModel(spark, model_dir)
    # Made-up draft revisions: draft 2's latest revision is too short to score.
    drafts = spark.createDataFrame(
        [(1, 1, "check your account"), (1, 2, "check your account today"),
         (2, 1, "check your account"), (2, 2, "hi")],
        "draft_id long, revision int, subject string",
    )
    newest_first = f"{scratch_dir}/a"
    reports.upsert_latest(spark, model, drafts.where("revision = 2"), newest_first)
    reports.upsert_latest(spark, model, drafts.where("revision = 1"), newest_first)
    reports.upsert_latest(spark, model, drafts.where("revision = 1"), newest_first)
    oldest_first = f"{scratch_dir}/b"
    reports.upsert_latest(spark, model, drafts.where("revision = 1"), oldest_first)
    reports.upsert_latest(spark, model, drafts.where("revision = 2"), oldest_first)
    a = {tuple(r) for r in reports.latest_report(spark, newest_first).collect()}
    b = {tuple(r) for r in reports.latest_report(spark, oldest_first).collect()}
    assert a == b
    assert {(r[0], r[1]) for r in a} == {(1, 2)}


def test_stream_scoring_skips_reported_revisions(spark, scratch_dir):
    corpus = spark.createDataFrame([(s,) for s in ["Check your account today"] * 6], "subject string")
    corpus.write.parquet(f"{scratch_dir}/corpus")
    training.train_and_save(spark, f"{scratch_dir}/corpus", f"{scratch_dir}/model")
    schema = "draft_id long, revision int, subject string"
    # Made-up drafts; revision (1, 1) is saved again in the second file.
    first = spark.createDataFrame([(1, 1, "check your account today"), (2, 1, "hi")], schema)
    second = spark.createDataFrame([(1, 1, "check your account today"), (1, 2, "your account today")], schema)
    first.coalesce(1).write.parquet(f"{scratch_dir}/in/a")
    second.coalesce(1).write.parquet(f"{scratch_dir}/in/b")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in/*")
    root = f"{scratch_dir}/tables"
    reports.start_suggest_stream(spark, stream, f"{scratch_dir}/model", root, f"{scratch_dir}/ckpt").awaitTermination()
    rows = reports.appended_report(spark, root).collect()
    keys = [(r["draft_id"], r["revision"], r["orig_ngram"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert {(d, v) for d, v, _ in keys} == {(1, 1), (1, 2)}
