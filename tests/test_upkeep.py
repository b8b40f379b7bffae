"""Models that change: lines taken out again, and drafts scored with the model of their day."""

import os
import random

import pytest
from pyspark.sql import functions as F

from gapwise.functions.grams import utc_day
from gapwise.jobs import drafts as draft_jobs
from gapwise.plans import suggestions as sug
from gapwise.plans import training as tr
from gapwise.sources import corpus


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def lines(spark):
    # Made-up subject lines of three accounts and of none.
    texts = ["your order is ready", "your parcel is ready", "your order is late", "win a prize now"]
    made = [(k % 4 or None, texts[k % 3 if k % 4 else 3]) for k in range(80)]
    return spark.createDataFrame([*made, (1, None)], "account_id long, subject string")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_drafts_get_the_model_of_their_day(spark, data_root, name):
    data_dir = os.path.join(data_root, name)
    report = draft_jobs.suggest_with_daily_model(spark, data_dir).cache()
    sent = corpus.subject_lines(spark, data_dir, "subject", "ingested_at")
    dated = corpus.draft_subjects(spark, data_dir).withColumn("day", utc_day(F.col("created_at"))).cache()
    days = [r[0] for r in dated.select("day").distinct().orderBy("day").collect()]
    for day in (days[0], days[len(days) // 5], days[len(days) // 2], days[-1]):
        model = tr.train(sent.where(utc_day(F.col("ingested_at")) < F.lit(day)))
        own = dated.where(F.col("day") == F.lit(day))
        expected = sug.suggest_words(own, model.vocab, model.hints)
        found = report.join(own.select("draft_id", "revision").distinct(), ["draft_id", "revision"]).select(*expected.columns)
        assert rows(found) == rows(expected)
        model.release()
    assert report.select("draft_id", "revision", "orig_ngram").distinct().count() == report.count()
