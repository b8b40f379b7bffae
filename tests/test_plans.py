"""Plan shape of the training and scoring jobs: JVM-only operators, pruned scans, bounded
broadcasts and a partial top-k before the context shuffle."""

import os

import pytest

from gapwise.jobs import drafts as draft_jobs
from gapwise.jobs import model as model_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_training_plan(spark, small):
    plan = _plan(model_jobs.model(spark, small).hints)
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan
    assert "ReadSchema: struct<subject:string>" in plan


def test_training_counts_the_corpus_once(spark, small):
    from gapwise.jobs.model import corpus
    from gapwise.plans import training as tr

    hints = tr.train(corpus(spark, small)).hints
    hints.collect()
    plan = _plan(hints).split("Initial Plan")[0]
    lines = plan.splitlines()
    assert len([x for x in lines if "Generate explode" in x and "sequence(1" in x]) == 1
    assert len([x for x in lines if "Exchange hashpartitioning(masked_ngram" in x]) == 2


def test_tokenizer_runs_once_per_row(spark, small):
    from gapwise.jobs import text

    plan = _plan(text.tokenize(spark, small))
    assert not [x for x in plan.splitlines() if "Filter" in x and "regexp_replace" in x]


def test_scoring_plan(spark, small):
    plan = _plan(draft_jobs.suggest_words(spark, small))
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<draft_id:bigint,revision:int,subject:string>" in plan
