"""Jobs without reference SQL, checked against brute force or their stated error bounds."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gapwise.jobs import approximate, model as model_jobs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def true_token_counts(spark, small):
    return {r["token"]: r["count"] for r in model_jobs.token_counts(spark, small).collect()}


def test_heavy_hitters_bounds(spark, small, true_token_counts):
    n = sum(true_token_counts.values())
    got = {r["token"]: r["est_count"] for r in approximate.approx_heavy_hitter_tokens(spark, small).collect()}
    for token, count in true_token_counts.items():
        if count >= 0.001 * n:
            assert token in got
        if count < 0.0005 * n:
            assert token not in got
    for token, est in got.items():
        assert abs(est - true_token_counts[token]) <= 0.0005 * n


def test_count_min_bounds(spark, small):
    exact = {r["ngram"]: r["count"] for r in model_jobs.ngram_counts(spark, small).collect()}
    n = sum(exact.values())
    est = {r["ngram"]: r["est_count"] for r in approximate.approx_ngram_counts(spark, small).collect()}
    assert set(est) == set(exact)
    assert all(exact[k] <= v <= exact[k] + 0.0001 * n for k, v in est.items())


def test_length_quantiles_bounds(spark, small):
    got = {r["account_id"]: r for r in approximate.approx_subject_length_quantiles(spark, small).collect()}
    lines = spark.read.parquet(f"{small}/subject_lines.parquet").where(F.col("account_id").isNotNull())
    from gapwise.operators import tokens as tk

    lengths = tk.tokenize(lines.select("account_id", "subject")).select("account_id", F.size("tokens").alias("n"))
    per_account = {}
    for r in lengths.collect():
        per_account.setdefault(r["account_id"], []).append(r["n"])
    assert set(got) == set(per_account)
    for acc, values in per_account.items():
        row = got[acc]
        assert row["n_rows"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * len(values)
            assert sum(x < v for x in values) <= (q + 0.01) * len(values)
