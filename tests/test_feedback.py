"""Jobs on writers' picks and on samples, checked against plain Python."""

import os
from collections import Counter

from gapwise.jobs import drafts, evaluation, model


def test_reranked_hints_follow_picks(spark, scratch_dir):
    data_dir = scratch_dir
    # Made up for this test: "big" is the likelier word, but writers prefer "hot", then "new".
    tables = {
        "subject_lines": ([("get big sale",)] * 7 + [("get hot sale",)] * 6 + [("get new sale",)] * 5, "subject string"),
        "draft_subjects": ([(1, 1, "Get big sale"), (2, 1, "get odd sale")], "draft_id long, revision int, subject string"),
        "word_picks": (
            [(1, 1, "get big sale", " HOT"), (2, 1, "get odd sale", "hot"), (2, 1, "get odd sale", "new")]
            + [(2, 1, "get odd sale", None), (2, 1, "get odd sale", "unseen"), (3, 1, "get big sale", "big")],
            "draft_id long, revision int, orig_ngram string, picked_word string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    hints = {r.masked_ngram: r.hint_words.split(", ") for r in model.train_hint_model(spark, data_dir).collect()}
    context = {
        (r.draft_id, r.revision, r.orig_ngram): r.masked_ngram for r in drafts.suggest_words(spark, data_dir).collect()
    }
    picked = Counter()
    for r in spark.read.parquet(f"{data_dir}/word_picks.parquet").collect():
        if r.picked_word is not None:
            picked[context.get((r.draft_id, r.revision, r.orig_ngram)), r.picked_word.strip().lower()] += 1
    rows = evaluation.learn_hint_reranker(spark, data_dir).collect()
    assert {r.masked_ngram for r in rows} == set(hints)
    for r in rows:
        old = hints[r.masked_ngram]
        times = {h: picked[r.masked_ngram, h.split(":")[0]] for h in old}
        new = sorted(old, key=lambda h: -times[h])
        assert (r.hint_words.split(", "), r.n_picks, r.changed) == (new, sum(times.values()), new != old)
    assert [h.split(":")[0] for r in rows if r.changed for h in r.hint_words.split(", ")] == ["hot", "new", "big"]
