"""Training and scoring on small hand-made corpora with known answers."""

import pytest
from pyspark.sql import functions as F

from gapwise.operators import vocab as vc
from gapwise.params import ModelParams
from gapwise.plans import suggestions as sug
from gapwise.plans import training as tr
from gapwise.sources import model_store as store

# Made-up subject lines and drafts for these tests.
CORPUS = (
    ["Check your account today"] * 6
    + ["Check your balance today"] * 5
    + ["Check your statement today"] * 2
    + ["Save $ now!"] * 5
    + ["Hi there"] * 7
)

EXPECTED_HINTS = {
    "<sos> # <unk>": "save:0.46153846153846156",
    "<sos> # your": "check:0.6666666666666666",
    "<unk> # !": "now:0.46153846153846156",
    "<unk> # <eos>": "today:0.3",
    "account # <eos>": "today:0.5",
    "balance # <eos>": "today:0.46153846153846156",
    "check # <unk>": "your:0.3",
    "check # account": "your:0.5",
    "check # balance": "your:0.46153846153846156",
    "now # <eos>": "!:0.46153846153846156",
    "your # today": "account:0.3333333333333333, balance:0.2857142857142857",
}

DRAFTS = [
    (1, 1, "Check your invoice today"),
    (2, 1, "Save $ now!"),
    (3, 1, "{{dynamic}} now!"),
    (4, 1, "go go go go"),
    (5, 1, "Hi there"),
    (6, 1, "Important messages regarding your checking account"),
    (6, 1, "Important messages regarding your checking account"),
    (7, 1, None),
]

EXPECTED_REPORT = [
    (1, "<sos> check your", "<sos> # your", "check", "check:0.6666666666666666"),
    (1, "check your invoice", "check # <unk>", "your", "your:0.3"),
    (1, "your invoice today", "your # today", "invoice", "account:0.3333333333333333, balance:0.2857142857142857"),
    (1, "invoice today <eos>", "<unk> # <eos>", "today", "today:0.3"),
    (2, "<sos> save $", "<sos> # $", "save", "n/a"),
    (2, "save $ now", "save # now", "$", "n/a"),
    (2, "$ now !", "$ # !", "now", "n/a"),
    (2, "now ! <eos>", "now # <eos>", "!", "!:0.46153846153846156"),
    (3, "<sos>  now", "<sos> now", "", "n/a"),
    (3, " now !", "<unk> # !", "", "now:0.46153846153846156"),
    (3, "now ! <eos>", "now # <eos>", "!", "!:0.46153846153846156"),
    (4, "<sos> go go", "<sos> # <unk>", "go", "save:0.46153846153846156"),
    (4, "go go go", "<unk> # <unk>", "go", "n/a"),
    (4, "go go <eos>", "<unk> # <eos>", "go", "today:0.3"),
    (6, "<sos> important messages", "<sos> # <unk>", "important", "save:0.46153846153846156"),
    (6, "important messages regarding", "<unk> # <unk>", "messages", "n/a"),
    (6, "messages regarding your", "<unk> # your", "regarding", "n/a"),
    (6, "regarding your checking", "<unk> # <unk>", "your", "n/a"),
    (6, "your checking account", "your # account", "checking", "n/a"),
    (6, "checking account <eos>", "<unk> # <eos>", "account", "today:0.3"),
]


@pytest.fixture(scope="module")
def corpus(spark):
    # A null subject is dropped instead of failing.
    return spark.createDataFrame([(s,) for s in CORPUS + [None]], "subject string")


@pytest.fixture(scope="module")
def model(corpus):
    return tr.train(corpus)


def _hints(model):
    return {r["masked_ngram"]: r["hint_words"] for r in model.hints.collect()}


def test_vocabulary(model):
    vocab = sorted((r["token"], r["count"]) for r in model.vocab.collect())
    assert model.vocab_size == 8
    assert vocab == sorted([("check", 13), ("today", 13), ("your", 13), ("account", 6),
                            ("!", 5), ("balance", 5), ("now", 5), ("save", 5)])


def test_hint_table(model):
    assert _hints(model) == EXPECTED_HINTS


def test_laws(model):
    # Numerators of a context sum to its denominator; no hint is a marker.
    joined = model.filler.groupBy("masked_ngram").agg(F.sum("numerator").alias("s")).join(
        model.totals, "masked_ngram"
    )
    assert joined.where(F.col("s") != F.col("denominator")).count() == 0
    assert model.ranked.where(F.col("word").isin("<unk>", "<sos>", "<eos>")).count() == 0
    # With defaults the n-gram counts sum to the number of tokens.
    assert model.filler.agg(F.sum("numerator")).first()[0] == 72


def test_suggestions(spark, model):
    drafts = spark.createDataFrame(DRAFTS, "draft_id long, revision int, subject string")
    report = sug.suggest_words(drafts, model.vocab, model.hints)
    got = sorted(
        (r["draft_id"], r["orig_ngram"], r["masked_ngram"], r["orig_word"], r["hint_words"])
        for r in report.collect()
    )
    assert got == sorted(EXPECTED_REPORT)


def test_scoring_one_by_one_equals_table(spark, model):
    drafts = spark.createDataFrame(DRAFTS, "draft_id long, revision int, subject string")
    whole = {tuple(r) for r in sug.suggest_words(drafts, model.vocab, model.hints).collect()}
    single = set()
    for row in DRAFTS:
        one = spark.createDataFrame([row], "draft_id long, revision int, subject string")
        single |= {tuple(r) for r in sug.suggest_words(one, model.vocab, model.hints).collect()}
    assert whole == single


@pytest.mark.parametrize(
    "change, vocab_size, context, expected",
    [
        ({"max_vocab_size": 5}, 5, "your # today", [("account", 7, 18)]),
        ({"min_term_freq": 2}, 9, "your # today", [("account", 7, 22), ("balance", 6, 22), ("statement", 3, 22)]),
        ({"min_tokens": 2}, 10, "<sos> # there", [("hi", 8, 17)]),
        ({"k": 0.0}, 8, "your # today", [("account", 6, 13), ("balance", 5, 13)]),
        ({"num_hints": 1}, 8, "your # today", [("account", 7, 21)]),
        ({"n": 2}, 8, "your #", [("account", 7, 21), ("balance", 6, 21)]),
        ({"n": 7, "mask_index": 2}, 8, "your # today", []),
        ({"mask_index": 1}, 8, "# check your", []),
        ({"mask_index": 3, "num_start": 2}, 8, "<sos> <sos> #", [("check", 14, 26), ("save", 6, 26)]),
        ({"mask_index": 3, "num_start": 2}, 8, "account today #", []),
    ],
)
def test_parameters(corpus, change, vocab_size, context, expected):
    model = tr.train(corpus, ModelParams(**change))
    assert model.vocab_size == vocab_size
    rows = model.ranked.where(F.col("masked_ngram") == context).orderBy("rank").collect()
    assert [r["word"] for r in rows] == [w for w, _, _ in expected]
    for r, (_, num, den) in zip(rows, expected):
        assert r["probability"] == pytest.approx(num / den, rel=1e-12)
    if change == {"n": 7, "mask_index": 2}:
        assert model.hints.count() == 0


def test_ties_broken_by_word(spark):
    # Made-up corpus: seven fillers with equal counts.
    rows = [(f"pick {x} now",) for x in "abcdefg" for _ in range(5)]
    model = tr.train(spark.createDataFrame(rows, "subject string"))
    assert model.vocab_size == 9
    assert _hints(model)["pick # now"] == ", ".join(f"{x}:{6 / 44!r}" for x in "abcde")


def test_vocabulary_cap_threshold(spark):
    counts = spark.createDataFrame(
        [("a", 9), ("b", 7), ("c", 7), ("d", 7), ("e", 5), ("f", 5)], "token string, count long"
    )
    got = sorted(r["token"] for r in vc.vocab_top_n(counts, 3).collect())
    assert got == ["a", "b", "c"]
    assert sorted(r["token"] for r in vc.vocab_top_n(counts, 10).collect()) == list("abcdef")
    vocab, v = vc.capped_vocabulary(counts, 5)
    assert v == 5 and sorted(r["token"] for r in vocab.collect()) == list("abcde")


def test_grouped_training_matches_separate(spark):
    # Made-up rows in two named groups and a null group.
    rows = [("x", s) for s in CORPUS] + [(None, "pick a now")] * 5 + [("y", "pick b now")] * 6
    df = spark.createDataFrame(rows, "grp string, subject string")
    grouped = tr.train(df, group_cols=("grp",)).hints
    for g in ("x", "y", None):
        part = df.where(F.col("grp").eqNullSafe(F.lit(g))).select("subject")
        alone = {tuple(r) for r in tr.train(part).hints.collect()}
        mine = {
            (r["masked_ngram"], r["hint_words"])
            for r in grouped.where(F.col("grp").eqNullSafe(F.lit(g))).collect()
        }
        assert mine == alone


def test_save_and_load_round_trip(spark, corpus, scratch_dir):
    path = f"{scratch_dir}/corpus"
    corpus.write.parquet(path)
    out = f"{scratch_dir}/model"
    tr.train_and_save(spark, path, out)
    tr.train_and_save(spark, path, out, num_files=1)  # a rerun supersedes earlier output
    assert store.latest_version(spark, out) == 1
    loaded = store.load_model(spark, out)
    assert loaded.vocab_size == 8 and loaded.params == ModelParams()
    assert {r["masked_ngram"]: r["hint_words"] for r in loaded.hints.collect()} == EXPECTED_HINTS
    assert loaded.hints.rdd.getNumPartitions() == 1


def test_texts_travel_with_one_token_of_their_row(spark, monkeypatch):
    # Made-up rows: texts that are null or repeated, and tokens that are none, null or repeated.
    made = [("a b a", 1, ["a", "b", "a"]), ("a b a", 1, ["a", "b", "a"]), (None, None, ["b", "a", None]), ("", 2, []), ("x", 3, None)]
    tokens = spark.createDataFrame(made, "text string, weight int, tokens array<string>")
    vocab = spark.createDataFrame([("a", 5)], "token string, count long")
    looked_up, lookup = [], vc.map_to_vocab

    def noted(df, *args, **options):
        looked_up.append(df)
        return lookup(df, *args, **options)

    monkeypatch.setattr(vc, "map_to_vocab", noted)
    found = [tuple(r) for r in vc.oov_replace_tokens(tokens, vocab).select("text", "weight", "tokens").collect()]
    u = "<unk>"
    expected = [("a b a", 1, ["a", u, "a"])] * 2 + [(None, None, [u, "a", None]), ("", 2, []), ("x", 3, [])]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert looked_up[0].count() == 11
    assert looked_up[0].where("text is not null").count() == 4
