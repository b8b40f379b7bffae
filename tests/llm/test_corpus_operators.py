"""The corpus operators on small made-up rows, against brute force, round trips or planted cases.

All texts here are invented for the tests, the insults and broken pages among them.
"""

import time
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapwise.llm import (
    html_text,
    language_mix,
    near_duplicates,
    nearest,
    packing,
    quality_rules,
    sharding,
    source_mixing,
    token_counts,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, row string, size int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR is not set")

R = random.Random(5)
WORDS = ["".join(R.choices("abcdefghijklmnoprstu", k=R.randint(2, 8))) for _ in range(600)] + ["the", "and", "of"] * 20


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ODD = [None, "", "  \n\t ", "one", "é ß İ 日本語 😀", "a" * 3000, "x y " * 2000, "don't <|endoftext|> STOP!!"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a text with many copies, a repeated id, and columns named like the operators' own."""
    texts = ODD + [prose(60, k) for k in range(40)] + [prose(50, 1000)] * 30
    rows = [(k, t, "en", None if k % 7 == 0 else f"s{k % 3}", "r", k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[20]], DOCS).repartition(3).cache()


def ascii_words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def test_quality_measures_match_brute_force(docs):
    for r in quality_rules.judge(docs).collect():
        words = ascii_words(r["row"]["text"])
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        assert (r["n_words"], r["n_repeat_words"]) == (len(words), len(covered))
        assert r["word_chars"] == sum(map(len, words))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r["kept"] and r["base_failed"])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() >= 60


def test_mix_reaches_targets(docs):
    taken = source_mixing.copies(source_mixing.sized(docs)).collect()
    assert len(taken) == docs.count()
    assert all(0 <= r["copies"] <= 2 for r in taken)
    # Sources in order with their weights; what exceeds twice a size is shared anew.
    sizes = Counter()
    for r in docs.collect():
        sizes[r["source"]] += len(ascii_words(r["text"]))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    found = {round(r["target"], 6) for r in taken}
    assert found == {round(float(t), 6) for t in target.values()}
    mixed = source_mixing.mix(docs)
    assert mixed.columns == docs.columns


def test_shards_are_even_and_gapless(docs):
    rows = sharding.shard(sharding.keyed(docs)).collect()
    assert len(rows) == docs.count()
    by_shard, by_text = {}, {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
        by_text.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert all(len(s) == 1 for s in by_text.values())


@needs_tokenizer
def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in token_counts.count_tokens(docs, TOKENIZER).collect():
        text = texts[r["doc_id"]]
        assert r["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert r["n_bytes"] == len(text.encode())


@needs_tokenizer
def test_packed_pieces_rebuild_every_document(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    unique = docs.dropDuplicates(["doc_id"])
    texts = {r["doc_id"]: r["text"] or "" for r in unique.collect()}
    pieces = packing.pack(unique, TOKENIZER, length=64).collect()
    rebuilt, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert p["start"] == len(rebuilt.setdefault(p["doc_id"], [])) and p["length"] == len(ids)
        rebuilt[p["doc_id"]] += ids
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for doc_id, text in texts.items():
        assert rebuilt[doc_id] == [*library.encode(text, add_special_tokens=False).ids, packing.END_TOKEN]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(sum(n for _, n in s) < 64 for s in sequences.values()) <= 1


def test_neighbours_share_a_sequence():
    a, b = np.arange(10, 40), np.arange(50, 80)
    docs = [np.append(a, 1), np.append(b, 1), np.append(a[::-1], 1), np.append(b[::-1], 1)]
    together = {}
    for doc, _, _, sequence, _ in packing.fill(docs, 62):
        together.setdefault(sequence, set()).add(doc)
    assert together == {0: {0, 2}, 1: {1, 3}}


def test_index_scores_equal_bm25_by_definition():
    rng = np.random.default_rng(3)
    docs = [np.minimum(rng.zipf(1.3, rng.integers(1, 60)), 200).astype("<u4") for _ in range(40)]
    corpus = packing.Corpus.of([*docs, *docs[:7]])
    index = packing.Index(docs, corpus)
    mean = sum(map(len, [*docs, *docs[:7]])) / 47
    for seed in range(0, 40, 9):
        for doc, score in enumerate(index.scores(seed)):
            expected = 0.0
            for term in set(docs[seed].tolist()):
                times, n = (docs[doc] == term).sum(), sum(term in d for d in [*docs, *docs[:7]])
                norm = packing.K1 * (1 - packing.B + packing.B * len(docs[doc]) / mean)
                expected += np.log(1 + (47 - n + 0.5) / (n + 0.5)) * times * (packing.K1 + 1) / (times + norm)
            assert score == pytest.approx(expected, rel=1e-5)


@needs_tokenizer
def test_related_documents_meet_across_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 1500)
    texts = [prose(150, k) for k in range(60)]
    rows = [(k + 100 * copy, t + f" copy {copy}") for copy in range(2) for k, t in enumerate(texts)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER, length=512).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["doc_id"], set()).add(p["sequence_id"])
    assert len({p["sequence_id"] for p in pieces}) > 20
    assert sum(bool(sequences[k] & sequences[k + 100]) for k in range(60)) >= 48


def test_near_copies_form_classes(spark):
    base = prose(200, 7).split()
    near = [*base[:50], "changed", *base[51:]]
    chained = [*near[:150], "again", *near[151:]]
    half = base[:100] + prose(100, 8).split()
    texts = [" ".join(x) for x in (base, near, chained, half)] + [prose(150, k) for k in range(20, 40)]
    texts += [" ".join(base), None, None, "", "a b", "a b"]
    rows = [(k, t) for k, t in enumerate(texts)]
    found = dict(near_duplicates.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    expected = {k: k for k in range(len(texts))} | {1: 0, 2: 0, 24: 0, 29: 28}
    assert found == expected


def test_a_class_holds_where_its_strongest_estimates_are_refuted(spark, monkeypatch):
    base = prose(300, 70).split()
    texts = [" ".join([*base[:270], *prose(30, 71).split()]), " ".join(base)]
    texts += [" ".join([*base[: 215 + k], *prose(85 - k, 80 + k).split()]) for k in range(8)]
    bags = [near_duplicates.bag(t) for t in texts]
    true = [(i, j) for i in range(10) for j in range(i) if near_duplicates.similarity(bags[i], bags[j]) >= 0.8]
    expected = list(range(10))
    for _ in texts:
        for i, j in true:
            expected[i] = expected[j] = min(expected[i], expected[j])
    assert expected[1] == 0 and len(set(expected)) > 1
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # As if every proposed link had been refuted.
    monkeypatch.setattr(near_duplicates, "verified", lambda links, *_: links.where("false").select("a", "b"))
    assert dict(near_duplicates.classes(rows).collect()) == dict(enumerate(expected))


def test_high_estimates_are_checked_on_the_texts(spark):
    rows = spark.createDataFrame([(0, prose(60, 1)), (1, prose(60, 2)), (2, prose(60, 1) + " end")], "id long, text string")
    links = spark.createDataFrame([(0, 1, 1.0), (0, 2, 0.97)], "a long, b long, estimate double")
    texts = rows.select("id", F.md5("text").alias("digest"))
    assert near_duplicates.verified(links, texts, rows).collect() == [(0, 2)]


def test_rows_without_or_with_repeated_ids(spark):
    texts = [prose(60, k) for k in range(12)]
    rows = [(None, texts[0], "a"), (None, texts[1], "a"), (None, None, "a"), (None, None, "a")]
    rows += [(5, texts[2], "a")] * 4 + [(6, texts[3], "a"), (6, texts[4], "a"), (7, "", "a"), (7, "", "a")]
    rows += [(None, texts[5], "a"), (9, texts[5], "a"), (8, texts[5], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = Counter((r["doc_id"], r["text"]) for r in near_duplicates.keep_first(docs).collect())
    assert kept == Counter({(None, texts[0]): 1, (None, texts[1]): 1, (None, None): 2, (5, texts[2]): 1,
                            (6, texts[3]): 1, (6, texts[4]): 1, (7, ""): 1, (8, texts[5]): 1})
    mixed = Counter((r["doc_id"], r["text"]) for r in source_mixing.mix(docs, budget=2.0).collect())
    assert mixed == {row: 2 * n for row, n in Counter(r[:2] for r in rows).items()}


def test_signatures_estimate_weighted_similarity():
    errors = []
    for k in range(60):
        words = prose(R.choice([6, 30, 200]), k).split()
        other = [w if R.random() > 0.03 else "z" for w in words] * R.randint(1, 3)
        a, b = (near_duplicates.bag(" ".join(x)) for x in (words * R.randint(1, 3), other))
        agree = near_duplicates.signature(*a) == near_duplicates.signature(*b)
        errors.append(agree.mean() - near_duplicates.similarity(a, b))
    assert abs(np.mean(errors)) < 0.02 and np.max(np.abs(errors)) < 0.2


def test_disguised_words_are_restored_and_scored(spark):
    insults = ["idiot", "moron", "clown"]
    rows, labels = [], []
    for k in range(240):
        toxic = k % 4 == 0
        words = prose(40, 3000 + k).split()
        rows.append((k, " ".join([*words[:20], R.choice(insults), *words[20:]] if toxic else words)))
        labels.append((k, int(toxic)))
    model = toxicity.learn_from_tables(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    texts = ["you 1d10t", "such a m0r0n!!", "what an i d i o t he is", "cl0wwwwn", "the and of", "", None]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r["row"]["doc_id"]: r["score"] for r in toxicity.score(asked, model).collect()}
    assert all(scores[k] >= toxicity.TOXIC for k in range(4))
    assert all(scores[k] < toxicity.TOXIC for k in range(4, 7))


def test_languages_of_mixed_and_odd_texts(spark):
    alphabet = {"aa": "abcdefgh", "bb": "mnopqrst"}

    def written(lang, seed):
        r = random.Random(seed)
        return " ".join("".join(r.choices(alphabet[lang], k=5)) for _ in range(80))

    labelled = [(written(lang, k), lang) for lang in alphabet for k in range(10)] + [("x", None), (None, "aa")]
    model = language_mix.learn(spark.createDataFrame(labelled, "text string, lang string"))
    texts = [written("aa", 99), written("bb", 99), written("aa", 98) * 2 + " " + written("bb", 98), "12 !", "", None]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in language_mix.predict(asked, model).collect()}
    assert [found[k]["lang_pred"] for k in range(6)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert len(found[0]["languages"]) == 1 and 0.6 < found[2]["score"] < 0.73


def test_nearest_against_brute_force(spark):
    x = np.random.default_rng(3).normal(size=(400, 16)).round(3)
    x[300:340] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    rows += [(900, None), (901, [0.0] * 16), (902, [None, *[1.0] * 15]), (903, [math.nan, *[1.0] * 15]), (904, [1.0, 2.0])]
    found = nearest.search(
        spark.createDataFrame(rows, "id long, vector array<double>"), F.col("id") % 50 == 0, k=5
    ).collect()
    hits = 0
    for q in range(0, 400, 50):
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        true = [i for i in np.lexsort((np.arange(400), d)) if i != q][:5]
        own = sorted((r["rank"], r["id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5]
        assert all(s == pytest.approx(d[i], abs=1e-12) for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(true))
    assert hits >= 0.9 * 40
    assert [r["id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 0] == [300, 301, 302, 303, 304]


def test_nearest_gives_all_candidates_of_a_small_table(spark):
    x = np.random.default_rng(4).normal(size=(9, 64))
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    found = nearest.search(spark.createDataFrame(rows, "id long, vector array<double>"), F.lit(True)).collect()
    for q in range(9):
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        own = [r["id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q]
        assert own == [i for i in np.argsort(d) if i != q]


def test_page_text(spark):
    page = """<html><body class="has-sidebar"><header><a href=x>Site</a></header><nav>menu</nav>
    <div class="cookie-notice">We use cookies on this site, which takes a rather long text to say.</div>
    <main><header><h1>Title</h1></header><section><p>First  &amp; long paragraph<br>of the text, with a <a
    href='y'>link</a>.<p>Second paragraph</section><section><p>Third one, in another section.</section>
    <div class=comments><p>I disagree with all of this, and at length, as readers do.</div></main>
    <form>Name <input></form><script>var a = "<p>no</p>";</script><footer>end</footer></body>"""
    expected = "Title\nFirst & long paragraph of the text, with a link.\nSecond paragraph\nThird one, in another section."
    odd = [page, None, "", "<", "</p></div>", "no markup", "<p>open", '<a "x', "<!-- only", "<div>" * 5000 + "deep"]
    rows = [(k, "u", h) for k, h in enumerate(odd)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, text string, html string")).collect()
    texts = {r["row"]["page_id"]: r["text"] for r in found}
    assert texts[0] == expected
    assert [texts[k] for k in (1, 2, 5, 6, 9)] == ["", "", "no markup", "open", "deep"]


def test_page_text_in_several_articles():
    def part(k):
        told = "".join(f"<p>Sentence {k}.{j} of this story goes on for a while, as they all do.</p>" for j in range(3))
        return f"<article><h2>Part {k}</h2>{told}</article>"

    teaser = "<article><a href=x>Another story</a></article>"
    page = f"<body><nav><a href=x>Home</a></nav><div>{part(1)}{part(2)}{teaser}{part(3)}</div></body>"
    found = html_text.main_text(page).split("\n")
    assert len(found) == 12 and [found[k] for k in (0, 4, 8)] == ["Part 1", "Part 2", "Part 3"]


def test_broken_markup_takes_time_in_proportion():
    # Made-up pages of a megabyte that never close what they open; work by the square would take hours.
    for rest in ("<a " * 340_000, "<!" * 500_000, "<b>" * 50_000 + "</i>" * 200_000, "<script>" + "</script " * 100_000):
        start = time.monotonic()
        assert html_text.main_text("<p>text</p>" + rest).startswith("text")
        assert time.monotonic() - start < 60
    assert html_text.main_text("<p>a</p>b<!-- x <p>c</p> d") == "a\nb"


def test_page_text_inside_wrappers():
    body = "<h1>Title</h1><p>A paragraph of the text.</p><p>And another one, a little longer.</p>"
    expected = "Title\nA paragraph of the text.\nAnd another one, a little longer."
    for wrapper in ("form id=aspnetForm", 'div class="site menu-open"', 'div class="comments-open"', "div id=social-page"):
        page = f"<body><{wrapper}><div class=menu>Home</div>{body}<label>Mail</label><input></{wrapper.split()[0]}></body>"
        assert html_text.main_text(page) == expected
    replies = "<p>I disagree with all of this, and at length, as readers do.</p>" * 9
    assert html_text.main_text(f"<body><div>{body}</div><div class=comments>{replies}</div></body>") == expected
    assert html_text.main_text(f"<body><div class=ad>{replies}</div><article>{body}</article></body>") == expected


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "id long, vector array<double>")
    results = [
        quality_rules.keep_good(none), source_mixing.mix(none), sharding.shard(sharding.keyed(none)),
        near_duplicates.keep_first(none), toxicity.keep_civil(none, labels),
        language_mix.predict(none, language_mix.learn(none)), nearest.search(vectors, F.col("id") == 0),
        html_text.extract(none, "text"),
    ]
    if os.path.exists(TOKENIZER):
        results += [token_counts.count_tokens(none, TOKENIZER), packing.pack(none, TOKENIZER)]
    assert all(r.count() == 0 for r in results)


def test_filtering_stages_keep_odd_rows_whole(spark, docs):
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    for kept in (toxicity.keep_civil(docs, labels), near_duplicates.keep_first(docs)):
        assert kept.columns == docs.columns
        assert kept.where("text is null").count() == 1


def test_chained_links_end_in_one_class(spark, monkeypatch):
    rounds = []
    stored = near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda df, name: rounds.append(name) or stored(df, name))
    order = random.Random(1).sample(range(200), 200)
    links = [(min(a, b), max(a, b)) for a, b in zip(order, order[1:])] + [(500, 501), (501, 502)]
    found = dict(near_duplicates.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == dict.fromkeys(range(1, 200), 0) | {501: 500, 502: 500}
    assert len(rounds) <= 10


def test_large_buckets_meet_in_blocks(spark, monkeypatch):
    """Every pair between classes shares a block; texts of the largest class don't meet there in full."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 10)
    texts = [(k, 0 if k < 30 else k % 4, b"", [7, 8]) for k in range(42)]
    rows = near_duplicates.meetings(
        spark.createDataFrame(texts, "id long, class long, slots binary, bands array<long>")
    ).collect()
    tasks = {}
    for r in rows:
        tasks.setdefault((r["bucket"], r["pair"]), set()).add(r["id"])
    together = {(a, b) for ids in tasks.values() for a in ids for b in ids}
    classes = {k: c for k, c, _, _ in texts}
    assert all((a, b) in together for a in classes for b in classes if classes[a] != classes[b])
    assert len({b for b, _ in tasks}) == 1 and len(rows) < 42 * 12


def test_extra_columns_may_have_any_name(spark):
    rows = spark.createDataFrame([(1, "some text", "x")], ["doc_id", "text", "a b: c"])
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert toxicity.keep_civil(rows, labels).collect() == rows.collect()
    assert html_text.extract(rows, "text").first()["row"]["a b: c"] == "x"
