"""Interchangeable words: what is sent to the tasks, and the result against all pairs counted one by one."""

from gapwise.plans import substitutes as sb


def test_contexts_go_only_where_they_relate_words(spark):
    words = spark.createDataFrame([(w, i // 2, i % 2) for i, w in enumerate("abcdefgh")], "word string, block int, at int")
    rows = [("one", "a"), ("near", "c"), ("near", "d"), ("far", "a"), ("far", "h")]
    sent = sb.meetings(spark.createDataFrame(rows, "context string, word string"), words).collect()
    found = sorted((r["i"], r["j"], sorted(r["left"]), sorted(r["right"])) for r in sent)
    assert found == [(0, 3, [0], [1]), (1, 1, [0, 1], [0, 1])]


def test_all_pairs(spark, monkeypatch):
    # Many blocks and small chunks.
    monkeypatch.setattr(sb, "BLOCK_WORDS", 3)
    monkeypatch.setattr(sb, "CHUNK", 5)
    fills = {f"w{i:02}": {c for c in range(40) if (c * 7 + i * i) % (2 + i % 5) == 0} for i in range(30)} | {"alone": {99}}
    rows = [(f"c{c}", w) for w, contexts in fills.items() for c in contexts]
    expected = []
    for w, own in fills.items():
        alike = [(-len(own & other) / len(own | other), v) for v, other in fills.items() if v != w and own & other]
        expected += [(w, rank, v, -s) for rank, (s, v) in enumerate(sorted(alike)[: sb.TOP], 1)]
    found = sb.substitutes(spark.createDataFrame(rows, "masked_ngram string, word string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert sb.substitutes(found.select("word", found.word.alias("masked_ngram")).limit(0)).collect() == []
