"""The deletion index against plain edit distance, on made-up words."""

import random

from gapwise.plans import corrections


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_words_match_brute_force(spark):
    rng = random.Random(3)
    # Few letters and long words make near misses and equal beginnings common.
    words = {"".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(400)}
    rare = {"".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(300)} - words
    vocab = [(w, rng.randint(5, 50)) for w in sorted(words)] + [(".", 9), ("ab!", 7)]
    expected = set()
    for r in rare:
        near = {w: edits(r, w) for w in words}
        least = min(near.values())
        if least <= 2 and 2 * least < len(r):
            expected |= {(r, w) for w, d in near.items() if d == least}
    found = corrections.nearest_words(
        spark.createDataFrame([(r,) for r in sorted(rare)], "rare string"),
        spark.createDataFrame(vocab, "token string, count long"),
    ).collect()
    assert len(found) == len(expected) > 100
    assert {(r["rare"], r["word"]) for r in found} == expected
