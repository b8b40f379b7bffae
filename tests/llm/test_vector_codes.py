"""Vector codes against plain k-means on whole numbers, on made-up vectors."""

import hashlib
import math

import numpy as np

from gapwise.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(vectors):
    """Codebooks, codes and errors by computing every distance."""
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024).astype(np.int64)
    parts = np.split(whole, 4, axis=1)
    books = [p[:256].copy() for p in parts]

    def assign():
        return [((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(parts, books)]

    for _ in range(4):
        for part, book, far in zip(parts, books, assign()):
            who = far.argmin(axis=1)
            for k in set(who.tolist()):
                mine = part[who == k]
                book[k] = mine.sum(axis=0) // len(mine)
    far = assign()
    codes = ["".join(f"{k:02x}" for k in row) for row in np.stack([f.argmin(axis=1) for f in far], axis=1).tolist()]
    return books, codes, sum(f.min(axis=1) for f in far).tolist()


def test_codes_match_plain_means(spark, scratch_dir):
    x = np.random.default_rng(1).normal(size=(900, 16)).round(2) * np.random.default_rng(2).choice([0.1, 1, 5], (900, 1))
    x[400:500] = x[3]
    rows = [(k * 3, v.tolist(), k % 5 or None, "c") for k, v in enumerate(x)]
    odd = [(1, None, 1, "c"), (2, [None, *[1.0] * 15], 1, "c"), (4, [math.nan, *[1.0] * 15], 1, "c"),
           (5, [math.inf] * 16, 1, "c"), (7, [], 1, "c")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    table.write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = vector_codes.embedding_codes(spark, scratch_dir)
    assert found.dtypes == [("vec_id", "bigint"), ("code", "string"), ("error", "bigint"), ("label_error", "bigint"),
                            ("codebooks_sha256", "string")]
    books, codes, errors = plain(x)
    by_label = {}
    for (_, _, label, _), error in zip(rows, errors):
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel().tolist()).encode()).hexdigest()
    expected = [(r[0], c, e, by_label[r[2]], digest) for r, c, e in zip(rows, codes, errors)]
    assert sorted(map(tuple, found.collect())) == expected


def test_bounds_spare_most_distances():
    rng = np.random.default_rng(3)
    centres = rng.integers(-3000, 3000, (256, 8))
    parts = centres[rng.integers(0, 256, 500)] + rng.integers(-40, 40, (500, 8))
    pivots = vector_codes.spread(centres)
    counted = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            counted.append(np.size(at))
            return np.asarray(self)[at]

    away = vector_codes.distances(parts, pivots)
    who, error = vector_codes.nearest_entries(parts, away, centres, pivots)
    far = ((parts[:, None] - centres) ** 2).sum(axis=2)
    assert (who == far.argmin(axis=1)).all() and (error == far.min(axis=1)).all()
    original = centres.view(Counted)
    vector_codes.nearest_entries(parts, away, original, pivots)
    assert sum(n for n in counted if n > 1) < 0.2 * far.size


def test_few_odd_and_no_vectors(spark):
    rows = [(5, [0.5] * 6, 1, "c"), (5, [0.5] * 6, 1, "c"), (6, [1.0] * 6, 1, "c"), (7, [1.0] * 3, 1, "c"),
            (None, [1.0] * 6, 1, "c")]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r["row"]["vec_id"] or 0, r["code"], r["error"]) for r in codes.collect()) == [
        (0, "02020200", 0), (5, "00000000", 0), (5, "00000000", 0), (6, "02020200", 0)]
    assert books.entries.shape == (4, 3, 2)
    codes, _ = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert codes.columns == ["row", "code", "error"] and codes.count() == 0
