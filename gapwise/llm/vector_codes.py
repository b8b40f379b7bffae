"""Short codes for vectors: each is cut into parts, and each part is named by its nearest codebook entry.

Codebooks are refined in rounds, as in k-means, on whole numbers, so the result doesn't depend on
the order of the rows. Most distances are never computed (LAESA): each part's distances to a few
fixed pivots are stored once. By the triangle inequality, these and the pivots' distances to an
entry bound how near the entry can be. Entries are tried in the order of that bound until it exceeds
the best distance found.

Defined results: vectors that are null or hold null, non-finite or very large components
(``LARGEST``) are left out, and so are those of another length than that of the smallest id. A length that
the number of parts doesn't divide is filled up with zeros. With fewer vectors than entries, the codebooks are
shorter. Repeated rows count as often as they occur; other columns are kept in ``row``. An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from gapwise.llm.common import stored, table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are counted in steps of 1 / 1024.
SCALE = 1024
#: Larger components could overflow a squared distance.
LARGEST = 100_000
PIVOTS = 8
#: Entries that are tried at once, and vectors whose bounds are held at once.
TRIED, CHUNK = 8, 2048


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of ``a`` and those of ``b``."""
    return np.stack([np.sqrt(((a - row) ** 2).sum(axis=1)) for row in b], axis=1)


def spread(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Rows that lie far from each other, as pivots: each is the farthest from those before it."""
    chosen = [0]
    away = distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest_entries(
    parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equals, and its squared distance."""
    bounds = np.zeros((len(parts), len(entries)))
    for own, theirs in zip(to_pivots.T, distances(entries, pivots).T, strict=True):
        np.maximum(bounds, np.abs(own[:, None] - theirs), out=bounds)
    order = bounds.argsort(axis=1)
    bounds = np.take_along_axis(bounds, order, axis=1)
    best, who = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    left = np.arange(len(parts))
    for k in range(0, len(entries), TRIED):
        # The margin is far above what rounding adds to a bound.
        left = left[bounds[left, k] <= np.sqrt(best[left]) + 1e-3]
        if not len(left):
            break
        tried = order[left, k : k + TRIED]
        found = ((parts[left, None] - entries[tried]) ** 2).sum(axis=2)
        least = found.min(axis=1)
        first = np.where(found == least[:, None], tried, len(entries)).min(axis=1)
        better = (least < best[left]) | ((least == best[left]) & (first < who[left]))
        best[left[better]], who[left[better]] = least[better], first[better]
    return who, best


@dataclass(frozen=True)
class Codebooks:
    """``entries`` and ``pivots`` hold whole numbers by part, entry and position."""

    entries: np.ndarray
    pivots: np.ndarray

    def cut(self, vectors: pa.ListArray) -> np.ndarray:
        """Vectors as an array by part, row and position."""
        return split_parts(vectors.flatten().to_numpy().reshape(len(vectors), -1))

    def assign(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For chunks of rows ``(..., whole, to_pivots)``: their parts, entries and squared distances."""
        for at in range(0, len(batch), CHUNK):
            rows = batch.slice(at, CHUNK)
            parts = self.cut(rows.column(rows.num_columns - 2))
            away = rows.column(rows.num_columns - 1).flatten().to_numpy().reshape(len(rows), PARTS, -1)
            found = [
                nearest_entries(parts[p], away[:, p], self.entries[p], self.pivots[p]) for p in range(PARTS)
            ]
            yield parts, np.stack([who for who, _ in found]), np.stack([error for _, error in found])

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def split_parts(vectors: np.ndarray) -> np.ndarray:
    vectors = np.pad(vectors.astype(np.int64), ((0, 0), (0, -vectors.shape[1] % PARTS)))
    return vectors.reshape(len(vectors), PARTS, vectors.shape[1] // PARTS).transpose(1, 0, 2)


def prepared(rows: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, Codebooks]:
    """``(row, whole, to_pivots)`` of the vectors that take part, stored, and the first codebooks."""
    x = F.col(vector_col)
    usable = (F.size(x) > 0) & F.forall(x, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * SCALE).cast("int"))
    kept = rows.where(usable).select(F.struct("*").alias("row"), whole.alias("whole"))
    in_order = kept.where(F.col(f"row.{id_col}").isNotNull()).orderBy(f"row.{id_col}", "whole").select("whole")
    smallest = in_order.first()
    length = len(smallest[0]) if smallest else 0
    kept, in_order = (df.where(F.size("whole") == length) for df in (kept, in_order))
    first = [r[0] for r in in_order.limit(ENTRIES).collect()]
    first = np.array(first, np.int64).reshape(len(first), length)
    entries = split_parts(first)
    books = Codebooks(entries, np.stack([spread(e) for e in entries]) if len(first) else entries)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            parts = books.cut(batch.column(1))
            away = np.stack([distances(p, pivots) for p, pivots in zip(parts, books.pivots, strict=True)], axis=1)
            ends = np.arange(len(batch) + 1, dtype=np.int32) * away[0].size
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, away.ravel())], schema.names)

    schema = StructType([*kept.schema.fields]).add("to_pivots", ArrayType(DoubleType()))
    return stored(kept.mapInArrow(measure, schema), "vectors"), books


def refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the means of the parts nearest to them; unused entries stay."""
    width = books.entries.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books.entries), np.zeros(books.entries.shape[:2], np.int64)
        for batch in batches:
            for parts, who, _ in books.assign(batch):
                for p in range(PARTS):
                    np.add.at(sums[p], who[p], parts[p])
                    counts[p] += np.bincount(who[p], minlength=len(counts[p]))
        part, entry = np.nonzero(counts)
        yield pa.record_batch([part, entry, counts[part, entry], *sums[part, entry].T], names)

    names = ["part", "entry", "n", *(f"sum{k}" for k in range(width))]
    schema = StructType()
    for name in names:
        schema = schema.add(name, LongType())
    used = vectors.select("whole", "to_pivots").mapInArrow(add_up, schema).groupBy("part", "entry")
    entries = books.entries.copy()
    # One row for each entry in use, however many vectors there are.
    for part, entry, n, *sums in used.agg(*[F.sum(c) for c in names[2:]]).collect():
        entries[part, entry] = [s // n for s in sums]
    return Codebooks(entries, books.pivots)


def encoded(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``(row, code, error)``: each part's entry as two hex digits, and the squared distances' sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(who.T.astype(np.uint8), error.sum(axis=0)) for _, who, error in books.assign(batch)]
            if found:
                codes = [code.tobytes().hex() for who, _ in found for code in who]
                errors = np.concatenate([error for _, error in found])
                yield pa.record_batch([batch.column(0), pa.array(codes), errors], schema.names)

    schema = StructType([vectors.schema["row"]]).add("code", StringType()).add("error", LongType())
    return vectors.mapInArrow(run, schema)


def compress(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Codebooks]:
    """``(row, code, error)`` of every vector that takes part, stored, and the codebooks to read the codes with."""
    vectors, books = prepared(rows, id_col, vector_col)
    for _ in range(ROUNDS if books.entries.size else 0):
        books = refined(vectors, books)
    return stored(encoded(vectors, books), "codes"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's code, and how much of it and of all those with its label the code loses."""
    codes, books = compress(table(spark, data_dir, "embeddings"))
    codes = codes.select("row.vec_id", "row.label", "code", "error")
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )
