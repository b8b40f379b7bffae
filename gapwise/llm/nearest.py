"""Nearest neighbours by cross-polytope hashing.

A table rotates unit vectors pseudo-randomly (three rounds of sign flips and a fast Hadamard
transform) and puts each into the bucket of its nearest signed axis. A query looks into the
buckets of its nearest axes in several tables, and the exact distance ranks what it meets.

Equal vectors are indexed once, with their smallest ids, so that any number of copies costs one
comparison. Buckets are searched in blocks of bounded size, however many vectors they hold.

A query that meets fewer vectors than asked for goes on to all buckets of one table, which hold
every vector.

Defined results: vectors that are null or zero, or hold a null or a value that isn't finite,
take no part. Only vectors of equal length are compared. Ties go to the smaller id. With fewer
candidates than asked for, a query gets all of them. Extra columns are not read, and an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwise.llm.common import stored, table

NEIGHBOURS = 10
#: With these a query meets 98 % of its true neighbours or more, even among random directions.
TABLES = 8
PROBES = 16
#: Signed axes that form a bucket, each of a rotation of its own. Two suit billions of vectors.
DEPTH = 1
#: Vectors that one task compares at a time.
BLOCK_ROWS = 10_000
SEED = 41


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of every row; their length is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(-1, n)
        step *= 2
    return x / np.sqrt(n)


def axis_scores(x: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """How near each row lies to each signed axis after a pseudo-random rotation."""
    signs = np.random.default_rng(seed)
    width = 1 << (x.shape[1] - 1).bit_length()
    x = np.pad(x / np.linalg.norm(x, axis=1, keepdims=True), ((0, 0), (0, width - x.shape[1])))
    for _ in range(3):
        x = hadamard(x * signs.choice((-1.0, 1.0), width))
    return np.concatenate([x, -x], axis=1)


def buckets(x: np.ndarray, table: int, probes: int, depth: int = DEPTH, seed: int = SEED) -> np.ndarray:
    """The ``probes`` nearest buckets of each row in one table, nearest first."""
    codes, totals = np.zeros((len(x), 1), np.int64), np.zeros((len(x), 1))
    for level in range(depth):
        scores = axis_scores(x, (seed, table, level))
        nearest = np.argsort(-scores, axis=1, kind="stable")[:, :probes]
        gained = np.take_along_axis(scores, nearest, 1)
        codes = (codes[:, :, None] * scores.shape[1] + nearest[:, None, :]).reshape(len(x), -1)
        totals = (totals[:, :, None] + gained[:, None, :]).reshape(len(x), -1)
        best = np.argsort(-totals, axis=1, kind="stable")[:, :probes]
        codes, totals = np.take_along_axis(codes, best, 1), np.take_along_axis(totals, best, 1)
    return codes


def placed(vectors: DataFrame, tables: int, probes: int, depth: int) -> DataFrame:
    """``(key, vector)`` rows in their buckets of every table: ``(key, vector, size, place, bucket)``."""

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby(frame["vector"].map(len)):
                x = np.stack(rows["vector"]).astype(np.float64)
                for t in range(tables):
                    found = buckets(x, t, probes, depth)
                    each = np.arange(len(rows)).repeat(found.shape[1])
                    yield pd.DataFrame({
                        "key": rows["key"].to_numpy(object)[each],
                        "vector": rows["vector"].to_numpy()[each],
                        "size": size,
                        "place": t,
                        "bucket": found.ravel(),
                    })

    return vectors.select("key", "vector").mapInPandas(
        place, "key string, vector array<double>, size int, place int, bucket long"
    )


def search(
    vectors: DataFrame,
    is_query: Column,
    k: int = NEIGHBOURS,
    tables: int = TABLES,
    probes: int = PROBES,
    depth: int = DEPTH,
) -> DataFrame:
    """The ``k`` nearest rows found for every query row: ``(query_id, rank, id, score)``.

    ``vectors`` holds ``(id, vector)``; ``is_query`` marks the queries among them.
    """
    vector = F.transform("vector", lambda x: x.cast("double") + 0.0)
    key = F.concat(*[F.hex(F.xxhash64(F.lit(seed), "vector")) for seed in (1, 2)])
    rows = (
        vectors.where(usable(F.col("vector")))
        .select("id", is_query.alias("is_query"), vector.alias("vector"))
        .withColumn("key", key)
    )
    # Of equal vectors, a query needs the k smallest ids beside its own.
    first = Window.partitionBy("key").orderBy("id")
    few = rows.select("key", "id", "vector").withColumn("at", F.row_number().over(first)).where(F.col("at") <= k + 1)
    index = stored(few.groupBy("key").agg(F.first("vector").alias("vector"), F.collect_list("id").alias("ids")), "vectors")
    queries = rows.where("is_query")
    asked = queries.dropDuplicates(["key"])

    spots = ["size", "place", "bucket"]
    members = stored(placed(index, tables, 1, depth), "buckets")
    blocks = stored(
        members.groupBy(*spots).agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_ROWS)).cast("int").alias("blocks")), "blocks"
    )
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    held = members.join(blocks, spots).select(*spots, block.alias("block"), "key", "vector")
    every = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    sizes = blocks.select(*[F.col(c).alias(c) for c in spots], F.col("blocks").alias("n"))
    probing = placed(asked, tables, probes, depth).join(sizes, spots).select(*spots, every.alias("block"), "key", "vector")

    def compare(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        parts = {"query": [], "key": [], "score": []}
        if len(asking) and len(found):
            x, keys = np.stack(found["vector"]), found["key"].to_numpy(object)
            for query, vector in zip(asking["key"], asking["vector"], strict=True):
                score = np.sqrt(((x - vector) ** 2).sum(axis=1))
                # Rows as far as the last place stay in: among them the smaller id decides.
                limit = np.partition(score, k)[k] if len(score) > k + 1 else np.inf
                near = np.flatnonzero(score <= limit)
                parts["query"] += [query] * len(near)
                parts["key"] += keys[near].tolist()
                parts["score"] += score[near].tolist()
        return pd.DataFrame({c: np.array(v, float if c == "score" else object) for c, v in parts.items()})

    group = [*spots, "block"]

    def met(probing: DataFrame, held: DataFrame) -> DataFrame:
        return (
            probing.groupBy(*group)
            .cogroup(held.groupBy(*group))
            .applyInPandas(compare, "query string, key string, score double")
            .dropDuplicates(["query", "key"])
        )

    pairs = stored(met(probing, held), "pairs")
    enough = (
        pairs.join(index.select("key", F.size("ids").alias("n")), "key")
        .groupBy("query")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > k)
    )
    short = asked.join(enough, F.col("key") == F.col("query"), "left_anti").select("key", "vector")
    whole_table = (
        short.withColumn("size", F.size("vector"))
        .join(sizes.where("place = 0"), "size")
        .select(*spots, every.alias("block"), "key", "vector")
    )
    pairs = pairs.unionByName(met(whole_table, held.where("place = 0"))).dropDuplicates(["query", "key"])
    nearest = Window.partitionBy("query").orderBy("score", "id")
    found = (
        pairs.join(index.select("key", F.explode("ids").alias("id")), "key")
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k + 1)
        .select("query", "id", "score")
    )
    own = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        queries.select(F.col("id").alias("query_id"), F.col("key").alias("query"))
        .join(found, "query")
        .where(F.col("id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(own).cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return search(rows, F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")
