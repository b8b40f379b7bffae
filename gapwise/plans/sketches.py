"""Bounded-memory counting: mergeable heavy-hitter summaries and a count-min sketch.

* Heavy hitters: Spark's frequent-items sketch (``approx_top_k``), a bounded number of
  counters in each task, merged by one aggregate.
* Count-min sketch: ``depth`` rows of ``width`` counters filled by one aggregate keyed by
  (row, bucket), so its size is fixed whatever the corpus. Estimates never undercount; with
  ``width`` far above ``1 / eps`` an overcount beyond ``eps * N`` is vanishingly rare.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def heavy_hitters(tokens: DataFrame, share: float, counters: int = 20_000) -> DataFrame:
    """Tokens whose share of all occurrences is at least ``share``: ``(token, est_count)``.

    One aggregate keeps at most ``counters`` counters in each task. Estimates never undercount,
    so every true heavy hitter is kept.
    """
    most = int(1 / share) + 1
    found = tokens.where(F.col("token").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(token, {most}, {max(counters, most)})").alias("top"),
    )
    return (
        found.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.col("n") * F.lit(share))
        .select(F.col("t.item").alias("token"), F.col("t.count").cast("long").alias("est_count"))
    )


def count_min_estimates(
    occurrences: DataFrame,
    key_col: str,
    weight_col: str | None = None,
    depth: int = 6,
    width: int = 1 << 17,
) -> DataFrame:
    """Every distinct key with its count-min estimate: ``(key, est_count)``.

    The sketch has ``depth * width`` rows at most, a fixed bound, so it is broadcast for the
    per-key lookups.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    rows = occurrences.select(F.col(key_col).alias("_key"), weight.cast("long").alias("_w"))

    def bucket(j: int):
        return F.pmod(F.xxhash64(F.col("_key"), F.lit(j * 7919 + 1)), F.lit(width))

    sketch = (
        rows.select(
            F.explode(F.array(*[F.struct(F.lit(j).alias("row"), bucket(j).alias("bucket")) for j in range(depth)])).alias("_c"),
            "_w",
        )
        .groupBy(F.col("_c.row").alias("row"), F.col("_c.bucket").alias("bucket"))
        .agg(F.sum("_w").alias("cell"))
        # Built once: each lookup below would otherwise build its own row from the corpus.
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    keys = rows.select("_key").distinct()
    est = keys
    for j in range(depth):
        cells = F.broadcast(
            sketch.where(F.col("row") == j).select(
                F.col("bucket").alias(f"_b{j}"), F.col("cell").alias(f"_c{j}")
            )
        )
        est = est.withColumn(f"_b{j}", bucket(j)).join(cells, f"_b{j}", "left")
    return est.select(
        F.col("_key").alias(key_col),
        F.least(*[F.col(f"_c{j}") for j in range(depth)]).cast("long").alias("est_count"),
    )
