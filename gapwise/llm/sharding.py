"""Sharding by sampled splitters: shards of near equal size that keep equal texts together.

Texts are ordered by a hash. A size-weighted sample of the hashes gives quantile boundaries,
which cut the order into ranges; ranges that came out overfull are subdivided at finer
boundaries of the same sample. The ranges then go to shards, largest first, each to the
emptiest shard. A range is never cut inside one text, so equal texts share a shard even where
one text's copies outweigh a fair share.

Defined results: a null text counts as empty and has the same checksum; an empty table gives
an empty result. Assignments depend on texts, ids and the parameters only, so reruns agree.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwise.llm.common import stored, table, unit_hash

SHARDS = 8
#: Cells between neighbouring fine boundaries; a power of two, for the search by halving.
CELLS = 512
#: Cells that form one range unless the range is overfull.
CELLS_PER_RANGE = 8
#: A range is overfull beyond so many times the mean.
OVERFULL = 1.25
#: Expected size of the sample; it bounds what one task sorts to find the boundaries.
SAMPLE = 64 * CELLS
#: Rows of a cell that one task numbers; larger cells are numbered in blocks.
BLOCK_ROWS = 2000
SEED = 29


def keyed(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, text_crc32, key)``; the key is a text hash that a double holds exactly."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 12).alias("key"),
    )


def splitters(rows: DataFrame, seed: int = SEED) -> list[int]:
    """Boundaries that cut the keys into :data:`CELLS` cells of about equal total size."""
    total = rows.agg(F.sum("size")).first()[0] or 1
    draws = F.floor(F.col("size") * F.lit(SAMPLE / total) + unit_hash(seed, "doc_id")).cast("long")
    points = F.array(*[F.lit(i / CELLS) for i in range(1, CELLS)])
    found = (
        rows.select("key", draws.alias("draws")).where("draws > 0").agg(F.percentile("key", points, F.col("draws")))
    ).first()[0]
    return [int(x) for x in found or [0.0] * (CELLS - 1)]


def cell_of(key: Column, bounds: list[int]) -> Column:
    """The number of boundaries not above the key, found by halving."""
    steps = [CELLS >> i for i in range(1, CELLS.bit_length())]
    edges = F.lit(bounds)
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when(F.get(edges, at + step - 1) <= key, at + step).otherwise(at),
    )


def pack_ranges(cell_sizes: dict[int, int], shards: int) -> list[int]:
    """The shard of every cell: ranges of cells, overfull ones subdivided, largest first."""
    total = sum(cell_sizes.values())
    fair = total * CELLS_PER_RANGE / CELLS
    pieces = []
    for first in range(0, CELLS, CELLS_PER_RANGE):
        cells = list(range(first, first + CELLS_PER_RANGE))
        size = sum(cell_sizes.get(c, 0) for c in cells)
        pieces += [[c] for c in cells] if size > OVERFULL * fair else [cells]
    pieces.sort(key=lambda p: (-sum(cell_sizes.get(c, 0) for c in p), p[0]))
    filled = [(0, s) for s in range(shards)]
    shard_of = [0] * CELLS
    for piece in pieces:
        size, shard = heapq.heappop(filled)
        for c in piece:
            shard_of[c] = shard
        heapq.heappush(filled, (size + sum(cell_sizes.get(c, 0) for c in piece), shard))
    return shard_of


def shard(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to the rows of :func:`keyed`.

    What reaches the driver is one boundary and one size for each of the :data:`CELLS` cells.
    """
    celled = rows.withColumn("cell", cell_of(F.col("key"), splitters(rows, seed)))
    per_cell = celled.groupBy("cell").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    shard_of = pack_ranges({r["cell"]: r["size"] for r in per_cell}, shards)
    blocks = [1] * CELLS
    for r in per_cell:
        blocks[r["cell"]] = -(-r["n"] // BLOCK_ROWS)
    placed = celled.withColumn("shard", F.get(F.lit(shard_of), F.col("cell"))).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.get(F.lit(blocks), F.col("cell"))).cast("int")
    )
    earlier = Window.partitionBy("shard").orderBy("cell", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "cell", "block")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("cell", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    )
    at = F.row_number().over(Window.partitionBy("cell", "block").orderBy("key", "doc_id"))
    return (
        placed.withColumn("at", at)
        .join(offsets, ["cell", "block"])
        .withColumn("slot", (F.col("offset") + F.col("at") - 1).cast("long"))
        .drop("cell", "block", "at", "offset")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes when the corpus is written as shards of equal bytes."""
    rows = stored(keyed(table(spark, data_dir, "documents")), "keys")
    return shard(rows).select(
        "doc_id", "size", "text_crc32",
        F.lit("bytes").alias("law"),
        "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
