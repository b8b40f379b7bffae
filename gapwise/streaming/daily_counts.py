"""Daily token counts from the subject-line stream with lateness handling.

A row belongs to the UTC day of ``sent_at``. The day closes ``allowed_days`` after its end:
a row ingested after that is late, is written to the late table and is never counted. The
ingestion clock (the latest ``ingested_at`` seen) decides when a day can no longer change;
such days move from the open table to the final table. A row in time for its day that a source
delivers only after newer ones adds to the final counts; readers get one sum for each day and token. Each micro-batch's results are
written under its epoch id, so a replayed epoch rewrites the same folders.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.functions.grams import utc_day
from gapwise.operators import tokens as tk
from gapwise.params import DEFAULT, ModelParams
from gapwise.sources import versioned as vt

DAY_MICROS = 86_400_000_000


def close_time(day: F.Column, allowed_days: int) -> F.Column:
    """The instant after which rows of ``day`` are late: the day's end plus ``allowed_days``."""
    return F.timestamp_micros((F.unix_date(day).cast("long") + 1 + allowed_days) * F.lit(DAY_MICROS))


def _count_tokens(rows: DataFrame, params: ModelParams) -> DataFrame:
    weighted = rows.groupBy("day", "subject").agg(F.count(F.lit(1)).alias("weight"))
    toks = tk.tokenize(weighted, params)
    return (
        toks.select("day", F.explode("tokens").alias("token"), "weight")
        .groupBy("day", "token")
        .agg(F.sum("weight").cast("long").alias("count"))
    )


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    root: str,
    epoch: int,
    allowed_days: int = 2,
    params: ModelParams = DEFAULT,
) -> None:
    rows = batch.select(
        "line_id", "subject", "sent_at", "ingested_at", utc_day(F.col("sent_at")).alias("day")
    ).withColumn("_late", F.col("ingested_at") > close_time(F.col("day"), allowed_days))
    vt.write_version(rows.where(F.col("_late")).drop("_late", "day"), root, "late", epoch)
    counted = _count_tokens(rows.where(~F.col("_late")), params)
    prev = vt.latest_version(spark, root, below=epoch)
    clock_now = rows.agg(F.max("ingested_at").alias("clock"))
    if prev is None:
        open_counts = counted
        clock = clock_now
    else:
        old = vt.read_version(spark, root, "open", prev)
        open_counts = _summed(old.unionByName(counted))
        clock = vt.read_version(spark, root, "clock", prev).unionByName(clock_now).agg(
            F.max("clock").alias("clock")
        )
    vt.write_version(clock, root, "clock", epoch)
    now = vt.read_version(spark, root, "clock", epoch).first()["clock"]
    is_final = F.lit(now is not None) & (close_time(F.col("day"), allowed_days) <= F.lit(now))
    # Counted once for both tables.
    open_counts = open_counts.persist(StorageLevel.MEMORY_AND_DISK)
    vt.write_version(open_counts.where(is_final), root, "final", epoch)
    vt.write_version(open_counts.where(~is_final), root, "open", epoch)
    open_counts.unpersist()
    vt.commit(spark, root, epoch, note="daily token counts")


def start(
    spark: SparkSession,
    stream: DataFrame,
    root: str,
    checkpoint: str,
    allowed_days: int = 2,
    params: ModelParams = DEFAULT,
):
    def each(batch: DataFrame, epoch: int) -> None:
        process_batch(spark, batch, root, int(epoch), allowed_days, params)

    return (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "token").agg(F.sum("count").cast("long").alias("count"))


def finalised(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every closed day, one row for each day and token."""
    v = vt.latest_version(spark, root)
    return _summed(spark.read.parquet(f"{root}/final").where(F.col("v") <= v))


def current(spark: SparkSession, root: str) -> DataFrame:
    """Closed days plus the still-open days' running counts."""
    v = vt.latest_version(spark, root)
    final = spark.read.parquet(f"{root}/final").where(F.col("v") <= v).drop("v")
    return _summed(final.unionByName(vt.read_version(spark, root, "open", v)))


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    v = vt.latest_version(spark, root)
    return spark.read.parquet(f"{root}/late").where(F.col("v") <= v).drop("v")
