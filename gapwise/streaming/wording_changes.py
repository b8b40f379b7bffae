"""Days on which a word's share of the subject lines became certain to have doubled or halved.

Each token has a record: its lines and all lines of the days since its last change. Two sums
test every further day against the record's share, one for twice and one for half of it, and the
one that passes the limit names the change (a CUSUM test of Poisson counts).

Rows are counted by day as they arrive. Once the ingestion clock shows that a day can no longer
change, it moves every token's record on. A row in time that a source delivers after its day has
ended is rare; the records are then built anew from the stored daily counts, so the order of
arrival doesn't matter. Each micro-batch writes its tables under its epoch id, and a replayed
one rewrites them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.functions.grams import utc_day
from gapwise.operators import tokens as tk
from gapwise.params import DEFAULT, ModelParams
from gapwise.sources import versioned as vt
from gapwise.streaming.daily_counts import close_time

#: Days that a record needs before the next one can be judged.
LEARNING_DAYS = 28
#: What a sum must exceed.
CERTAIN = 7.0

RECORDS = (
    "token string, days int, seen long, total long, rise double, fall double, "
    "changes array<struct<day: date, direction: string, share_before: double>>"
)

#: A day's number since 1970 and its counted lines.
Day = tuple[int, int]


def lines_with_token(rows: DataFrame, params: ModelParams = DEFAULT) -> DataFrame:
    """``(day, token, lines)``; the row without a token counts all lines of the day."""
    weighted = rows.groupBy("day", "subject").agg(F.count(F.lit(1)).alias("weight"))
    found = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("tokens"))
    counted = tk.tokenize(weighted, params).select("day", F.explode(found).alias("token"), F.col("weight").alias("lines"))
    return _summed(counted)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "token").agg(F.sum("lines").alias("lines"))


def _days(counts: DataFrame) -> list[Day]:
    """The days of the counts in order: one row for each calendar day."""
    totals = counts.where("token is null").groupBy(F.unix_date("day")).agg(F.sum("lines"))
    return sorted(tuple(r) for r in totals.collect())


def advance(records: DataFrame | None, counts: DataFrame, past: list[Day], days: list[Day]) -> DataFrame:
    """Every token's record after ``days``, whose counts are given; ``past`` are the days before."""
    past_total = sum(n for _, n in past)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, seen, total, rise, fall = (c.to_numpy(zero_copy_only=False).copy() for c in batch.columns[1:6])
            changes = [c or [] for c in batch.column(6).to_pylist()]
            sizes = batch.column(7).value_lengths().to_numpy(zero_copy_only=False)
            lines = np.zeros((len(days), batch.num_rows), np.int64)
            at = np.searchsorted([d for d, _ in days], batch.column(7).flatten())
            lines[at, np.repeat(np.arange(batch.num_rows), sizes)] = batch.column(8).flatten()
            for (day, n), k in zip(days, lines, strict=True):
                share = seen / np.maximum(total, 1)
                judged = length >= LEARNING_DAYS
                rise = np.where(judged, np.maximum(rise + (k * np.log(2) - share * n), 0), 0)
                fall = np.where(judged, np.maximum(fall + (share * n / 2 - k * np.log(2)), 0), 0)
                changed = (rise > CERTAIN) | (fall > CERTAIN)
                for token in np.flatnonzero(changed).tolist():
                    direction = "rise" if rise[token] > CERTAIN else "fall"
                    changes[token].append({"day": day, "direction": direction, "share_before": share[token]})
                length, seen, total = length + 1, seen + k, total + n
                for part in (length, seen, total, rise, fall):
                    part[changed] = 0
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            moved = [pa.array(c, t) for c, t in zip((length, seen, total, rise, fall), kinds, strict=True)]
            change = pa.struct([("day", pa.int32()), ("direction", pa.string()), ("share_before", pa.float64())])
            dated = pa.struct([("day", pa.date32()), ("direction", pa.string()), ("share_before", pa.float64())])
            columns = [batch.column(0), *moved, pa.array(changes, pa.list_(change)).cast(pa.list_(dated))]
            yield pa.record_batch(columns, [*batch.schema.names[:7]])

    found = (
        counts.where("token is not null")
        .groupBy("token")
        .agg(F.collect_list(F.struct(F.unix_date("day").alias("day"), "lines")).alias("found"))
    )
    if records is None:
        records = counts.sparkSession.createDataFrame([], RECORDS)
    # A token that is new has been absent on all days before.
    unseen = {"days": len(past), "seen": 0, "total": past_total, "rise": 0.0, "fall": 0.0}
    kept = [F.coalesce(name, F.lit(value).cast(records.schema[name].dataType)).alias(name) for name, value in unseen.items()]
    numbered = F.transform("changes", lambda c: F.struct(F.unix_date(c["day"]).alias("day"), c["direction"].alias("direction"), c["share_before"].alias("share_before")))
    return (
        records.join(found, "token", "full_outer")
        .select(
            "token",
            *kept,
            numbered.alias("changes"),
            F.coalesce("found.day", F.array().cast("array<int>")).alias("at"),
            F.coalesce("found.lines", F.array().cast("array<long>")).alias("lines"),
        )
        .mapInArrow(run, RECORDS)
    )


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    root: str,
    epoch: int,
    allowed_days: int = 2,
    params: ModelParams = DEFAULT,
) -> None:
    rows = batch.select("subject", "ingested_at", utc_day(F.col("sent_at")).alias("day"))
    clock = rows.agg(F.max("ingested_at").alias("clock"))
    counts = lines_with_token(rows.where(F.col("ingested_at") <= close_time(F.col("day"), allowed_days)), params)
    before = vt.latest_version(spark, root, below=epoch)
    if before is not None:
        clock = vt.read_version(spark, root, "clock", before).unionByName(clock).agg(F.max("clock").alias("clock"))
        counts = _summed(vt.read_version(spark, root, "open", before).unionByName(counts))
    vt.write_version(clock, root, "clock", epoch)
    vt.write_version(counts, root, "counted", epoch)
    counts = vt.read_version(spark, root, "counted", epoch)
    now = vt.read_version(spark, root, "clock", epoch).first()["clock"]
    ended = F.coalesce(close_time(F.col("day"), allowed_days) <= F.lit(now), F.lit(False))
    vt.write_version(counts.where(ended), root, "ended", epoch)
    vt.write_version(counts.where(~ended), root, "open", epoch)

    new = vt.read_version(spark, root, "ended", epoch)
    records, past, days = None, [], _days(new)
    if before is not None:
        records, past = vt.read_version(spark, root, "records", before), _days(_ended(spark, root, before))
        if past and days and days[0][0] <= past[-1][0]:
            new = _summed(_ended(spark, root, epoch))
            records, past, days = None, [], _days(new)
    vt.write_version(advance(records, new, past, days), root, "records", epoch)
    vt.commit(spark, root, epoch, note="wording changes")


def _ended(spark: SparkSession, root: str, version: int) -> DataFrame:
    return vt.read_all(spark, root, "ended").where(F.col("v") <= version).drop("v")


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


def _changes(records: DataFrame) -> DataFrame:
    return records.select("token", F.explode("changes").alias("change")).select("token", "change.*")


def reported(spark: SparkSession, root: str) -> DataFrame:
    """``(token, day, direction, share_before)`` for the days that can no longer change."""
    return _changes(vt.read_version(spark, root, "records", vt.latest_version(spark, root)))


def at_end_of_input(spark: SparkSession, root: str) -> DataFrame:
    """The same with the days that are still open, for input that is complete."""
    version = vt.latest_version(spark, root)
    records, counts = (vt.read_version(spark, root, name, version) for name in ("records", "open"))
    return _changes(advance(records, counts, _days(_ended(spark, root, version)), _days(counts)))
