"""Near-duplicate texts by weighted minwise hashing (BagMinHash).

A text is a bag of runs of five words. Its signature holds, for each of a fixed number of
slots, the first arrival among Poisson processes: every run has one for each range of weights
(0 to 1, 1 to 2, 2 to 4, ...), seeded by run and range, whose arrivals fall on random slots and
weights and count where the run's own weight reaches. Two texts agree in a slot with exactly
the probability of their weighted Jaccard similarity. An arrival later than all slots' firsts
ends a process, so long texts cost about one arrival a run.

Texts that agree in a band of slots meet in a bucket. Each is first compared with the bucket's
first text; the overlap of the two bags decides the link, and linked texts form a class. Where a
bucket still holds texts of several classes, every pair between these whose signatures leave it
open is compared as well. So a large group of copies costs one comparison a text, and no class
falls apart because its first text is unlike some of the others.

Defined results: texts equal byte for byte are one class; texts without a word (null, empty,
white space) are each alone; a text under five words is one run. The class id is the smallest
document id in it, and null only if no document of it has one. Rows may share an id or have none:
each takes part on its own, and of a class one row is kept. Extra columns are not read, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.llm.common import numbered, stored, table
from gapwise.llm.word_hashes import mix, shingles

RUN = 5
SIMILARITY = 0.8
#: With 25 bands of 5 slots, a pair of similarity 0.8 is missed once in 20,000 times.
BANDS, BAND_SLOTS = 25, 5
SLOTS = BANDS * BAND_SLOTS
#: Pairs whose estimate is more than four standard errors too low need no closer look.
HARDLY = 0.66
#: Texts of a bucket that one task compares; larger buckets are compared block by block.
BLOCK_ROWS = 1000


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's different runs of words and how often each occurs."""
    return np.unique(shingles(text, RUN), return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][at_a], b[1][at_b]).sum()
    return both / max(a[1].sum() + b[1].sum() - both, 1)


def signature(runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The identity of the first arrival in each slot."""
    first, who = np.full(SLOTS, np.inf), np.zeros(SLOTS, np.uint64)
    seeds, lows, widths, reach = [runs], [np.zeros(len(runs))], [np.ones(len(runs))], [weights]
    low = 1
    while (more := weights > low).any():
        seeds.append(mix(runs[more] + np.uint64(low)))
        for parts, value in ((lows, low), (widths, low)):
            parts.append(np.full(more.sum(), float(value)))
        reach.append(weights[more])
        low *= 2
    seed, low, width, weight = map(np.concatenate, (seeds, lows, widths, reach))
    time, arrival = np.zeros(len(seed)), 0
    while len(seed):
        ahead = -(-6 * SLOTS // len(seed))  # mostly enough to reach every slot
        numbers = np.arange(arrival + 1, arrival + ahead + 1, dtype=np.uint64)
        drawn = mix(seed[:, None] + numbers * np.uint64(0xD1342543DE82EF95))
        wait = -np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / width[:, None]
        times = time[:, None] + np.cumsum(wait, axis=1)
        other = mix(drawn)
        slot = ((other & np.uint64(0xFFFFFFFF)) * np.uint64(SLOTS) >> np.uint64(32)).astype(np.int64)
        counts = low[:, None] + (other >> np.uint64(32)) * 2.0**-32 * width[:, None] < weight[:, None]
        slot, at, name = slot[counts], times[counts], drawn[counts]
        np.minimum.at(first, slot, at)
        won = first[slot] == at
        who[slot[won]] = name[won]
        time, arrival = times[:, -1], arrival + ahead
        alive = time < first.max()
        seed, low, width, weight, time = (x[alive] for x in (seed, low, width, weight, time))
    return who


def sketches(rows: DataFrame) -> DataFrame:
    """``(id, doc_id, digest, slots, bands)``: one byte for each slot, and a hash for each band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, SLOTS + 1, dtype=np.uint64)).reshape(BANDS, BAND_SLOTS) | np.uint64(1)
        for batch in batches:
            slots, bands = [], []
            for text in batch.column(3):
                runs, weights = bag(text.as_py() or "")
                if len(runs):
                    who = signature(runs, weights)
                    slots.append(who.astype(np.uint8).tobytes())
                    bands.append(mix((who.reshape(BANDS, BAND_SLOTS) * factors).sum(axis=1)).view(np.int64))
                else:
                    slots.append(None)
                    bands.append(None)
            columns = [pa.array(slots, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.record_batch([*batch.columns[:3], *columns], names)

    names = ["id", "doc_id", "digest", "slots", "bands"]
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("id", "doc_id", F.md5("text").alias("digest"), "text").mapInArrow(
        run, f"id long, doc_id {id_type}, digest string, slots binary, bands array<long>"
    )


def estimate(slots: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The estimated similarity of each row of slots to the other's, or to a single other."""
    return ((slots == others).mean(axis=1) - 1 / 256) / (1 - 1 / 256)


def first_meetings(texts: DataFrame) -> DataFrame:
    """``(a, b)``: every text ``b`` with the first text of each bucket that it lies in; ``a < b``."""
    members = texts.select("id", F.explode("bands").alias("bucket"))
    firsts = members.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    met = members.join(firsts.select("bucket", "a"), "bucket").where("a < id")
    return met.select("a", F.col("id").alias("b")).distinct()


def likely(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose signatures do not rule out a link."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, SLOTS) for k in (2, 3)
            )
            kept = pa.array(estimate(left, right) >= HARDLY)
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(kept)

    slots = texts.select("id", "slots")
    both = pairs.join(slots.toDF("b", "right"), "b").join(slots.toDF("a", "left"), "a")
    return both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def meetings(texts: DataFrame) -> DataFrame:
    """``(bucket, pair, id, class, slots)``: what is left to compare in buckets of several classes.

    ``texts`` holds ``(id, class, slots, bands)``. A large bucket is given as pairs of blocks. The
    texts of its largest class then meet the others only, so a group of copies costs as much as
    it has texts, times those that did not join it.
    """
    members = texts.select("id", "class", F.explode("bands").alias("bucket"))
    # Bands of a small group mostly hold the same texts; one bucket of each such set is enough.
    buckets = (
        members.groupBy("bucket", "class")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("who"))
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("classes"),
            F.sum("n").alias("n"),
            F.bit_xor("who").alias("who"),
            F.max(F.struct("n", "class")).alias("home"),
        )
        # Of two texts, one is the first, which the other has met.
        .where("classes > 1 and n > 2")
        .groupBy("n", "who")
        .agg(F.min(F.struct("bucket", "home")).alias("one"))
        .select("one.*", "n")
    )

    def blocks(rows: Column) -> Column:
        return F.ceil(rows / F.lit(BLOCK_ROWS / 2)).cast("int")

    def pairs(kind: str, count: Column, pair: Callable[[Column], tuple[Column, Column]]) -> Column:
        return F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.xxhash64(F.lit(kind), *pair(k)))

    own, home, others = F.col("own"), F.col("home_blocks"), F.col("other_blocks")
    at_home = F.col("class") == F.col("home.class")
    met = (
        F.when(F.col("n") <= BLOCK_ROWS, F.array(F.lit(0).cast("long")))
        .when(at_home, pairs("home", others, lambda k: (own, k)))
        .otherwise(
            F.concat(
                pairs("home", home, lambda k: (k, own)),
                pairs("others", others, lambda k: (F.least(k, own), F.greatest(k, own))),
            )
        )
    )
    return (
        members.join(buckets, "bucket")
        .withColumns({"home_blocks": blocks(F.col("home.n")), "other_blocks": blocks(F.col("n") - F.col("home.n"))})
        .withColumn("own", F.pmod(F.xxhash64("id"), F.when(at_home, home).otherwise(others)).cast("int"))
        .select("bucket", "id", "class", F.explode(met).alias("pair"))
        .join(texts.select("id", "slots"), "id")
    )


def bodies(rows: DataFrame) -> DataFrame:
    """``(digest, text)``: each different text once."""
    return rows.select(F.md5("text").alias("digest"), "text").dropDuplicates(["digest"])


def verified(links: DataFrame, texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The links whose bags overlap enough, by the whole texts."""

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, first = None, None  # the rows come by their first text, which may have many links
        for batch in batches:
            kept = []
            for a, left, right in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3), strict=True):
                if a != at:
                    at, first = a, bag(left.as_py())
                kept.append(similarity(first, bag(right.as_py())) >= SIMILARITY)
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    digests, whole = texts.select("id", "digest"), bodies(rows)
    both = (
        links.join(digests.toDF("b", "of_b"), "b")
        .join(digests.toDF("a", "of_a"), "a")
        .join(whole.toDF("of_b", "right"), "of_b")
        .join(whole.toDF("of_a", "left"), "of_a")
    )
    return both.select("a", "b", "left", "right").mapInArrow(overlap, "a long, b long")


def links_between(texts: list[str], classes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join all classes with similar texts, found by comparing every pair between classes."""
    bags = [bag(t) for t in texts]
    weights = np.concatenate([w for _, w in bags])
    runs, at = np.unique(np.concatenate([r for r, _ in bags]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum([len(r) for r, _ in bags])])
    totals = np.add.reduceat(weights, starts[:-1])
    own = np.zeros(len(runs), weights.dtype)
    classes = np.unique(classes, return_inverse=True)[1]
    # Of two texts in different classes, one at least is outside the largest class.
    for text in np.flatnonzero(classes != np.bincount(classes).argmax()).tolist():
        part = slice(starts[text], starts[text + 1])
        own[at[part]] = weights[part]
        both = np.add.reduceat(np.minimum(own[at], weights), starts[:-1])
        own[at[part]] = 0
        for other in np.flatnonzero(both >= SIMILARITY * (totals + totals[text] - both)).tolist():
            if classes[other] != classes[text]:
                yield text, other
                classes[classes == classes[other]] = classes[text]


def missing_links(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """``(a, b)``: what still links texts that share a bucket but not yet a class; ``a < b``."""

    def undecided(bucket: pd.DataFrame) -> pd.DataFrame:
        slots = np.frombuffer(b"".join(bucket["slots"]), np.uint8).reshape(len(bucket), SLOTS)
        classes = bucket["class"].to_numpy()
        found = np.zeros(len(bucket), bool)
        names, sizes = np.unique(classes, return_counts=True)
        for at in np.flatnonzero(classes != names[sizes.argmax()]).tolist():
            near = (estimate(slots, slots[at]) >= HARDLY) & (classes != classes[at])
            found |= near
            found[at] |= near.any()
        return bucket.loc[found, ["bucket", "pair", "id", "class"]]

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        ids = bucket["id"].to_numpy()
        found = np.array([*links_between(bucket["text"].tolist(), bucket["class"].to_numpy())], int).reshape(-1, 2)
        a, b = ids[found[:, 0]], ids[found[:, 1]]
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return (
        meetings(texts)
        .groupBy("bucket", "pair")
        .applyInPandas(undecided, "bucket long, pair long, id long, class long")
        .join(texts.select("id", "digest"), "id")
        .join(bodies(rows), "digest")
        .select("bucket", "pair", "id", "class", "text")
        .groupBy("bucket", "pair")
        .applyInPandas(compare, "a long, b long")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """``(id, first)``: each linked id with the smallest id that links lead to.

    Each round ties every node's neighbours to the smallest among them, first the larger
    neighbours, then the smaller ones; the links become stars within a logarithmic number.
    """

    def tie(pairs: DataFrame, larger: bool) -> DataFrame:
        if larger:
            pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = pairs.groupBy("b").agg(F.min("a").alias("m")).withColumn("m", F.least("m", "b"))
        tied = pairs.join(smallest, "b")
        if larger:
            tied = tied.where("a > b").select(F.col("m").alias("a"), F.col("a").alias("b"))
        else:
            tied = tied.select(F.col("m").alias("a"), F.col("a").alias("b")).unionByName(
                smallest.select(F.col("m").alias("a"), "b")
            )
        return tied.where("a < b").distinct()

    links = stored(links, "links")
    before = None
    while True:
        links = stored(tie(tie(links, larger=True), larger=False), "links")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("b").alias("id"), F.col("a").alias("first"))
        before = state


def grouped(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The classes of ``(id, doc_id, text)`` rows, whose ``id`` is unique and never null.

    The ids need not be the same each time that the rows are read.

    Gives the rows' sketches, ``(digest, class)`` for every text with words, and ``(class, head)``,
    where ``head`` is the row with the smallest document id.
    """
    found = stored(sketches(rows), "sketches")
    head = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id"))
    texts = stored(
        found.where("slots is not null")
        .groupBy("digest")
        .agg(head.alias("head"), F.first("slots").alias("slots"), F.first("bands").alias("bands"))
        .select("digest", "head.id", "head", "slots", "bands"),
        "texts",
    )
    linked = components(verified(stored(likely(first_meetings(texts), texts), "candidates"), texts, rows))
    parted = texts.join(linked, "id", "left").withColumn("class", F.coalesce("first", "id"))
    missing = stored(missing_links(parted, rows), "missing-links")
    if not missing.isEmpty():
        linked = components(linked.select(F.col("first").alias("a"), F.col("id").alias("b")).unionByName(missing))
    by_text = texts.join(linked, "id", "left").select("digest", "head", F.coalesce("first", "id").alias("class"))
    return found, by_text.select("digest", "class"), by_text.groupBy("class").agg(F.min("head").alias("head"))


def classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)`` for every document; needs columns ``doc_id`` and ``text``."""
    found, by_text, heads = grouped(docs.select(F.monotonically_increasing_id().alias("id"), "doc_id", "text"))
    named = by_text.join(heads, "class").select("digest", F.col("head.doc_id").alias("class_id"))
    alone = found.where("slots is null").select("doc_id", F.col("doc_id").alias("class_id"))
    with_words = found.where("slots is not null").select("digest", "doc_id")
    return with_words.join(named, "digest").select("doc_id", "class_id").unionByName(alone)


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of each class, with its own columns only.

    Rows without words are kept once for each document id.
    """
    rows = numbered(docs)
    found, _, heads = grouped(rows.select(F.col("key").alias("id"), "row.doc_id", "row.text"))
    unnamed = F.when(F.col("doc_id").isNull(), F.col("id"))
    alone = found.where("slots is null").groupBy("doc_id", unnamed).agg(F.min("id").alias("key")).select("key")
    kept = heads.select(F.col("head.id").alias("key")).unionByName(alone)
    return rows.join(kept, "key", "left_semi").select("row.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return classes(table(spark, data_dir, "documents").select("doc_id", "text"))
