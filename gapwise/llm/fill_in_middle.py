"""Fill-in-the-middle training texts: each document cut in three, its middle moved to the end.

A text is a row of units, words of ASCII letters and single other characters. Two cuts, drawn from a
hash of the document's id, fall between units. Where each unit starts is kept in a rank index: straight
lines predict the offset of a unit from its number, and one byte a unit holds what the line is off.
So a cut is one prediction and one exact correction, and the index takes an eighth of plain offsets.

Defined results: null is the empty text. Empty texts, texts that hold a marker and a tenth of the others
stay as they are (``plain``). A missing id counts as an empty one; equal ids and texts give equal
results. Extra columns are not read, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gapwise.llm.common import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentages of all texts that stay plain, and of the others that begin with the suffix.
PLAIN, SUFFIX_FIRST = 10, 20
#: Units that one line covers, unless it is off by more than a byte holds; a power of two.
SPAN = 1024
#: Slopes are whole numbers of 1 / 65,536 characters a unit.
SHIFT = 16


def boundaries(text: str) -> np.ndarray:
    """Where each unit of a text starts, in characters, and where the last one ends."""
    codes = np.frombuffer(text.encode("ascii"), np.uint8) if text.isascii() else np.frombuffer(
        text.encode("utf-32-le", "surrogatepass"), np.uint32
    )
    letter = ((codes | 32) >= ord("a")) & ((codes | 32) <= ord("z"))
    starts = ~letter
    starts[:1] = True
    starts[1:] |= ~letter[:-1]
    return np.append(np.flatnonzero(starts), len(codes))


class RankIndex:
    """The values of a rising array by lines over ranges of ranks, corrected by a byte for each value."""

    def __init__(self, values: np.ndarray):
        self.size = n = len(values)
        self.off = np.zeros(n, np.int8)
        lines, span, left = [], SPAN, np.arange(0, n, SPAN)
        while len(left):
            steps = np.arange(span)
            ends = np.minimum(left + span, n) - 1
            ranks = np.minimum(left[:, None] + steps, ends[:, None])
            low = values[left]
            slope = (values[ends] - low << SHIFT) // np.maximum(ends - left, 1)
            off = values[ranks] - low[:, None] - (slope[:, None] * (ranks - left[:, None]) >> SHIFT)
            close = (np.abs(off) < 128).all(axis=1)
            self.off[ranks[close]] = off[close]
            lines.append(np.stack([left, low, slope])[:, close])
            # A line that is too far off gives way to two of half its span; one value is always exact.
            span //= 2
            left = np.concatenate([left[~close], left[~close] + span])
            left = left[left < n]
        found = np.concatenate(lines, axis=1)
        self.starts, self.lows, self.slopes = found[:, found[0].argsort()]

    def __getitem__(self, rank: int) -> int:
        line = self.starts.searchsorted(rank, "right") - 1
        predicted = self.lows[line] + (self.slopes[line] * (rank - self.starts[line]) >> SHIFT)
        return int(predicted + self.off[rank])


def rearranged(key: str, text: str) -> tuple[int, str, int | None, int | None, str]:
    """``(units, form, prefix characters, middle characters, output)`` of one text."""
    index = RankIndex(boundaries(text))
    units = index.size - 1
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, plain, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or plain % 100 >= 100 - PLAIN or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return units, "plain", None, None, text
    start, end = (index[cut] for cut in sorted((first % (units + 1), second % (units + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < SUFFIX_FIRST:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return units, form, start, end - start, output


def rearrange(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """``(id, n, form, prefix_chars, middle_chars, output)`` for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (f"{seed}:{key or ''}" for key in batch.column(1).to_pylist())
            if found := [rearranged(key, text.as_py() or "") for key, text in zip(keys, batch.column(2), strict=True)]:
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
                yield pa.record_batch([batch.column(0), *columns], schema.names)

    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    names = {"n": LongType(), "form": StringType(), "prefix_chars": LongType(), "middle_chars": LongType()}
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType)])
    for name, kind in (names | {"output": StringType()}).items():
        schema = schema.add(name, kind)
    return docs.select(id_col, F.col(id_col).cast("string").alias("key"), text_col).mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that an output of the given form was made from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (
        F.when(form == "psm", F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
        .when(form == "spm", F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1)))
        .otherwise(output)
    )


def document_rearrangements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was cut, with digests of the training text and of the text rebuilt from it."""
    made = rearrange(table(spark, data_dir, "documents"))
    return made.select(
        *[c for c in made.columns if c != "output"],
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
