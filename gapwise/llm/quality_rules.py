"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in Spark expression over the whole text, and every rule is a range
for one measure or for a ratio of two. :func:`verdict` turns the table into one boolean
expression, so that adding a rule means adding a line to :data:`RULES`.

Defined results: a null or empty text, or one of white space only, has no words and is
rejected. Repeated rows are judged alike. Extra columns of the input are never read, and an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.llm.common import WORD, let, table, words_of

#: Characters that mark markup, tables and padding rather than prose.
SYMBOLS = "#*$%&|<>"

#: Very common words of the languages served; prose of any length holds some of them.
STOP_WORDS = (
    # English
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as", "was", "be",
    # German
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "des", "dem", "nicht", "ein",
    # French
    "le", "la", "les", "de", "et", "du", "un", "une", "est", "que", "qui", "dans", "pour",
    # Spanish
    "el", "los", "las", "y", "en", "por", "con", "del", "su", "no", "al", "para",
)

#: Length of the word windows whose repetition counts.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """``low <= measure / per <= high``; a ratio with nothing below the line passes."""

    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


#: What every text must satisfy.
BASE_RULES = (
    Rule("n_words", low=20),
    Rule("n_repeat_words", per="n_words", high=0.30),
)

#: What prose satisfies beyond that.
RULES = (
    Rule("word_chars", per="n_words", low=2, high=15),
    Rule("n_symbols", per="n_words", high=0.10),
    Rule("n_stop_words", per="n_words", low=0.02),
    Rule("n_dup_lines", per="n_lines", high=0.50),
)


def verdict(rules: Sequence[Rule], measures: dict[str, Column]) -> Column:
    """One boolean expression that is true where every rule holds."""
    passed = F.lit(True)
    for r in rules:
        # Multiplying instead of dividing keeps whole-number thresholds exact.
        value = measures[r.measure] * 100
        base = measures[r.per] if r.per else F.lit(1)
        if r.low is not None:
            passed = passed & (value >= base * F.lit(round(r.low * 100, 6)))
        if r.high is not None:
            passed = passed & (value <= base * F.lit(round(r.high * 100, 6)))
    return passed


def _bytes_of(text: Column, chars: str) -> Column:
    """How many of the given ASCII characters the text holds."""
    rest = text
    for c in chars:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return F.octet_length(text) - F.octet_length(rest)


def _covered(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more."""

    def positions(ordered: Column) -> Column:
        def same(x: Column, at: Column) -> Column:
            return F.coalesce(F.get(ordered, at)["h"] == x["h"], F.lit(False))

        twins = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.sort_array(F.transform(twins, lambda x: x["i"]))

    pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    total = F.aggregate(
        let(F.sort_array(pairs), positions),
        start,
        lambda a, i: F.struct(
            (a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")
        ),
    )
    return total["n"]


def repeated_words(words: Column) -> Column:
    """Words in windows of eight that the text holds twice or more, the first included.

    Windows are compared by a 64-bit hash; only texts with a repetition are sorted.
    """

    def of_hashes(keys: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(keys) - (WINDOW - 1))
        windows = F.transform(starts, lambda i: F.xxhash64(F.slice(keys, i, WINDOW)))
        return let(
            windows,
            lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w)),
        )

    keys = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(keys, of_hashes))


def measures(text: Column) -> Column:
    """All measures of a text as one struct of longs."""
    text = F.coalesce(text, F.lit(""))
    gaps = _bytes_of(text, " \t\n\x0b\x0c\r")

    def of_lines(lines: Column) -> list[Column]:
        return [
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        ]

    def of_words(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
        by_line = let(lines, lambda x: F.struct(*of_lines(x)))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(text) - gaps,
            "n_symbols": _bytes_of(text, SYMBOLS),
            "n_repeat_words": repeated_words(words),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))),
        }
        return F.struct(*[c.cast("long").alias(k) for k, c in counts.items()], by_line.alias("by_line"))

    return let(words_of(text), of_words)


def judge(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per input row: ``row`` (the input as a struct), the measures and the verdict.

    ``base_failed`` is true where a rule of :data:`BASE_RULES` fails, ``kept`` where all hold.
    """
    found = docs.select(F.struct("*").alias("row"), measures(F.col(text_col)).alias("m"))
    by_name = {
        name: F.col(f"m.{name}")
        for name in ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_stop_words")
    } | {name: F.col(f"m.by_line.{name}").cast("long") for name in ("n_lines", "n_dup_lines")}
    base = verdict(BASE_RULES, by_name)
    return found.select(
        "row",
        *[c.alias(name) for name, c in by_name.items()],
        (~base).alias("base_failed"),
        (base & verdict(rules, by_name)).alias("kept"),
    )


def keep_good(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows that pass every rule, with their own columns only."""
    return judge(docs, text_col, rules).where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are fit for training, with the counts behind each verdict."""
    return judge(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept",
    )
