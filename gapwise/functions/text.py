"""Tokenizer steps as built-in column expressions.

The tokenizer lowercases, deletes the ``{{dynamic}}`` placeholder, turns every run of characters
other than ASCII letters, digits, ``_ . ? ! $`` and space into one space, puts a space before each
``.``, ``?`` and ``!``, and splits on runs of spaces. Spark evaluates the regular expressions with
Java's engine, where ``\\w`` is ASCII-only, so ``café`` loses its accented letter.
All steps stay inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The personalisation placeholder removed before scrubbing (after lowercasing, so any case).
PLACEHOLDER = "{{dynamic}}"
# Characters the tokenizer keeps; every run of other characters becomes one space.
DROPPED_RUN = r"[^\w.?!$ ]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Unicode default lowercasing (``İ`` gives ``i`` and a combining dot)."""
    return F.lower(_col(c))


def strip_placeholder(c: Column | str) -> Column:
    """Delete every literal placeholder, joining its neighbours: ``pre{{dynamic}}paid`` -> ``prepaid``."""
    return F.replace(_col(c), F.lit(PLACEHOLDER), F.lit(""))


def trim_space(c: Column | str) -> Column:
    """Remove white space of any kind from both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def scrub(c: Column | str) -> Column:
    """Turn each run of characters the tokenizer does not keep into one space."""
    return F.regexp_replace(_col(c), DROPPED_RUN, " ")


def detach_punctuation(c: Column | str) -> Column:
    """Insert a space before every ``.``, ``?`` and ``!``.

    Each character is handled on its own, so three literal replacements equal the regular
    expression ``([.?!]) -> ' $1'`` and avoid the regex engine.
    """
    out = _col(c)
    for p in ".?!":
        out = F.replace(out, F.lit(p), F.lit(" " + p))
    return out


def split_tokens(c: Column | str) -> Column:
    """Split cleaned text on runs of spaces.

    A leading space gives a leading empty token; no trailing empty token is produced; text of
    only spaces gives an empty array and the empty text one empty token.
    """
    c = _col(c)
    trimmed = F.rtrim(c)
    return (
        F.when((F.length(c) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " +"))
    )


def clean_text(c: Column | str) -> Column:
    """All cleaning steps before the split."""
    return detach_punctuation(scrub(strip_placeholder(lowercase(c))))


def tokens_of(c: Column | str) -> Column:
    """Token array of raw text; null text gives null."""
    return split_tokens(clean_text(c))
