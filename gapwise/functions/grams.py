"""Column expressions over token arrays: padding, n-gram windows, masking and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapwise.params import ModelParams

MASK = "#"


def pad(tokens: Column, params: ModelParams) -> Column:
    """Start markers, the tokens, then end markers: once per subject."""
    parts = []
    if params.num_start:
        parts.append(F.array_repeat(F.lit(params.sos), params.num_start))
    parts.append(tokens)
    if params.num_end:
        parts.append(F.array_repeat(F.lit(params.eos), params.num_end))
    return F.concat(*parts) if len(parts) > 1 else tokens


def ngram_windows(tokens: Column, n: int) -> Column:
    """Array of every run of ``n`` adjacent elements; empty when the array is shorter than ``n``
    or null."""
    count = F.size(tokens) - n + 1
    return F.when(
        tokens.isNotNull() & (count >= 1),
        F.transform(F.sequence(F.lit(1), count), lambda i: F.slice(tokens, i, n)),
    ).otherwise(F.array().cast("array<array<string>>"))


def window_starts(tokens: Column, n: int) -> Column:
    """1-based start positions of every run of ``n`` adjacent elements (empty or null when the
    array is shorter or null). Exploding these and indexing the array stays inside whole-stage
    code generation, unlike building the windows with a higher-order ``transform``."""
    return F.when(F.size(tokens) >= n, F.sequence(F.lit(1), F.size(tokens) - n + 1))


def context_of(parts: list[Column], params: ModelParams) -> Column:
    """Masked context string of one n-gram given as position columns: ``a # b``."""
    return F.concat_ws(
        " ", *[F.lit(MASK) if i == params.mask_offset else p for i, p in enumerate(parts)]
    )


def center_word_of(parts: list[Column], params: ModelParams) -> Column:
    return parts[params.mask_offset]


def ngram_pattern(params: ModelParams) -> str:
    """One group per position of non-empty, space-free parts separated by single spaces."""
    return " ".join([r"(\S+)"] * params.n)


def mask_parts(parts: Column, params: ModelParams) -> Column:
    """Join mapped parts with single spaces; when there are ``n`` parts, mask the masked one."""
    masked = F.transform(
        parts, lambda p, i: F.when(i == params.mask_offset, F.lit(MASK)).otherwise(p)
    )
    return F.array_join(F.when(F.size(parts) == params.n, masked).otherwise(parts), " ")


def shortest_double_string(c: Column) -> Column:
    """Shortest digits that read back as the same double; ``E`` notation below 0.001.

    Spark's cast of a double to string follows Java's ``Double.toString`` layout: plain with at
    least one fractional digit from 0.001 up, ``9.99000999000999E-4`` below.
    """
    return c.cast("double").cast("string")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def utc_instant(iso: str) -> Column:
    """A timestamp literal for an ISO date-time read as UTC, e.g. ``2026-04-01``."""
    from datetime import datetime, timezone

    dt = datetime.fromisoformat(iso).replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(dt.timestamp()) * 1_000_000))
