"""Column expressions: text cleaning, token arrays, n-gram strings and number formatting."""

from gapwise.functions.text import (
    clean_text,
    detach_punctuation,
    lowercase,
    scrub,
    split_tokens,
    strip_placeholder,
    tokens_of,
)
from gapwise.functions.grams import (
    center_word_of,
    context_of,
    mask_parts,
    ngram_windows,
    pad,
    shortest_double_string,
    utc_day,
    utc_month,
)

__all__ = [
    "clean_text",
    "detach_punctuation",
    "lowercase",
    "scrub",
    "split_tokens",
    "strip_placeholder",
    "tokens_of",
    "center_word_of",
    "context_of",
    "mask_parts",
    "ngram_windows",
    "pad",
    "shortest_double_string",
    "utc_day",
    "utc_month",
]
