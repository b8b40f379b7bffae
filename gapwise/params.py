"""Model parameters.

A hint model is defined by the order of its n-grams, the position that is masked, how many
start and end markers pad each subject, the vocabulary rules and the add-k smoothing constant.
All jobs take one :class:`ModelParams` so that training and scoring always agree; the
parameters are stored beside a saved model for the same reason.
"""

from __future__ import annotations

import dataclasses
import json
from dataclasses import dataclass


@dataclass(frozen=True)
class ModelParams:
    min_term_freq: int = 5
    max_vocab_size: int = 1_000_000
    min_tokens: int = 3
    unk: str = "<unk>"
    sos: str = "<sos>"
    eos: str = "<eos>"
    k: float = 1.0
    num_hints: int = 5
    n: int = 3
    num_start: int = 1
    num_end: int = 1
    mask_index: int = 2
    # Tokens kept as themselves when scoring drafts, on top of the vocabulary.
    prediction_extras: tuple[str, ...] = ("<sos>", "<eos>", ".", "?", "!", "$")
    # Vocabulary lookups are broadcast while the vocabulary is at most this many rows;
    # above it they fall back to shuffle joins.
    broadcast_vocab_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if self.n < 1:
            raise ValueError("n must be at least 1")
        if not 1 <= self.mask_index <= self.n:
            raise ValueError("mask_index must lie between 1 and n")
        if self.k < 0:
            raise ValueError("k must not be negative")
        if self.min_tokens < 1:
            raise ValueError("min_tokens must be at least 1")
        if self.num_hints < 1 or self.max_vocab_size < 1:
            raise ValueError("num_hints and max_vocab_size must be positive")
        if self.num_start < 0 or self.num_end < 0:
            raise ValueError("marker counts must not be negative")

    @property
    def markers(self) -> tuple[str, str, str]:
        """The three special tokens, which are never offered as hints."""
        return (self.unk, self.sos, self.eos)

    @property
    def mask_offset(self) -> int:
        """0-based position of the masked word inside an n-gram."""
        return self.mask_index - 1

    def with_(self, **changes) -> "ModelParams":
        return dataclasses.replace(self, **changes)

    def to_json(self) -> str:
        return json.dumps(dataclasses.asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "ModelParams":
        raw = json.loads(text)
        raw["prediction_extras"] = tuple(raw.get("prediction_extras", cls.prediction_extras))
        return cls(**raw)


DEFAULT = ModelParams()
# Next-word form: two start markers and the last of three positions masked.
NEXT_WORD = ModelParams(num_start=2, mask_index=3)
# Order two: one preceding word is the context.
BIGRAM = ModelParams(n=2, mask_index=2)
