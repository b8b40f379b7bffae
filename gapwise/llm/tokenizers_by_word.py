"""Tokenizing with a cache of words, for tokenizers that drop white space.

Such a tokenizer treats every run of other characters on its own, so that a text's tokens are
those of its words in a row. Words repeat, so most cost one dictionary lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Generic, TypeVar

import regex
from tokenizers import Token, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

T = TypeVar("T")

#: Entries, and characters in their words, that a cache may hold before it starts afresh.
MOST_CACHED = 200_000
MOST_CACHED_CHARACTERS = 6_000_000

#: ``str.split`` also splits at these; for the tokenizer they are ordinary characters.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


#: How the vocabulary's pre-tokenizer splits a lower-case text.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_AS_BYTES = ByteLevel(add_prefix_space=False, use_regex=False)
#: How the vocabulary spells the Latin letters beyond ASCII, each by its UTF-8 bytes.
_SPELLED = str.maketrans(
    {c: _AS_BYTES.pre_tokenize_str(c)[0][0] for code in range(0x80, 0x180) for c in chr(code).lower() if c > "\x7f"}
)


def pre_tokens(word: str) -> list[str] | None:
    """The parts of a word that are merged on their own; None where the tokenizer must decide.

    That is so beyond Latin letters, and where a special token may hide.
    """
    if word.isprintable() and "<|" not in word and (word.isascii() or max(word) <= "ſ"):
        word = word.lower()
        return [word] if word.isalpha() else PRE_TOKEN.findall(word)
    return None


def merger(tokenizer: Tokenizer) -> Callable[[str], list[Token]]:
    """What turns one pre-token into its tokens."""
    merge = tokenizer.model.tokenize
    return lambda pre_token: merge(pre_token if pre_token.isascii() else pre_token.translate(_SPELLED))


def load(content: str) -> Tokenizer:
    """A tokenizer from the text of its .json file; refuses one that white space affects."""
    tokenizer = Tokenizer.from_str(content)

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if encode("Some \n words, 12") != encode("Some") + encode("words,") + encode("12"):
        raise ValueError("this tokenizer does not treat words between white space on their own")
    return tokenizer


class ByWord(Generic[T]):
    """Maps words to what ``resolve`` gives for them, which sees each new word once."""

    def __init__(self, resolve: Callable[[list[str]], Iterable[T]]):
        self.resolve = resolve
        self.known: dict[str, T] = {}
        self.characters = 0

    def of(self, text: str) -> list[T]:
        """The values of the text's words in order; all of a text that can't be split as one."""
        words = [text] if any(c in text for c in _SEPARATORS) else text.split()
        known = self.known
        if new := list(set(words).difference(known)):
            known.update(zip(new, self.resolve(new), strict=True))
            self.characters += sum(map(len, new))
        values = [known[w] for w in words]
        if len(known) > MOST_CACHED or self.characters > MOST_CACHED_CHARACTERS:
            known.clear()
            self.characters = 0
        return values
