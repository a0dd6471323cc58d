"""The closed alphabet that defines a word, and the token expressions built on it.

A word is a maximal run of these letters; every other character (digits, apostrophes,
hyphens, ç, œ, æ, ñ, Ÿ, µ, combining marks, byte-order marks, carriage returns) separates
words.  Letters are lower-cased after splitting, never before.
"""

from __future__ import annotations

from pyspark.sql import Column

# The letters of a word: ASCII letters plus these precomposed accented letters.
ACCENTED_LOWER = "áàâäãéèêëíìîïóòôöõúùûüýÿ"
ACCENTED_UPPER = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÝ"
LETTERS = "a-zA-Z" + ACCENTED_LOWER + ACCENTED_UPPER

WORD_PATTERN = f"[{LETTERS}]+"


def word_pattern(letters: str = LETTERS) -> str:
    """A maximal run of letters."""
    return f"[{letters}]+"


def empty_token_pattern(letters: str = LETTERS) -> str:
    """Lines that yield an empty token under a split on single non-letters: an empty
    line, a letter after two consecutive non-letters, or a letter after exactly one
    non-letter at the line start."""
    return rf"^\z|[^{letters}]{{2}}[{letters}]|^[^{letters}][{letters}]"


EMPTY_TOKEN_PATTERN = empty_token_pattern()


def yields_empty_token(text: Column, letters: str = LETTERS) -> Column:
    return text.rlike(empty_token_pattern(letters))
