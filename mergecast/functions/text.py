"""Column expressions for free-text features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    unhex,
)

# Whitespace is defined as the Unicode White_Space property plus the separators U+001C to U+001F.
_NON_WHITESPACE_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]"
# The Unicode pictograph blocks treated as emoji, and their shared two-byte UTF-8 prefix.
_EMOJI_PATTERN = r"[\x{1F300}-\x{1FAFF}]"
_EMOJI_LEAD_BYTES = b"\xf0\x9f"


def text_length(text: Column) -> Column:
    """Return the length in code points, or 0 for null."""
    return coalesce(length(text), lit(0))


def word_count(text: Column) -> Column:
    """Return the number of whitespace-separated words, or 0 for null."""
    return coalesce(regexp_count(text, lit(_NON_WHITESPACE_PATTERN + "+")), lit(0))


def has_content(text: Column) -> Column:
    """Return true if the text contains a non-whitespace character."""
    return text.rlike(_NON_WHITESPACE_PATTERN)


def contains_emoji(text: Column) -> Column:
    """Return true if the text contains a code point from U+1F300 to U+1FAFF."""
    # The byte search rules out most texts without decoding them.
    return contains(text.cast("binary"), lit(_EMOJI_LEAD_BYTES)) & text.rlike(
        _EMOJI_PATTERN
    )


def ascii_words(text: Column) -> Column:
    """Extract all sequences of ASCII letters, preserving order and case."""
    return regexp_extract_all(text, lit("[A-Za-z]+"), 0)


def text_key(text: Column) -> Column:
    """Return the binary SHA-256 digest, used as a compact join key for long texts."""
    return unhex(sha2(text, 256))
