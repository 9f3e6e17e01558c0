"""Review text cleaning and tokenization."""

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    sha2,
    split,
    unhex,
)

# The built-in stop words: English first, then Indonesian.
STOP_WORDS = tuple("""
    a an and the is it in on for with to of
    dan di ini itu yg yang ke dari dengan saya ga gak
    tidak tapi sudah belum juga sangat sekali banget untuk
    """.split())

# Stop words that negate the following word.
NEGATIONS = ("tidak", "ga", "gak", "belum")

# All characters that Python's str.strip removes; U+3000 is the highest such code point.
_UNICODE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Java matches an enumerated character class with one table lookup, twice as fast as ranges.
_NOT_LETTER_OR_SPACE = f"[^{string.ascii_letters} \\t\\n\\x0B\\f\\r]"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes plain spaces."""
    return btrim(text, lit(_UNICODE_SPACE))


def clean_text(text: Column | str) -> Column:
    """Remove everything except ASCII letters and ASCII whitespace, then lowercase."""
    return lower(regexp_replace(text, _NOT_LETTER_OR_SPACE, ""))


def tokens(text: Column | str, split_on_any_space: bool = False) -> Column:
    """Clean and tokenize text, keeping empty tokens.

    By default the plain space is the only delimiter, so a token may contain a newline.
    """
    return split(clean_text(text), r"\s+" if split_on_any_space else " ")


def is_content_word(token: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Check whether a token is neither empty nor a stop word."""
    return ~token.isin("", *filter(None, stop_words))


def words(text: Column | str, split_on_any_space: bool = False) -> Column:
    """Return the content words of a text in order, including duplicates."""
    return F.filter(
        tokens(text, split_on_any_space), lambda token: is_content_word(token)
    )


def split_clauses(text: Column | str) -> Column:
    """Split text into clauses on punctuation and newlines."""
    return split(text, r"[.,;!?\n]+")


def distinct_words(text: Column | str) -> Column:
    """Return the distinct content words of a text."""
    return array_distinct(words(text))


def terms(text: Column | str) -> Column:
    """Return the distinct lowercased ASCII letter sequences in a text, including stop words."""
    normalized = lower(regexp_replace(text, "[^A-Za-z]+", " "))
    return array_remove(array_distinct(split(normalized, " ")), "")


def drop_null_entries(entries: Column | str) -> Column:
    """Remove nulls from a string array; a null array becomes an empty one."""
    return coalesce(array_compact(entries), array().cast("array<string>"))


def sha256_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text, for use as a compact key."""
    return unhex(sha2(text, 256))
