"""Unicode-aware trimming, counting and splitting of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode property White_Space.
_WHITE_SPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODE_POINTS))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether text is empty or whitespace-only, returning null for null input."""
    return ~text.rlike(r"\P{IsWhite_Space}")


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words."""
    return F.regexp_count(text, F.lit(r"\P{IsWhite_Space}+"))


def words(text: Column | str, min_length: int = 1) -> Column:
    """Extract lowercase tokens of letters, numbers and underscores with at least ``min_length`` code points."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"[\p{{L}}\p{{N}}_]{{{min_length},}}"), 0
    )


def main_genre(genre: Column | str = "genre") -> Column:
    """Return the first entry of a comma-separated genre list, without trimming or normalising it."""
    return F.substring_index(genre, ",", 1)


def fingerprint(*columns: Column | str) -> Column:
    """Compute a 32-byte SHA-256 digest of column names and values, to compare wide rows without shuffling them."""
    return F.unhex(
        F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "true"}), 256)
    )
