"""Text cleaning and normalization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from unicodedata import normalize

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    substring,
    translate,
    trim,
    when,
)

# Maps accented lowercase Latin letters to their unaccented equivalents.
_ACCENT_FOLDING_MAP = {
    letter: normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if normalize("NFD", letter)[0] in ascii_lowercase
}


def trimmed(value: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return nullif(trim(value), lit(""))


def truncate_text(value: Column, length: int | None) -> Column:
    """Truncate to ``length`` code points, like a cast to ``VARCHAR(length)``."""
    if length is None:
        return value
    return when(octet_length(value) > length, substring(value, 1, length)).otherwise(
        value
    )


def ascii_lower(value: Column | str) -> Column:
    """Lowercase A-Z only, so the result is independent of locale and Unicode version."""
    translated = translate(value, ascii_uppercase, ascii_lowercase)
    return when(_is_ascii(value), lower(value)).otherwise(translated)


def normalize_spaces(value: Column | str) -> Column:
    """Trim the text and collapse consecutive spaces into one."""
    return trim(regexp_replace(value, " {2,}", " "))


def match_key(value: Column | str) -> Column:
    """Normalize a name or email for matching: trim, lowercase A-Z, and return null if blank."""
    return ascii_lower(trimmed(value))


def phone_key(value: Column | str) -> Column:
    """Extract a phone number's digits, returning null for placeholders with no nonzero digit."""
    return when(regexp_like(value, lit("[1-9]")), regexp_replace(value, "[^0-9]", ""))


def folded(value: Column | str) -> Column:
    """Lowercase the text, strip accents and remove non-alphanumeric characters."""
    unaccented = translate(
        lower(value),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    normalized = when(_is_ascii(value), lower(value)).otherwise(unaccented)
    return regexp_replace(normalized, r"[^\p{L}\p{N}]", "")


def words(value: Column | str) -> Column:
    """Split text in any script into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(value), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _is_ascii(value: Column | str) -> Column:
    """Check for ASCII-only text, the common case, which can skip the slow ``translate`` call."""
    return octet_length(value) == F.length(value)
