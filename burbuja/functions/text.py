"""Whitespace, case and accent normalization.

Whitespace means ASCII whitespace and the non-breaking space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\s\xA0]"

# Spanish letters with diacritics and their ASCII equivalents.
ACCENTED = "áéíóúüñ"
UNACCENTED = "aeiouun"


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def clean_whitespace(text: Column | str) -> Column:
    """Collapse whitespace and convert blank strings to null, preserving case and accents."""
    return empty_to_null(collapse_whitespace(text))


def normalize_name(text: Column | str) -> Column:
    """Normalize a name for comparison: collapse whitespace, lowercase and strip accents."""
    return F.translate(F.lower(collapse_whitespace(text)), ACCENTED, UNACCENTED)


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise an empty string."""
    return F.regexp_extract(text, rf"\A{SPACE}*+({pattern}){SPACE}*+\z", 1)


def shape(text: Column | str) -> Column:
    """Return a value's format mask: ``9`` per ASCII digit and ``A`` per run of letters."""
    return F.translate(F.regexp_replace(text, r"\p{L}+", "A"), "012345678", "9" * 9)
