"""Strict parsing of strings into typed values. Invalid input becomes null.

Spark's casts are more lenient than the warehouse allows (they accept ``2024-3-5`` as a date), and
they signal failure with exceptions, which is slow. Input is therefore validated with a regex
first, and only matching values are cast.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from burbuja.functions.text import empty_to_null, extract_full_match

DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")

# Regex for each date format token. Year zero is invalid.
_DATE_PARTS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits that fit the integer type ``data_type``."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path for the common digits-only case: matching costs half as much as extracting.
    digits = F.when(text.rlike(r"\A[0-9]++\z"), text).otherwise(
        extract_full_match(text, "[+-]?[0-9]++")
    )
    return empty_to_null(digits).try_cast(data_type)


def parse_date(text: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a valid date using the first of the numeric ``formats`` that matches exactly."""
    matches = {
        fmt: empty_to_null(extract_full_match(text, _date_pattern(fmt)))
        for fmt in formats
    }
    return F.coalesce(*(F.try_to_date(match, fmt) for fmt, match in matches.items()))


def _date_pattern(date_format: str) -> str:
    tokens = re.findall(r"y+|M+|d+|.", date_format)
    if any(token.isalpha() and token not in _DATE_PARTS for token in tokens):
        raise ValueError(
            f"{date_format!r} may only use {', '.join(_DATE_PARTS)} and punctuation"
        )
    return "".join(_DATE_PARTS.get(token, re.escape(token)) for token in tokens)


def is_well_formed(line: Column, separator: str, n_fields: int) -> Column:
    """Check that a CSV line has exactly ``n_fields`` fields, each unquoted or correctly quoted.

    A valid field either has no double quotes or is fully enclosed in them, with inner quotes
    doubled. Spark's CSV reader silently repairs malformed quoting, so it cannot do this check.
    """
    pattern = _field_pattern(separator)
    is_valid_quoted = F.concat(line, F.lit(separator)).rlike(
        rf"\A(?:{pattern}){{{n_fields}}}\z"
    )
    is_valid_unquoted = F.array_size(F.split(line, re.escape(separator))) == n_fields
    return F.when(line.contains('"'), is_valid_quoted).otherwise(is_valid_unquoted)


def split_fields(line: Column, separator: str) -> Column:
    """Split a well-formed CSV line and unquote its fields. Empty ones, even quoted, become null."""
    pattern = F.lit(_field_pattern(separator))
    matches = F.regexp_extract_all(F.concat(line, F.lit(separator)), pattern, 1)
    fields = F.when(line.contains('"'), matches).otherwise(
        F.split(line, re.escape(separator))
    )
    return F.transform(fields, _unquote)


def _field_pattern(separator: str) -> str:
    escaped_separator = re.escape(separator)
    return rf'("[^"]*+(?:""[^"]*+)*+"|[^"{escaped_separator}]*+){escaped_separator}'


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return empty_to_null(F.when(field.startswith('"'), unquoted).otherwise(field))
