"""String and array column expressions shared across operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, which inside a lambda means once per
    array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from zero to ``count``, exclusive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def ngram_at(items: Column, start: Column, length: int) -> list[Column]:
    """Return ``length`` consecutive array elements beginning at index ``start``."""
    return [items[start + offset] for offset in range(length)]


def find_all(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def array_sum(items: Column, func: Callable[[Column], Column]) -> Column:
    """Sum the integer-valued ``func`` over the elements of an array, as a long."""
    return F.aggregate(items, F.lit(0).cast("long"), lambda acc, item: acc + func(item))
