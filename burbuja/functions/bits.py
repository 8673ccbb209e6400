"""Integer sets stored as bitmaps of 64-bit words.

To build one, group by `bitmap_word_index` and aggregate `bitmap_bit_mask` with ``bit_or``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_word_index(column: str) -> Column:
    """Return the index of the 64-bit word that contains an integer's bit."""
    return F.shiftright(column, 6)


def bitmap_bit_mask(column: str) -> Column:
    """Return the single-bit mask for an integer's position within its word."""
    return F.expr(f"shiftleft(1L, int(({column}) & 63))")
