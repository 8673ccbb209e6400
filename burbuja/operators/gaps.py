"""Gap detection in a set of integers, without sorting the whole set in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burbuja.functions.bits import bitmap_bit_mask, bitmap_word_index
from burbuja.operators.groups import union_all

# Each level merges ranges within blocks of this many bits, so a task sees at most 2**21 ranges.
_BLOCK_BITS = (22, 43, 64)


def find_missing_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each gap between an integer column's min and max."""
    ranges = _find_consecutive_runs(df.filter(F.isnotnull(column)), column)
    gaps = []
    for bits in _BLOCK_BITS:
        block = [F.shiftright("low", bits)] if bits < 64 else []
        prev_high = F.lag("high").over(Window.partitionBy(*block).orderBy("low"))
        non_adjacent = ranges.withColumn("before", prev_high).filter("before + 1 < low")
        gaps.append(
            non_adjacent.selectExpr("before + 1 AS gap_start", "low - 1 AS gap_end")
        )
        ranges = ranges.groupBy(*block).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return union_all(gaps)


def _find_consecutive_runs(df: DataFrame, column: str) -> DataFrame:
    """Find runs of consecutive values within each bitmap word. Only the words are shuffled."""
    words = df.groupBy(bitmap_word_index(column).alias("word")).agg(
        F.bit_or(bitmap_bit_mask(column)).alias("bits")
    )
    run_starts = words.selectExpr("*", "explode(sequence(0, 63)) AS place").filter(
        "getbit(bits & ~shiftleft(bits, 1), place) = 1"
    )
    # Adding 1 to a word clears exactly its trailing one bits.
    shifted_bits = "shiftrightunsigned(bits, place)"
    run_length = f"bit_count({shifted_bits} & ~coalesce(try_add({shifted_bits}, 1), 0))"
    return run_starts.selectExpr(
        "word * 64 + place AS low", f"word * 64 + (place + {run_length} - 1) AS high"
    )
