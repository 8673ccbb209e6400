"""A Bloom filter stored as a table, so its size is not limited by a single machine's memory.

It is a split-block filter: each key hashes to one row of eight 64-bit words and sets one bit in
each word. Building it takes a single aggregation, and probing it takes a single join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burbuja.functions.bits import bitmap_bit_mask
from burbuja.operators.joins import lookup_join

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]


def build_filter(df: DataFrame, key: str, bits_per_key: int = 14) -> DataFrame:
    """Build a Bloom filter on ``key``. The false positive rate is about 0.2% at 14 bits per key."""
    n_blocks = max(1, math.ceil(df.count() * bits_per_key / (64 * len(_WORD_COLUMNS))))
    words = [
        F.bit_or(mask).alias(name) for name, mask in zip(_WORD_COLUMNS, _bits(key))
    ]
    blocks = df.filter(F.isnotnull(key)).groupBy(_block(key, n_blocks)).agg(*words)
    return blocks.withColumn("n_blocks", F.lit(n_blocks).cast("bigint"))


def probe_filter(df: DataFrame, bloom: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Add ``flag_col``, which is false only if the key is definitely not in the filter."""
    (n_blocks,) = bloom.select("n_blocks").first() or (1,)
    joined = lookup_join(df.select("*", _block(key, n_blocks)), bloom, "block", "left")
    might_contain = F.isnotnull("n_blocks")
    for name, mask in zip(_WORD_COLUMNS, _bits(key)):
        might_contain &= F.col(name).bitwiseAND(mask) != 0
    return joined.select(*df.columns, might_contain.alias(flag_col))


def _block(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("block")


def _bits(key: str) -> list[Column]:
    return [
        bitmap_bit_mask(f"shiftright(xxhash64('bits', {key}), {6 * i})")
        for i in range(len(_WORD_COLUMNS))
    ]
