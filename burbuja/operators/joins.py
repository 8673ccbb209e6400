"""Joins of a large table to a lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burbuja.functions.bits import bitmap_bit_mask, bitmap_word_index
from burbuja.sources.scratch import materialize

Keys = str | Sequence[str]

# Maximum dimension bytes, as estimated by Spark, that one task loads into a hash table.
_HASHED_BYTES = 2**25
# Minimum bytes on the large side of the join for each replica of the dimension.
_BYTES_PER_REPLICA = 2**24
_MAX_REPLICAS = 8


def to_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def estimated_bytes(rows: DataFrame) -> int:
    """Return the Spark optimizer's size estimate for ``rows``, in bytes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def with_size_stats(aggregated: DataFrame) -> DataFrame:
    """Materialize an aggregate to get accurate size statistics, unless it is already broadcastable.

    Spark assumes that an aggregate is as large as its input. With its actual size known, a small
    aggregate can be broadcast as a lookup, which avoids shuffling the large side of the join.
    """
    return aggregated if fits_broadcast(aggregated) else materialize(aggregated)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` without sending all rows of a skewed key to one task.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled, and adaptive
    query execution splits each skewed partition of ``rows`` across several tasks. Either way the
    join is lazy, so downstream filters and projections are still pushed down to the scans.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. With ``null_safe``, null keys
    match each other.
    """
    keys = to_key_list(on)
    join = null_safe_join if null_safe else _plain_join
    if fits_broadcast(lookup):
        return join(rows, F.broadcast(lookup), keys, how)

    # Spark skips skew optimization if a join shares its partitioning with an upstream or downstream
    # aggregate or join. An extra join key, derived from the others, prevents that.
    hash_col = unique_column_name("_route", rows, lookup)
    cast_keys = [F.col(key).try_cast(lookup.schema[key].dataType) for key in keys]
    sides = (side.withColumn(hash_col, F.hash(*cast_keys)) for side in (rows, lookup))
    return join(*sides, [*keys, hash_col], how).drop(hash_col)


def dimension_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str | None = None,
) -> DataFrame:
    """Join to a dimension with few rows per key, with memory use independent of ``rows``.

    Like `lookup_join`, but prefers a shuffle hash join when it cannot broadcast: each task builds a
    hash table from its dimension partition and probes it without sorting. If ``rows`` is much
    larger than the dimension, it is also salted by ``spread_by`` across a few dimension replicas.
    A dimension too large for the session's shuffle partitions falls back to a sort-merge join.
    """
    dim_bytes = max(estimated_bytes(dimension), 1)
    replica_limit = _HASHED_BYTES * get_shuffle_partitions(rows) // dim_bytes
    if fits_broadcast(dimension) or not replica_limit:
        return lookup_join(rows, dimension, key, how)
    fact_bytes = (
        estimated_bytes(rows)
        if spread_by in rows.columns and not rows.isStreaming
        else 0
    )
    n_replicas = min(
        fact_bytes // max(_BYTES_PER_REPLICA, 4 * dim_bytes),
        replica_limit,
        _MAX_REPLICAS,
    )
    if n_replicas < 2:
        return lookup_join(rows, dimension.hint("shuffle_hash"), key, how)
    salt_col = unique_column_name("_copy", rows, dimension)
    salted = rows.withColumn(salt_col, F.pmod(F.hash(spread_by), F.lit(n_replicas)))
    replicated = dimension.withColumn(
        salt_col, F.explode(F.lit(list(range(n_replicas))))
    )
    return salted.join(replicated.hint("shuffle_hash"), [key, salt_col], how).drop(
        salt_col
    )


def flag_matches(
    rows: DataFrame, lookup: DataFrame, on: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key is in ``lookup``. No row is duplicated."""
    keys = to_key_list(on)
    lookup_keys = lookup.select(keys).distinct().withColumn(flag_col, F.lit(True))
    flagged = lookup_join(rows, lookup_keys, keys, "left")
    return flagged.select(*rows.columns, F.isnotnull(flag_col).alias(flag_col))


def flag_ids(rows: DataFrame, lookup: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Like `flag_matches` for an integer ``key``, with no shuffle if its bitmaps can be broadcast."""
    if fits_broadcast(lookup) or not fits_broadcast(
        bitmaps := with_size_stats(build_id_bitmaps(lookup, key))
    ):
        return flag_matches(rows, lookup, key, flag_col)
    joined = lookup_join(
        rows.withColumn("_word", bitmap_word_index(key)), bitmaps, "_word", "left"
    )
    is_set = F.coalesce(
        F.col("_bits").bitwiseAND(bitmap_bit_mask(key)) != 0, F.lit(False)
    )
    return joined.select(*rows.columns, is_set.alias(flag_col))


def semi_join_ids(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` occurs in ``lookup``.

    The lookup keys are packed into bitmaps, so up to 64 times as many fit in a broadcast.
    """
    return filter_by_bitmaps(rows, with_size_stats(build_id_bitmaps(lookup, key)), key)


def build_id_bitmaps(rows: DataFrame, key: str) -> DataFrame:
    """Pack the values of an integer ``key`` into bitmaps, each row covering 64 consecutive ids."""
    return rows.groupBy(bitmap_word_index(key).alias("_word")).agg(
        F.bit_or(bitmap_bit_mask(key)).alias("_bits")
    )


def filter_by_bitmaps(rows: DataFrame, bitmaps: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is set in ``bitmaps``, as built by `build_id_bitmaps`."""
    joined = lookup_join(
        rows.withColumn("_word", bitmap_word_index(key)), bitmaps, "_word"
    )
    return joined.filter(F.col("_bits").bitwiseAND(bitmap_bit_mask(key)) != 0).select(
        rows.columns
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    aliases = {key: f"_right_{key}" for key in to_key_list(on)}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _plain_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str
) -> DataFrame:
    return left.join(right, on, how)
