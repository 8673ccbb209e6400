"""Running totals and ranks over groups too large for a single window partition."""

import itertools
import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from burbuja.functions.arrays import json_literal
from burbuja.functions.measures import null_to_zero, total
from burbuja.operators.joins import null_safe_join, get_shuffle_partitions
from burbuja.sources.scratch import materialize

SEGMENT = "_segment"
MAX_PIVOTS = 2**17 - 1
SAMPLE_FRACTION = 0.01

_ROWS_PER_TASK = 1_000_000
_PIVOTS_PER_TASK = 8
_SAMPLES_PER_PIVOT = 6

Order = Sequence[Column | str]


def nulls_last(*keys: Column | str) -> list[Column | str]:
    """Return ascending sort keys that order nulls last for each key."""
    return [expr for key in keys for expr in (F.isnull(key), key)]


def with_segments(rows: DataFrame, order_by: Order) -> DataFrame:
    """Bucket rows into ascending ranges of ``order_by``, numbered in the `SEGMENT` column.

    The range boundaries (pivots) are evenly spaced keys from a sample, a few per task and at most
    `MAX_PIVOTS`. Rows equal to a pivot get an even segment number and rows between two pivots an
    odd one. Hot keys become pivots, so only even-numbered segments can be large, and those need no
    sorting. Sampling affects how balanced the segments are, never their order.

    The input is materialized first, so the result is cheap to read more than once.
    """
    keyed_df = _with_sort_key(materialize(rows), order_by)
    return _assign_segments(keyed_df, _choose_pivots(keyed_df, F.lit(1)))


def running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    measures: Mapping[str, Column | str],
    *,
    in_order: bool = False,
) -> DataFrame:
    """Add three sums per measure, partitioned by ``group_cols`` in ascending ``order_by`` order.

    ``<name>_before`` sums the strictly preceding rows, ``<name>_through`` also includes the current
    row and its ties, and ``<name>_overall`` sums the whole group. Empty sums are zero.

    Sums are computed per segment, and groups that span segments add the totals carried over from
    their other segments. Rows are shuffled once; with ``in_order`` that shuffle also sorts them.
    """
    segments = with_segments(rows, [*group_cols, *order_by])
    # Safe to broadcast: only groups at a segment boundary get a row, at most three per pivot.
    carry_over = F.broadcast(_carry_over_totals(segments, group_cols, measures))
    joined = null_safe_join(
        segments, carry_over, [SEGMENT, *group_cols], "left"
    ).withColumn("_origin", F.when(_is_single_key_segment(), F.spark_partition_id()))

    partition_cols = [SEGMENT, "_origin", *group_cols]
    sort_keys = {
        f"_key_{i}": F.col(key) if isinstance(key, str) else key
        for i, key in enumerate(order_by)
    }
    window = Window.partitionBy(*partition_cols).orderBy(*sort_keys)
    peer_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_cols = {}
    for name, measure in measures.items():
        offset = null_to_zero(f"_{name}_earlier")
        running_sum, peer_sum, partition_sum = (
            null_to_zero(F.sum(measure).over(w))
            for w in (window, peer_window, full_window)
        )
        total_cols[f"{name}_before"] = offset + running_sum - peer_sum
        total_cols[f"{name}_through"] = offset + F.coalesce(
            f"_{name}_tied", running_sum
        )
        total_cols[f"{name}_overall"] = F.coalesce(f"_{name}_overall", partition_sum)
    if in_order:
        joined = joined.repartitionByRange(*partition_cols)
    totals = joined.withColumns(sort_keys).withColumns(total_cols)
    return (totals.orderBy(*partition_cols, *sort_keys) if in_order else totals).select(
        *rows.columns, *total_cols
    )


def sort_with_rank(rows: DataFrame, order_by: Order, rank_col: str) -> DataFrame:
    """Sort rows ascending by ``order_by`` and add their 1-based rank as ``rank_col``."""
    counts = running_totals(rows, [], order_by, {"rows": F.lit(1)}, in_order=True)
    return counts.select(*rows.columns, (F.col("rows_before") + 1).alias(rank_col))


def sort_with_rank_by_counts(
    rows: DataFrame,
    columns: Sequence[str],
    rank_col: str,
    *,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Sort and rank by ``columns``, nulls last, without materializing the input.

    Use this instead of `sort_with_rank` when the input is cheap to recompute. A single count by
    ``columns`` gives both the segment boundaries and their row offsets, and the rows are then
    shuffled once.

    That count shuffles every distinct key. If a ``sample`` of about `SAMPLE_FRACTION` of the rows
    is given, the boundaries are chosen from it and the full input is counted by segment instead.
    Sampling affects how balanced the tasks are, never the ranks.
    """
    order_by = nulls_last(*columns)
    sample_df, fraction = (rows, 1) if sample is None else (sample, SAMPLE_FRACTION)
    counts = _with_sort_key(
        materialize(sample_df.groupBy(*columns).agg(F.count("*").alias("_n"))), order_by
    )
    pivots = _choose_pivots(counts, F.col("_n") * round(1 / fraction))
    exact_counts = (
        counts
        if sample is None
        else _with_sort_key(rows, order_by).withColumn("_n", F.lit(1))
    )
    sizes = dict(
        _assign_segments(exact_counts, pivots).groupBy(SEGMENT).sum("_n").collect()
    )
    ordered_sizes = (sizes.get(segment, 0) for segment in range(2 * len(pivots) + 2))
    offsets = list(itertools.accumulate(ordered_sizes, initial=0))
    offset_array = json_literal(json.dumps(offsets), "array<bigint>")
    start = offset_array[F.col(SEGMENT)]
    end = offset_array[F.col(SEGMENT) + 1]

    # Each task gets an equal range of row positions, so salting spreads a hot key across tasks.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), end - start)
    position = start + F.when(_is_single_key_segment(), salt).otherwise(0)
    n_tasks = min(_n_tasks(rows, offsets[-1]), len(pivots) + 1)
    task_id = (position / (offsets[-1] + 1) * n_tasks).cast("int")
    segments = _assign_segments(_with_sort_key(rows, order_by), pivots).withColumn(
        "_task", task_id
    )
    sort_keys = [F.asc_nulls_last(column) for column in columns]
    rank = F.rank().over(Window.partitionBy("_task", SEGMENT).orderBy(*sort_keys))
    ranked = segments.repartitionById(n_tasks, "_task").withColumn(
        rank_col, start + rank
    )
    return ranked.sortWithinPartitions("_task", SEGMENT, *sort_keys).select(
        *rows.columns, rank_col
    )


def _n_tasks(rows: DataFrame, n_rows: int) -> int:
    return max(get_shuffle_partitions(rows), math.ceil(n_rows / _ROWS_PER_TASK))


def _with_sort_key(rows: DataFrame, order_by: Order) -> DataFrame:
    fields = [expr for i, key in enumerate(order_by) for expr in (F.lit(f"k{i}"), key)]
    return rows.withColumn("_key", F.named_struct(*fields))


def _choose_pivots(keyed_df: DataFrame, weight: Column) -> list[str]:
    """Return 2**k - 1 ascending pivot keys as JSON, counting each row ``weight`` times."""
    n_rows = keyed_df.agg(total(weight)).first()[0]
    target_pivots = min(
        _PIVOTS_PER_TASK * _n_tasks(keyed_df, n_rows) - 1,
        math.isqrt(n_rows),
        MAX_PIVOTS,
    )
    n_ranges = 2 ** target_pivots.bit_length()
    n_samples = n_ranges * _SAMPLES_PER_PIVOT
    n_draws = (weight * min(1.0, n_samples / max(n_rows, 1)) + F.rand(seed=0)).cast(
        "int"
    )
    sample_df = (
        keyed_df.select("_key", n_draws.alias("n")).filter("n > 0").orderBy("_key")
    )
    key_counts = sample_df.limit(2 * n_samples).select(F.to_json("_key"), "n").collect()
    sample = [key for key, n in key_counts for _ in range(n)]
    return (
        [sample[len(sample) * i // n_ranges] for i in range(1, n_ranges)]
        if sample
        else []
    )


def _assign_segments(keyed_df: DataFrame, pivots: list[str]) -> DataFrame:
    array_type = ArrayType(keyed_df.schema["_key"].dataType)
    key = F.col("_key")
    search_index = F.col("_passed")

    def get_pivot(candidates: list[str], index: Column) -> Column:
        return F.get(json_literal(f"[{','.join(candidates)}]", array_type), index)

    # Unroll the binary search into one projection per step for codegen; a loop would be interpreted.
    df = keyed_df.withColumn("_passed", F.lit(0))
    for level in reversed(range(len(pivots).bit_length())):
        midpoint = get_pivot(pivots[2**level - 1 :: 2 ** (level + 1)], search_index)
        df = df.withColumn("_passed", search_index * 2 + (midpoint <= key).cast("int"))
    segment = search_index * 2 + F.when(
        get_pivot(pivots, search_index - 1) == key, 0
    ).otherwise(1)
    return df.withColumn(SEGMENT, segment).drop("_key", "_passed")


def _is_single_key_segment() -> Column:
    return F.col(SEGMENT) % 2 == 0


def _carry_over_totals(
    segments: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Column | str]
) -> DataFrame:
    """Compute the totals that a task cannot derive from its own rows of a segment."""
    totals = segments.groupBy(*group_cols, SEGMENT).agg(
        *(total(measure).alias(f"_{name}") for name, measure in measures.items())
    )
    window = Window.partitionBy(*group_cols).orderBy(SEGMENT)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = [
        (_is_single_key_segment() | (F.count("*").over(full_window) > 1)).alias(
            "_crosses"
        )
    ]
    for name in measures:
        columns += [
            F.sum(f"_{name}").over(preceding_window).alias(f"_{name}_earlier"),
            F.when(_is_single_key_segment(), F.col(f"_{name}")).alias(f"_{name}_tied"),
            F.sum(f"_{name}").over(full_window).alias(f"_{name}_overall"),
        ]
    return totals.select(*group_cols, SEGMENT, *columns).filter("_crosses")
