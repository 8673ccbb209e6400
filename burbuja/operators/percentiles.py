"""Exact percentiles from histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burbuja.operators.ordered import running_totals
from burbuja.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    percentiles: Mapping[str, int],
    extra_aggs: Sequence[Column] = (),
    *,
    values_per_task: int = 1_000_000,
) -> DataFrame:
    """Return ``n_rows`` and the exact nearest-rank percentiles for each key.

    Null values are ignored. Rows are first aggregated into a histogram, so a task sees one row per
    distinct value of a key regardless of the key's row count. With more than ``values_per_task``
    distinct values, a key's histogram is itself split across tasks. ``extra_aggs`` are additional
    aggregates over the histogram, whose ``frequency`` column is the row count for each value.
    """
    value_counts = df.groupBy(key_col, value_col).agg(
        F.count(value_col).alias("frequency")
    )
    histogram = materialize(value_counts.filter("frequency > 0"))
    (n_values,) = histogram.agg(F.approx_count_distinct(value_col, 0.2)).first()
    if n_values > values_per_task:
        cumulative_df = running_totals(
            histogram, [key_col], [value_col], {"n": "frequency"}
        )
    else:
        window = Window.partitionBy(key_col).orderBy(value_col)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        n = F.sum("frequency")
        cumulative_df = histogram.withColumns(
            {"n_through": n.over(window), "n_overall": n.over(full_window)}
        )
    percentile_aggs = [
        F.min(
            F.when(
                F.expr(f"n_through * 100 >= n_overall * {percent}"), F.col(value_col)
            )
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative_df.groupBy(key_col).agg(
        F.sum("frequency").alias("n_rows"), *percentile_aggs, *extra_aggs
    )
