"""Sigma clipping of integers, using exact arithmetic so that boundary values are never dropped."""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burbuja.operators.joins import lookup_join
from burbuja.schemas import ddl
from burbuja.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT_FIELDS = {
    "n_all": "bigint",
    "n_kept": "bigint",
    "low": "int",
    "high": "int",
    "mean": "double",
    "n_passes": "int",
}


def clip_outliers(
    df: DataFrame,
    key: str,
    value_col: str,
    sigmas: int = 3,
    *,
    values_per_task: int = 100_000,
) -> DataFrame:
    """Iteratively drop values more than ``sigmas`` standard deviations from their key's mean.

    Returns one row per key with the input row count ``n_all``; the ``n_kept``, ``low``, ``high``
    and ``mean`` of the values retained at convergence; and ``n_passes``, the number of passes that
    dropped a value. All passes for a key run on its histogram in a single task. Keys with more
    than ``values_per_task`` distinct values use one distributed aggregation per pass instead.
    """
    histogram = materialize(
        df.groupBy(key, F.col(value_col).alias("value")).agg(
            F.count("*").alias("frequency")
        )
    )
    sizes = histogram.groupBy(key).agg(
        F.count("*").alias("size"), F.sum("frequency").alias("n_all")
    )
    large_keys = sizes.where(F.col("size") > values_per_task).drop("size")
    if large_keys.isEmpty():
        return _clip_local(histogram, key, sigmas)
    large_keys = materialize(large_keys)
    local_stats = _clip_local(
        lookup_join(histogram, large_keys, key, "left_anti"), key, sigmas
    )
    return local_stats.unionByName(
        _clip_distributed(histogram, large_keys, key, sigmas)
    )


def limits(n: int, total: int, squares: int, sigmas: int) -> tuple[int, int]:
    """Return inclusive integer bounds for mean +/- ``sigmas`` population standard deviations."""
    margin = math.isqrt(sigmas**2 * (n * squares - total**2))
    return -((margin - total) // n), (total + margin) // n


def clip_histograms(
    values: pd.Series, frequencies: pd.Series, sigmas: int
) -> pd.DataFrame:
    """Sigma-clip a batch of sorted histograms and return the result fields of `clip_outliers`.

    The retained bins of a key are contiguous, so each pass only moves two indices over prefix sums.
    """
    sizes = values.map(len).to_numpy()
    bins, counts = (np.concatenate(column.tolist()) for column in (values, frequencies))
    # Use Python integers to keep sums of squares exact where int64 would overflow.
    exact_bins = np.append(0, bins).astype(object)
    weights = np.append(0, counts).astype(object)
    n, total, squares = (np.cumsum(weights * exact_bins**power) for power in range(3))
    offsets = np.arange(len(sizes)) * 2**33
    offset_bins = np.repeat(offsets, sizes) + bins

    end = np.cumsum(sizes)
    start = end - sizes
    n_passes = np.zeros_like(sizes)
    active = np.arange(len(sizes))
    n_all = n[end] - n[start]
    while len(active):
        old_start, old_end = start[active], end[active]
        moments = (sums[old_end] - sums[old_start] for sums in (n, total, squares))
        low, high = np.array(np.frompyfunc(limits, 4, 2)(*moments, sigmas), np.int64)
        start[active] = np.maximum(
            np.searchsorted(offset_bins, offsets[active] + low), old_start
        )
        end[active] = np.minimum(
            np.searchsorted(offset_bins, offsets[active] + high + 1), old_end
        )
        active = active[end[active] - start[active] < old_end - old_start]
        n_passes[active] += 1
    n_kept = n[end] - n[start]
    mean = (total[end] - total[start]) / n_kept
    fields = n_all, n_kept, bins[start], bins[end - 1], mean, n_passes
    return pd.DataFrame(dict(zip(_RESULT_FIELDS, fields)))


def _clip_local(histogram: DataFrame, key: str, sigmas: int) -> DataFrame:
    @F.pandas_udf(ddl(_RESULT_FIELDS))
    def clip(values: pd.Series, frequencies: pd.Series) -> pd.DataFrame:
        return clip_histograms(values, frequencies, sigmas)

    sorted_bins = F.sort_array(F.collect_list(F.struct("value", "frequency")))
    bins = histogram.groupBy(key).agg(sorted_bins.alias("bins"))
    clipped = bins.select(key, clip("bins.value", "bins.frequency").alias("kept"))
    return clipped.select(key, "kept.*")


def _clip_distributed(
    histogram: DataFrame, keys: DataFrame, key: str, sigmas: int
) -> DataFrame:
    @F.pandas_udf("least bigint, most bigint")
    def compute_bounds(
        n: pd.Series, total: pd.Series, squares: pd.Series
    ) -> pd.DataFrame:
        results = [limits(*map(int, sums), sigmas) for sums in zip(n, total, squares)]
        return pd.DataFrame(results, columns=["least", "most"])

    decimal_value = F.col("value").cast("decimal(10,0)")
    inliers = materialize(lookup_join(histogram, keys, key, "left_semi"))
    state = keys.selectExpr(key, "n_all", "n_all AS n_kept", "0 AS n_passes")
    n_bins, prev_n_bins = inliers.count(), None
    while n_bins != prev_n_bins:
        moments = inliers.groupBy(key).agg(
            F.sum("frequency").alias("n"),
            F.sum(decimal_value * F.col("frequency")).alias("total"),
            F.sum(decimal_value * decimal_value * F.col("frequency")).alias("squares"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        state = materialize(
            moments.join(state.select(key, "n_all", "n_kept", "n_passes"), key).select(
                key,
                "n_all",
                F.col("n").alias("n_kept"),
                "low",
                "high",
                F.expr("double(total) / n").alias("mean"),
                F.expr("n_passes + int(n < n_kept)").alias("n_passes"),
                compute_bounds("n", "total", "squares").alias("bounds"),
            )
        )
        bounded = lookup_join(inliers, state.select(key, "bounds.*"), key)
        inliers = materialize(
            bounded.where("value BETWEEN least AND most").select(inliers.columns)
        )
        n_bins, prev_n_bins = inliers.count(), n_bins
    return state.drop("bounds")
