"""Per-group row selection that reduces each group before the shuffle."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from burbuja.operators.joins import Keys, to_key_list


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    collected = df.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected


def latest(df: DataFrame, keys: Keys, order_by: Keys) -> DataFrame:
    """Return the latest row for each key, according to the ``order_by`` columns."""
    keys = to_key_list(keys)
    value_cols = [name for name in df.columns if name not in keys]
    latest_values = F.max_by(
        F.struct(*value_cols), F.struct(*to_key_list(order_by))
    ).alias("_last")
    return (
        df.groupBy(keys).agg(latest_values).select(*keys, "_last.*").select(df.columns)
    )


def top_per_group(
    df: DataFrame, keys: Keys, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit to each input partition before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives an entire large group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*to_key_list(keys)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
