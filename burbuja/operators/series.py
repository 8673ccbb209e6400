"""Gap filling for daily time series."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burbuja.sources.scratch import materialize


def fill_missing_days(
    daily_df: DataFrame, key_col: str, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per key and ``fecha`` in the inclusive date range, zero-filling missing days.

    ``daily_df`` holds numeric measures by key and day. A key with no rows inside the range still
    gets a full series.
    """
    if last_day < first_day:
        raise ValueError(f"the period ends ({last_day}) before it starts ({first_day})")
    materialized_df = materialize(daily_df)
    dates = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("fecha")
    date_spine = materialized_df.select(key_col).distinct().select(key_col, dates)
    return date_spine.join(materialized_df, [key_col, "fecha"], "left").fillna(0)
