"""As-of lookup of the value in effect on each row's date.

Each key's history is collected into one sorted timeline, which is attached with a regular join
and queried by binary search. This avoids sorting the rows or joining them to every history entry,
and rows with a hot key are split across tasks as in any other lookup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burbuja.functions.arrays import count_up_to


def build_timelines(
    history: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Build a ``timeline`` per key. Given one row per key and date, the date range bounds its size."""
    entries = F.sort_array(F.collect_list(F.struct(date_col, value_col))).alias(
        "entries"
    )
    timeline_sql = (
        f"struct(entries.{date_col} AS days, entries.{value_col} AS values) AS timeline"
    )
    return history.groupBy(key).agg(entries).selectExpr(key, timeline_sql)


def value_as_of(timeline_col: str, date_col: str) -> Column:
    """Return the latest timeline value on or before ``date_col``, or null if there is none."""
    n_on_or_before = count_up_to(F.col(f"{timeline_col}.days"), F.col(date_col))
    return F.get(f"{timeline_col}.values", n_on_or_before - 1)
