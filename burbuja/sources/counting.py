"""Table writes that collect metrics on the written rows in the same pass.

Spark only guarantees that a retried task is counted once in a job's final stage. A table with a
layout shuffles its rows before writing, so its metrics are computed in a separate pass.
"""

from pyspark.sql import Column, DataFrame, Observation

from burbuja.functions.measures import total
from burbuja.sources.table import Marks, Table

Counts = dict[str, int]


def overwrite_and_count(
    table: Table, df: DataFrame, marks: Marks, **measures: Column
) -> Counts:
    """Call `Table.overwrite` and return the total of each measure over the written rows."""
    observation = Observation()
    totals = _total_columns(measures)
    if table.layout:
        return table.overwrite(df, marks).agg(*totals).first().asDict()
    table.overwrite(df.observe(observation, *totals), marks)
    return observation.get


def append_and_count(
    table: Table, df: DataFrame, marks: Marks, **measures: Column
) -> Counts:
    """Call `Table.append` and return each measure's total, even for an already committed batch."""
    observation = Observation()
    totals = _total_columns(measures)
    if table.layout or (marks and table.has(marks)):
        table.append(df, marks)
        return df.agg(*totals).first().asDict()
    table.append(df.observe(observation, *totals), marks)
    return observation.get


def _total_columns(measures: dict[str, Column]) -> list[Column]:
    return [total(measure).alias(name) for name, measure in measures.items()]
