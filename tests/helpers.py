"""Test data builders, query plan inspection and pure Python reference implementations."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime
from fractions import Fraction
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.schemas import SALE_SCHEMA, TABLES, ddl
from burbuja.sources.files import Journal, unique_name
from tests.awkward import arrow_table


def make_source(spark: SparkSession, **rows: list[tuple]) -> dict[str, DataFrame]:
    """Build a job's input DataFrames from lists of rows, keyed by table name."""
    return {
        name: spark.createDataFrame(arrow_table(name, table_rows), ddl(TABLES[name]))
        for name, table_rows in rows.items()
    }


def sale(id_registro: int | None = 1, **fields: object) -> tuple:
    """Build a stored sale row, using valid defaults for unspecified fields."""
    defaults = dict(zip(SALE_SCHEMA, (id_registro, 5, 10, 1, date(2024, 1, 1), 3, "F")))
    return tuple({**defaults, **fields}.values())


def change(
    change_id: int, operation: str, *record_id: int | None, **fields: object
) -> tuple:
    """Build a change log row, using the `sale` defaults for unspecified fields."""
    return (change_id, operation, datetime(2024, 6, 1), *sale(*record_id, **fields))


def make_raw_line(line_number: int, record_id: int, quantity: str = "3") -> tuple:
    """Build a raw feed line for a sale with valid default values."""
    fields = str(record_id), "5", "10", "1", "2024-01-01", quantity, "F"
    return (line_number, "norte", datetime(2024, 1, 2), *fields)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with no columns pruned."""
    partition_sizes = Counter(
        row[0] for row in rows.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def track_shuffled_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle records written per stage; the list is populated when the block exits."""
    return stage_metric(spark, "shuffleWriteRecords")


def track_scanned_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track input records read per stage; the list is populated when the block exits."""
    return stage_metric(spark, "inputRecords")


@contextmanager
def stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with a Spark metric for each stage in the block."""
    sc = spark.sparkContext
    job_group = unique_name("counted")
    counts = []
    sc.setJobGroup(job_group, "")
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    counts.extend(getattr(store.lastStageAttempt(stage), metric)() for stage in stages)


@contextmanager
def stopped_at(table: str, version: int = 1) -> Iterator[None]:
    """Inject a failure just before a table version is committed, and expect the block to raise."""
    original_add = Journal.add

    def add_or_fail(journal: Journal, record: dict) -> None:
        if (
            journal.folder.endswith(f"/{table}/_versions")
            and journal.number + 1 == version
        ):
            raise RuntimeError("stopped by the test")
        original_add(journal, record)

    with mock.patch.object(Journal, "add", add_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def normalize_whitespace(text: str | None) -> str | None:
    return re.sub("[ \t\n\x0b\f\r\xa0]+", " ", text or "").strip(" ") or None


def fold_case_and_accents(text: str | None) -> str:
    return (
        (normalize_whitespace(text) or "")
        .lower()
        .translate(str.maketrans("áéíóúüñ", "aeiouun"))
    )


def to_integer(text: str | None, bits: int = 64) -> int | None:
    digits = re.fullmatch("[+-]?[0-9]+", normalize_whitespace(text) or "")
    in_range = digits and -(2 ** (bits - 1)) <= int(digits[0]) < 2 ** (bits - 1)
    return int(digits[0]) if in_range else None


def to_date(text: str | None) -> date | None:
    iso = re.sub(r"^(..)/(..)/(....)$", r"\3-\2-\1", normalize_whitespace(text) or "")
    try:
        return (
            date.fromisoformat(iso)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", iso)
            else None
        )
    except ValueError:
        return None


def split_line(line: str, separator: str) -> list[str | None] | None:
    """Parse a CSV line character by character; return None if the quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == separator and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare" if state == "start" else state
    return None if state == "quoted" else [field or None for field in fields]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def components(nodes: set, edges: list[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def sigma_clip(values: list[int]) -> tuple:
    """Apply iterative three-sigma clipping using exact fractions.

    Return the input count, the inliers' count, min, max and mean, and the number of passes.
    """
    remaining, n_passes = values, 0
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if inliers == remaining:
            return (
                len(values),
                len(remaining),
                min(remaining),
                max(remaining),
                float(mean),
                n_passes,
            )
        remaining, n_passes = inliers, n_passes + 1
