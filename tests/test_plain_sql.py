"""Test every job against its plain SQL equivalent on realistic, edge-case and empty tables."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from burbuja.jobs import find_jobs
from burbuja.plain_sql import load_plain_queries
from burbuja.sources.files import unique_name
from tests.comparing import assert_matches_sql, query
from tests.helpers import get_physical_plan

JOBS = find_jobs()
STATEMENTS = load_plain_queries()
# These jobs return table metadata, so they produce rows even when the tables are empty.
ROWS_WHEN_EMPTY = {
    "profile_sales_columns": 7,
    "create_tables": 15,
    "setup_warehouse": 28,
}
# The output schema of each job, which downstream consumers depend on.
EXPECTED_COLUMNS = dict(
    line.split(": ") for line in Path(__file__).with_name("result_columns.txt").open()
)


def run(job_name, spark, data_dir):
    """Run a job and return its result. Jobs run concurrently, so JDBC jobs use unique tables."""
    job_kwargs = (
        {"table": unique_name("ventas")} if job_name.startswith("jdbc_") else {}
    )
    return JOBS[job_name](spark, data_dir, **job_kwargs)


@pytest.fixture(scope="module")
def outcomes(
    request, base_session, tiny, awkward_tables, empty_tables
) -> Iterator[dict[str, Future]]:
    """Submit the selected tests' checks to a thread pool, since one alone leaves cores idle."""

    def check_realistic_tables(name: str) -> None:
        result_df = run(name, base_session.newSession(), tiny)
        assert_matches_sql(result_df, tiny, STATEMENTS[name])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )

    def check_edge_case_tables(name: str) -> None:
        spark = base_session.newSession()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert_matches_sql(
            run(name, spark, awkward_tables), awkward_tables, STATEMENTS[name]
        )
        assert query(
            awkward_tables, STATEMENTS[name]
        ), "the tables give this job nothing to find"

    def check_empty_tables(name: str) -> None:
        result_df = run(name, base_session.newSession(), empty_tables)
        assert len(result_df.collect()) == ROWS_WHEN_EMPTY.get(name, 0)
        if name in EXPECTED_COLUMNS:
            assert (
                ", ".join(map(" ".join, result_df.dtypes))
                == EXPECTED_COLUMNS[name].strip()
            )

    checks = {
        test_matches_on_realistic_tables: check_realistic_tables,
        test_matches_on_awkward_tables_without_broadcasts: check_edge_case_tables,
        test_runs_on_empty_tables: check_empty_tables,
    }
    selected_tests = [item for item in request.session.items if item.function in checks]
    pool = ThreadPoolExecutor(6)
    yield {
        item.name: pool.submit(checks[item.function], item.callspec.params["name"])
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_on_realistic_tables(request, outcomes, name):
    outcomes[request.node.name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_on_awkward_tables_without_broadcasts(request, outcomes, name):
    outcomes[request.node.name].result()


@pytest.mark.parametrize("name", JOBS)
def test_runs_on_empty_tables(request, outcomes, name):
    outcomes[request.node.name].result()
