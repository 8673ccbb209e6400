"""Tests for deduplicating spans of consecutive lines."""

import random
from importlib.resources import files

import duckdb

from burbuja.llm.line_dedup import remove_repeated_lines
from burbuja.llm.queries import deduplicated_lines
from tests.comparing import assert_same_rows
from tests.helpers import get_physical_plan
from tests.llm.brute_force import without_repeated_lines
from tests.llm.samples import collect_by_id, documents


def test_matches_brute_force_on_repetitive_null_empty_and_long_texts(spark):
    rng = random.Random(1)
    lines = ["a", "b", " a\r", "c", "d", "e", "ñ", "", "\t"]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randrange(14))) for i in range(80)}
    texts |= {
        80: None,
        81: "",
        82: "\n".join(str(n % 30_000 // 2) for n in range(50_000)),
    }
    deduped_df = remove_repeated_lines(documents(spark, texts))
    assert_same_rows(
        deduped_df.select("doc_id", "text"), without_repeated_lines(texts).items()
    )
    assert "Python" not in get_physical_plan(deduped_df)


def test_overlapping_windows_merge_into_one_span(spark):
    texts = {1: "a\nb\nc\nd", 2: "x\na\nb\n\nc\nd\ny\na\nb"}
    row = collect_by_id(remove_repeated_lines(documents(spark, texts)))[2]
    assert (row.text, row.n_lines, row.n_removed_lines) == ("x\ny\na\nb", 8, 4)
    assert row.removed_spans == [(1, 5)] and row["_found"] == row["a.b"] == "own"


def test_null_ids_sort_last_and_identical_rows_are_preserved(spark):
    rows = [(None, "a\nb\nc"), (7, "a\nb\nc"), (7, "a\nb\nc"), (7, "x\ny\nz")]
    deduped_df = remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(deduped_df, [(None, ""), *rows[1:]])


def test_handles_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, small):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{small}/documents.parquet'")
        sql = (files("burbuja.llm") / "sql" / "deduplicated_lines.sql").read_text()
        expected = connection.execute(sql).fetchall()
    assert_same_rows(deduplicated_lines(spark, small).drop("removed_spans"), expected)
