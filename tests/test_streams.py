"""Test streaming jobs with restarts, replays and late-arriving data."""

from datetime import datetime, timedelta

import pytest

from burbuja.jobs import find_jobs
from burbuja.plain_sql import load_plain_queries
from burbuja.schemas import TABLES, ddl
from burbuja.sources.warehouse import Output
from burbuja.streaming.corrections import stream_quick_corrections
from burbuja.streaming.feed import run_sessions_stream
from burbuja.streaming.sales import stream_operations_view
from tests.comparing import assert_same_rows
from tests.helpers import sale, make_source

SQL = load_plain_queries()
STREAMS = {name: job for name, job in find_jobs().items() if name.startswith("stream_")}
SIDE_TABLES = {
    "stream_operations_view": ("operaciones_retenidas", SQL["view_dropped_sales"]),
    "stream_sales_ingest": (
        "operaciones_rechazadas",
        f"SELECT raw.*, outcome FROM operaciones_crudas AS raw JOIN ({SQL['cleanse_raw_sales']}) "
        "USING (id_linea) WHERE outcome NOT IN ('clean', 'duplicate')",
    ),
}


def test_late_event_merges_two_sessions(spark, tmp_path, out_dir):
    landing_dir = str(tmp_path / "landing")
    start = datetime(2024, 1, 31, 23, 30)

    def ingest_events(*minute_offsets):
        lines = [
            (n, "norte", start + timedelta(minutes=n), *[None] * 7)
            for n in minute_offsets
        ]
        make_source(spark, operaciones_crudas=lines)[
            "operaciones_crudas"
        ].write.parquet(landing_dir, "append")
        stream_df = spark.readStream.schema(ddl(TABLES["operaciones_crudas"])).parquet(
            landing_dir
        )
        return run_sessions_stream(stream_df, Output(spark, out_dir))

    assert ingest_events(0, 60).count() == 2
    merged_sessions = [("norte", start, start + timedelta(hours=1), 3)]
    assert_same_rows(ingest_events(30), merged_sessions)
    assert_same_rows(ingest_events(), merged_sessions)


def test_new_source_rows_are_processed_on_next_run(spark, out_dir):
    dimensions = {
        "departamentos": [(5, "Norte")],
        "municipios": [(10, "Villa", 5)],
        "productos": [(1, "Cola", None)],
    }
    for record_ids in ([1, 2], [1, 1, 2, 3]):
        source = make_source(
            spark,
            operaciones=[sale(record_id) for record_id in record_ids],
            **dimensions,
        )
        view_df = stream_operations_view(spark, source, out_dir, n_batches=1)
        assert sorted(row.id_registro for row in view_df.collect()) == record_ids


def test_corrections_match_once_when_either_side_is_late_or_duplicated(spark, out_dir):
    received_at = datetime(2024, 3, 9)

    def make_line(line_id):
        return (line_id, "norte", received_at, " 7", *[None] * 6)

    def make_change(change_id, delay_hours):
        return (change_id, "U", received_at + timedelta(hours=delay_hours), *sale(7))

    runs = [
        ([make_line(1)], [make_change(1, 72)]),
        (
            [make_line(1), make_line(2)],
            [
                make_change(1, 72),
                make_change(1, 72),
                make_change(2, 0),
                make_change(3, 73),
            ],
        ),
    ]
    for lines, changes in runs:
        source = make_source(
            spark, operaciones_crudas=lines, operaciones_cambios=changes
        )
        matches_df = stream_quick_corrections(spark, source, out_dir, n_batches=1)
    assert_same_rows(
        matches_df.select("id_linea", "id_cambio"), [(1, 1), (1, 2), (2, 1), (2, 2)]
    )
