"""Tests for CSV ingestion and export. The malformed lines are synthetic."""

import csv
import re
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from burbuja.plans.files import (
    current_export_path,
    export_view_files,
    load_operations,
    load_sales_files,
)
from burbuja.plans.view import project_rename
from burbuja.rules.star import NAME_COLUMNS, VIEW_COLUMNS
from burbuja.sources import csv_files
from burbuja.sources.warehouse import Output
from burbuja.streaming.sales import stream_operations_view
from tests.comparing import assert_same_rows, query
from tests.helpers import (
    sale,
    make_source,
    split_line,
    stopped_at,
    normalize_whitespace,
    to_date,
    to_integer,
)


@pytest.fixture(params=["awkward_tables", "small"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_load_operations_matches_reference_parser(spark, folder, out_dir):
    expected_loaded, expected_malformed = [], []
    for file_name, line in query(folder, "SELECT archivo, texto FROM operaciones_csv"):
        fields = split_line(line, ",") or []
        if line in ("", csv_files.SALES_HEADER):
            continue
        if len(fields) != 7:
            expected_malformed.append((file_name, line))
            continue
        *ids, day, quantity, status = fields
        expected_loaded.append(
            (
                file_name,
                *map(to_integer, ids),
                to_date(day),
                to_integer(quantity, 32),
                normalize_whitespace(status),
            )
        )
    assert_same_rows(load_operations(spark, folder, out_dir), expected_loaded)
    assert_same_rows(
        Output(spark, out_dir).table("operaciones_malformadas").read(),
        expected_malformed,
    )


def test_geography_reader_skips_only_header_across_input_splits(spark, tmp_path):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    path = tmp_path / "places.csv"
    path.write_text(
        "".join(f"{n:02};Nariño;{n:05};Pasto;1\r\n" for n in range(100)), "latin-1"
    )
    lines_df = csv_files.read_geography_files(spark, [str(path)], "ISO-8859-1", ";")
    expected = [
        ("places.csv", f"{n:02}", "Nariño", f"{n:05}", "Pasto", "1")
        for n in range(1, 100)
    ]
    assert_same_rows(csv_files.well_formed(lines_df), expected)


def test_file_ingestion_is_idempotent(spark, tmp_path, out_dir):
    landing_dir = tmp_path / "landing"
    output = Output(spark, out_dir)
    landing_dir.mkdir()

    def load(mode="append"):
        rows = load_sales_files(str(landing_dir), output, mode).collect()
        return sorted((row.archivo, row.id_registro) for row in rows)

    (landing_dir / "a 1%.csv").write_text("1,5,10,1,2024-01-01,3,F\nbroken\n")
    with stopped_at("operaciones"):
        load()
    (landing_dir / "b[2].csv").write_text("2,5,10,1,2024-01-01,3,F\n")
    assert load() == load() == [("a 1%.csv", 1), ("b[2].csv", 2)]
    (landing_dir / "b[2].csv").write_text("3,5,10,1,2024-01-01,3,F\n")
    assert load("overwrite") == [("a 1%.csv", 1), ("b[2].csv", 3)]
    assert output.table("operaciones_malformadas").read().count() == 1


def test_rerun_adds_no_landing_files_and_bom_parses_same_on_any_line(
    spark, tmp_path, out_dir
):
    lines = [
        (line_number, "a.csv", "\ufeff7,5,10,1,2024-01-01,3,F")
        for line_number in (1, 2)
    ]
    archive_df = make_source(spark, operaciones_csv=lines)["operaciones_csv"]
    archive_df.write.parquet(f"{tmp_path}/operaciones_csv.parquet")
    for _ in range(2):
        loaded_df = load_operations(spark, str(tmp_path), out_dir)
    assert_same_rows(loaded_df, [("a.csv", *sale(None))] * 2)
    assert len(list(Path(out_dir, "_landing", "operaciones_csv").iterdir())) == 1


def test_export_and_stream_can_share_output_directory(spark, tiny, out_dir):
    n_exported = sum(
        row.n_sales for row in export_view_files(spark, tiny, out_dir).collect()
    )
    assert (
        stream_operations_view(spark, tiny, out_dir, n_batches=1).count() == n_exported
    )


def test_export_round_trips_values_and_sorts_each_file(
    spark, tiny, awkward_tables, out_dir
):
    export_view_files(spark, tiny, out_dir)
    export_view_files(spark, awkward_tables, out_dir)
    export_path = current_export_path(Output(spark, out_dir))
    view_df = project_rename(spark, awkward_tables)
    assert_same_rows(
        csv_files.read_exact_csv(spark, export_path, dict(view_df.dtypes)), view_df
    )

    manifest = Path(out_dir, "exportacion", "manifest.txt")
    files = [manifest.parent / line for line in manifest.read_text().splitlines()]
    assert files == sorted(Path(urlparse(export_path).path).glob("*/*.csv"), key=str)
    assert len({file.parent for file in files}) == 5
    for file in files:
        with file.open(encoding="utf-8", newline="") as handle:
            header, *records = csv.reader(handle)
        assert header == VIEW_COLUMNS
        assert {f"department={record[2]}" for record in records} == {file.parent.name}
        names_df = csv_files.read_exact_csv(
            spark, str(file), dict(view_df.dtypes)
        ).select(NAME_COLUMNS)
        sort_keys = [
            [(name is None, name) for name in row] for row in names_df.collect()
        ]
        assert sort_keys == sorted(sort_keys)


def test_export_is_not_published_if_round_trip_validation_fails(spark, tiny, out_dir):
    original_read = csv_files.read_exact_csv
    with mock.patch.object(
        csv_files,
        "read_exact_csv",
        lambda *args: original_read(*args).replace("F", "P"),
    ):
        with pytest.raises(RuntimeError, match="differ from the view"):
            export_view_files(spark, tiny, out_dir)
    with pytest.raises(FileNotFoundError):
        current_export_path(Output(spark, out_dir))
