"""Test job sequences on a shared warehouse and the I/O cost of small incremental loads."""

import os
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from burbuja.operators import tasks
from burbuja.plain_sql import load_plain_queries
from burbuja.plans.changes import (
    incremental_sales_load,
    load_new_deliveries,
    merge_sales_changes,
)
from burbuja.plans.cleansing import cleanse_stored_sales, reprocess_date_range
from burbuja.plans.etl import sales_etl
from burbuja.plans.files import load_operations
from burbuja.plans.setup import setup_warehouse
from burbuja.plans.warehouse import (
    compact_sales_table,
    keep_warehouse_current,
    run_warehouse_in_order,
)
from burbuja.sources.landing import land_deliveries
from burbuja.sources.records import sort_by_id
from burbuja.sources.warehouse import Warehouse
from burbuja.streaming.sales import stream_sales_ingest
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.helpers import (
    change,
    make_raw_line,
    sale,
    track_scanned_rows,
    make_source,
    stopped_at,
)

LOOKUPS = {
    "departamentos": [(5, "Norte")],
    "municipios": [(10, "Villa", 5)],
    "productos": [(1, "Cola", None)],
    "geografia": [("05", "Norte", "10", "Villa", "2")],
}


def get_view_record_ids(spark, view_name="vista_operaciones"):
    return sorted(
        record_id
        for (record_id,) in spark.sql(f"SELECT id_registro FROM {view_name}").collect()
    )


def regions(output):
    return {row.id_region for row in output.sales().read().collect()}


@pytest.mark.parametrize(("job", "n_passes"), [(cleanse_stored_sales, 3)])
def test_reports_add_no_extra_sales_scan(spark, out_dir, output, job, n_passes):
    source = make_source(spark, operaciones=[sale(n) for n in range(1000)], **LOOKUPS)
    output.sales().overwrite(source["operaciones"])
    with track_scanned_rows(spark) as counts:
        job(spark, source, out_dir)
    assert sum(counts) // 1000 == n_passes


def test_existing_warehouse_supports_every_load_type(spark, out_dir, output):
    def load_and_verify(job, expected_ids, **tables):
        job(spark, make_source(spark, **tables), out_dir)
        assert get_view_record_ids(spark) == expected_ids and regions(output) == {2}

    load_and_verify(
        sales_etl,
        [1, 2],
        operaciones_crudas=[make_raw_line(1, 1), make_raw_line(2, 2)],
        **LOOKUPS,
    )
    load_and_verify(
        incremental_sales_load, [1, 2, 3], operaciones_crudas=[make_raw_line(3, 3)]
    )
    changes = [change(1, "D", 1), change(2, "I", 4, fecha=date(2024, 4, 1), cantidad=0)]
    load_and_verify(merge_sales_changes, [2, 3, 4], operaciones_cambios=changes)
    load_and_verify(
        load_operations,
        [2, 3, 4, 5],
        operaciones_csv=[(1, "a.csv", "5,5,10,1,2024-01-01,3,F")],
    )
    load_and_verify(
        stream_sales_ingest,
        [2, 3, 4, 5, 6],
        operaciones_crudas=[make_raw_line(3, 3), make_raw_line(4, 6)],
    )
    load_and_verify(reprocess_date_range, [2, 3, 5, 6], operaciones=[])


@pytest.mark.parametrize("job", [run_warehouse_in_order, keep_warehouse_current])
def test_pipeline_resumes_after_interruption(spark, awkward_tables, out_dir, job):
    with stopped_at("operaciones", version=4):
        job(spark, awkward_tables, out_dir)
    result_df = job(spark, awkward_tables, out_dir)
    assert_matches_sql(result_df, awkward_tables, load_plain_queries()[job.__name__])


def test_late_changes_do_not_overwrite_newer_rows_or_undo_deletes(
    spark, out_dir, output
):
    def merge(*changes):
        source = make_source(
            spark, operaciones=[sale(1), sale(2)], operaciones_cambios=changes
        )
        return merge_sales_changes(spark, source, out_dir)

    merge(change(9, "U", 1, cantidad=9), change(10, "D", 2))
    result_df = merge(change(3, "U", 1, cantidad=1), change(4, "U", 2))
    assert_same_rows(result_df, [(*sale(1, cantidad=9), 9)])
    assert not any(output.last_report("merge_sales_changes").values())
    assert_same_rows(
        merge(change(11, "I", 2)), [(*sale(1, cantidad=9), 9), (*sale(2), 11)]
    )


def test_single_record_lookup_or_upsert_touches_at_most_one_file(
    spark, out_dir, output, no_broadcast
):
    def get_sales_files():
        return set(output.sales().read().inputFiles())

    spark.conf.set("spark.sql.files.maxRecordsPerFile", "20")
    sales_df = make_source(spark, operaciones=[sale(2 * n) for n in range(400)])[
        "operaciones"
    ]
    output.sales().overwrite(sort_by_id(sales_df))
    files_before = get_sales_files()
    scanned_files = (
        output.sales().find(sales_df.filter("id_registro = 100")).inputFiles()
    )
    assert (
        len(files_before) >= 20 and len(files_before.intersection(scanned_files)) == 1
    )

    merge_sales_changes(
        spark, make_source(spark, operaciones_cambios=[change(1, "U", 100)]), out_dir
    )
    assert len(files_before - get_sales_files()) == 1
    for record_id, n_rewritten in [(301, 1), (500, 2)]:
        source = make_source(
            spark, operaciones_crudas=[make_raw_line(record_id, record_id)], **LOOKUPS
        )
        assert incremental_sales_load(spark, source, out_dir).count() == 401
        assert len(files_before - get_sales_files()) == n_rewritten


@pytest.fixture
def large_sales(monkeypatch):
    """Lower the per-task byte limit so that a kilobyte-scale table needs multiple tasks."""
    monkeypatch.setattr(tasks, "_STORED_BYTES_PER_TASK", 2**13)


@pytest.fixture
def load_backlog(spark, tmp_path, output, large_sales):
    """Return a function that loads synthetic deliveries by name.

    The target sales table is larger than the deliveries and contains duplicate and null IDs.
    """
    record_ids = [None, None, 1, *range(20_000)]
    output.sales().overwrite(
        make_source(spark, operaciones=list(map(sale, record_ids)))["operaciones"]
    )
    backlog = {
        "a": [
            make_raw_line(5, 1, "5"),
            make_raw_line(1, 2, "none"),
            make_raw_line(2, -1, "2"),
        ],
        "b": [
            make_raw_line(3, 1, "4"),
            make_raw_line(6, -1, "6"),
            make_raw_line(6, -1, "6"),
        ],
        "c": [make_raw_line(7, 1, None), make_raw_line(8, "")],
        "d": [],
    }
    for name, lines in backlog.items():
        df = make_source(spark, operaciones_crudas=lines)["operaciones_crudas"]
        df.coalesce(1).write.parquet(str(tmp_path / name))
    tables = Warehouse(spark, make_source(spark, **LOOKUPS))
    return lambda names: load_new_deliveries(
        {n: str(tmp_path / n) for n in names}, tables, output
    )


def assert_backlog_is_loaded(output):
    sales_df = output.sales().read().select("id_registro", "cantidad", "id_linea")
    unchanged_rows = [
        (record_id, 3, None) for record_id in (None, None, 0, *range(2, 20_000))
    ]
    assert_same_rows(sales_df, [(1, 5, 5), (-1, 6, 6), *unchanged_rows])
    rejects_df = (
        output.table("operaciones_rechazadas")
        .read()
        .select("id_linea", "reject_reason")
    )
    assert_same_rows(
        rejects_df, [(1, "bad_quantity"), (7, "bad_quantity"), (8, "bad_id")]
    )


def test_pending_deliveries_rewrite_sales_once(output, load_backlog):
    for _ in range(2):
        load_backlog("abcd")
    assert_backlog_is_loaded(output)
    assert output.sales().version == 2


def test_new_deliveries_after_interruption_do_not_duplicate_rejects(
    output, load_backlog
):
    with stopped_at("operaciones", version=2):
        load_backlog("ab")
    load_backlog("abcd")
    assert_backlog_is_loaded(output)


def test_interrupted_batch_of_edge_case_deliveries_resumes(
    spark, awkward_tables, out_dir, large_sales
):
    with stopped_at("operaciones", version=2):
        keep_warehouse_current(spark, awkward_tables, out_dir)
    result_df = keep_warehouse_current(spark, awkward_tables, out_dir)
    assert_matches_sql(
        result_df, awkward_tables, load_plain_queries()["keep_warehouse_current"]
    )


def test_already_landed_files_are_not_reread(spark, tmp_path, output):
    feed_dir = tmp_path / "operaciones_crudas.parquet"

    def land_new_files():
        return land_deliveries(
            Warehouse(spark, str(tmp_path)), output, "operaciones_crudas", 1
        )

    for line_id in (1, 2):
        source = make_source(
            spark, operaciones_crudas=[make_raw_line(line_id, line_id)]
        )
        source["operaciones_crudas"].write.parquet(str(feed_dir), "append")
        deliveries = land_new_files()
        # Deliberately corrupt each landed file so that reading it again would fail.
        for file in Path(feed_dir).glob("*.parquet"):
            file_stat = file.stat()
            file.write_bytes(bytes(file_stat.st_size))
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
        assert land_new_files() == deliveries
    assert_same_rows(
        spark.read.parquet(*deliveries.values()),
        [make_raw_line(1, 1), make_raw_line(2, 2)],
    )


def test_compaction_writes_balanced_sorted_files_and_is_idempotent(
    spark, out_dir, output
):
    record_ids = [None] * 300 + [7] * 500 + [n**3 for n in range(400)]
    source = make_source(
        spark, operaciones=[sale(r, cantidad=i % 9) for i, r in enumerate(record_ids)]
    )
    with stopped_at("operaciones", version=7):
        compact_sales_table(spark, source, out_dir)
    assert_same_rows(output.sales().read(), source["operaciones"])

    compacted_df = compact_sales_table(spark, source, out_dir)
    assert_same_rows(compacted_df.drop("file_no"), source["operaciones"])
    file_assignments = sorted(
        (r.id_registro is None, r.id_registro, r.file_no)
        for r in compacted_df.collect()
    )
    file_numbers = [file_no for *_, file_no in file_assignments]
    assert file_numbers == sorted(file_numbers) and Counter(
        file_numbers
    ) == dict.fromkeys([1, 2, 3, 4], 300)
    assert output.last_report("compact_sales_table")["files_before"] > 4
    rerun_df = compact_sales_table(spark, source, out_dir)
    assert set(rerun_df.inputFiles()) == set(compacted_df.inputFiles())
