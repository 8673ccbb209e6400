"""Tests for batch job outputs, run reports, failure recovery and idempotency."""

from datetime import date, datetime

import pytest

from burbuja.plain_sql import load_plain_queries
from burbuja.plans.changes import (
    incremental_sales_load,
    merge_sales_changes,
    refresh_monthly_summary,
    summarize_new_changes,
)
from burbuja.plans.cleansing import (
    reconcile_counts,
    cleanse_raw_sales,
    cleanse_stored_sales,
    reprocess_date_range,
)
from burbuja.plans.etl import sales_etl
from burbuja.plans.products import upsert_product_catalog
from burbuja.plans.repairs import reprocess_rejected_lines, repair_departments
from burbuja.plans.view import project_rename
from burbuja.rules.star import VIEW_COLUMNS
from burbuja.sources.files import list_paths
from burbuja.sources.table import by_month
from burbuja.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_same_rows, query
from tests.helpers import change, sale, make_source, stopped_at

SQL = load_plain_queries()
REJECTS_SQL = f"""
    SELECT id_linea, outcome FROM ({SQL["cleanse_raw_sales"]})
    WHERE outcome NOT IN ('clean', 'duplicate')
"""
DIMENSIONS = {
    "departamentos": [(5, "Norte")],
    "municipios": [(10, "Villa", 5)],
    "productos": [(1, "Cola", None)],
}


def test_sales_etl_recovers_and_feeds_downstream_jobs(
    spark, awkward_tables, out_dir, output
):
    with stopped_at("operaciones"):
        sales_etl(spark, awkward_tables, out_dir)
    result = sales_etl(spark, awkward_tables, out_dir)
    assert_matches_sql(result, awkward_tables, SQL["sales_etl"])
    assert_same_rows(spark.table("vista_operaciones"), result.select(VIEW_COLUMNS))
    assert_same_rows(project_rename(spark, out_dir), result.select(VIEW_COLUMNS))

    report = output.last_report("sales_etl")
    assert [(report["read"],)] == query(
        awkward_tables, "SELECT count(*) FROM operaciones_crudas"
    )
    assert report["loaded"] == output.table("operaciones").read().count()
    assert report["rejected"] == output.table("operaciones_rechazadas").read().count()
    assert report["duplicates"] > 0


def test_rejected_lines_preserve_raw_text(spark, awkward_tables, out_dir, output):
    outcomes = {
        r.id_linea: r.outcome
        for r in cleanse_raw_sales(spark, awkward_tables, out_dir).collect()
    }
    lines = [
        (*line, outcomes[line[0]])
        for line in query(awkward_tables, "FROM operaciones_crudas")
    ]
    rejected = [line for line in lines if line[-1] not in ("clean", "duplicate")]
    assert len(set(outcomes.values())) == 9
    assert_same_rows(output.table("operaciones_rechazadas").read(), rejected)


def test_reconcile_counts_raises_on_missing_row(spark):
    with pytest.raises(RuntimeError, match="lost or invented"):
        reconcile_counts(
            spark.range(6), spark.range(2).selectExpr("2 AS n_copies"), spark.range(1)
        )


def test_cleanse_stored_sales_is_idempotent(spark, out_dir, output):
    sales = [sale(1), sale(1, estado=" F"), sale(2, cantidad=0, estado=" F")]
    source = make_source(spark, operaciones=sales, **DIMENSIONS)
    with stopped_at("operaciones", version=2):
        cleanse_stored_sales(spark, source, out_dir)
    assert_same_rows(output.table("operaciones").read(), sales)
    assert_same_rows(cleanse_stored_sales(spark, source, out_dir), [(*sale(1), 2)])
    assert list(output.last_report("cleanse_stored_sales").values()) == [3, 1, 1, 1]
    assert_same_rows(cleanse_stored_sales(spark, source, out_dir), [(*sale(1), 1)])
    assert_same_rows(
        output.table("operaciones_apartadas").read(), [(*sales[2], "bad_quantity")]
    )


def test_reprocessing_only_affects_date_range(spark, out_dir, output):
    days = [
        None,
        date(2024, 2, 29),
        date(2024, 3, 9),
        date(2024, 3, 10),
        date(2024, 4, 2),
    ]
    source = make_source(
        spark, operaciones=[sale(fecha=day, cantidad=0) for day in days], **DIMENSIONS
    )
    table = output.working_copy(
        Warehouse(spark, source), "operaciones", by_month("fecha")
    )
    unaffected_files = set(table.read(["undated", "2024-02-01"]).inputFiles())
    expected = [
        (None, 1, 1, 0),
        *((date(2024, m, 1), b, a, 0) for m, b, a in [(2, 1, 1), (3, 2, 1), (4, 1, 0)]),
    ]
    for _ in range(2):
        monthly_counts = reprocess_date_range(
            spark, source, out_dir, first_day=date(2024, 3, 10)
        )
        assert_same_rows(monthly_counts, expected)
    assert len(unaffected_files) == 2 and unaffected_files < set(
        output.table("operaciones").read().inputFiles()
    )


def test_repair_departments_is_idempotent(spark, awkward_tables, out_dir, output):
    repaired = repair_departments(spark, awkward_tables, out_dir)
    is_changed = "repair_action IN ('filled', 'corrected')"
    assert_same_rows(
        output.table("departamentos_reparados").read(), repaired.filter(is_changed)
    )
    municipalities = spark.read.parquet(f"{awkward_tables}/municipios.parquet")
    rerun_df = repair_departments(
        spark, {"operaciones": repaired, "municipios": municipalities}
    )
    assert rerun_df.filter(is_changed).isEmpty()


def test_reprocessing_recovers_repairable_rejected_lines(spark, out_dir, output):
    dimension_keys_by_line = {
        1: ("5", "10", "1"),
        2: ("5", " VILA", "1"),
        3: (None, "10", "1"),
        4: ("9", "Nuevo", "1"),
        5: ("5", "10", "2"),
        6: ("5", "10", "3"),
        7: ("5", "Ninguno", "1"),
    }
    lines = [
        (line_id, "norte", datetime(2024, 1, 2), "1", *keys, "2024-01-01", "3", "F")
        for line_id, keys in dimension_keys_by_line.items()
    ]
    source = make_source(
        spark,
        operaciones_crudas=lines,
        geografia=[("08", "Sur", "20", "Nueva", "1")],
        productos_cambios=[(1, 2, date(2024, 1, 1), "Uva", None, None)],
        **DIMENSIONS,
    )
    remapped_sale = sale(id_departamento=8, id_municipio=20)
    new_product_sale = sale(id_producto=2)
    expected = [
        (2, *sale(), "unknown_municipality", "municipality", None),
        (3, *sale(), "unknown_department", "department", None),
        (4, *remapped_sale, "unknown_department", "municipality,department", None),
        (5, *new_product_sale, "unknown_product", "", None),
        (6, *sale(id_producto=3), "unknown_product", "", "unknown_product"),
        (
            7,
            *sale(id_municipio=None),
            "unknown_municipality",
            "",
            "unknown_municipality",
        ),
    ]
    assert_same_rows(reprocess_rejected_lines(spark, source, out_dir), expected)
    assert_same_rows(
        output.table("operaciones_readmitidas").read(),
        [sale(), remapped_sale, new_product_sale],
    )


def test_each_rejected_line_is_revalidated_once(spark, awkward_tables):
    result = reprocess_rejected_lines(spark, awkward_tables)
    assert_same_rows(
        result.select("id_linea", "first_reason"), query(awkward_tables, REJECTS_SQL)
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (upsert_product_catalog, "productos"),
        (merge_sales_changes, "operaciones"),
    ],
)
def test_merge_is_atomic_and_idempotent(
    spark, awkward_tables, out_dir, output, job, table
):
    with stopped_at(table, version=2):
        job(spark, awkward_tables, out_dir)
    assert_same_rows(output.table(table).read(), query(awkward_tables, f"FROM {table}"))
    job(spark, awkward_tables, out_dir)
    first_result = output.table(table).read()
    job(spark, awkward_tables, out_dir)
    assert_same_rows(output.table(table).read(), first_result)


def test_merge_counts_reflect_target_table_state(spark, out_dir, output):
    changes = [
        change(1, "I", 1),
        change(2, "U", 7),
        change(3, "U", 8),
        change(4, "D", 2),
        change(5, "D", 9),
    ]
    source = make_source(
        spark, operaciones=[sale(1), sale(1), sale(2)], operaciones_cambios=changes
    )
    merge_sales_changes(spark, source, out_dir)
    assert output.last_report("merge_sales_changes") == {
        "inserted": 2,
        "updated": 1,
        "deleted": 1,
    }


def test_incremental_load_resumes_after_failure(spark, awkward_tables, out_dir, output):
    with stopped_at("operaciones", version=2):
        incremental_sales_load(spark, awkward_tables, out_dir, n_deliveries=2)
    for _ in range(2):
        result = incremental_sales_load(spark, awkward_tables, out_dir)
    assert_matches_sql(result, awkward_tables, SQL["incremental_sales_load"])
    assert output.table("operaciones").version == 2
    rejected = (
        output.table("operaciones_rechazadas")
        .read()
        .select("id_linea", "reject_reason")
    )
    assert_same_rows(rejected, query(awkward_tables, REJECTS_SQL))


def test_summary_refresh_resumes_after_failure_between_writes(
    spark, awkward_tables, out_dir
):
    with stopped_at("cambios_aplicados"):
        refresh_monthly_summary(spark, awkward_tables, out_dir, n_portions=2)
    result = refresh_monthly_summary(spark, awkward_tables, out_dir)
    assert_matches_sql(result, awkward_tables, SQL["refresh_monthly_summary"])


def test_change_batch_rewrites_only_affected_months_and_applies_once(
    spark, tmp_path, output
):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    source = make_source(
        spark,
        operaciones=[sale(1, fecha=january), sale(2, fecha=february)],
        operaciones_cambios=[change(1, "U", 2, fecha=march, cantidad=8)],
    )
    for batch_name in ("first", "the same again"):
        source["operaciones_cambios"].write.parquet(f"{tmp_path}/log/{batch_name}")
        batch_paths = list_paths(spark, f"{tmp_path}/log")
        summary = summarize_new_changes(batch_paths, Warehouse(spark, source), output)
        assert_same_rows(summary, [(january, 1, 1, 3), (march, 1, 1, 8)])
    assert sorted(file.split("/")[-3][:2] for file in summary.inputFiles()) == [
        "v1",
        "v2",
    ]
