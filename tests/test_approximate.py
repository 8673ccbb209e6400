"""Tests that sketches and samples match exact results within their stated error bounds."""

import bisect
import statistics
from collections import Counter

import pytest
from burbuja.quality.feed import (
    flag_possibly_stored_records,
    flag_possibly_stored_lines,
)
from burbuja.quality.records import audit_sample
from burbuja.reports.approximate import (
    approx_distinct_placements,
    approx_heavy_hitters,
)
from burbuja.sources.warehouse import Output, Warehouse
from tests.comparing import assert_same_rows, query
from tests.helpers import to_integer


@pytest.fixture(params=["awkward_tables", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_placements_within_tolerance(spark, folder):
    exact = query(
        folder,
        """SELECT id_departamento, date_trunc('month', fecha)::DATE AS month, count(*),
            count(DISTINCT (id_municipio, id_producto))
        FROM operaciones WHERE COLUMNS('id_[dmp]|fecha') IS NOT NULL
        GROUP BY id_departamento, ROLLUP (month)""",
    )
    estimates = {
        row[:3]: row[3] for row in approx_distinct_placements(spark, folder).collect()
    }
    assert len(estimates) == len(exact)
    for *group, n_placements in exact:
        assert estimates[tuple(group)] == pytest.approx(n_placements, rel=0.05, abs=2)


def test_heavy_hitters_match_exact_frequent_pairs(spark, folder):
    exact = query(
        folder,
        """SELECT id_municipio, id_producto, count(*) AS n, sum(n) OVER () AS n_total
        FROM operaciones WHERE id_municipio IS NOT NULL AND id_producto IS NOT NULL
        GROUP BY id_municipio, id_producto QUALIFY n * 1000 >= n_total""",
    )
    assert exact
    assert_same_rows(approx_heavy_hitters(spark, folder), exact)


def test_stored_id_check_has_no_false_negatives(spark, folder, out_dir):
    stored_ids = {
        record_id
        for (record_id,) in query(folder, "SELECT id_registro FROM operaciones")
    }
    lines = query(folder, "SELECT id_linea, id_registro FROM operaciones_crudas")
    parsed_lines = [
        (line_id, to_integer(text))
        for line_id, text in lines
        if to_integer(text) is not None
    ]
    results = flag_possibly_stored_records(spark, folder, out_dir).collect()
    assert_same_rows([row[:2] for row in results], parsed_lines)
    assert all(row.maybe_stored for row in results if row.id_registro in stored_ids)
    new_records = {row[1:] for row in results if row.id_registro not in stored_ids}
    assert sum(maybe_stored for _, maybe_stored in new_records) <= 0.02 * len(
        new_records
    )

    sketch_df = Output(spark, out_dir).table("ids_almacenados").read()
    assert_same_rows(
        flag_possibly_stored_lines(
            Warehouse(spark, folder)["operaciones_crudas"], sketch_df
        ),
        results,
    )


def test_audit_sample_fills_each_stratum_and_is_unbiased(spark, folder):
    strata = query(
        folder,
        "SELECT id_departamento, date_trunc('month', fecha)::DATE, list(DISTINCT id_registro) "
        "FROM operaciones WHERE id_registro IS NOT NULL GROUP BY ALL",
    )
    ids_by_stratum = {(department, month): ids for department, month, ids in strata}
    sample = set(audit_sample(spark, folder).collect())
    assert Counter(row[:2] for row in sample) == {
        key: min(5, len(v)) for key, v in ids_by_stratum.items()
    }
    below_median = []
    for *stratum, record_id, size, weight in sample:
        ids = ids_by_stratum[tuple(stratum)]
        assert record_id in ids and size == len(ids) and weight == size / min(5, size)
        below_median += [record_id < statistics.median(ids)] * (size > 20)
    assert 0.43 < statistics.mean(below_median) < 0.57


def test_audit_sample_ignores_row_order_and_duplicates(spark, awkward_tables):
    sales_df = Warehouse(spark, awkward_tables).sales
    shuffled_source = {"operaciones": sales_df.union(sales_df).repartition(5)}
    assert_same_rows(
        audit_sample(spark, shuffled_source), audit_sample(spark, awkward_tables)
    )
