"""Tests against plain Python references for jobs whose exact results cannot be expressed in SQL."""

import itertools
from collections import Counter, defaultdict

import pytest

from burbuja.models.allocation import allocate_incomplete_sales
from burbuja.quality.dimensions import duplicate_product_groups
from burbuja.quality.feed import recover_municipality_codes
from burbuja.quality.outliers import plausible_quantity_ranges
from tests.comparing import assert_same_rows, query
from tests.helpers import (
    sigma_clip,
    components,
    edit_distance,
    fold_case_and_accents,
    to_integer,
)


@pytest.fixture(params=["awkward_tables", "small"])
def folder(request):
    if request.param == "awkward_tables":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)


def bounded_edit_distance(a, b, limit):
    return edit_distance(a, b) if abs(len(a) - len(b)) <= limit else limit + 1


def test_duplicate_product_groups(spark, folder):
    products = query(folder, "FROM productos WHERE id_producto IS NOT NULL")
    normalized = [
        (code, fold_case_and_accents(name), price)
        for code, name, price in products
        if fold_case_and_accents(name)
    ]
    edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(normalized, 2)
        if a[2] is not None
        and a[2] == b[2]
        and bounded_edit_distance(a[1], b[1], 1) <= 1
    ]
    groups = components({code for code, _, _ in products}, edges)
    expected = [(code, min(group), len(group)) for code, group in groups.items()]
    assert max(size for _, _, size in expected) > 1
    assert_same_rows(duplicate_product_groups(spark, folder), expected)


def test_recover_municipality_codes(spark, folder):
    municipalities = query(
        folder, "FROM municipios WHERE id_municipio IS NOT NULL AND nombre IS NOT NULL"
    )
    lines = query(
        folder, "SELECT id_linea, id_municipio, id_departamento FROM operaciones_crudas"
    )
    expected = []
    for line_id, raw_municipality, raw_department in lines:
        text = fold_case_and_accents(raw_municipality)
        if not any("a" <= char <= "z" for char in text):
            continue
        candidates = [
            (
                bounded_edit_distance(text, fold_case_and_accents(name), 2),
                code,
                department,
            )
            for code, name, department in municipalities
        ]
        min_distance = min(
            (distance for distance, _, _ in candidates if distance <= 2), default=None
        )
        nearest = [
            (code, department)
            for distance, code, department in candidates
            if distance == min_distance
        ]
        same_department_codes = {
            c
            for c, department in nearest
            if department is not None and department == to_integer(raw_department)
        }
        codes = same_department_codes or {code for code, _ in nearest}
        expected.append(
            (line_id, min(codes) if len(codes) == 1 else None, min_distance, len(codes))
        )
    assert {0, 1} <= {row[3] for row in expected}
    assert_same_rows(recover_municipality_codes(spark, folder), expected)


def test_plausible_quantity_ranges(spark, folder):
    quantities = query(
        folder,
        "SELECT id_producto, list(cantidad) FROM operaciones "
        "WHERE cantidad > 0 AND id_producto IS NOT NULL GROUP BY ALL",
    )
    expected = []
    for product, values in quantities:
        n_total, n_inliers, *inlier_stats = sigma_clip(values)
        expected.append((product, n_inliers, n_total - n_inliers, *inlier_stats))
    assert_same_rows(plausible_quantity_ranges(spark, folder), expected)


def test_allocate_incomplete_sales(spark, folder):
    sales = query(
        folder,
        """SELECT d.id_departamento, p.id_producto, sum(cantidad)
        FROM operaciones
        LEFT JOIN (SELECT DISTINCT id_departamento FROM departamentos) AS d USING (id_departamento)
        LEFT JOIN (SELECT DISTINCT id_producto FROM productos) AS p USING (id_producto)
        WHERE cantidad > 0 GROUP BY ALL""",
    )
    units = defaultdict(
        int, {(department, product): n for department, product, n in sales}
    )
    observed = {cell: n for cell, n in units.items() if None not in cell}
    estimates = observed
    for _ in range(10):
        marginals = Counter()
        for (department, product), estimate in estimates.items():
            marginals.update({(department, None): estimate, (None, product): estimate})
        estimates = {
            (d, p): observed[d, p]
            + sum(units[m] * x / marginals[m] for m in ((d, None), (None, p)))
            for (d, p), x in estimates.items()
        }
    expected = [(*cell, observed[cell], estimates[cell]) for cell in observed]
    assert_same_rows(allocate_incomplete_sales(spark, folder), expected)
