"""Tests for model holdout accuracy, data leakage and edge-case handling."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from burbuja.models.cancellations import predict_cancellations
from burbuja.models.forecast import forecast_department_demand
from burbuja.models.quantities import estimate_missing_quantities
from burbuja.models.recommendations import recommend_products
from burbuja.models.revenue_change import explain_revenue_change
from burbuja.models.segments import segment_municipalities
from burbuja.models.suspicion import score_suspicious_sales
from burbuja.plain_sql import load_plain_queries
from burbuja.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, query
from tests.helpers import sale, make_source

ORDERS = "operaciones WHERE cantidad > 0 AND id_municipio IS NOT NULL AND id_producto IS NOT NULL"
DIMENSIONS = {
    "departamentos": [(code, "Norte") for code in range(4)],
    "municipios": [(code, "Villa", code % 4) for code in range(8)],
    "productos": [(code, "Cola", Decimal(100)) for code in range(5)],
    "departamento_region": [(0, 1), (1, 1), (2, 2)],
}


def alter_sales_from_date(spark, data_dir, start_date, column, expression):
    """Return a sales source with ``column`` set to ``expression`` on or after ``start_date``."""
    altered_col = F.expr(f"if(fecha >= '{start_date}', {expression}, {column})")
    return {
        "operaciones": Warehouse(spark, data_dir).sales.withColumn(column, altered_col)
    }


@pytest.mark.parametrize(("data", "limit"), [("small", 1.0), ("medium", 0.85)])
def test_forecast_beats_daily_mean_baseline(spark, request, data, limit):
    forecast = forecast_department_demand(
        spark, request.getfixturevalue(data)
    ).toPandas()

    def capped_error(predicted):
        return np.minimum(
            (predicted - forecast.actual_units).abs(), 2 * forecast.baseline_units
        ).sum()

    assert capped_error(forecast.forecast_units) < limit * capped_error(
        forecast.baseline_units
    )


def test_forecast_covers_full_horizon_without_leakage(spark, awkward_tables):
    forecast = forecast_department_demand(spark, awkward_tables)
    expected = query(
        awkward_tables,
        """SELECT id_departamento, day, coalesce(sum(cantidad) FILTER (fecha = day), 0),
            sum(cantidad) FILTER (fecha BETWEEN '2023-01-01' AND '2024-10-31') / 670 AS baseline
        FROM (SELECT *, DATE '2024-11-01' + unnest(range(28))::INT AS day FROM operaciones)
        WHERE cantidad > 0 AND id_departamento IS NOT NULL GROUP BY ALL HAVING baseline > 0""",
    )
    assert_same_rows(forecast.drop("forecast_units"), expected)
    assert all(0 <= row.forecast_units < math.inf for row in forecast.collect())
    altered_forecast = forecast_department_demand(
        spark,
        alter_sales_from_date(spark, awkward_tables, "2024-11-01", "cantidad", "9"),
    )
    assert_same_rows(
        altered_forecast.drop("actual_units"), forecast.drop("actual_units")
    )


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, small):
    scored = predict_cancellations(spark, small).toPandas()
    is_cancelled = scored.estado == "A"
    mean_rank = scored.cancel_probability.rank()[is_cancelled].mean()
    assert (mean_rank - (is_cancelled.sum() + 1) / 2) / (~is_cancelled).sum() >= 0.70
    assert 0.7 <= scored.cancel_probability.mean() / is_cancelled.mean() <= 1.3


def test_holdout_status_does_not_leak_into_cancellation_scores(spark, awkward_tables):
    scored = predict_cancellations(spark, awkward_tables)
    holdout_filter = (
        "WHERE cantidad > 0 AND estado IN ('A', 'F') AND fecha >= '2024-10-01'"
    )
    assert_same_rows(
        scored.drop("cancel_probability"),
        query(awkward_tables, f"SELECT DISTINCT * FROM operaciones {holdout_filter}"),
    )
    assert all(0 <= row.cancel_probability <= 1 for row in scored.collect())
    altered_source = alter_sales_from_date(
        spark, awkward_tables, "2024-10-01", "estado", "translate(estado, 'AF', 'FA')"
    )
    assert_same_rows(
        predict_cancellations(spark, altered_source).drop("estado"),
        scored.drop("estado"),
    )


@pytest.mark.parametrize("job", [predict_cancellations, estimate_missing_quantities])
def test_model_predicts_with_empty_training_set(spark, job):
    (row,) = job(
        spark, make_source(spark, operaciones=[sale(fecha=date(2024, 12, 1))])
    ).collect()
    assert 0 < row[-1] <= 1


@pytest.mark.parametrize("data", ["tiny", "small"])
def test_quantity_estimates_beat_geometric_mean_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    holdout = (
        estimate_missing_quantities(spark, data_dir)
        .where("row_role = 'holdout'")
        .toPandas()
    )
    [(log_mean,)] = query(
        data_dir,
        "SELECT avg(ln(cantidad)) FROM operaciones WHERE cantidad > 0 AND fecha < '2024-10-01'",
    )
    log_actual = np.log(holdout.cantidad)
    error = np.linalg.norm(np.log(holdout.estimated_quantity) - log_actual)
    assert error <= 0.8 * np.linalg.norm(log_mean - log_actual)


def test_holdout_quantities_do_not_leak_into_estimates(spark, awkward_tables):
    estimated = estimate_missing_quantities(spark, awkward_tables)
    expected = query(
        awkward_tables,
        """SELECT * EXCLUDE (id_departamento, estado), if(cantidad > 0, 'holdout', 'missing')
        FROM operaciones
        WHERE coalesce(cantidad, 0) = 0 OR cantidad > 0 AND fecha >= '2024-10-01'""",
    )
    assert_same_rows(estimated.drop("estimated_quantity"), expected)
    assert all(0 < row.estimated_quantity < math.inf for row in estimated.collect())
    altered_source = alter_sales_from_date(
        spark, awkward_tables, "2024-10-01", "cantidad", "int(sign(cantidad))"
    )
    assert_same_rows(
        estimate_missing_quantities(spark, altered_source).drop("cantidad"),
        estimated.drop("cantidad"),
    )


@pytest.mark.parametrize("data", ["awkward_tables", "tiny", "small"])
def test_segments_are_compact_and_converged(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sale_counts = Counter(
        query(data_dir, f"SELECT id_municipio, id_producto FROM {ORDERS}")
    )
    top_products = query(
        data_dir,
        f"SELECT id_producto FROM {ORDERS} GROUP BY 1 ORDER BY -count(*), 1 LIMIT 20",
    )
    rows = segment_municipalities(spark, data_dir).collect()
    expected_counts = query(
        data_dir,
        f"SELECT id_municipio, count(*) AS n FROM {ORDERS} GROUP BY 1 HAVING n >= 10",
    )
    assert_same_rows([row[:2] for row in rows], expected_counts)

    profiles = np.array(
        [
            [sale_counts[code, product] / n for (product,) in top_products]
            for code, n, _ in rows
        ]
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    inertia = ((profiles - centroids[segments]) ** 2).sum()
    assert inertia <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("n_profiles", [1, 3, 5])
def test_few_distinct_profiles_get_separate_segments(spark, n_profiles):
    product_ids = [*range(n_profiles), *[0] * 40]
    sales = [
        sale(id_municipio=code, id_producto=product)
        for code, product in enumerate(product_ids)
    ] * 10
    rows = segment_municipalities(
        spark, make_source(spark, operaciones=sales)
    ).collect()
    assert {row.segment for row in rows} == set(range(n_profiles))


def purchases(data_dir, condition):
    purchased = defaultdict(set)
    for municipality, product in query(
        data_dir, f"SELECT id_municipio, id_producto FROM {ORDERS} AND {condition}"
    ):
        purchased[municipality].add(product)
    return purchased


def get_validated_offers(spark, data_dir):
    """Return recommendations by municipality after checking their eligibility, count and ranks."""
    purchased = purchases(data_dir, "fecha < '2024-10-01'")
    catalog = set().union(*purchased.values())
    recommendations = {municipality: {} for municipality in purchased}
    for municipality, rank, product in recommend_products(spark, data_dir).collect():
        recommendations[municipality][product] = rank
    for municipality, product_ranks in recommendations.items():
        eligible = catalog - purchased[municipality]
        assert set(product_ranks) <= eligible
        assert sorted(product_ranks.values()) == list(
            range(1, min(10, len(eligible)) + 1)
        )
    return recommendations


def test_recommendations_handle_edge_cases(spark, no_broadcast, awkward_tables):
    assert {0, 10} <= {
        len(products)
        for products in get_validated_offers(spark, awkward_tables).values()
    }


def test_recommendations_beat_popularity_baseline(spark, small):
    train = purchases(small, "fecha < '2024-10-01'")
    holdout = purchases(small, "fecha >= '2024-10-01'")
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        code: [p for p in popular if p not in purchased][:10]
        for code, purchased in train.items()
    }

    def count_hits(recommendations):
        return sum(
            len(holdout[code].intersection(products))
            for code, products in recommendations.items()
        )

    assert count_hits(get_validated_offers(spark, small)) > 1.2 * count_hits(baseline)


def make_steady_sales():
    """Generate two years of Monday sales in which product 4 sells only in department 0."""
    rng = random.Random(2)
    days = [date(2023, 1, 2) + timedelta(weeks=week) for week in range(104)]
    return [
        sale(
            None,
            id_departamento=m % 4,
            id_municipio=m,
            id_producto=p,
            fecha=day,
            cantidad=rng.randrange(9, 13),
        )
        for day in days
        for m in range(8)
        for p in range(5 if m % 4 == 0 else 4)
    ]


def test_injected_anomalies_rank_first(spark):
    defaults = {
        "id_departamento": 1,
        "id_municipio": 1,
        "fecha": date(2023, 1, 2),
        "cantidad": 10,
    }
    anomalies = [
        {"cantidad": 1000},
        {"id_producto": 4},
        {"fecha": date(2099, 1, 1)},
        {"cantidad": -9},
    ]
    sales = [(n, *row[1:]) for n, row in enumerate(make_steady_sales())]
    sales += [
        sale(-n, **{**defaults, **anomaly})
        for n, anomaly in enumerate(anomalies, start=1)
    ]
    source = make_source(spark, operaciones=sales, **DIMENSIONS)
    ranked = score_suspicious_sales(spark, source).collect()
    assert {row.id_registro: row.main_reason for row in ranked[:3]} == {
        -1: "quantity",
        -2: "place",
        -3: "date",
    }
    assert [row.suspicion_rank for row in ranked] == list(range(1, len(sales)))


def test_every_valid_edge_case_sale_is_scored(spark, no_broadcast, awkward_tables):
    ranked = score_suspicious_sales(spark, awkward_tables).collect()
    validation_sql = load_plain_queries()["validate_operations"]
    expected_sql = f"SELECT DISTINCT * EXCLUDE (reject_reason) FROM ({validation_sql}) WHERE reject_reason IS NULL"
    assert_same_rows([row[:7] for row in ranked], query(awkward_tables, expected_sql))
    assert all(0 <= row.suspicion < math.inf for row in ranked)


def test_revenue_change_is_attributed_to_injected_changes(spark):
    def get_quantity(department, product, day):
        new_quantity = 40 if (department, product) == (1, 2) else 10
        return 10 if day.year == 2023 else 2 if product == 0 else new_quantity

    sales = [
        (*row[:5], get_quantity(row[1], row[3], row[4]), "F")
        for row in make_steady_sales()
    ]
    source = make_source(spark, operaciones=sales, **DIMENSIONS)
    rows = explain_revenue_change(spark, source).collect()
    assert [(row.slice, row.revenue_change) for row in rows] == [
        ("id_producto = 0", -8 * 100 * 52 * 8),
        ("id_region = 1, id_departamento = 1, id_producto = 2", 30 * 100 * 52 * 2),
        ("everything else", 0),
    ]
