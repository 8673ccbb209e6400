"""Test the contents, sort order and physical plans of the sales view and its listings."""

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from burbuja.plans.view import create_view, operations_view
from burbuja.reports.listing import sort_by_names, sort_by_names_spanish
from burbuja.rules.star import VIEW_COLUMNS
from tests.helpers import largest_partition_share, get_physical_plan, sale, make_source

DIMENSIONS = {
    "departamentos": [(1, None), (5, "Antioquia"), (8, "Nariño"), (17, "Caldas")],
    "municipios": [
        (10, "Medellín", 5),
        (11, "Bello", 5),
        (20, "Pasto", 8),
        (30, "Manizales", 17),
    ],
    "productos": [
        (1, "Naranja", Decimal("1200.50")),
        (2, "Cola", Decimal(1000)),
        (3, "Uva", None),
    ],
}
SALES = [
    sale(1),
    sale(2, id_producto=2, cantidad=0),
    sale(3, id_municipio=11, fecha=None, cantidad=-2, estado="X"),
    sale(4, id_departamento=8, id_municipio=20, id_producto=3),
    sale(5, id_departamento=17, id_municipio=30, id_producto=2, cantidad=None),
    sale(6, id_departamento=17, id_producto=2, cantidad=1, estado=None),
    sale(7, id_departamento=1, id_producto=2, cantidad=3_000_000),
    sale(8, id_departamento=99),
    sale(9, id_municipio=99),
    sale(10, id_producto=99),
    sale(11, id_departamento=None),
]


def test_view_returns_expected_rows_and_amounts_in_order(spark):
    view_df = operations_view(
        spark, make_source(spark, operaciones=SALES, **DIMENSIONS)
    )
    assert view_df.columns == VIEW_COLUMNS
    expected = [
        (3, -2401),
        (2, 0),
        (1, 3601.5),
        (5, None),
        (6, 1000),
        (4, None),
        (7, 3 * 10**9),
    ]
    for df in (view_df, spark.sql("SELECT * FROM vista_operaciones")):
        assert [(row.id_registro, row.venta) for row in df.collect()] == expected


def test_duplicate_sales_are_kept_and_duplicate_products_fan_out(spark):
    products = [*DIMENSIONS["productos"], (1, "Naranja", Decimal(2000))]
    source = make_source(
        spark, **{**DIMENSIONS, "productos": products}, operaciones=[sale(), sale()]
    )
    assert sorted(row.venta for row in operations_view(spark, source).collect()) == [
        3601.5,
        3601.5,
        6000,
        6000,
    ]


def test_region_column_on_sales_does_not_change_view_schema(spark):
    source = make_source(spark, operaciones=SALES, **DIMENSIONS)
    source["operaciones"] = source["operaciones"].selectExpr("*", "1L AS id_region")
    assert operations_view(spark, source).columns == VIEW_COLUMNS


def test_create_view_without_replace_fails_if_view_exists(spark, tiny):
    create_view(spark, tiny, replace=False)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        create_view(spark, tiny, replace=False)


def test_view_shuffles_only_for_sort_and_pushes_down_filters(spark, tiny):
    plan = get_physical_plan(operations_view(spark, tiny).filter("id_producto = 7"))
    assert plan.count("BroadcastHashJoin") == 3 and plan.count(" Exchange ") == 1
    assert plan.count("= 7)") >= 3


def test_view_with_large_catalog_stays_lazy_and_pushes_down_filters(
    spark, tiny, no_broadcast
):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    spark.sparkContext.setJobGroup("defining the view", "")
    view_df = operations_view(spark, tiny)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("defining the view")
    plan = get_physical_plan(
        view_df.filter("id_producto = 77 AND fecha = '2024-03-01'")
    )
    assert (
        "EqualTo(fecha,2024-03-01)" in plan
        and plan.count("EqualTo(id_producto,77)") == 2
    )


def test_skewed_product_key_is_split_across_partitions(
    spark, small, no_broadcast, small_partitions
):
    source = {
        name: spark.read.parquet(f"{small}/{name}.parquet") for name in DIMENSIONS
    }
    source["operaciones"] = spark.read.parquet(
        f"{small}/operaciones.parquet"
    ).withColumn("id_producto", F.expr("if(id_registro % 3 = 0, 1, id_producto)"))
    assert largest_partition_share(create_view(spark, source)) < 0.25


def test_listing_is_ordered_by_sort_position(spark, awkward_tables):
    positions = [
        row.sort_position for row in sort_by_names(spark, awkward_tables).collect()
    ]
    assert positions == sorted(positions)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_listing_preserves_null_empty_tied_and_duplicate_places(spark, threshold):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    municipalities = [
        (10, "Ábrego"),
        (11, None),
        (12, ""),
        (13, "Zipa"),
        (14, "Zipa"),
        (14, "zipa"),
    ]
    sales = [sale(n, id_municipio=n) for n in (10, 11, 12, 13, 14, 99, None)]
    source = make_source(
        spark,
        operaciones=[*sales, sale(None, id_departamento=1)],
        departamentos=[(1, None), (5, "Norte"), (None, "Este")],
        municipios=[(code, name, 5) for code, name in municipalities],
        productos=[(1, "Cola", None)],
    )
    listing_df = sort_by_names(spark, source).select(
        "departamento", "municipio", "sort_position"
    )
    ranked_names = [
        ("", 1),
        ("Zipa", 2),
        ("Zipa", 2),
        ("zipa", 4),
        ("Ábrego", 5),
        (None, 6),
    ]
    expected = [*(("Norte", *row) for row in ranked_names), (None, "Ábrego", 7)]
    assert listing_df.collect() == expected
    assert listing_df.drop("sort_position").collect() == [row[:2] for row in expected]


def test_listing_sorts_with_spanish_collation(spark):
    names = [
        "",
        "abrego",
        "Abrego",
        "Ábrego",
        "A\u0301brego",
        "bello",
        "Nz",
        "Ña",
        "San Z",
        "Sana",
        None,
    ]
    source = make_source(
        spark,
        **{**DIMENSIONS, "municipios": [(-i, name, 5) for i, name in enumerate(names)]},
        operaciones=[sale(id_municipio=-i) for i in range(len(names))],
    )
    rows = sort_by_names_spanish(spark, source).collect()
    positions = [1, 2, 3, 4, 4, 6, 7, 8, 9, 10, 11]
    assert [row.sort_position for row in rows] == positions
    assert {row.municipio: row.sort_position for row in rows} == dict(
        zip(names, positions)
    )
