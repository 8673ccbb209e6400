"""Sales by region, department and municipality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.measures import safe_divide, sum_columns
from burbuja.operators.cross_products import cross_products
from burbuja.operators.groups import top_per_group
from burbuja.operators.joins import lookup_join, with_size_stats
from burbuja.rules.geography import split_geography, stored_regions
from burbuja.rules.star import (
    MEASURES,
    filter_valid_orders,
    regional_measures,
    view_measures,
)
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Output, Source, Warehouse


def sales_by_geography_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by municipality, with department and region subtotals and a grand total."""
    levels = ["id_region", "id_departamento", "id_municipio"]
    municipality_totals = (
        regional_measures(Warehouse(spark, source))
        .groupBy(levels)
        .agg(*sum_columns(*MEASURES))
    )
    geo_level = (
        F.when(F.grouping("id_region") == 1, "total")
        .when(F.grouping("id_departamento") == 1, "region")
        .when(F.grouping("id_municipio") == 1, "department")
        .otherwise("municipality")
    )
    rollup = municipality_totals.rollup(levels).agg(
        geo_level.alias("geo_level"), *sum_columns(*MEASURES)
    )
    return rollup.select("geo_level", *levels, *MEASURES)


def sales_cube(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write ``cubo_ventas``: totals for every combination of region, product and year.

    ``rolled_up`` is the grouping id bitmask (4 = all regions, 2 = all products, 1 = all years). It
    distinguishes subtotals from sales with a null region or date.
    """
    cube_keys = ["id_region", "id_producto", "sale_year"]
    sales = regional_measures(Warehouse(spark, source)).withColumn(
        "sale_year", F.year("fecha")
    )
    # Pre-aggregate the sales, because the cube expands each input row into eight.
    base_totals = sales.groupBy(*cube_keys, "id_municipio").agg(*sum_columns(*MEASURES))
    cube = base_totals.cube(cube_keys).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.count_distinct("id_municipio").alias("n_municipalities"),
        *sum_columns(*MEASURES),
    )
    columns = [
        "rolled_up",
        *cube_keys,
        "n_sales",
        "n_municipalities",
        "units",
        "revenue",
    ]
    return Output(spark, out_dir).write("cubo_ventas", cube.select(columns))


def top_municipalities(spark: SparkSession, source: Source, *, k: int = 5) -> DataFrame:
    """Return each department's top ``k`` municipalities by revenue, with their revenue share."""
    tables = Warehouse(spark, source)
    sales = view_measures(tables.sales, tables.dimensions)
    municipality_totals = sales.groupBy("id_departamento", "id_municipio").agg(
        *sum_columns("revenue")
    )
    sort_order = [F.desc("revenue"), "id_municipio"]
    top_k = top_per_group(
        municipality_totals, "id_departamento", sort_order, k, "sales_rank"
    )
    department_totals = municipality_totals.groupBy("id_departamento").agg(
        F.sum("revenue").alias("whole")
    )
    names = (
        tables["municipios"]
        .groupBy("id_municipio")
        .agg(F.min("nombre").alias("municipio"))
    )
    enriched = top_k.join(department_totals, "id_departamento").join(
        names, "id_municipio"
    )
    return enriched.select(
        "id_departamento",
        "sales_rank",
        "id_municipio",
        "municipio",
        "revenue",
        safe_divide("revenue", "whole").alias("revenue_share"),
    )


def region_reassignment_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Show how sales would shift between regions if the latest geography replaced the lookup."""
    tables = Warehouse(spark, source)
    join_key = "id_departamento"
    old_regions = stored_regions(tables["departamento_region"]).toDF(
        join_key, "old_region"
    )
    new_regions = split_geography(tables["geografia"]).departamento_region.toDF(
        join_key, "new_region"
    )
    sales = view_measures(tables.sales, tables.dimensions)
    totals = sales.groupBy(join_key).agg(*sum_columns("n_sales", "revenue"))
    # With plain joins, one task would hold this aggregation and both join sorts in memory at once.
    reassignments = lookup_join(
        lookup_join(totals, old_regions, join_key, "left"),
        new_regions,
        join_key,
        "left",
    )
    return reassignments.groupBy("old_region", "new_region").agg(
        F.count("*").alias("n_departments"), *sum_columns("n_sales", "revenue")
    )


def coverage_gaps(
    spark: SparkSession, source: Source, *, n_leaders: int = 20
) -> DataFrame:
    """For each municipality, return its department's top products that it has never ordered."""
    tables = Warehouse(spark, source)
    sales = filter_valid_orders(tables.sales, "id_producto")
    product_units = sales.groupBy("id_departamento", "id_producto").agg(
        F.sum("cantidad").alias("department_units")
    )
    sort_order = [F.desc("department_units"), "id_producto"]
    top_products = with_size_stats(
        top_per_group(product_units, "id_departamento", sort_order, n_leaders, "rank")
    )
    municipalities = (
        tables["municipios"]
        .select("id_departamento", "id_municipio")
        .dropna()
        .distinct()
    )

    placement_keys = ["id_municipio", "id_producto"]
    placements = (
        lookup_join(sales, top_products, "id_producto", "left_semi")
        .select(placement_keys)
        .distinct()
    )
    gaps = municipalities.join(top_products, "id_departamento").join(
        placements, placement_keys, "left_anti"
    )
    return gaps.select("id_departamento", *placement_keys, "department_units")


def similar_municipalities(
    spark: SparkSession, source: Source, *, k: int = 5
) -> DataFrame:
    """Return each municipality's top ``k`` peers by cosine similarity of units per product."""
    sales = filter_valid_orders(
        Warehouse(spark, source).sales, "id_municipio", "id_producto"
    )
    product_weights = sales.groupBy("id_municipio", "id_producto").agg(
        F.sum("cantidad").alias("weight")
    )
    return nearest_peers(materialize(product_weights), k)


def nearest_peers(product_weights: DataFrame, k: int) -> DataFrame:
    """Rank peers by cosine similarity, given one ``weight`` per municipality-product pair.

    Similarities are compared at nine decimals so that summation order cannot affect the ranking.
    """
    sum_of_squares = F.sum(F.pow("weight", 2))
    norms = product_weights.groupBy("id_municipio").agg(
        F.sqrt(sum_of_squares).alias("length")
    )
    pairs = (
        cross_products(product_weights, "id_producto", "id_municipio", "weight")
        .join(norms.toDF("a", "length_a"), "a")
        .join(norms.toDF("b", "length_b"), "b")
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (id_municipio, peer_id)",
        "dot / (length_a * length_b) AS similarity",
        "n_shared",
    )
    sort_order = [F.floor(F.col("similarity") * 1e9 + 0.5).desc(), "peer_id"]
    peers = top_per_group(symmetric_pairs, "id_municipio", sort_order, k, "peer_rank")
    return peers.select(
        "id_municipio", "peer_rank", "peer_id", "similarity", "n_shared"
    )
