"""Jobs that apply the product change log and measure its impact on historical revenue."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.calendar import month_start
from burbuja.functions.measures import sum_money
from burbuja.operators.joins import dimension_join, lookup_join, null_safe_join
from burbuja.rules import prices
from burbuja.rules.star import VIEW_NAME, view_definition
from burbuja.schemas import STAR_TABLES, TABLES
from burbuja.sources.catalog import Database
from burbuja.sources.files import unique_name
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Output, Source, Warehouse


def upsert_product_catalog(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    as_of: date = date(2024, 6, 30),
) -> DataFrame:
    """Upsert new prices, names and products as of a date into a working copy of the catalog."""
    tables = Warehouse(spark, source)
    table = Output(spark, out_dir).working_copy(tables, "productos")
    existing_df = table.read()
    updated_df = materialize(
        prices.catalog_as_of(existing_df, tables["productos_cambios"], as_of)
    )
    if not updated_df.groupBy("id_producto").count().filter("count > 1").isEmpty():
        raise RuntimeError("the updated catalog repeats an id and was not published")
    table.overwrite(updated_df.select(existing_df.columns))
    return updated_df


def price_history(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write each product's prices and their validity periods to ``precios_historia``."""
    periods = prices.price_periods(Warehouse(spark, source)["productos_cambios"])
    return Output(spark, out_dir).write("precios_historia", periods)


def repricing_impact(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Compare each department's monthly revenue before and after applying the latest prices.

    The view prices every sale at the current price, so an update restates historical revenue. The
    same view over a working copy of the catalog is queried before and after the update.
    """
    tables = Warehouse(spark, source)
    catalog = Database(spark, Output(spark, out_dir).folder)
    catalog.create_table("productos", TABLES["productos"])
    catalog.load("productos", tables["productos"])
    latest_prices = prices.last_values(tables["productos_cambios"], "precio")
    new_prices = latest_prices.withColumnRenamed("precio", "new")
    products = lookup_join(catalog.read("productos"), new_prices, "id_producto", "left")
    updated_df = products.withColumn("precio", F.coalesce("new", "precio")).drop("new")
    group_cols = ["id_departamento", month_start()]

    with _temp_view_for_catalog(tables, catalog) as view:
        joined_df = dimension_join(spark.table(view), new_prices, "id_producto", "left")
        before_df = materialize(
            joined_df.groupBy(group_cols).agg(
                F.count("*").alias("n_sales"),
                F.count_if(F.expr("NOT coalesce(new, precio) <=> precio")).alias(
                    "n_repriced"
                ),
                sum_money("venta").alias("revenue_before"),
            )
        )
        catalog.load("productos", updated_df)
        after_df = (
            spark.table(view)
            .groupBy(group_cols)
            .agg(sum_money("venta").alias("revenue_after"))
        )
    return null_safe_join(before_df, after_df, ["id_departamento", "month_start"])


@contextmanager
def _temp_view_for_catalog(tables: Warehouse, catalog: Database) -> Iterator[str]:
    """Yield the name of an unordered temp view over the catalog's products and the other inputs."""
    input_views = {
        name: unique_name(name) for name in STAR_TABLES if name != "productos"
    }
    query = view_definition(
        {**input_views, "productos": catalog.qualified("productos")}, ordered=False
    )
    view = unique_name(VIEW_NAME)
    try:
        for name, alias in input_views.items():
            tables[name].createTempView(alias)
        tables.spark.sql(f"CREATE TEMPORARY VIEW {view} AS {query}")
        yield view
    finally:
        for name in (view, *input_views.values()):
            tables.spark.catalog.dropTempView(name)
