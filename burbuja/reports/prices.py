"""Sales reports based on price history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burbuja.functions.measures import null_to_zero
from burbuja.operators.groups import union_all
from burbuja.rules.prices import announced_prices, with_effective_price
from burbuja.rules.star import filter_valid_orders, with_amount
from burbuja.sources.warehouse import Source, Warehouse


def sales_at_historical_price(spark: SparkSession, source: Source) -> DataFrame:
    """Price each sale as of its date, falling back to the product's lowest catalog price."""
    tables = Warehouse(spark, source)
    catalog_prices = (
        tables["productos"].groupBy("id_producto").agg(F.min("precio").alias("listed"))
    )
    sales = tables.sales.select("id_registro", "id_producto", "fecha", "cantidad")
    priced_sales = with_effective_price(
        sales, tables["productos_cambios"], also=catalog_prices
    )
    price_source = (
        F.when(F.isnotnull("precio"), "change")
        .when(F.isnotnull("listed"), "catalog")
        .otherwise("none")
    )
    resolved_sales = priced_sales.withColumns(
        {"precio": F.coalesce("precio", "listed"), "price_source": price_source}
    )
    return with_amount(resolved_sales).select(
        *sales.columns, "precio", "venta", "price_source"
    )


def price_change_response(
    spark: SparkSession, source: Source, *, n_days: int = 28
) -> DataFrame:
    """Compare a product's sales in the ``n_days`` before and after each price takes effect.

    The effective date counts as "after". Announced prices are unioned into the product's daily
    totals (at most one row per calendar day), and both periods are summed with range windows.
    """
    tables = Warehouse(spark, source)
    sales = filter_valid_orders(tables.sales, "id_producto", "fecha").select(
        "id_producto", "fecha", "cantidad"
    )
    prices = announced_prices(tables["productos_cambios"]).toDF(
        "id_producto", "fecha", "precio"
    )
    daily_totals = (
        union_all([sales, prices])
        .groupBy("id_producto", "fecha")
        .agg(
            F.count("cantidad").alias("n"),
            F.sum("cantidad").alias("units"),
            F.max("precio").alias("precio"),
        )
    )
    by_day = Window.partitionBy("id_producto").orderBy("day")
    period_windows = {
        "before": by_day.rangeBetween(-n_days, -1),
        "after": by_day.rangeBetween(0, n_days - 1),
    }
    period_sums = [
        null_to_zero(F.sum(measure).over(window)).alias(f"{measure}_{period}")
        for period, window in period_windows.items()
        for measure in ("n", "units")
    ]
    comparison = daily_totals.withColumn("day", F.unix_date("fecha")).select(
        "id_producto", F.col("fecha").alias("vigente_desde"), "precio", *period_sums
    )
    return comparison.filter(F.isnotnull("precio"))
