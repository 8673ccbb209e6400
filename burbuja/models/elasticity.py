"""Price elasticity of order quantities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.rules.prices import with_effective_price
from burbuja.rules.star import filter_valid_orders
from burbuja.sources.warehouse import Source, Warehouse


def price_elasticity(
    spark: SparkSession, source: Source, *, min_sales: int = 30
) -> DataFrame:
    """Fit a least-squares regression of log quantity on log effective price for each product.

    A product needs ``min_sales`` sales at a positive price, and prices at least 1% apart. The fit
    uses partially aggregated moments, so no task has to hold all of a product's sales.
    """
    tables = Warehouse(spark, source)
    sales = filter_valid_orders(tables.sales, "id_producto", "fecha").select(
        "id_producto", "fecha", "cantidad"
    )
    price = F.when(F.col("precio") > 0, F.col("precio"))
    regression_cols = F.log("cantidad"), F.log(price)
    fits = (
        with_effective_price(sales, tables["productos_cambios"])
        .groupBy("id_producto")
        .agg(
            F.count(price).alias("n_sales"),
            F.regr_slope(*regression_cols).alias("elasticity"),
            F.regr_intercept(*regression_cols).alias("intercept"),
            (F.max(price) * 100 >= F.min(price) * 101).alias("varied"),
        )
    )
    return fits.filter(f"n_sales >= {min_sales} AND varied").drop("varied")
