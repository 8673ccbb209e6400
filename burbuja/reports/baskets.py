"""Market basket analysis of products that are ordered together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.calendar import week_index
from burbuja.operators.itemsets import top_itemsets
from burbuja.rules.star import filter_valid_orders
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Source, Warehouse


def products_sold_together(
    spark: SparkSession, source: Source, *, k: int = 100
) -> DataFrame:
    """Return the ``k`` pairs and ``k`` triples most often ordered in one municipality and week.

    ``lift`` is the ratio of an itemset's observed frequency to that expected under independence.
    """
    sales = filter_valid_orders(
        Warehouse(spark, source).sales, "id_municipio", "id_producto", "fecha"
    )
    basket_items = sales.select(
        F.col("id_municipio").alias("place"),
        week_index("fecha").alias("period"),
        F.col("id_producto").alias("item"),
    )
    itemsets = top_itemsets(materialize(basket_items.distinct()), k)
    return itemsets.withColumnsRenamed(
        {column: f"product_{column}" for column in "abc"}
    )
