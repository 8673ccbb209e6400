"""Rules for the catalog change log. Changes are ordered by effective date, then by id."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burbuja.functions.measures import null_to_zero
from burbuja.operators.asof import build_timelines, value_as_of
from burbuja.operators.joins import dimension_join, with_size_stats


def last_announced(column: str) -> Column:
    """Aggregate a product's changes to the latest non-null value of a column."""
    sort_key = F.when(F.isnotnull(column), F.struct("vigente_desde", "id_cambio"))
    return F.max_by(column, sort_key)


def last_values(changes: DataFrame, column: str) -> DataFrame:
    """Return the latest non-null value of a column for each product that has one."""
    non_null_changes = changes.filter(F.isnotnull(column))
    return non_null_changes.groupBy("id_producto").agg(
        last_announced(column).alias(column)
    )


def announced_prices(changes: DataFrame) -> DataFrame:
    """Return the last logged ``precio`` for each product and ``vigente_desde``."""
    price_changes = changes.filter(F.isnotnull("precio"))
    return price_changes.groupBy("id_producto", "vigente_desde").agg(
        F.max_by("precio", "id_cambio").alias("precio")
    )


def price_periods(changes: DataFrame) -> DataFrame:
    """Return each product's constant-price intervals; ``valid_to`` is exclusive."""
    # Window partitions stay small: each product has at most one row per calendar day.
    by_day = Window.partitionBy("id_producto").orderBy("vigente_desde")
    prices = announced_prices(changes).withColumn(
        "previous_precio", F.lag("precio").over(by_day)
    )
    return prices.filter("NOT precio <=> previous_precio").select(
        "id_producto",
        F.col("vigente_desde").alias("valid_from"),
        F.lead("vigente_desde").over(by_day).alias("valid_to"),
        "precio",
        "previous_precio",
    )


def with_effective_price(
    sales: DataFrame, changes: DataFrame, also: DataFrame | None = None
) -> DataFrame:
    """Add ``precio`` as of each sale's date, or null if no announced price was in effect.

    The columns of ``also``, a table with one row per product, are added in the same join.
    """
    products = build_timelines(
        announced_prices(changes), "id_producto", "vigente_desde", "precio"
    )
    if also is not None:
        products = with_size_stats(products.join(also, "id_producto", "full"))
    joined = dimension_join(sales, products, "id_producto", "left")
    return joined.withColumn("precio", value_as_of("timeline", "fecha")).drop(
        "timeline"
    )


def catalog_as_of(
    products: DataFrame, changes: DataFrame, as_of_date: date
) -> DataFrame:
    """Return one row per product with its name and price on ``as_of_date``.

    Unchanged attributes fall back to the smallest stored value. ``is_new`` flags products that
    appear only in the change log, and ``n_changes`` counts the changes applied.
    """
    stored = (
        products.filter(F.isnotnull("id_producto"))
        .groupBy("id_producto")
        .agg(
            F.struct(
                F.min("nombre").alias("nombre"), F.min("precio").alias("precio")
            ).alias("old")
        )
    )
    effective_changes = (
        changes.filter(F.col("vigente_desde") <= as_of_date)
        .drop("id_sucesor")
        .distinct()
    )
    updates = effective_changes.groupBy("id_producto").agg(
        last_announced("nombre").alias("nombre"),
        last_announced("precio").alias("precio"),
        F.count("*").alias("n_changes"),
    )
    return stored.join(updates, "id_producto", "full").select(
        "id_producto",
        F.coalesce("nombre", "old.nombre").alias("nombre"),
        F.coalesce("precio", "old.precio").alias("precio"),
        F.isnull("old").alias("is_new"),
        null_to_zero("n_changes").alias("n_changes"),
    )
