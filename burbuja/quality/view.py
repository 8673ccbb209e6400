"""Data quality checks for stored sales dropped or duplicated by the view's inner joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.calendar import month_start
from burbuja.functions.measures import null_to_zero
from burbuja.operators.joins import flag_matches, lookup_join
from burbuja.rules.cleansing import unmatched_sales
from burbuja.schemas import DIMENSION_KEYS
from burbuja.sources.warehouse import Source, Warehouse


def view_dropped_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored sales missing from the view, with a flag for each unmatched join key."""
    tables = Warehouse(spark, source)
    return unmatched_sales(tables.sales, tables.dimensions)


def view_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile table and view row counts by month, accounting for dropped rows and join fan-out.

    ``n_view = n_stored - n_dropped + n_extra`` always holds. ``n_geo_mismatch`` counts sales that
    appear in the view although their municipality does not belong to their department.
    """
    tables = Warehouse(spark, source)
    location_keys = ["id_departamento", "id_municipio"]
    sales = flag_matches(
        tables.sales, tables["municipios"], location_keys, "known_place"
    )
    fan_out = F.lit(1)
    for table, key in DIMENSION_KEYS.items():
        key_counts = tables[table].groupBy(key).agg(F.count("*").alias(table))
        sales = lookup_join(sales, key_counts, key, "left")
        fan_out *= null_to_zero(table)
    return sales.groupBy(month_start()).agg(
        F.count("*").alias("n_stored"),
        F.count_if(fan_out == 0).alias("n_dropped"),
        F.count_if(fan_out > 1).alias("n_multiplied"),
        F.sum(F.greatest(fan_out - 1, F.lit(0))).alias("n_extra"),
        F.sum(fan_out).alias("n_view"),
        F.count_if((fan_out > 0) & ~F.col("known_place")).alias("n_geo_mismatch"),
    )
