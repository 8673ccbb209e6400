"""The sales view, and each of its steps as a standalone query."""

from pyspark.sql import DataFrame, SparkSession

from burbuja.rules import star
from burbuja.sources.warehouse import Source, Warehouse


def operations_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales with their location and product names, price and amount, sorted by those names.

    The result is also registered as the temporary view ``vista_operaciones``.
    """
    return star.register_view(Warehouse(spark, source), replace=True)


def create_view(
    spark: SparkSession,
    source: Source,
    *,
    name: str = "vista_ventas",
    replace: bool = True
) -> DataFrame:
    """Register an unsorted sales view for SQL aggregation queries."""
    return star.register_view(
        Warehouse(spark, source), name, ordered=False, replace=replace
    )


def project_rename(spark: SparkSession, source: Source) -> DataFrame:
    """Select the view's twelve columns, aliasing the three name columns, without sorting."""
    tables = Warehouse(spark, source)
    return star.sales_view(tables.sales, tables.dimensions)


def table_scan(
    spark: SparkSession, source: Source, *, table: str = "operaciones"
) -> DataFrame:
    """Read one input table with its declared schema."""
    return Warehouse(spark, source)[table].alias(table)


def join_department(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join sales to the department dimension to add the department name."""
    tables = Warehouse(spark, source)
    return star.with_department(tables.sales, tables["departamentos"])


def join_municipality(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join sales to the municipality dimension to add the municipality name."""
    tables = Warehouse(spark, source)
    return star.with_municipality(tables.sales, tables["municipios"])


def join_product(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join sales to the product dimension to add the product name and unit price."""
    tables = Warehouse(spark, source)
    return star.with_product(tables.sales, tables["productos"])


def sale_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the amount (quantity times unit price) of each sale with a matching product."""
    sales_with_amount = star.with_amount(join_product(spark, source))
    return sales_with_amount.select(
        "id_registro", "id_producto", "cantidad", "precio", "venta"
    )
