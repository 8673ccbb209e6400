"""Warehouse setup as a SQL database, and schema evolution of its live tables."""

import functools
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.operators.groups import union_all
from burbuja.operators.tasks import small_tasks
from burbuja.rules.geography import stored_regions, with_region
from burbuja.rules.star import VIEW_NAME, register_tables, catalog_view_definition
from burbuja.schemas import SALE_SCHEMA, STAR_TABLES
from burbuja.session import run_concurrently
from burbuja.sources.catalog import Database
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Output, Source, Warehouse


def create_tables(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Create and load the four typed tables, and return each column's type and non-null count."""
    catalog = ensure_database_loaded(
        Warehouse(spark, source), Output(spark, out_dir), database
    )
    return union_all(describe_columns(catalog.read(name), name) for name in STAR_TABLES)


def setup_warehouse(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    database: str | None = None,
    replace_view: bool = False,
) -> DataFrame:
    """Create and load the tables, define the view, then add the region column to the sales table.

    Returns the row count and non-null count for each column of the five relations. An interrupted
    run can be restarted without duplicating rows. Rerunning a completed setup fails because the
    view already exists, unless ``replace_view`` is set.
    """
    catalog = ensure_database_loaded(
        Warehouse(spark, source), Output(spark, out_dir), database
    )
    is_complete = "id_region" in catalog.read("operaciones").columns
    catalog.create_view(
        VIEW_NAME,
        catalog_view_definition(catalog),
        replace=replace_view or not is_complete,
    )
    catalog.add_column("operaciones", "id_region", "bigint")
    relations = [*STAR_TABLES, VIEW_NAME]
    column_stats = union_all(
        describe_columns(catalog.read(name), name) for name in relations
    )
    with small_tasks(catalog.output.sales().read()):
        return materialize(column_stats.drop("data_type"))


def add_region_column(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    database: str | None = None,
    added_on: date = date(2024, 1, 1),
) -> DataFrame:
    """Add ``id_region`` to a loaded sales table: null for existing rows, populated for new ones.

    Sales with a null date or a date before ``added_on`` are loaded first, and their files are not
    rewritten when the column is added. A rerun reloads the table from scratch.
    """
    tables = Warehouse(spark, source)
    catalog = Database(spark, Output(spark, out_dir).folder, database)
    is_new_sale = F.coalesce(F.col("fecha") >= added_on, F.lit(False))

    catalog.create_table("operaciones", SALE_SCHEMA)
    # On a rerun the column already exists, so it is filled with nulls for the historical sales.
    historical_sales = tables.sales.filter(~is_new_sale).to(
        catalog.read("operaciones").schema
    )
    catalog.load("operaciones", historical_sales)
    catalog.add_column("operaciones", "id_region", "bigint")
    regions = stored_regions(tables["departamento_region"])
    catalog.load(
        "operaciones", with_region(tables.sales.filter(is_new_sale), regions), "append"
    )
    return catalog.read("operaciones")


def describe_columns(rows: DataFrame, relation_name: str) -> DataFrame:
    """Return each column's position, type, row count and non-null count, using a single scan."""
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type, "
        f"count(*) AS n_rows, count({name}) AS n_filled)"
        for ordinal, (name, data_type) in enumerate(rows.dtypes, start=1)
    )
    column_stats = rows.agg(F.expr(f"array({structs_sql})").alias("columns"))
    return column_stats.select(
        F.lit(relation_name).alias("relation_name"), F.inline("columns")
    )


def ensure_database_loaded(
    tables: Warehouse, output: Output, name: str | None
) -> Database:
    """Return the output folder's database, loading its four tables from ``tables`` as needed."""
    catalog = register_tables(Database(tables.spark, output.folder, name))

    def load_if_needed(table: str) -> None:
        if not catalog.is_loaded(table):
            catalog.load(table, tables.as_stored(table))

    run_concurrently(
        tables.spark,
        *(functools.partial(load_if_needed, table) for table in STAR_TABLES),
    )
    output.report("create_tables", database=catalog.name)
    return catalog
