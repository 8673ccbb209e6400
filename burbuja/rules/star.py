"""The sales view: sales enriched with location and product names, unit price and amount.

All joins are inner joins, with no filtering or deduplication. Sales with a null or unmatched join
key are dropped, duplicate dimension keys fan out their sales, and the price is always the current
catalog price. `burbuja.quality.view` measures these effects.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burbuja.functions.measures import MONEY_TYPE
from burbuja.functions.text import extract_full_match
from burbuja.operators.joins import dimension_join, lookup_join, with_size_stats
from burbuja.rules.geography import stored_regions, with_region
from burbuja.schemas import DIMENSION_KEYS, STAR_TABLES, TABLES
from burbuja.sources.catalog import Database
from burbuja.sources.files import file_row_index
from burbuja.sources.sql_names import quoted
from burbuja.sources.warehouse import Dimensions, Warehouse

VIEW_NAME = "vista_operaciones"
VIEW_COLUMNS = [
    "id_registro",
    "departamento",
    "id_departamento",
    "municipio",
    "id_municipio",
    "producto",
    "id_producto",
    "fecha",
    "cantidad",
    "precio",
    "venta",
    "estado",
]
NAME_COLUMNS = ["departamento", "municipio", "producto"]
AMOUNT = "cantidad * precio"
MEASURES = ["n_sales", "units", "revenue"]

# Sale status codes and their labels.
STATUSES = {"F": "invoiced", "P": "pending", "A": "cancelled", "D": "returned"}

_ORDER = [*NAME_COLUMNS, "id_registro"]
_UNMATCHED_FLAGS = ["no_department", "no_municipality", "no_product"]


def with_department(sales: DataFrame, departments: DataFrame) -> DataFrame:
    """Add ``departamento``, dropping sales with no matching department."""
    names = departments.select("id_departamento", F.col("nombre").alias("departamento"))
    return lookup_join(sales, names, "id_departamento").select(
        *sales.columns, "departamento"
    )


def with_municipality(sales: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add ``municipio``, joining on the municipality id alone and dropping unmatched sales."""
    names = municipalities.select("id_municipio", F.col("nombre").alias("municipio"))
    return lookup_join(sales, names, "id_municipio").select(*sales.columns, "municipio")


def with_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``producto`` and ``precio``, dropping sales with no matching product."""
    lookup = products.select("id_producto", F.col("nombre").alias("producto"), "precio")
    return join_by_product(sales, lookup).select(*sales.columns, "producto", "precio")


def join_by_product(
    sales: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join sales to products or per-product metrics, splitting skewed keys by municipality."""
    return dimension_join(sales, products, "id_producto", how, spread_by="id_municipio")


def with_amount(priced_sales: DataFrame) -> DataFrame:
    """Add ``venta``, the exact product of quantity and unit price; null if either is null."""
    return priced_sales.withColumn("venta", F.expr(AMOUNT))


def sales_view(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the sales view without sorting it."""
    priced_sales = with_product(sales, dimensions.productos)
    enriched_sales = with_municipality(
        with_department(priced_sales, dimensions.departamentos), dimensions.municipios
    )
    return with_amount(enriched_sales).select(VIEW_COLUMNS)


def ordered_view(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the sales view sorted by the three name columns in code point order, nulls last.

    The order of ties is unspecified. Tie-breakers, down to the file row index for identical rows,
    let the sort split the sales of one product and location across several tasks.
    """
    indexed = sales.withColumn("_place", file_row_index(sales))
    return sales_view(indexed, dimensions).orderBy(
        *map(F.asc_nulls_last, _ORDER), "_place"
    )


def register_view(
    tables: Warehouse,
    name: str = VIEW_NAME,
    *,
    ordered: bool = True,
    replace: bool = False,
) -> DataFrame:
    """Register the sales view as a temp view; fail if the name exists, unless ``replace`` is set.

    If all source tables are published in one folder, the view always reads their current rows.
    """
    spark = tables.spark
    published = [tables.published(table) for table in STAR_TABLES]
    folders = {table and table.path.rpartition("/")[0] for table in published}
    if all(published) and len(folders) == 1:
        definition = catalog_view_definition(
            register_tables(Database(spark, *folders)), ordered=ordered
        )
        spark.sql(
            f"CREATE {'OR REPLACE' * replace} TEMP VIEW {quoted(name)} AS {definition}"
        )
    else:
        view = (ordered_view if ordered else sales_view)(
            tables.sales, tables.dimensions
        )
        (view.createOrReplaceTempView if replace else view.createTempView)(name)
    return spark.table(name)


def register_tables(catalog: Database) -> Database:
    """Register the view's four source tables and return the database."""
    for table in STAR_TABLES:
        catalog.create_table(table, TABLES[table])
    return catalog


def define_view(catalog: Database) -> None:
    """Create the view if it does not exist. The database must already have its source tables."""
    if not catalog.has(VIEW_NAME):
        catalog.create_view(VIEW_NAME, catalog_view_definition(catalog))


def catalog_view_definition(catalog: Database, *, ordered: bool = True) -> str:
    """Return the `view_definition` for a database's tables."""
    return view_definition(
        {t: catalog.qualified(t) for t in STAR_TABLES}, ordered=ordered
    )


def view_definition(relations: Mapping[str, str], *, ordered: bool = True) -> str:
    """Return the view's SQL query, given the SQL name of each of the four source tables.

    A view defined in SQL stays up to date when its tables are reloaded.
    """
    exprs = {
        name: f"{table}.nombre" for name, table in zip(NAME_COLUMNS, DIMENSION_KEYS)
    }
    exprs["venta"] = AMOUNT
    exprs["precio"] = "productos.precio"
    columns = [f"{exprs.get(name, f'sales.{name}')} AS {name}" for name in VIEW_COLUMNS]
    # Join products first: if that join shuffles the sales, they have no name columns to move yet.
    joins = [
        f"JOIN {relations[table]} AS {table} ON sales.{key} = {table}.{key}"
        for table, key in reversed(DIMENSION_KEYS.items())
    ]
    order_by = ", ".join(f"{name} NULLS LAST" for name in _ORDER)
    return (
        f"SELECT {', '.join(columns)} FROM {relations['operaciones']} AS sales {' '.join(joins)}"
        + (f" ORDER BY {order_by}" if ordered else "")
    )


def view_lookups(dimensions: Dimensions) -> Dimensions:
    """Build the dimension lookups for `outer_view`, flagging the first row for each key."""
    lookups = []
    for df, key, name in zip(dimensions, DIMENSION_KEYS.values(), NAME_COLUMNS):
        is_first = F.row_number().over(Window.partitionBy(key).orderBy("nombre")) == 1
        price_columns = ["precio"] if "precio" in df.columns else []
        columns = (
            F.col("nombre").alias(name),
            *price_columns,
            is_first.alias(f"_first_{name}"),
        )
        lookups.append(with_size_stats(df.dropna(subset=key).select(key, *columns)))
    return Dimensions(*lookups)


def outer_view(sales: DataFrame, lookups: Dimensions) -> DataFrame:
    """Left-join sales to the `view_lookups`, producing the input to `split_outer_view`."""
    for lookup, key in zip(lookups, DIMENSION_KEYS.values()):
        sales = dimension_join(sales, lookup, key, "left")
    return sales


def split_outer_view(joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the view rows and the unmatched sales, the latter with a flag for each join key."""
    first_row_flags = [F.col(f"_first_{name}") for name in NAME_COLUMNS]
    flagged = joined.withColumns(
        dict(zip(_UNMATCHED_FLAGS, map(F.isnull, first_row_flags)))
    )
    is_unmatched = F.greatest(*_UNMATCHED_FLAGS)
    unmatched = flagged.filter(is_unmatched & F.least(*first_row_flags, F.lit(True)))
    view = with_amount(flagged.filter(~is_unmatched)).select(VIEW_COLUMNS)
    return view, unmatched.select(*TABLES["operaciones"], *_UNMATCHED_FLAGS)


def view_measures(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row per sale in the view, with `MEASURES` totalled over that sale's view rows.

    Summing these gives the same totals as summing the view. Each dimension is pre-aggregated to
    one row per key, without names, so duplicate keys scale the measures instead of fanning out.
    Sales are the streamed side of all three joins, so a hot product or location causes no skew.
    """
    weighted = sales
    for table, key in reversed(DIMENSION_KEYS.items()):
        by_key = getattr(dimensions, table).groupBy(key)
        count = F.count("*").alias(f"_n_{table}")
        if table == "productos":
            weighted = join_by_product(
                weighted, by_key.agg(count, F.sum("precio").alias("_prices"))
            )
        else:
            weighted = dimension_join(weighted, by_key.agg(count), key)
    n_locations = F.col("_n_departamentos") * F.col("_n_municipios")
    n_rows = n_locations * F.col("_n_productos")
    return weighted.select(
        *sales.columns,
        n_rows.alias("n_sales"),
        (n_rows * F.col("cantidad")).alias("units"),
        (n_locations * F.col("cantidad") * F.col("_prices"))
        .cast(MONEY_TYPE)
        .alias("revenue"),
    )


def regional_measures(tables: Warehouse) -> DataFrame:
    """Compute `view_measures` for the stored sales and add each department's stored region."""
    regions = stored_regions(tables["departamento_region"])
    return with_region(view_measures(tables.sales, tables.dimensions), regions)


def status_name() -> Column:
    """Map ``estado`` to its label, ignoring case and padding; default to ``unclassified``."""
    is_single_byte = F.octet_length("estado") == 1
    code = F.when(is_single_byte, F.col("estado")).otherwise(
        extract_full_match("estado", ".")
    )
    labels = [
        F.when(code.isin(key, key.lower()), name) for key, name in STATUSES.items()
    ]
    return F.coalesce(*labels, F.lit("unclassified"))


def filter_valid_orders(sales: DataFrame, *required: str) -> DataFrame:
    """Keep sales with a positive quantity and no nulls in the ``required`` columns."""
    return sales.filter(
        " AND ".join(["cantidad > 0", *(f"{c} IS NOT NULL" for c in required)])
    )
