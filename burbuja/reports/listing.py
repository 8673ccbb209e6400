"""Sales view listings for pagination, sorted by code point or by Spanish collation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burbuja.functions.measures import sum_money
from burbuja.operators.groups import union_all
from burbuja.operators.joins import dimension_join, fits_broadcast, with_size_stats
from burbuja.operators.ordered import (
    SAMPLE_FRACTION,
    sort_with_rank_by_counts,
    sort_with_rank,
    nulls_last,
    running_totals,
)
from burbuja.operators.tasks import small_tasks
from burbuja.rules.star import NAME_COLUMNS, sales_view, with_amount
from burbuja.schemas import DIMENSION_KEYS
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Source, Warehouse

_PLACE_NAME_COLUMNS = {"departamentos": "departamento", "municipios": "municipio"}
_RANK_COLUMNS = [f"{name}_rank" for name in NAME_COLUMNS]


def sort_by_names(spark: SparkSession, source: Source) -> DataFrame:
    """Sort and rank the view's rows by the name columns; ties share a rank.

    Names from location dimensions small enough to broadcast are dictionary-encoded for the shuffle
    and sort. Product names are not, since the product catalog can be arbitrarily large.
    """
    tables = Warehouse(spark, source)
    broadcast_tables = [
        table for table in _PLACE_NAME_COLUMNS if fits_broadcast(tables[table])
    ]
    dimensions = tables.dimensions._replace(
        **{t: _encode_names(tables[t]) for t in broadcast_tables}
    )
    view = sales_view(tables.sales, dimensions).select("id_registro", *NAME_COLUMNS)
    # Sample before the joins so that they shuffle only the sampled sales.
    sample = sales_view(tables.sales.sample(SAMPLE_FRACTION, seed=0), dimensions)
    with small_tasks(tables.sales):
        sorted_view = sort_with_rank_by_counts(
            view, NAME_COLUMNS, "sort_position", sample=sample
        )
    for table in broadcast_tables:
        sorted_view = _decode_names(
            sorted_view, _PLACE_NAME_COLUMNS[table], tables[table]
        )
    return sorted_view


def sort_by_names_spanish(
    spark: SparkSession, source: Source, *, collation: str = "es"
) -> DataFrame:
    """Return sales totals by department, municipality and product name, in Spanish collation order.

    Base letters are compared first, with ñ after n, then accents, then case. Names that differ only
    in how their accents are encoded remain separate rows and share a rank.
    """
    totals = (
        with_amount(_ranked_view(Warehouse(spark, source), collation))
        .groupBy(*NAME_COLUMNS, *_RANK_COLUMNS)
        .agg(F.count("*").alias("n_sales"), sum_money("venta").alias("revenue"))
    )
    return sort_with_rank(totals, _RANK_COLUMNS, "sort_position").drop(*_RANK_COLUMNS)


def _encode_names(dimension: DataFrame) -> DataFrame:
    """Replace each name with its zero-based dense rank, with nulls last."""
    rank = F.dense_rank().over(Window.orderBy(F.asc_nulls_last("nombre")))
    return materialize(dimension.withColumn("nombre", rank - 1))


def _decode_names(df: DataFrame, column: str, dimension: DataFrame) -> DataFrame:
    """Reverse `_encode_names` for a column by array lookup; a join would not preserve row order."""
    sorted_names = dimension.agg(F.sort_array(F.collect_set("nombre"))).scalar()
    return df.withColumn(column, F.get(sorted_names, F.col(column)))


def _ranked_view(tables: Warehouse, collation: str) -> DataFrame:
    """Return the view's rows with each name's collation rank within its dimension.

    Collation is expensive, so only the dimensions are collated and sales are sorted by integers.
    """
    dimension_rows = union_all(
        tables[table].withColumnRenamed(key, "id").withColumn("relation", F.lit(table))
        for table, key in DIMENSION_KEYS.items()
    )
    sort_order = nulls_last(F.collate("nombre", collation))
    ranked_names = materialize(
        running_totals(dimension_rows, ["relation"], sort_order, {"n": F.lit(1)})
    )
    view = tables.sales
    for (table, key), name_column, rank_column in zip(
        DIMENSION_KEYS.items(), NAME_COLUMNS, _RANK_COLUMNS
    ):
        extra_columns = ["precio"] if table == "productos" else []
        dimension = ranked_names.filter(F.col("relation") == table).selectExpr(
            f"id AS {key}",
            f"nombre AS {name_column}",
            f"n_before AS {rank_column}",
            *extra_columns,
        )
        view = dimension_join(view, with_size_stats(dimension), key)
    return view
