"""Sales reports by product."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burbuja.functions.calendar import month_start
from burbuja.functions.measures import to_money, safe_divide, sum_columns, total
from burbuja.functions.text import empty_to_null, collapse_whitespace
from burbuja.operators.graph import resolve_chains
from burbuja.operators.groups import top_per_group, union_all
from burbuja.operators.joins import lookup_join, with_size_stats, null_safe_join
from burbuja.operators.ordered import nulls_last, running_totals
from burbuja.operators.percentiles import exact_percentiles
from burbuja.operators.tasks import small_tasks
from burbuja.rules.prices import last_values
from burbuja.rules.star import (
    AMOUNT,
    join_by_product,
    filter_valid_orders,
    regional_measures,
    sales_view,
    view_measures,
    with_department,
    with_municipality,
)
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Source, Warehouse

# Matches a container size such as "330 ml" or "1,5 L" and an optional pack count such as "x6".
_SIZE_PATTERN = r"(?i)([0-9]++(?:[.,][0-9]++)?) ?(ml|l)(?![a-z])(?: x([0-9]+))?"


def top_products_by_region(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by units per region and month, with their prior-month rank.

    The previous rank can fall outside the top ``k``. It is computed by counting higher-ranked
    products, which avoids sorting all of a region's products in a single task.
    """
    group_keys = ["id_region", "month_start"]
    tables = Warehouse(spark, source)
    sales = regional_measures(tables).filter(F.isnotnull("fecha"))
    with small_tasks(tables.sales):
        totals = materialize(
            sales.groupBy("id_region", month_start(), "id_producto").agg(
                *sum_columns("units", "revenue")
            )
        )
    sort_keys = [F.desc("units"), "id_producto"]
    top_products = with_size_stats(
        top_per_group(totals, group_keys, sort_keys, k, "sales_rank")
    )

    previous_month = totals.select(
        "id_region",
        F.add_months("month_start", 1).alias("month_start"),
        "id_producto",
        F.struct((-F.col("units")).alias("fewer_units"), "id_producto").alias(
            "standing"
        ),
    )
    join_keys = [*group_keys, "id_producto"]
    to_rank = lookup_join(
        previous_month,
        top_products.select(join_keys),
        join_keys,
        "left_semi",
        null_safe=True,
    )
    peers = previous_month.select(*group_keys, F.col("standing").alias("rival"))
    at_or_above = lookup_join(
        peers, with_size_stats(to_rank), group_keys, null_safe=True
    ).filter("rival <= standing")
    previous_ranks = at_or_above.groupBy(join_keys).agg(
        F.count("*").cast("int").alias("previous_rank")
    )
    return null_safe_join(top_products, previous_ranks, join_keys, "left").select(
        *group_keys, "sales_rank", "id_producto", "units", "revenue", "previous_rank"
    )


def product_sales_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales view rows with running units and revenue per product, by date and record id."""
    tables = Warehouse(spark, source)
    columns = ["id_producto", "fecha", "id_registro", "cantidad"]
    # Store and shuffle the price rather than the amount, since only prices fit in a machine word.
    ledger = running_totals(
        sales_view(tables.sales, tables.dimensions).select(*columns, "precio"),
        ["id_producto"],
        nulls_last("fecha", "id_registro"),
        {"units": "cantidad", "revenue": F.expr(AMOUNT)},
    )
    return ledger.select(
        *columns,
        F.expr(AMOUNT).alias("venta"),
        F.col("units_through").alias("running_units"),
        to_money("revenue_through").alias("running_revenue"),
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify products by cumulative revenue: A for the first 80%, B up to 95%, C for the rest."""
    tables = Warehouse(spark, source)
    sales = view_measures(tables.sales, tables.dimensions)
    products = (
        sales.groupBy("id_producto").agg(*sum_columns("revenue")).filter("revenue > 0")
    )
    ranked = running_totals(
        products,
        [],
        [-F.col("revenue"), "id_producto"],
        {"n": F.lit(1), "amount": "revenue"},
    )
    return ranked.select(
        "id_producto",
        "revenue",
        F.col("n_through").alias("sales_rank"),
        safe_divide("amount_through", "amount_overall").alias("cumulative_share"),
        F.when(F.expr("amount_before * 100 < amount_overall * 80"), "A")
        .when(F.expr("amount_before * 100 < amount_overall * 95"), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def product_region_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the ratio of each product's regional share of units to its national share."""
    sales = filter_valid_orders(
        regional_measures(Warehouse(spark, source)), "id_region"
    )
    totals = materialize(
        sales.groupBy("id_region", "id_producto").agg(*sum_columns("units"))
    )
    region_totals = totals.groupBy("id_region").agg(
        F.sum("units").alias("region_units")
    )
    # Window partitions stay small: each product has one row per region.
    product_units = F.sum("units").over(Window.partitionBy("id_producto"))
    shares = lookup_join(totals, with_size_stats(region_totals), "id_region").select(
        *totals.columns,
        safe_divide("units", "region_units").alias("region_share"),
        safe_divide(product_units, F.lit(totals.agg(total("units")).first()[0])).alias(
            "national_share"
        ),
    )
    return shares.withColumn("affinity", safe_divide("region_share", "national_share"))


def sale_amount_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum, maximum and exact percentiles of each product's sale amounts."""
    tables = Warehouse(spark, source)
    percentiles = {"p25": 25, "p50": 50, "p75": 75, "p99": 99}
    amount_stats = exact_percentiles(
        sales_view(tables.sales, tables.dimensions),
        "id_producto",
        "venta",
        {"min_venta": 0, **percentiles, "max_venta": 100},
    )
    return amount_stats.withColumnRenamed("n_rows", "n_sales")


def product_selling_periods(
    spark: SparkSession, source: Source, *, max_gap_days: int = 14
) -> DataFrame:
    """Sessionize each product's sale dates into periods, split at gaps over ``max_gap_days``."""
    sales = filter_valid_orders(Warehouse(spark, source).sales, "id_producto", "fecha")
    daily_totals = sales.groupBy("id_producto", "fecha").agg(
        F.sum("cantidad").alias("units")
    )
    # Window partitions stay small: each product has at most one row per calendar day.
    by_day = Window.partitionBy("id_producto").orderBy("fecha")
    with_gaps = daily_totals.withColumn(
        "gap", F.date_diff("fecha", F.lag("fecha").over(by_day))
    )
    is_new_period = F.col("gap") > max_gap_days
    with_period_ids = with_gaps.withColumn(
        "spell", F.count_if(is_new_period).over(by_day)
    )
    periods = with_period_ids.groupBy("id_producto", "spell").agg(
        F.min("fecha").alias("spell_start"),
        F.max("fecha").alias("spell_end"),
        F.count("*").alias("n_days"),
        *sum_columns("units"),
        F.max(F.when(is_new_period, F.col("gap") - 1)).alias("idle_days_before"),
    )
    return periods.drop("spell")


def litres_sold(spark: SparkSession, source: Source) -> DataFrame:
    """Sum litres sold per department and year, using the size and pack count in product names."""
    tables = Warehouse(spark, source)
    sizes = tables["productos"].select(
        "id_producto", litres_per_unit("nombre").alias("each")
    )
    product_volumes = sizes.groupBy("id_producto").agg(
        F.count("*").alias("n_sales"),
        F.count_if(F.isnull("each")).alias("n_unsized"),
        F.sum("each").alias("each"),
    )
    sales_with_volume = join_by_product(tables.sales, product_volumes)
    return (
        with_municipality(
            with_department(sales_with_volume, tables["departamentos"]),
            tables["municipios"],
        )
        .groupBy("id_departamento", F.year("fecha").alias("sale_year"))
        .agg(
            *sum_columns("n_sales", "n_unsized"),
            total(F.expr("cantidad * each")).alias("litres"),
        )
    )


def litres_per_unit(name: Column | str) -> Column:
    """Parse litres per unit from a product name, returning null if the name has no size."""
    number, unit, pack_count = (
        empty_to_null(F.regexp_extract(collapse_whitespace(name), _SIZE_PATTERN, i))
        for i in (1, 2, 3)
    )
    size = F.translate(number, ",", ".").cast("double")
    unit_divisor = F.when(F.length(unit) == len("ml"), 1000).otherwise(1)
    return size * F.coalesce(pack_count.cast("double"), F.lit(1)) / unit_divisor


def resolve_product_successors(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each product to the current product at the end of its successor chain.

    ``family_units`` is the total units sold across all products that resolve to the same current
    product. A product whose chain leads to a cycle has no current product.
    """
    tables = Warehouse(spark, source)
    changes = tables["productos_cambios"]
    nodes = union_all(
        [
            tables["productos"].selectExpr("id_producto AS node"),
            changes.selectExpr("explode(array(id_producto, id_sucesor)) AS node"),
        ]
    )
    successors = resolve_chains(
        last_values(changes, "id_sucesor").toDF("node", "target")
    )
    terminal_nodes = nodes.dropna().distinct().join(successors, "node", "left_anti")
    resolved = union_all(
        [
            successors,
            terminal_nodes.selectExpr("node", "node AS target", "0L AS n_steps"),
        ]
    )

    units_sold = (
        tables.sales.groupBy("id_producto").sum("cantidad").toDF("node", "units")
    )
    products = materialize(resolved.join(units_sold, "node", "left"))
    family_totals = products.groupBy("target").agg(total("units").alias("family_units"))
    return lookup_join(products, family_totals, "target", "left").selectExpr(
        "node AS id_producto",
        "target AS current_id",
        "int(n_steps) AS n_steps",
        "family_units",
    )
