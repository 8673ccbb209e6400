"""Approximate reports using sketches: bounded-size summaries built per task and then merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.calendar import month_start
from burbuja.functions.measures import sum_columns
from burbuja.operators.groups import union_all
from burbuja.operators.joins import Keys, to_key_list, lookup_join
from burbuja.rules.star import sales_view
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Output, Source, Warehouse

# 2**14 registers give a standard error of about 0.8%.
_HLL_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A double has 15 significant digits, two of which are needed for cents.
_MAX_EXACT_DOUBLE = 10**13


def approx_distinct_placements(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct municipality-product pairs sold per department, monthly and overall.

    The monthly HyperLogLog sketches are written to ``colocaciones_mensuales`` and merged to produce
    the overall rows, which have a null ``month_start``.
    """
    placement_keys = ["id_municipio", "id_producto"]
    sales = Warehouse(spark, source).sales.dropna(
        subset=["id_departamento", "fecha", *placement_keys]
    )
    sketches = sales.groupBy("id_departamento", month_start()).agg(
        F.count("*").alias("n_sales"),
        F.hll_sketch_agg(F.xxhash64(*placement_keys), _HLL_BITS).alias("sketch"),
    )
    monthly_sketches = Output(spark, out_dir).write("colocaciones_mensuales", sketches)
    all_sketches = union_all(
        [
            monthly_sketches,
            merge_placement_sketches(monthly_sketches, "id_departamento"),
        ]
    )
    return all_sketches.withColumn(
        "approx_placements", F.hll_sketch_estimate("sketch")
    ).drop("sketch")


def merge_placement_sketches(sketches: DataFrame, keys: Keys) -> DataFrame:
    """Roll up stored sketches to a coarser time or geographic grain without scanning the sales."""
    merged_sketch = F.hll_union_agg("sketch").alias("sketch")
    return sketches.groupBy(to_key_list(keys)).agg(
        *sum_columns("n_sales"), merged_sketch
    )


def approx_sale_quantiles(
    spark: SparkSession, source: Source, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and upper quantiles of sale amounts per department and year in one pass.

    Each estimate is an observed amount within ``rank_error`` of the true rank.
    """
    tables = Warehouse(spark, source)
    group_keys = ["id_departamento", "sale_year"]
    view = sales_view(tables.sales, tables.dimensions).dropna(
        subset=["cantidad", "precio"]
    )
    amounts = view.select(
        "id_departamento", F.year("fecha").alias("sale_year"), "venta"
    )
    quantiles = F.percentile_approx(
        "venta", list(_QUANTILES.values()), int(1 / rank_error)
    )
    estimates = materialize(
        amounts.groupBy(group_keys).agg(
            F.count("*").alias("n_sales"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
    if estimates.filter(
        F.greatest(*map(F.abs, _QUANTILES)) >= _MAX_EXACT_DOUBLE
    ).isEmpty():
        return estimates
    # The sketch uses doubles, which lose cent precision here, so find the nearest observed amounts.
    nearest_amounts = [
        F.min_by("venta", F.struct(F.abs(F.col("venta") - F.col(name)), "venta")).alias(
            name
        )
        for name in _QUANTILES
    ]
    with_estimates = lookup_join(amounts, estimates, group_keys, null_safe=True)
    return with_estimates.groupBy(*group_keys, "n_sales").agg(*nearest_amounts)


def approx_heavy_hitters(
    spark: SparkSession, source: Source, *, share: float = 0.001
) -> DataFrame:
    """Return the municipality-product pairs that account for at least ``share`` of the sales.

    The first pass finds at most ``2 / share`` candidates in proportional memory, and the second
    counts only those. The long tail of other pairs is never shuffled.
    """
    pair_keys = ["id_municipio", "id_producto"]
    sales = Warehouse(spark, source).sales.select(pair_keys).dropna()
    n_total = sales.count()
    pair_hash = F.xxhash64(*pair_keys)
    (frequent_hashes,) = (
        sales.select(pair_hash.alias("key")).freqItems(["key"], share / 2).first()
    )
    candidates = sales.filter(pair_hash.isin(frequent_hashes))
    candidate_counts = candidates.groupBy(pair_keys).agg(
        F.count("*").alias("approx_sales")
    )
    heavy_hitters = candidate_counts.filter(F.col("approx_sales") / n_total >= share)
    return heavy_hitters.withColumn("n_total", F.lit(n_total).cast("bigint"))
