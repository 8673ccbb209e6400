"""Cluster municipalities into market segments by their mix of top-selling products."""

import functools

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.rules.star import filter_valid_orders
from burbuja.session import run_concurrently
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Source, Warehouse

_PARALLEL_STARTS = 3
_MAX_STARTS = 12


def segment_municipalities(
    spark: SparkSession, source: Source, *, n_segments: int = 5, min_sales: int = 10
) -> DataFrame:
    """Assign each municipality with at least ``min_sales`` sales to one of ``n_segments``."""
    sales = filter_valid_orders(
        Warehouse(spark, source).sales, "id_municipio", "id_producto"
    )
    return assign_segments(
        build_profiles(sales).filter(F.col("n_sales") >= min_sales), n_segments
    )


def build_profiles(sales: DataFrame, n_top_products: int = 20) -> DataFrame:
    """Return ``n_sales`` per municipality and a ``profile`` of each top product's share of them."""
    ranked = (
        sales.groupBy("id_producto").count().orderBy(F.desc("count"), "id_producto")
    )
    top_products = [row.id_producto for row in ranked.take(n_top_products)]
    shares = ", ".join(
        f"count_if(id_producto = {product}) / count(*)" for product in top_products
    )
    return sales.groupBy("id_municipio").agg(
        F.count("*").alias("n_sales"),
        F.expr(f"cast(array({shares}) AS array<double>)").alias("profile"),
    )


def assign_segments(
    profiles: DataFrame, n_segments: int, *, by_volume: bool = False
) -> DataFrame:
    """Replace each municipality's ``profile`` with its zero-based k-means ``segment``.

    If ``by_volume`` is set, municipalities are weighted by sales count when computing centroids.
    """
    profiles = materialize(profiles.orderBy("id_municipio"))
    k = min(n_segments, profiles.select("profile").distinct().count())
    if k < 2:
        return profiles.drop("profile").withColumn("segment", F.lit(0))
    weight = F.col("n_sales") if by_volume else F.lit(1)
    points = profiles.withColumns(
        {"features": array_to_vector("profile"), "weight": weight}
    )
    models: list[KMeansModel] = []
    # K-means only finds a local optimum, and a poor initialization can leave a cluster empty.
    while len(models) < _MAX_STARTS and all(
        _count_nonempty_clusters(model) < k for model in models
    ):
        seeds = range(len(models), len(models) + _PARALLEL_STARTS)
        fit_jobs = [functools.partial(_fit, points, k, seed) for seed in seeds]
        models += run_concurrently(profiles.sparkSession, *fit_jobs)
    best = min(
        models,
        key=lambda model: (
            -_count_nonempty_clusters(model),
            model.summary.trainingCost,
        ),
    )
    return best.transform(points).drop("profile", "features", "weight")


def _fit(points: DataFrame, k: int, seed: int) -> KMeansModel:
    estimator = KMeans(k=k, seed=seed, initSteps=2 + seed, maxIter=200, tol=1e-6)
    return estimator.setWeightCol("weight").setPredictionCol("segment").fit(points)


def _count_nonempty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)
