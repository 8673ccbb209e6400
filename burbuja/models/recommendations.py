"""Recommend unpurchased products to each municipality based on its segment's recent sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.measures import total
from burbuja.models.segments import assign_segments, build_profiles
from burbuja.operators.groups import top_per_group
from burbuja.operators.joins import lookup_join, with_size_stats
from burbuja.operators.ordered import running_totals
from burbuja.rules.star import filter_valid_orders
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Source, Warehouse

# Weight of national sales relative to sales within the segment.
_NATIONAL_WEIGHT = 0.01
_PAGE_SIZE = 4096


def recommend_products(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = date(2024, 10, 1),
    k: int = 10,
    n_segments: int = 5,
    half_life_days: int = 90,
) -> DataFrame:
    """Recommend ``k`` unpurchased products per municipality, using sales before ``as_of``.

    Municipalities are clustered by product mix. Each segment ranks all products by its own sales,
    weighted by exponential time decay with a half-life of ``half_life_days``. A municipality gets
    its segment's top-ranked products that it has not bought.
    """
    sales = filter_valid_orders(
        Warehouse(spark, source).sales, "id_municipio", "id_producto"
    )
    training = sales.filter(F.col("fecha") < as_of)
    segments = materialize(
        assign_segments(build_profiles(training), n_segments, by_volume=True)
    )
    recency_weight = F.pow(0.5, F.date_diff(F.lit(as_of), "fecha") / half_life_days)
    purchases = materialize(
        lookup_join(training, segments, "id_municipio")
        .groupBy("segment", "id_municipio", "id_producto")
        .agg(F.sum(recency_weight).alias("interest"))
    )
    return top_unpurchased_products(
        rank_products_by_segment(purchases, n_segments), purchases, k
    )


def rank_products_by_segment(purchases: DataFrame, n_segments: int) -> DataFrame:
    """Return the zero-based ``position`` of every product in each segment's ranking."""
    national_score = F.sum("interest") * _NATIONAL_WEIGHT
    scores = [
        total(F.when(F.col("segment") == segment, F.col("interest"))) + national_score
        for segment in range(n_segments)
    ]
    products = purchases.groupBy("id_producto").agg(F.array(*scores).alias("scores"))
    segment_scores = products.select(
        "id_producto", F.posexplode("scores").alias("segment", "score")
    )
    # Cast to float to drop the low-order digits, which depend on summation order.
    order = [-F.col("score").cast("float"), "id_producto"]
    ranked = running_totals(segment_scores, ["segment"], order, {"n": F.lit(1)})
    return ranked.selectExpr("segment", "id_producto", "n_before AS position")


def top_unpurchased_products(
    rankings: DataFrame, purchases: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` top-ranked products that each municipality has not bought.

    For a municipality that bought n products, these are within the top n + k. Only ranking pages
    up to that depth are joined, which keeps the work proportional to the number of purchases.
    """
    depths = purchases.groupBy("segment", "id_municipio").agg(
        (F.count("*") + k).alias("depth")
    )
    required_pages = depths.selectExpr(
        "*", f"explode(sequence(0, depth div {_PAGE_SIZE})) AS page"
    )
    pages = rankings.selectExpr("*", f"position div {_PAGE_SIZE} AS page")
    candidates = lookup_join(
        pages, with_size_stats(required_pages), ["segment", "page"]
    ).filter("position < depth")
    unpurchased = candidates.join(
        purchases, ["id_municipio", "id_producto"], "left_anti"
    )
    recommendations = top_per_group(
        unpurchased, "id_municipio", ["position"], k, "offer_rank"
    )
    return recommendations.select("id_municipio", "offer_rank", "id_producto")
