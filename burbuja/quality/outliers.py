"""Outlier detection for sale quantities and daily sales counts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burbuja.operators.clipping import clip_outliers
from burbuja.operators.joins import dimension_join, with_size_stats
from burbuja.operators.percentiles import exact_percentiles
from burbuja.operators.series import fill_missing_days
from burbuja.rules.star import filter_valid_orders
from burbuja.sources.warehouse import Source, Warehouse


def quantity_outliers(
    spark: SparkSession, source: Source, *, min_sales: int = 20
) -> DataFrame:
    """Return sales whose quantity exceeds Q3 + 3 * IQR (interquartile range) for their product.

    Products with fewer than ``min_sales`` sales are skipped.
    """
    sales = filter_valid_orders(Warehouse(spark, source).sales, "id_producto")
    quartiles = exact_percentiles(
        sales,
        "id_producto",
        "cantidad",
        {"q1": 25, "q3": 75},
        [F.max("cantidad").alias("most")],
    )
    thresholds = quartiles.withColumn("upper_limit", F.expr("q3 + 3L * (q3 - q1)"))
    products_with_outliers = thresholds.filter(
        f"n_rows >= {min_sales} AND most > upper_limit"
    )
    candidates = dimension_join(
        sales, with_size_stats(products_with_outliers), "id_producto"
    )
    return candidates.filter("cantidad > upper_limit").select(
        "id_registro", "id_producto", "fecha", "cantidad", "q1", "q3", "upper_limit"
    )


def plausible_quantity_ranges(
    spark: SparkSession, source: Source, *, sigmas: int = 3
) -> DataFrame:
    """Return each product's quantity range after removing outliers by iterative sigma clipping."""
    sales = filter_valid_orders(Warehouse(spark, source).sales, "id_producto")
    return clip_outliers(sales, "id_producto", "cantidad", sigmas).selectExpr(
        "id_producto",
        "n_kept",
        "n_all - n_kept AS n_discarded",
        "low AS min_quantity",
        "high AS max_quantity",
        "mean AS mean_quantity",
        "n_passes AS n_rounds",
    )


def unusual_sales_days(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2023, 2, 26),
    last_day: date = date(2024, 12, 31),
    n_weeks: int = 8,
) -> DataFrame:
    """Return days when a municipality's sales count was above 3x or below 1/3 of its baseline.

    The baseline is the mean for the same weekday over the previous ``n_weeks`` weeks. Either the
    day's count or the baseline must be at least three sales.
    """
    sales = Warehouse(spark, source).sales.filter(F.isnotnull("id_municipio"))
    counts = sales.groupBy("id_municipio", "fecha").agg(F.count("*").alias("n_sales"))
    daily_counts = fill_missing_days(
        counts, "id_municipio", first_day - timedelta(weeks=n_weeks), last_day
    )

    weekday_window = Window.partitionBy("id_municipio", F.dayofweek("fecha")).orderBy(
        "fecha"
    )
    trailing_window = weekday_window.rowsBetween(-n_weeks, -1)
    with_baseline = daily_counts.withColumn(
        "past", F.sum("n_sales").over(trailing_window)
    )
    # Compare totals over the window instead of means to keep the arithmetic in integers.
    scaled_count = F.col("n_sales") * n_weeks
    trailing_total = F.col("past")
    is_spike = (scaled_count >= 3 * n_weeks) & (scaled_count > 3 * trailing_total)
    is_slump = (trailing_total >= 3 * n_weeks) & (trailing_total > 3 * scaled_count)
    return with_baseline.filter(
        (F.col("fecha") >= first_day) & (is_spike | is_slump)
    ).select(
        "id_municipio",
        "fecha",
        "n_sales",
        (trailing_total / n_weeks).alias("usual_sales"),
        F.when(is_spike, "spike").otherwise("slump").alias("kind"),
    )
