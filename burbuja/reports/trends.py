"""Sales trends. Windows run over daily or monthly totals, which bounds their partition size."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burbuja.functions.calendar import month_index, month_start
from burbuja.functions.measures import (
    to_money,
    sum_money,
    null_to_zero,
    safe_divide,
    sum_columns,
)
from burbuja.operators.series import fill_missing_days
from burbuja.rules.star import STATUSES, filter_valid_orders, status_name, view_measures
from burbuja.sources.warehouse import Source, Warehouse


def monthly_sales_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly and year-to-date revenue per department, with MoM and YoY growth."""
    tables = Warehouse(spark, source)
    sales = view_measures(tables.sales.filter(F.isnotnull("fecha")), tables.dimensions)
    monthly_totals = sales.groupBy("id_departamento", month_start()).agg(
        *sum_columns("revenue")
    )
    by_month = Window.partitionBy("id_departamento").orderBy(month_index("month_start"))
    ytd_window = Window.partitionBy("id_departamento", F.year("month_start")).orderBy(
        "month_start"
    )

    def compute_growth(n_months: int) -> Column:
        prior_revenue = F.sum("revenue").over(
            by_month.rangeBetween(-n_months, -n_months)
        )
        return F.when(
            prior_revenue > 0,
            safe_divide(F.col("revenue") - prior_revenue, prior_revenue),
        )

    return monthly_totals.withColumns(
        {
            "revenue_ytd": F.sum("revenue").over(ytd_window),
            "growth_mom": compute_growth(1),
            "growth_yoy": compute_growth(12),
        }
    )


def revenue_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot monthly department revenue by status, which the sales view does not break out."""
    tables = Warehouse(spark, source)
    sales = view_measures(tables.sales, tables.dimensions).withColumn(
        "status", status_name()
    )
    status_sums = [
        sum_money(F.when(F.col("status") == name, F.col("revenue"))).alias(name)
        for name in [*STATUSES.values(), "unclassified"]
    ]
    return sales.groupBy("id_departamento", month_start()).agg(
        *status_sums, *sum_columns("revenue")
    )


def moving_daily_sales(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Compute rolling revenue and active product counts for every department and calendar day.

    A product is active from a sale until 28 days pass without one. The exact distinct count is a
    running sum of activations minus expirations, so no window has to collect a set of products.
    """
    tables = Warehouse(spark, source)
    lookback_start = first_day - timedelta(days=27)
    sales = view_measures(tables.sales, tables.dimensions)
    # Keep out-of-range sales with a null date so their department still gets a time series.
    day = F.when(
        F.col("fecha").between(lookback_start, last_day), F.col("fecha")
    ).alias("fecha")
    selling_days = sales.groupBy("id_departamento", "id_producto", day).agg(
        *sum_columns("revenue")
    )

    product_window = Window.partitionBy("id_departamento", "id_producto").orderBy(
        "fecha"
    )
    with_gaps = selling_days.withColumns(
        {
            "since": F.date_diff("fecha", F.lag("fecha").over(product_window)),
            "until": F.date_diff(F.lead("fecha").over(product_window), "fecha"),
        }
    )
    active_days = with_gaps.groupBy("id_departamento", "fecha").agg(
        *sum_columns("revenue"),
        F.count_if(F.expr("since IS NULL OR since > 28")).alias("n_first"),
        F.count_if(F.expr("until IS NULL OR until > 28")).alias("n_last"),
    )
    daily_totals = fill_missing_days(
        active_days, "id_departamento", lookback_start, last_day
    )

    by_day = Window.partitionBy("id_departamento").orderBy("fecha")
    n_expired = F.sum("n_last").over(by_day.rowsBetween(Window.unboundedPreceding, -28))
    series = daily_totals.select(
        "id_departamento",
        "fecha",
        "revenue",
        to_money(F.sum("revenue").over(by_day.rowsBetween(-6, 0))).alias("revenue_7d"),
        to_money(F.sum("revenue").over(by_day.rowsBetween(-27, 0))).alias(
            "revenue_28d"
        ),
        (F.sum("n_first").over(by_day) - null_to_zero(n_expired)).alias(
            "n_products_28d"
        ),
    )
    return series.filter(F.col("fecha") >= first_day)


def reorder_cohorts(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Compute monthly cohort retention of municipality-product pairs by first order month."""
    sales = filter_valid_orders(
        Warehouse(spark, source).sales, "id_municipio", "id_producto"
    )
    months_by_pair = (
        sales.filter(F.col("fecha").between(first_day, last_day))
        .groupBy("id_municipio", "id_producto")
        .agg(F.collect_set(month_start()).alias("months"))
    )
    activity = months_by_pair.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    months_later = (month_index("month") - month_index("cohort_month")).alias(
        "months_later"
    )
    counts = activity.groupBy("cohort_month", months_later).agg(
        F.count("*").alias("n_active")
    )
    # Every pair is active in its first month, so the maximum count is the cohort size.
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_month"))
    )
    return with_cohort_size.withColumn(
        "retention", safe_divide("n_active", "cohort_size")
    )
