"""Forecast daily demand by scaling a single national curve to each department.

Department-level series are too noisy to estimate weekday effects, trend and yearly seasonality,
so these are fitted on national totals. After the first aggregation there is at most one row per
department and day.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burbuja.functions.measures import null_to_zero, safe_divide
from burbuja.operators.series import fill_missing_days
from burbuja.rules.star import filter_valid_orders
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Source, Warehouse

# Cap a department's daily units at this multiple of its median over days with sales.
_OUTLIER_FACTOR = 6
# Exactly 52 weeks, so weekdays align from year to year.
_YEAR_DAYS = 364
# Fraction of last year's deviation from the trend that is expected to recur.
_SEASON_WEIGHT = 0.7


def forecast_department_demand(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2023, 1, 1),
    as_of: date = date(2024, 11, 1),
    n_days: int = 28,
) -> DataFrame:
    """Return forecast and actual units per department for ``n_days`` starting at ``as_of``.

    Training uses only sales from ``first_day`` to the day before ``as_of``, and their daily mean
    is the baseline. The forecast is a median, so it is equally likely to be too high or too low.
    """
    sales = filter_valid_orders(Warehouse(spark, source).sales, "id_departamento")
    totals = sales.groupBy("id_departamento", "fecha").agg(
        F.sum("cantidad").alias("units")
    )
    daily = fill_missing_days(
        totals, "id_departamento", first_day, as_of + timedelta(days=n_days - 1)
    )
    is_past = F.col("fecha") < as_of

    nonzero_days = daily.filter(is_past & (F.col("units") > 0)).groupBy(
        "id_departamento"
    )
    caps = nonzero_days.agg((F.median("units") * _OUTLIER_FACTOR).alias("ceiling"))
    capped_units = F.when(is_past, F.least("units", "ceiling"))
    national = daily.join(caps, "id_departamento").groupBy("fecha")
    fitted = daily.join(
        fit_national_curve(national.agg(F.sum(capped_units).alias("units"))), "fecha"
    )

    # The weighted median of these ratios is the scale that minimizes absolute error.
    scale = F.percentile(safe_divide("units", "curve"), 0.5, F.ceil("curve"))
    levels = (
        fitted.filter(is_past)
        .groupBy("id_departamento")
        .agg(F.avg("units").alias("baseline_units"), scale.alias("scale"))
        .filter("baseline_units > 0")
    )
    horizon = fitted.filter(~is_past).join(levels, "id_departamento")
    return horizon.select(
        "id_departamento",
        "fecha",
        F.col("units").alias("actual_units"),
        "baseline_units",
        null_to_zero(F.col("scale") * F.col("curve")).alias("forecast_units"),
    )


def fit_national_curve(daily: DataFrame) -> DataFrame:
    """Fit weekday * linear trend * seasonality to a gapless series with null future ``units``."""
    weekday_mean = F.avg("units").over(Window.partitionBy(F.dayofweek("fecha")))
    normalized = daily.select(
        "fecha",
        weekday_mean.alias("rhythm"),
        safe_divide("units", weekday_mean).alias("level"),
    )
    adjusted = materialize(normalized)
    day = F.unix_date("fecha")
    intercept, slope = adjusted.agg(
        F.regr_intercept("level", day), F.regr_slope("level", day)
    ).first()
    trend = F.lit(1.0) if slope is None else intercept + slope * day
    with_trend = adjusted.withColumn("trend", F.greatest(trend, F.lit(0.0)))

    # Each day contributes to the seasonal estimates within 7 days of the same day next year.
    next_year = F.sequence(
        F.date_add("fecha", _YEAR_DAYS - 7), F.date_add("fecha", _YEAR_DAYS + 7)
    )
    by_target_date = (
        with_trend.dropna().withColumn("fecha", F.explode(next_year)).groupBy("fecha")
    )
    seasonality = by_target_date.agg(
        (safe_divide(F.sum("level"), F.sum("trend")) - 1).alias("departure")
    )
    curve = (
        F.col("rhythm")
        * F.col("trend")
        * (1 + _SEASON_WEIGHT * null_to_zero("departure"))
    )
    return with_trend.join(seasonality, "fecha", "left").select(
        "fecha", null_to_zero(curve).alias("curve")
    )
