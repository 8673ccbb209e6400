"""Predict cancellations with a logistic regression on department, weekday and order size."""

from collections.abc import Callable
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.measures import total
from burbuja.operators.joins import lookup_join
from burbuja.rules.star import filter_valid_orders
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Source, Warehouse

# Size is log2 of the quantity, binned in steps of 0.25.
_FEATURES = {"weekday": "dayofweek(fecha)", "size": "floor(4 * log2(cantidad)) / 4D"}
# Pseudo-count that smooths each department's cancellation rate toward the national rate.
_PRIOR_SALES = 50


def predict_cancellations(
    spark: SparkSession, source: Source, *, as_of: date = date(2024, 10, 1)
) -> DataFrame:
    """Train on invoiced and cancelled sales before ``as_of`` and score those on or after it."""
    sales = filter_valid_orders(Warehouse(spark, source).sales, "fecha")
    labeled_sales = sales.filter("estado IN ('A', 'F')").distinct()
    score = fit_cancellation_model(labeled_sales.filter(F.col("fecha") < as_of))
    return score(labeled_sales.filter(F.col("fecha") >= as_of))


def fit_cancellation_model(training: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit the model and return a function that adds ``cancel_probability`` to a sales DataFrame.

    Sales with identical features and label are aggregated into one weighted example, so the sales
    are scanned once and the solver iterates over a table that does not grow with them. A null or
    unseen department falls back to the national cancellation rate.
    """
    base_features = [
        F.expr(expression).alias(name) for name, expression in _FEATURES.items()
    ]
    label = F.expr("double(estado = 'A')").alias("label")
    examples = materialize(
        training.groupBy("id_departamento", *base_features, label).count()
    )
    n_sales, n_cancelled = examples.agg(
        total("count"), total(F.expr("label * count"))
    ).first()
    national_rate = (n_cancelled + 1) / (n_sales + 2)
    if n_cancelled in (0, n_sales):
        return lambda sales: sales.withColumn(
            "cancel_probability", F.lit(national_rate)
        )

    dept_cancelled = F.sum(F.expr("label * count"))
    smoothed_rate = (dept_cancelled + _PRIOR_SALES * national_rate) / (
        F.sum("count") + _PRIOR_SALES
    )
    dept_rates = materialize(
        examples.groupBy("id_departamento").agg(smoothed_rate.alias("own_rate"))
    )
    dept_rate = F.coalesce("own_rate", F.lit(national_rate))
    features = [
        F.col("size"),
        F.log(dept_rate / (1 - dept_rate)),
        *(F.expr(f"double(weekday = {day})") for day in range(1, 8)),
    ]

    def with_dept_rate(df: DataFrame) -> DataFrame:
        return lookup_join(df, dept_rates, "id_departamento", "left")

    # This L2 penalty is equivalent to a standard normal prior on each coefficient.
    estimator = LogisticRegression(
        weightCol="count", regParam=1 / n_sales, standardization=False
    )
    model = estimator.fit(
        with_dept_rate(examples).withColumn(
            "features", array_to_vector(F.array(features))
        )
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        (x * weight for x, weight in zip(features, weights)), F.lit(model.intercept)
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("cancel_probability")
    return lambda sales: with_dept_rate(sales.select("*", *base_features)).select(
        *sales.columns, probability
    )
