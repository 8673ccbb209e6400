"""Anomaly detection for sales that pass validation.

Each component is scored as a surprisal in nats: one unit means the sale is e times less likely
than a typical sale. Frequencies are leave-one-out, so a sale cannot lower its own score.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burbuja.functions.calendar import month_start
from burbuja.models.quantities import QuantityModel
from burbuja.operators.joins import dimension_join, lookup_join, with_size_stats
from burbuja.operators.ordered import sort_with_rank
from burbuja.operators.tasks import small_tasks
from burbuja.rules.cleansing import get_valid_rows, with_reject_reason
from burbuja.schemas import SALE_FIELDS
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Source, Warehouse

_REASONS = ["quantity", "place", "date"]
# Student's t degrees of freedom. Heavy tails keep an extreme quantity from dominating the score.
_TAIL = 8
_MIN_SPREAD = 0.05
# Ratio of standard deviation to mean absolute deviation for a normal distribution.
_NORMAL_SPREAD = 1.25


def score_suspicious_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Rank every distinct sale that passes the cleansing rules, most anomalous first.

    ``suspicion`` is the sum of three components, and ``main_reason`` names the largest:

    - ``quantity_surprise``: the quantity is unusual for the product and municipality;
    - ``place_surprise``: the product sells less than expected for the department's size;
    - ``date_surprise``: overall sales are low that day, or the product's sales are low that month.
    """
    tables = Warehouse(spark, source)
    valid_sales = get_valid_rows(
        with_reject_reason(tables.sales, tables.dimensions)
    ).distinct()
    with small_tasks(tables.sales):
        return _rank_by_suspicion(materialize(valid_sales))


def _rank_by_suspicion(valid_sales: DataFrame) -> DataFrame:
    score_cols = [f"{reason}_surprise" for reason in _REASONS]
    reason_structs = ", ".join(
        f"struct({reason}_surprise AS size, '{reason}' AS name)" for reason in _REASONS
    )
    scored = with_anomaly_scores(valid_sales).selectExpr(
        "*",
        f"{' + '.join(score_cols)} AS suspicion",
        f"greatest({reason_structs}).name AS main_reason",
    )
    # Cast to float to drop the low-order digits, which depend on summation order.
    order = [-F.col("suspicion").cast("float"), "id_registro", F.xxhash64(*SALE_FIELDS)]
    return sort_with_rank(scored, order, "suspicion_rank")


def with_anomaly_scores(sales: DataFrame) -> DataFrame:
    """Add the three anomaly score columns to valid sales. The input is scanned several times."""
    with_month = sales.select("*", month_start())
    model = QuantityModel.fit(sales)
    residual = F.log("cantidad") - F.col("expected_log")
    n_sales, n_days, mean_abs_error = (
        model.predict(sales)
        .agg(F.count("*"), F.count_distinct("fecha"), F.avg(F.abs(residual)))
        .first()
    )
    scale = max(_NORMAL_SPREAD * (mean_abs_error or 0), _MIN_SPREAD)

    # Combine all product statistics in one lookup, so full sales rows are shuffled by product once.
    products = with_size_stats(
        _product_counts(with_month).join(model.effects["id_producto"], "id_producto")
    )
    with_counts = dimension_join(sales, products, "id_producto").select(
        *sales.columns,
        "effect_id_producto",
        "n_product",
        F.col("by_month")[month_start()].alias("n_in_month"),
        F.expr("by_department[id_departamento] AS n_in_department"),
    )
    fitted = model.predict(with_counts)
    with_counts = lookup_join(
        fitted, _national_counts(with_month), ["id_departamento", "fecha"]
    )
    product_share = (F.col("n_product") - 1) / max(n_sales - 1, 1)
    day_score = _shortfall(F.col("n_day"), F.lit(n_sales / max(n_days, 1)))
    month_score = _shortfall(F.col("n_in_month"), product_share * F.col("n_month"))
    department_score = _shortfall(
        F.col("n_in_department"), product_share * F.col("n_department")
    )
    return with_counts.select(
        *sales.columns,
        ((_TAIL + 1) / 2 * F.log1p((residual / scale) ** 2 / _TAIL)).alias(
            "quantity_surprise"
        ),
        department_score.alias("place_surprise"),
        (day_score + month_score).alias("date_surprise"),
    )


def _product_counts(sales: DataFrame) -> DataFrame:
    """Return one row per product with its sales counts overall, by month and by department."""
    breakdowns = {"by_month": "month_start", "by_department": "id_departamento"}
    grouping_sets = [["id_producto", column] for column in breakdowns.values()]
    counts = sales.groupingSets(grouping_sets, "id_producto", *breakdowns.values()).agg(
        F.count("*").alias("n")
    )
    count_maps = [
        F.map_from_entries(
            F.collect_list(F.when(F.isnotnull(key), F.struct(key, "n")))
        ).alias(name)
        for name, key in breakdowns.items()
    ]
    n_product = (F.sum("n") / len(breakdowns)).alias("n_product")
    return counts.groupBy("id_producto").agg(n_product, *count_maps)


def _national_counts(sales: DataFrame) -> DataFrame:
    """Return the marginal sales counts (day, month and department) for each department and day."""
    counts = sales.groupBy("id_departamento", "fecha", "month_start").count()
    marginals = {
        "n_day": "fecha",
        "n_month": "month_start",
        "n_department": "id_departamento",
    }
    totals = [
        F.sum("count").over(Window.partitionBy(key)).alias(name)
        for name, key in marginals.items()
    ]
    return with_size_stats(counts.select("id_departamento", "fecha", *totals))


def _shortfall(observed: Column, expected: Column) -> Column:
    """Return the log ratio of expected to observed count, floored at zero.

    ``observed`` includes the sale being scored and ``expected`` does not, hence the added 1.
    """
    return F.greatest(F.log((expected + 1) / observed), F.lit(0.0))
