"""Model typical order quantity with multiplicative product and municipality effects."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.measures import null_to_zero, safe_divide
from burbuja.operators.joins import dimension_join
from burbuja.rules.star import filter_valid_orders
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Source, Warehouse

# Pseudo-counts that shrink each effect toward zero. Products vary more, so they are shrunk less.
_PRIOR_SALES = {"id_producto": 0.5, "id_municipio": 3.0}


@dataclass(frozen=True)
class QuantityModel:
    """Additive model of log quantity: a global ``mean`` plus product and municipality effects."""

    mean: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, sales: DataFrame) -> "QuantityModel":
        """Fit each effect to the other's residuals (backfitting). Quantities must be positive."""
        group_stats = materialize(
            sales.groupBy(*_PRIOR_SALES).agg(
                F.count("*").alias("n"), F.sum(F.log("cantidad")).alias("logs")
            )
        )
        (mean,) = group_stats.agg(
            null_to_zero(safe_divide(F.sum("logs"), F.sum("n")))
        ).first()
        effects: dict[str, DataFrame] = {}
        for key in ("id_producto", "id_municipio", "id_producto"):
            effects.pop(key, None)
            residual_sum = F.sum(F.expr("logs - n * expected_log"))
            effect = (residual_sum / (F.sum("n") + _PRIOR_SALES[key])).alias(
                f"effect_{key}"
            )
            effects[key] = materialize(
                cls(mean, effects).predict(group_stats).groupBy(key).agg(effect)
            )
        return cls(mean, effects)

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``expected_log``, using an effect of zero for null or unseen IDs.

        The join is skipped for any effect column already present in ``sales``.
        """
        joined, expected = sales, F.lit(self.mean)
        for key, effect in self.effects.items():
            if f"effect_{key}" not in sales.columns:
                joined = dimension_join(joined, effect, key, "left")
            expected += null_to_zero(f"effect_{key}")
        return joined.select(*sales.columns, expected.alias("expected_log"))


def estimate_missing_quantities(
    spark: SparkSession, source: Source, *, as_of: date = date(2024, 10, 1)
) -> DataFrame:
    """Impute null or zero quantities with a model trained on sales before ``as_of``.

    Sales on or after ``as_of`` are also scored, as ``holdout`` rows, to evaluate the estimates.
    """
    sales = Warehouse(spark, source).sales.drop("id_departamento", "estado")
    model = QuantityModel.fit(filter_valid_orders(sales).filter(F.col("fecha") < as_of))
    is_missing = F.expr("cantidad IS NULL OR cantidad = 0")
    is_holdout = (F.col("cantidad") > 0) & (F.col("fecha") >= as_of)
    return model.predict(sales.filter(is_missing | is_holdout)).select(
        *sales.columns,
        F.when(is_missing, "missing").otherwise("holdout").alias("row_role"),
        F.exp("expected_log").alias("estimated_quantity"),
    )
