"""Allocate sales with a missing department or product using expectation-maximization."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.arrays import json_literal
from burbuja.functions.measures import total
from burbuja.operators.groups import collect_at_most
from burbuja.operators.joins import flag_matches
from burbuja.rules.geography import MAX_DEPARTMENTS
from burbuja.rules.star import filter_valid_orders
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Source, Warehouse


def allocate_incomplete_sales(
    spark: SparkSession, source: Source, *, n_iterations: int = 10
) -> DataFrame:
    """Estimate units per department and product, including units from incomplete sales.

    Units with only a known department form that department's unallocated pool, and likewise for
    products. Each iteration distributes every pool across its (department, product) cells in
    proportion to the current estimates.

    Each product's cells, one per department, are stored in a single row. An iteration therefore
    needs only one rate per department from other rows, and the cells are never reshuffled.
    """
    totals = materialize(_observed_totals(Warehouse(spark, source)))
    departments = totals.dropna(subset="id_departamento").groupBy("id_departamento")
    unallocated = departments.agg(_sum_unallocated_units(lacking="id_producto"))
    pools = dict(collect_at_most(unallocated, MAX_DEPARTMENTS, "departments"))

    department_ids = json_literal(json.dumps(list(pools)), "array<bigint>")
    department_index = F.array_position(department_ids, F.col("id_departamento")) - 1
    cell = F.struct(
        "id_departamento", department_index.cast("int").alias("slot"), "units"
    )
    products = materialize(
        totals.dropna(subset="id_producto")
        .groupBy("id_producto")
        .agg(
            F.collect_list(F.when(F.isnotnull("id_departamento"), cell)).alias("cells"),
            _sum_unallocated_units(lacking="id_departamento"),
        )
    )
    rates: list[list[float]] = []
    for _ in range(n_iterations):
        by_department = _estimate_units(products, rates).groupBy("id_departamento")
        units = dict(by_department.sum("estimated_units").collect())
        rates.append(
            [pool / units.get(department, 1) for department, pool in pools.items()]
        )
    return _estimate_units(products, rates)


def _observed_totals(tables: Warehouse) -> DataFrame:
    """Sum units by department and product, treating IDs missing from their dimension as null."""
    dimensions = {"id_departamento": "departamentos", "id_producto": "productos"}
    sales = filter_valid_orders(tables.sales)
    for key, name in dimensions.items():
        sales = flag_matches(sales, tables[name], key, f"in_{name}")
    group_keys = [
        F.when(F.col(f"in_{name}"), F.col(key)).alias(key)
        for key, name in dimensions.items()
    ]
    return sales.groupBy(group_keys).agg(F.sum("cantidad").alias("units"))


def _sum_unallocated_units(lacking: str) -> Column:
    return total(F.when(F.isnull(lacking), F.col("units"))).alias("pool")


def _estimate_units(products: DataFrame, rates: list[list[float]]) -> DataFrame:
    """Estimate units per cell, running one iteration for each list of department ``rates``.

    A rate is a department's unallocated units divided by its currently estimated units.
    """
    estimates_sql = """
        aggregate(rates, cast(cells.units AS array<double>), (estimates, rate) ->
            aggregate(estimates, 0D, (so_far, estimate) -> so_far + estimate, whole ->
                zip_with(cells, estimates, (cell, estimate) ->
                    cell.units + estimate * (pool / whole + rate[cell.slot]))))
    """
    with_rates = products.withColumn(
        "rates", json_literal(json.dumps(rates), "array<array<double>>")
    )
    cells = with_rates.selectExpr(
        "id_producto", f"inline(arrays_zip(cells, {estimates_sql})) AS (cell, last)"
    )
    return cells.selectExpr(
        "cell.id_departamento",
        "id_producto",
        "cell.units AS observed_units",
        "last AS estimated_units",
    )
