"""Attribute a revenue change between two periods to the slices with the most atypical growth."""

from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from burbuja.functions.measures import sum_money, safe_divide, sum_columns, total
from burbuja.rules.star import regional_measures, status_name
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Source, Warehouse

_DIMENSIONS = ["id_region", "id_departamento", "id_municipio", "id_producto", "status"]
# A slice combines an optional level of the geographic hierarchy with an optional product or status.
_GROUPING_SETS = [
    [*_DIMENSIONS[:depth], *other]
    for depth in range(4)
    for other in ([], ["id_producto"], ["status"])
]


def explain_revenue_change(
    spark: SparkSession,
    source: Source,
    *,
    before: tuple[date, date] = (date(2023, 1, 1), date(2023, 12, 31)),
    after: tuple[date, date] = (date(2024, 1, 1), date(2024, 12, 31)),
    n_slices: int = 5,
    min_share: float = 0.001,
) -> DataFrame:
    """Return up to ``n_slices`` slices that best explain the revenue change, plus a remainder row.

    As in a regression tree, each step selects the slice of the regional view whose growth differs
    most from that of the other remaining sales, weighted by the size of both. Its sales are then
    excluded, so no sale is counted twice and the rows sum to the total change. Slices with less
    than ``min_share`` of the revenue are too small to report and stay in the remainder.

    ``excess_change`` is a row's change beyond what the overall growth rate implies. Both periods
    include their start and end dates.
    """
    cells = materialize(
        _aggregate_period_revenue(Warehouse(spark, source), before, after)
    )
    selected = _choose_slices(cells, n_slices, min_share)
    labels = [
        F.when(_slice_predicate(row), _slice_label(rank, row))
        for rank, row in enumerate(selected, start=1)
    ]
    label = F.coalesce(*labels, _slice_label(len(selected) + 1, None)).alias("label")
    totals = cells.groupBy(label).agg(*sum_columns("revenue_before", "revenue_after"))

    change = F.col("revenue_after") - F.col("revenue_before")
    global_window = Window.partitionBy()
    total_change = F.sum(change).over(global_window)
    overall_rate = safe_divide(
        total_change, F.sum("revenue_before").over(global_window)
    )
    return totals.select(
        "label.*",
        "revenue_before",
        "revenue_after",
        change.alias("revenue_change"),
        safe_divide(change, total_change).alias("share_of_change"),
        (change - F.col("revenue_before") * overall_rate).alias("excess_change"),
    ).orderBy("slice_rank")


def _aggregate_period_revenue(
    tables: Warehouse, before: tuple[date, date], after: tuple[date, date]
) -> DataFrame:
    """Sum each period's revenue at the finest grain; ``volume`` is absolute revenue across both."""
    in_before, in_after = (
        F.col("fecha").between(*period) for period in (before, after)
    )
    sales = (
        regional_measures(tables)
        .filter(in_before | in_after)
        .withColumn("status", status_name())
    )
    revenue_before, revenue_after = (
        F.when(in_period, F.col("revenue")) for in_period in (in_before, in_after)
    )
    n_periods = in_before.cast("int") + in_after.cast("int")
    cells = sales.groupBy(_DIMENSIONS).agg(
        sum_money(revenue_before).alias("revenue_before"),
        sum_money(revenue_after).alias("revenue_after"),
        total(F.abs(F.col("revenue").cast("double")) * n_periods).alias("volume"),
    )
    return cells.withColumn("change", F.expr("double(revenue_after - revenue_before)"))


def _choose_slices(cells: DataFrame, n_slices: int, min_share: float) -> list[Row]:
    """Select slices greedily, subtracting each selected slice's sales from all other slices."""
    change, volume = cells.agg(total("change"), total("volume")).first()
    min_volume = volume * min_share
    selected: list[Row] = []
    slices = _slice_totals(cells)
    while len(selected) < n_slices:
        slices = materialize(slices.filter(F.col("volume") > min_volume))
        best = _find_best_split(
            slices.filter(F.col("volume") < volume - min_volume), change, volume
        )
        if best is None:
            break
        selected.append(best)
        overlap = _slice_totals(cells.filter(_slice_predicate(best)))
        negated = overlap.withColumns(
            {name: -F.col(name) for name in ("change", "volume")}
        )
        slices = (
            slices.unionByName(negated)
            .groupBy("fixed", *_DIMENSIONS)
            .agg(*sum_columns("change", "volume"))
        )
        cells = cells.filter(~_slice_predicate(best))
        change = change - best.change
        volume = volume - best.volume
    return selected


def _slice_totals(cells: DataFrame) -> DataFrame:
    """Sum change and volume for every slice; ``fixed`` lists the slice's grouping dimensions."""
    fixed_dims = F.concat_ws(
        ",", *(F.when(F.grouping(dim) == 0, dim) for dim in _DIMENSIONS)
    )
    grouped = cells.groupingSets(_GROUPING_SETS, *_DIMENSIONS)
    return grouped.agg(fixed_dims.alias("fixed"), *sum_columns("change", "volume"))


def _find_best_split(
    slices: DataFrame, total_change: float, total_volume: float
) -> Row | None:
    """Return the slice that gives the largest reduction in growth variance, if any.

    A slice and its complement have equal gain, so ties go to the smaller slice, then to the
    shorter dimension list.
    """
    change, volume = F.col("change"), F.col("volume")
    growth_diff = safe_divide(change, volume) - safe_divide(
        total_change - change, total_volume - volume
    )
    gain = (
        growth_diff
        * growth_diff
        * volume
        * (1 - safe_divide(volume, F.lit(total_volume)))
    )
    # Cast to float to drop the low-order digits, which depend on summation order.
    order = [
        gain.cast("float").desc(),
        volume.cast("float"),
        F.length("fixed"),
        "fixed",
        *_DIMENSIONS,
    ]
    return slices.filter(F.abs(growth_diff) > 1e-9).orderBy(order).first()


def _slice_predicate(slice_row: Row) -> Column:
    predicate = F.lit(True)
    for dim in slice_row.fixed.split(","):
        predicate &= F.col(dim).eqNullSafe(slice_row[dim])
    return predicate


def _slice_label(rank: int, slice_row: Row | None) -> Column:
    values = (
        {dim: slice_row[dim] for dim in slice_row.fixed.split(",")} if slice_row else {}
    )
    terms = [
        f"no {dim}" if value is None else f"{dim} = {value}"
        for dim, value in values.items()
    ]
    description = ", ".join(terms) or "everything else"
    columns = [
        F.lit(values.get(dim))
        .cast("string" if dim == "status" else "bigint")
        .alias(dim)
        for dim in _DIMENSIONS
    ]
    return F.struct(
        F.lit(rank).alias("slice_rank"), F.lit(description).alias("slice"), *columns
    )
