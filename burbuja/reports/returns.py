"""Reconciliation of returns with their original sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.calendar import month_start
from burbuja.functions.measures import sum_money
from burbuja.functions.text import extract_full_match
from burbuja.operators.joins import dimension_join, lookup_join, with_size_stats
from burbuja.operators.lots import match_withdrawals
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Output, Source, Warehouse

_FIELDS = ["id_registro", "id_municipio", "id_producto", "fecha", "cantidad"]
_PLACEMENT_KEYS = ["id_municipio", "id_producto"]


def match_returns_to_sales(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Match each return to its original sale and write monthly revenue net of returns.

    Within a municipality and product, rows are ordered by date, record id and descending quantity.
    A return is matched in full to the latest preceding sale with enough remaining units, regardless
    of age. An unmatched return consumes no units, and its last five columns are null. ``net_venta``
    values the sale's ``units_left`` at the product's lowest price.

    ``ventas_netas`` holds monthly gross and net revenue, with each return booked in the month of
    its sale. Unmatched returns are excluded and written to ``devoluciones_sin_venta``.
    """
    tables = Warehouse(spark, source)
    output = Output(spark, out_dir)
    min_price = F.min("precio").alias("precio")
    prices = with_size_stats(tables["productos"].groupBy("id_producto").agg(min_price))
    transactions = materialize(_sales_and_returns(tables.sales))
    returns = materialize(_match_returns_to_sales(transactions))
    written_tables = output.write_all(
        ventas_netas=_monthly_revenue(
            transactions.filter("cantidad > 0"), returns, prices
        ),
        devoluciones_sin_venta=returns.filter("sale_id IS NULL").select(_FIELDS),
    )
    n_unmatched = written_tables["devoluciones_sin_venta"].count()
    output.report(
        "match_returns_to_sales", returns=returns.count(), unmatched=n_unmatched
    )
    priced_returns = dimension_join(returns, prices, "id_producto", "left")
    return priced_returns.selectExpr(
        *returns.columns, "units_left * precio AS net_venta"
    )


def _sales_and_returns(records: DataFrame) -> DataFrame:
    """Select invoiced or pending sales and returns, dropping duplicates and rows with nulls."""
    status = F.upper(extract_full_match("estado", "[FPDfpd]"))
    units = F.col("cantidad")
    is_sale_or_return = (status.isin("F", "P") & (units > 0)) | (
        (status == "D") & (units < 0)
    )
    return records.filter(is_sale_or_return).select(_FIELDS).dropna().distinct()


def _match_returns_to_sales(transactions: DataFrame) -> DataFrame:
    return_keys = transactions.filter("cantidad < 0").select(_PLACEMENT_KEYS).distinct()
    affected_rows = lookup_join(transactions, return_keys, _PLACEMENT_KEYS, "left_semi")
    with_sort_key = affected_rows.withColumn("falling", -F.col("cantidad").cast("long"))
    sort_keys = ["fecha", "id_registro", "falling"]
    return match_withdrawals(
        with_sort_key, _PLACEMENT_KEYS, sort_keys, "cantidad"
    ).selectExpr(
        *_FIELDS[:-1],
        "int(-falling) AS cantidad",
        "lot.id_registro AS sale_id",
        "lot.fecha AS sale_fecha",
        "int(-lot.falling) AS sale_cantidad",
        "int(units_left) AS units_left",
    )


def _monthly_revenue(
    sales: DataFrame, returns: DataFrame, prices: DataFrame
) -> DataFrame:
    matched_returns = returns.filter("sale_id IS NOT NULL").select(
        "id_producto", "sale_fecha", "cantidad"
    )
    transactions = sales.select("id_producto", "fecha", "cantidad").union(
        matched_returns
    )
    is_sale = F.col("cantidad") > 0
    amount = F.col("cantidad") * F.col("precio")
    priced_transactions = dimension_join(transactions, prices, "id_producto", "left")
    return priced_transactions.groupBy(month_start()).agg(
        F.count_if(is_sale).alias("n_sales"),
        F.count_if(~is_sale).alias("n_returns"),
        sum_money(F.when(is_sale, amount)).alias("gross_venta"),
        sum_money(amount).alias("net_venta"),
    )
