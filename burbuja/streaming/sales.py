"""Streaming jobs for sales and the sales change log.

Each ``run_*_stream`` function accepts any stream with the expected schema, and each ``stream_*``
job runs it on a replay of the stored table. None sets a watermark: sales arrive months late, and a
single placeholder date in 2099 would cause all subsequent rows to be treated as late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.measures import sum_columns
from burbuja.operators.groups import latest
from burbuja.operators.joins import null_safe_join
from burbuja.rules.changes import IS_DELETE
from burbuja.rules.cleansing import get_valid_rows, validate_lines, get_rejected_lines
from burbuja.rules.geography import stored_regions, with_region
from burbuja.rules.star import (
    MEASURES,
    outer_view,
    split_outer_view,
    view_lookups,
    view_measures,
)
from burbuja.schemas import SALE_FIELDS
from burbuja.session import run_concurrently
from burbuja.sources.landing import replay_as_stream
from burbuja.sources.records import sort_by_id
from burbuja.sources.scratch import cached
from burbuja.sources.table import Marks, partition_by_year
from burbuja.sources.warehouse import Output, Source, Warehouse
from burbuja.streaming.runner import AVAILABLE_NOW, Trigger, run_stream


def stream_sales_ingest(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    n_batches: int = 3
) -> DataFrame:
    """Cleanse and deduplicate the raw feed as a stream, appending valid sales with their region."""
    tables = Warehouse(spark, source)
    output = Output(spark, out_dir)
    lines = replay_as_stream(tables, output, "operaciones_crudas", n_batches)
    return run_raw_sales_stream(lines, output.before(source), output)


def run_raw_sales_stream(
    lines: DataFrame,
    tables: Warehouse,
    output: Output,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Append new valid sales to ``operaciones`` and invalid lines to ``operaciones_rechazadas``.

    Sales are deduplicated against the target table, which catches arbitrarily late duplicates
    without a growing state store. Each batch reads only the files that may contain its ids.
    """
    sales_table = output.sales()
    rejects_table = output.table("operaciones_rechazadas")
    regions = stored_regions(tables["departamento_region"])

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        with cached(validate_lines(batch_df, tables.dimensions)) as validated_df:
            rejects_table.append(get_rejected_lines(validated_df), marks)
            valid_df = get_valid_rows(validated_df).select(SALE_FIELDS)
            existing_df = sales_table.find(valid_df).select(SALE_FIELDS)
            new_df = null_safe_join(
                valid_df.distinct(), existing_df, SALE_FIELDS, "left_anti"
            )
            sales_table.append(sort_by_id(with_region(new_df, regions)), marks)

    run_stream(lines, process_batch, output, "raw_sales", trigger=trigger)
    return sales_table.read().select(*SALE_FIELDS, "id_region")


def stream_operations_view(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    n_batches: int = 3
) -> DataFrame:
    """Incrementally materialize the sales view as sales arrive."""
    tables = Warehouse(spark, source)
    output = Output(spark, out_dir)
    return run_view_stream(
        replay_as_stream(tables, output, "operaciones", n_batches), tables, output
    )


def run_view_stream(
    sales: DataFrame,
    tables: Warehouse,
    output: Output,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Append to ``vista_operaciones``; quarantine unmatched sales in ``operaciones_retenidas``."""
    view_table = output.table("vista_operaciones")
    quarantine_table = output.table("operaciones_retenidas")
    lookups = view_lookups(tables.dimensions)

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        with cached(outer_view(batch_df, lookups)) as joined_df:
            matched_df, unmatched_df = split_outer_view(joined_df)
            run_concurrently(
                output.spark,
                lambda: quarantine_table.append(unmatched_df, marks),
                lambda: view_table.append(matched_df, marks),
            )

    run_stream(sales, process_batch, output, "view", trigger=trigger)
    return view_table.read()


def stream_daily_region_revenue(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    n_batches: int = 3
) -> DataFrame:
    """Incrementally update daily totals per region, including all late-arriving sales."""
    tables = Warehouse(spark, source)
    output = Output(spark, out_dir)
    sales = replay_as_stream(tables, output, "operaciones", n_batches)
    return run_daily_revenue_stream(sales, tables, output)


def run_daily_revenue_stream(
    sales: DataFrame,
    tables: Warehouse,
    output: Output,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Add each batch's totals to the running totals per region and day in ``ventas_diarias``."""
    daily_table = output.table("ventas_diarias", partition_by_year("fecha"))
    regions = stored_regions(tables["departamento_region"])

    def aggregate_daily_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("id_region", "fecha").agg(*sum_columns(*MEASURES))

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        enriched_df = with_region(view_measures(batch_df, tables.dimensions), regions)
        with cached(aggregate_daily_totals(enriched_df)) as totals:
            daily_table.upsert(totals, aggregate_daily_totals, marks)

    run_stream(sales, process_batch, output, "daily_revenue", trigger=trigger)
    return daily_table.read()


def stream_apply_changes(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    n_batches: int = 3
) -> DataFrame:
    """Consume the sales change log and maintain the current state of every changed record."""
    tables = Warehouse(spark, source)
    output = Output(spark, out_dir)
    changes = replay_as_stream(tables, output, "operaciones_cambios", n_batches)
    return run_changes_stream(changes, output)


def run_changes_stream(
    changes: DataFrame, output: Output, trigger: Trigger = AVAILABLE_NOW
) -> DataFrame:
    """Upsert each record's latest change into ``operaciones_vigentes``.

    Deleted records are kept as tombstones, so a late-arriving older change cannot restore them.
    """
    state_table = output.records("operaciones_vigentes")
    is_deleted = F.expr(IS_DELETE)
    updates = changes.filter(F.isnotnull("id_registro")).select(
        "id_registro",
        *(F.when(~is_deleted, F.col(name)).alias(name) for name in SALE_FIELDS[1:]),
        "id_cambio",
        "cambiado_en",
        is_deleted.alias("is_deleted"),
    )

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        state_table.upsert(
            batch_df, lambda df: latest(df, "id_registro", "id_cambio"), marks
        )

    run_stream(updates, process_batch, output, "changes", trigger=trigger)
    return state_table.read()
