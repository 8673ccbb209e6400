"""Incremental loads and change data capture (CDC) merges for stored tables."""

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.calendar import month_start
from burbuja.functions.measures import sum_columns
from burbuja.operators.groups import latest, union_all
from burbuja.operators.joins import estimated_bytes, lookup_join
from burbuja.operators.tasks import fits_one_task, small_tasks
from burbuja.rules.changes import (
    IS_DELETE,
    IS_VERSION,
    deciding_changes,
    filter_newer_changes,
    record_versions,
)
from burbuja.rules.cleansing import get_valid_rows, validate_lines, get_rejected_lines
from burbuja.rules.geography import with_region_for_table
from burbuja.schemas import SALE_FIELDS, TABLES, ddl
from burbuja.session import empty_dataframe
from burbuja.sources.files import escape_glob
from burbuja.sources.landing import land_deliveries
from burbuja.sources.records import FILE, RecordTable, group_consecutive, sort_by_id
from burbuja.sources.scratch import cached, materialize
from burbuja.sources.table import Marks, Table, by_month
from burbuja.sources.warehouse import Output, Source, Warehouse, initialize_from_input

Delivery = tuple[DataFrame, Marks]

# Each delivery in a batch adds a separate scan to the query plan.
_DELIVERIES_PER_BATCH = 64


def incremental_sales_load(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    n_deliveries: int = 3,
) -> DataFrame:
    """Load the archived raw feed's new deliveries; a resent record replaces the earlier one."""
    tables = Warehouse(spark, source)
    output = Output(spark, out_dir)
    deliveries = land_deliveries(tables, output, "operaciones_crudas", n_deliveries)
    return load_new_deliveries(deliveries, output.before(source), output)


def load_new_deliveries(
    deliveries: Mapping[str, str], tables: Warehouse, output: Output
) -> DataFrame:
    """Upsert unprocessed deliveries into ``operaciones`` and return the table.

    ``deliveries`` maps names to Parquet paths. The most recently received valid line is kept for
    each record, regardless of delivery order. Invalid lines go to ``operaciones_rechazadas`` and
    never replace a record. For a large table, pending deliveries are upserted in batches, so a
    file affected by several of them is rewritten only once.
    """
    sales = output.sales()
    rejects = output.table("operaciones_rechazadas")
    columns = [*SALE_FIELDS, "id_linea", "recibido_en"]
    for lines, marks in _batch_deliveries(
        _read_pending_deliveries(deliveries, "operaciones_crudas", sales),
        sales,
        rejects,
    ):
        validated_df = validate_lines(lines, tables.dimensions)
        with small_tasks(lines), cached(validated_df, StorageLevel.DISK_ONLY):
            rejects.append(get_rejected_lines(validated_df), marks)
            valid_df = with_region_for_table(
                sales, get_valid_rows(validated_df).select(columns), tables
            )
            sales.upsert(valid_df, _get_latest_lines, marks)
    sales.add_columns(
        {name: TABLES["operaciones_crudas"][name] for name in columns[-2:]}
    )
    return sales.read().select(columns)


def merge_sales_changes(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Apply the change log to a working copy of the sales, and return the merged table.

    A change is applied only if it is newer than its record's last write or delete, so logs may
    arrive late, duplicated or out of order. Tombstones are stored in ``operaciones_borradas``.
    Only files containing a changed record are rewritten.

    The report classifies records as inserted, updated or deleted by whether they already existed
    in the table, not by the operation type in the log.
    """
    output = Output(spark, out_dir)
    tables = output.before(source)
    sales = output.working_copy(tables, "operaciones")
    tombstones = output.records("operaciones_borradas")
    latest_changes = materialize(deciding_changes(tables["operaciones_cambios"]))
    change_id_expr = (
        "id_cambio"
        if "id_cambio" in sales.schema.names
        else "bigint(NULL) AS id_cambio"
    )
    matched_df = materialize(
        sales.find(latest_changes).selectExpr("id_registro", change_id_expr, FILE)
    )
    changes = materialize(
        filter_newer_changes(
            latest_changes, matched_df, tombstones.find(latest_changes)
        )
    )

    # Write tombstones first, so an older change cannot restore deleted records after a failure.
    deletes = changes.filter(f"{IS_DELETE} AND NOT is_noted").select(
        "id_registro", "id_cambio"
    )
    tombstones.append(sort_by_id(deletes))
    upserts = changes.filter(IS_VERSION).select(*SALE_FIELDS, "id_cambio")
    stale_df = lookup_join(
        matched_df, changes.select("id_registro"), "id_registro", "left_semi"
    )
    sales.exchange(stale_df, with_region_for_table(sales, upserts, tables))

    counts = changes.selectExpr(
        f"count_if({IS_VERSION} AND NOT is_stored) AS inserted",
        f"count_if({IS_VERSION} AND is_stored) AS updated",
        f"count_if({IS_DELETE} AND is_stored) AS deleted",
    )
    output.report("merge_sales_changes", **counts.first().asDict())
    return sales.read().select(*SALE_FIELDS, "id_cambio")


def sales_record_history(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write each logged record version and its validity period to ``operaciones_historia``."""
    versions = record_versions(Warehouse(spark, source)["operaciones_cambios"])
    return Output(spark, out_dir).write("operaciones_historia", versions)


def refresh_monthly_summary(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    n_portions: int = 3,
) -> DataFrame:
    """Build the monthly product totals, then update them incrementally from the change log."""
    tables = Warehouse(spark, source)
    output = Output(spark, out_dir)
    deliveries = land_deliveries(tables, output, "operaciones_cambios", n_portions)
    return summarize_new_changes(deliveries, tables, output)


def summarize_new_changes(
    deliveries: Mapping[str, str], tables: Warehouse, output: Output
) -> DataFrame:
    """Incrementally update ``resumen_mensual`` from change log deliveries.

    ``deliveries`` maps names to Parquet paths, and ``tables`` holds the sales before any change.
    Each delivery subtracts its records' previous contributions from the totals and adds their new
    versions. Only files that may contain those records are read, and only affected months are
    rewritten. ``cambios_aplicados`` tracks each record's latest change, so deliveries may arrive
    in any order.
    """
    sales = output.records("operaciones_resumidas")
    if not sales.exists:
        initialize_from_input(sales, tables, "operaciones")
    summary = output.table("resumen_mensual", by_month("month_start"))
    if not summary.exists:
        summary.overwrite(_monthly_totals(_contribution(sales.read(), +1)))
    applied_changes = output.records("cambios_aplicados")
    pending = _read_pending_deliveries(
        deliveries, "operaciones_cambios", applied_changes
    )
    # If a failed run committed a delivery only to the summary, it must finish before any other.
    for changes, marks in sorted(
        pending, key=lambda delivery: not summary.has(delivery[1])
    ):
        base_df, applied_df = (
            table.find(changes).drop(FILE) for table in (sales, applied_changes)
        )
        with cached(
            _summary_delta(base_df, applied_df, deciding_changes(changes))
        ) as delta:
            summary.upsert(
                delta, lambda df: _monthly_totals(df).filter("n_sales > 0"), marks
            )
        applied_changes.upsert(changes, deciding_changes, marks)
    return summary.read()


def _read_pending_deliveries(
    paths: Mapping[str, str], feed: str, table: Table
) -> list[Delivery]:
    """Return the rows and commit markers of each delivery not yet loaded into ``table``.

    If nothing is pending and the table does not exist, return an empty delivery to create it.
    """
    schema = ddl(TABLES[feed])
    pending = [
        (table.spark.read.schema(schema).parquet(escape_glob(path)), {name: 0})
        for name, path in paths.items()
        if not table.has({name: 0})
    ]
    return (
        pending
        if pending or table.exists
        else [(empty_dataframe(table.spark, schema), {})]
    )


def _batch_deliveries(
    pending: list[Delivery], sales: Table, rejects: Table
) -> list[Delivery]:
    """Combine consecutive deliveries into batches no larger than the sales table.

    Beyond that size, the table rewrite is the smaller cost and a failure would only lose more work.
    A table that fits in one task is cheap to rewrite, so its deliveries are not batched.
    """
    if not sales.exists or fits_one_task(sales_df := sales.read()):
        return pending
    max_bytes = estimated_bytes(sales_df)

    def is_valid_batch(batch: list[Delivery]) -> bool:
        # A failed run may have written some deliveries' rejects; a mixed batch would duplicate them.
        is_mixed = len({rejects.has(marks) for _, marks in batch}) > 1
        batch_bytes = sum(estimated_bytes(lines) for lines, _ in batch)
        return (
            not is_mixed
            and batch_bytes <= max_bytes
            and len(batch) <= _DELIVERIES_PER_BATCH
        )

    def union_batch(batch: list[Delivery]) -> Delivery:
        all_marks = {
            name: version for _, marks in batch for name, version in marks.items()
        }
        return union_all(lines for lines, _ in batch), all_marks

    return [union_batch(batch) for batch in group_consecutive(pending, is_valid_batch)]


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    return latest(lines, "id_registro", ["recibido_en", "id_linea"])


def _summary_delta(
    base_df: DataFrame, applied_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Compute the delta to the monthly totals from incoming changes, given those already applied."""
    previous_df = applied_df.select("id_registro", F.struct("*").alias("previous"))
    joined_df = incoming_df.join(previous_df, "id_registro", "left")
    newer_df = joined_df.filter("previous IS NULL OR id_cambio > previous.id_cambio")
    never_changed_df = lookup_join(
        base_df, applied_df.select("id_registro"), "id_registro", "left_anti"
    )
    deltas = [
        _contribution(newer_df.filter(IS_VERSION), +1),
        _contribution(newer_df.select("previous.*").filter(IS_VERSION), -1),
        _contribution(never_changed_df, -1),
    ]
    return _monthly_totals(union_all(deltas)).filter("n_sales != 0 OR units != 0")


def _contribution(sales: DataFrame, sign: int) -> DataFrame:
    units = F.col("cantidad").cast("bigint") * sign
    return sales.select(
        month_start(), "id_producto", F.lit(sign).alias("n_sales"), units.alias("units")
    )


def _monthly_totals(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("month_start", "id_producto").agg(
        *sum_columns("n_sales", "units")
    )
