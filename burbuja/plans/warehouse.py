"""Multi-stage warehouse pipelines and sales table maintenance."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.measures import sum_money, sum_columns
from burbuja.operators.groups import union_all
from burbuja.operators.tasks import small_tasks
from burbuja.plans.changes import incremental_sales_load, merge_sales_changes
from burbuja.plans.cleansing import cleanse_stored_sales
from burbuja.plans.geography import region_etl
from burbuja.plans.setup import ensure_database_loaded
from burbuja.rules.geography import stored_regions, with_region
from burbuja.rules.star import VIEW_NAME, define_view
from burbuja.schemas import SALE_FIELDS
from burbuja.sources.catalog import Database
from burbuja.sources.records import FILE
from burbuja.sources.table import ROWS_PER_FILE
from burbuja.sources.warehouse import Output, Source, Warehouse

_MIN_FILES = 4


def run_warehouse_in_order(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Set up a warehouse, assign regions and cleanse its sales, returning metrics for each stage.

    The metrics give each department's region, its row counts in the table and in the view, and its
    revenue in the view. An interrupted run resumes from the first incomplete stage.
    """
    catalog = ensure_database_loaded(
        Warehouse(spark, source), Output(spark, out_dir), database
    )
    define_view(catalog)
    catalog.add_column("operaciones", "id_region", "bigint")
    stages = {"loaded": None, "regions": region_etl, "cleansed": cleanse_stored_sales}
    return _collect_stage_metrics(catalog, source, "cifras_montaje", stages, run=1)


def keep_warehouse_current(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Load new sales incrementally, then merge corrections, returning metrics for each stage.

    If ``out_dir`` has no warehouse yet, one is initialized from the stored tables. The metrics are
    the same as in `run_warehouse_in_order`, and an interrupted run resumes in the same way.
    """
    output = Output(spark, out_dir)
    tables = output.before(source)
    sales = output.sales()
    if (
        not output.table("departamento_region").exists
        or "id_region" not in sales.schema.names
    ):
        regions = stored_regions(tables["departamento_region"])
        sales.overwrite(
            with_region(tables.as_stored("operaciones"), regions), sales.marks
        )
        output.write("departamento_region", regions)
    catalog = ensure_database_loaded(Warehouse(spark, source), output, database)
    define_view(catalog)
    stages = {
        "opened": None,
        "delivered": incremental_sales_load,
        "corrected": merge_sales_changes,
    }
    n_completed_runs = output.table("cifras_novedades").marks.get("corrected", 0)
    return _collect_stage_metrics(
        catalog, source, "cifras_novedades", stages, run=n_completed_runs + 1
    )


def compact_sales_table(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    rows_per_file: int | None = None,
    n_loads: int = 6,
) -> DataFrame:
    """Compact the sales table into evenly sized files, sorted by record id for data skipping.

    If the folder has no sales table, the source sales are first appended in ``n_loads`` batches.
    Without ``rows_per_file``, the default file size applies and a small table is split into four
    files. Returns every sale with the ``file_no`` of the file that contains it.
    """
    output = Output(spark, out_dir)
    table = output.sales()
    if not table.exists or "first loads" in table.marks:
        sales = Warehouse(spark, source).sales
        n_loads = table.marks.get("planned loads", n_loads)
        for batch_id in range(n_loads):
            batch = sales.filter(
                F.pmod(F.hash(*SALE_FIELDS), F.lit(n_loads)) == batch_id
            )
            table.append(batch, {"first loads": batch_id, "planned loads": n_loads})

    sizes_before = table.file_sizes()
    n_files = math.ceil(sum(sizes_before) / (rows_per_file or ROWS_PER_FILE))
    if n_files:
        table.sort_into(
            n_files
            if rows_per_file
            else min(max(n_files, _MIN_FILES), sum(sizes_before))
        )
    sizes_after = table.file_sizes()
    output.report(
        "compact_sales_table",
        files_before=len(sizes_before),
        rows_before=sum(sizes_before),
        files_after=len(sizes_after),
        rows_after=sum(sizes_after),
    )
    file_no = F.regexp_extract(FILE, r"/part-(\d+)[^/]*$", 1).cast("int") + 1
    return table.located().select(*SALE_FIELDS, file_no.alias("file_no"))


def _collect_stage_metrics(
    catalog: Database,
    source: Source,
    table_name: str,
    stages: Mapping[str, Callable | None],
    run: int,
) -> DataFrame:
    """Run each stage with no recorded metrics for ``run``, then return that run's metrics."""
    metrics_table = catalog.output.table(table_name)
    for stage, job in stages.items():
        if metrics_table.has({stage: run}):
            continue
        with small_tasks(catalog.output.sales().read()):
            if job:
                job(catalog.spark, source, catalog.output.folder)
            labels = F.lit(run).alias("run"), F.lit(stage).alias("stage")
            metrics_table.append(
                _compute_department_metrics(catalog).select(*labels, "*"), {stage: run}
            )
    return metrics_table.read().filter(F.col("run") == run).drop("run")


def _compute_department_metrics(catalog: Database) -> DataFrame:
    stored_sales = catalog.read("operaciones").selectExpr(
        "id_departamento", "id_region", "1 AS n_stored"
    )
    view_by_department = catalog.read(VIEW_NAME).groupBy("id_departamento")
    view_totals = view_by_department.agg(
        F.count("*").alias("n_view"), F.sum("venta").alias("venta")
    )
    return (
        union_all([stored_sales, view_totals])
        .groupBy("id_departamento")
        .agg(
            F.min("id_region").alias("id_region"),
            *sum_columns("n_stored", "n_view"),
            sum_money("venta").alias("revenue"),
        )
    )
