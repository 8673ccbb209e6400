"""Jobs that ingest sales from CSV files and export the sales view to CSV."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.measures import sum_money, sum_columns, total
from burbuja.operators.tasks import small_tasks
from burbuja.rules.cleansing import cast_sales
from burbuja.rules.geography import with_region_for_table
from burbuja.rules.star import NAME_COLUMNS, sales_view
from burbuja.schemas import SALE_FIELDS
from burbuja.sources import csv_files
from burbuja.sources.files import Journal, list_paths, unique_name, write_text
from burbuja.sources.landing import land_sales_files
from burbuja.sources.scratch import cached, materialize
from burbuja.sources.table import require_mode
from burbuja.sources.warehouse import Output, Source, Warehouse

EXPORT_FOLDER = "exportacion"
MANIFEST = "manifest.txt"


def load_operations(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    mode: str = "append",
) -> DataFrame:
    """Load the archived sales exports into the typed sales table, and return that table."""
    output = Output(spark, out_dir)
    folder = land_sales_files(Warehouse(spark, source), output)
    return load_sales_files(folder, output, mode, source)


def load_sales_files(
    folder: str, output: Output, mode: str = "append", source: Source | None = None
) -> DataFrame:
    """Load a folder's CSV files into ``operaciones``, tagging each row with its source file name.

    Malformed lines go to ``operaciones_malformadas``. Both tables track their ingested files and
    ``append`` reads only new ones, so reruns are idempotent. ``overwrite`` replaces both tables
    with the folder's current contents. If the sales table stores regions, they come from the
    lookup table in ``output``, falling back to the one in ``source``.
    """
    require_mode(mode)
    files = list_paths(output.spark, folder)
    sales = output.sales()
    malformed = output.table("operaciones_malformadas")
    new_files = [
        file for file in files if mode == "overwrite" or not sales.has({file: 0})
    ]
    if new_files or mode == "overwrite" or "archivo" not in sales.schema.names:
        marks = dict.fromkeys(new_files, 0)
        tables = output.before(source or output.folder)
        lines = csv_files.read_sales_files(
            output.spark, [files[file] for file in new_files]
        )
        malformed_text = F.expr("if(well_formed, NULL, texto)")
        with cached(cast_sales(lines).withColumn("texto", malformed_text)) as parsed_df:
            malformed_df = csv_files.get_malformed_lines(parsed_df)
            well_formed_df = with_region_for_table(
                sales, csv_files.well_formed(parsed_df), tables
            )
            if mode == "overwrite":
                malformed.overwrite(malformed_df, marks)
                sales.overwrite(well_formed_df, marks)
            else:
                committed_files = [
                    file for file in new_files if malformed.has({file: 0})
                ]
                malformed.append(
                    malformed_df.filter(~F.col("archivo").isin(committed_files)), marks
                )
                sales.append(well_formed_df, marks)
    return sales.read().select("archivo", *SALE_FIELDS)


def export_view_files(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Export the view as CSV partitioned by department, and return the files' control totals.

    Consumers start from ``exportacion/manifest.txt``, which lists the current files by relative
    path. A new export is published to the manifest only after it is read back and its totals and a
    checksum of all its values match the view's, which are observed during the write.
    """
    tables = Warehouse(spark, source)
    output = Output(spark, out_dir)
    view = sales_view(tables.sales, tables.dimensions)
    relative_path = f"_files/{unique_name('export')}"
    folder = output.path(f"{EXPORT_FOLDER}/{relative_path}")

    expected = Observation()
    observed_df = view.observe(expected, *_control_totals(view))
    # Each task sorts and writes its own rows, so large departments stay parallel without a shuffle.
    sorted_df = observed_df.withColumn(
        "department", F.col("id_departamento")
    ).sortWithinPartitions(
        "department", *(F.asc_nulls_last(column) for column in NAME_COLUMNS)
    )
    with small_tasks(tables.sales):
        csv_files.lossless_csv_writer(sorted_df).partitionBy("department").save(folder)

    exported_df = csv_files.read_exact_csv(spark, folder, dict(view.dtypes))
    metrics = materialize(
        exported_df.groupBy("id_departamento").agg(*_control_totals(view))
    )
    totals = metrics.agg(*sum_columns(*metrics.columns[1:])).first().asDict()
    # Spark may optimize away an empty plan, in which case no metrics are observed.
    if not (totals == expected.get if totals["n_sales"] else view.isEmpty()):
        raise RuntimeError(
            f"the files in {folder} differ from the view and were not published"
        )
    _export_journal(output).add({"folder": relative_path})
    manifest_text = "".join(
        f"{file[file.index(relative_path) :]}\n"
        for file in sorted(exported_df.inputFiles())
    )
    write_text(spark, output.path(f"{EXPORT_FOLDER}/{MANIFEST}"), manifest_text)
    return metrics.drop("checksum")


def current_export_path(output: Output) -> str:
    """Return the folder of the latest verified export."""
    record = _export_journal(output).latest
    if record is None:
        raise FileNotFoundError(f"nothing has been exported to {output.folder}")
    return output.path(f"{EXPORT_FOLDER}/{record['folder']}")


def _export_journal(output: Output) -> Journal:
    return Journal(output.spark, output.path(f"{EXPORT_FOLDER}/_versions"))


def _control_totals(view: DataFrame) -> list[Column]:
    # F.hash skips nulls, so hash the null flags too. Keep 20 bits per row so the sum cannot overflow.
    row_hash = F.hash(*view.columns, *(F.isnull(name) for name in view.columns))
    return [
        F.count("*").alias("n_sales"),
        total("cantidad").alias("units"),
        sum_money("venta").alias("revenue"),
        F.count_if(F.isnull("estado")).alias("n_null_estado"),
        total(F.length(F.concat_ws("", "estado", *NAME_COLUMNS))).alias("n_chars"),
        F.sum(F.shiftright(row_hash, 12)).alias("checksum"),
    ]
