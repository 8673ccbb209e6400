"""Cleansing jobs for incoming raw lines and stored sales."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.calendar import month_start
from burbuja.functions.measures import sum_columns
from burbuja.functions.parsing import DATE_FORMATS
from burbuja.functions.text import clean_whitespace
from burbuja.operators.groups import union_all
from burbuja.operators.joins import fits_broadcast
from burbuja.rules.cleansing import (
    get_valid_rows,
    validate_lines,
    get_rejected_lines,
    cast_sales,
    with_reject_reason,
)
from burbuja.schemas import DIMENSION_KEYS, SALE_FIELDS
from burbuja.sources.counting import Counts, append_and_count, overwrite_and_count
from burbuja.sources.records import RecordTable, sort_by_id
from burbuja.sources.scratch import materialize
from burbuja.sources.table import by_month
from burbuja.sources.warehouse import Dimensions, Output, Source, Warehouse


def clean_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return each department, municipality and product name, raw and whitespace-normalized."""
    tables = Warehouse(spark, source)
    names = union_all(
        tables[name].selectExpr(
            f"'{name}' AS relation_name", f"{key} AS id", "nombre AS raw_nombre"
        )
        for name, key in DIMENSION_KEYS.items()
    )
    normalized_df = names.withColumn("nombre", clean_whitespace("raw_nombre"))
    return normalized_df.withColumn("changed", F.expr("NOT nombre <=> raw_nombre"))


def coerce_types(
    spark: SparkSession, source: Source, *, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Cast the sale fields of every raw line; values that fail to cast become null."""
    lines = Warehouse(spark, source)["operaciones_crudas"]
    return cast_sales(lines, date_formats).select("id_linea", *SALE_FIELDS)


def validate_operations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stored sale with its first failed rule as ``reject_reason``, or null if valid."""
    tables = Warehouse(spark, source)
    return with_reject_reason(tables.sales, tables.dimensions)


def drop_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored sales deduplicated on all seven fields."""
    return Warehouse(spark, source).sales.distinct()


def cleanse_raw_sales(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Cast, validate and deduplicate raw lines, and return each line with its ``outcome``.

    The first line of each valid sale is written to ``operaciones``, and invalid lines are written
    unmodified to ``operaciones_rechazadas``.
    """
    tables = Warehouse(spark, source)
    output = Output(spark, out_dir)
    lines = tables["operaciones_crudas"]
    validated_df = materialize(validate_lines(lines, tables.dimensions, date_formats))
    clean_df, rejected_df = output.write_all(
        operaciones=sort_by_id(deduplicate_valid_lines(validated_df)),
        operaciones_rechazadas=get_rejected_lines(validated_df),
    ).values()
    output.report("cleanse_raw_sales", **reconcile_counts(lines, clean_df, rejected_df))

    first_lines = clean_df.select("id_linea", F.lit("clean").alias("kept"))
    outcome = F.coalesce("reject_reason", "kept", F.lit("duplicate")).alias("outcome")
    return validated_df.join(first_lines, "id_linea", "left").select(
        "id_linea", *SALE_FIELDS, outcome
    )


def deduplicate_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return each distinct valid sale with its first line ID, latest receipt time and line count."""
    return (
        get_valid_rows(validated_df)
        .groupBy(SALE_FIELDS)
        .agg(
            F.min("id_linea").alias("id_linea"),
            F.max("recibido_en").alias("recibido_en"),
            F.count("*").alias("n_copies"),
        )
    )


def reconcile_counts(
    read: DataFrame | Counts, loaded: DataFrame | Counts, rejected: DataFrame | Counts
) -> Counts:
    """Return row counts by outcome, raising unless read equals loaded + rejected + duplicates.

    Each argument is either a DataFrame to count or its precomputed counts.
    """
    count_specs = [
        (read, ["1 AS read"]),
        (loaded, ["1 AS loaded", "n_copies - 1 AS duplicates"]),
        (rejected, ["1 AS rejected"]),
    ]
    counts = dict.fromkeys(["read", "loaded", "rejected", "duplicates"])
    uncounted_dfs = []
    for df_or_counts, count_exprs in count_specs:
        if isinstance(df_or_counts, DataFrame):
            uncounted_dfs.append(df_or_counts.selectExpr(*count_exprs))
        else:
            counts |= df_or_counts
    if uncounted_dfs:
        combined_df = union_all(uncounted_dfs)
        counts |= combined_df.agg(*sum_columns(*combined_df.columns)).first().asDict()
    if counts["read"] != counts["loaded"] + counts["rejected"] + counts["duplicates"]:
        raise RuntimeError(f"rows were lost or invented while cleansing: {counts}")
    return counts


def cleanse_stored_sales(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Overwrite a working copy of the sales with its deduplicated valid rows.

    Whitespace in the status is normalized, and ``n_copies`` counts the original rows merged into
    each row. Other columns, such as the region, are preserved. Invalid rows are appended to the
    quarantine table ``operaciones_apartadas``.
    """
    output = Output(spark, out_dir)
    tables = output.before(source)
    table = output.working_copy(tables, "operaciones")
    existing_df = table.read().drop("n_copies")
    validated_df = with_reject_reason(existing_df, tables.dimensions)
    if not fits_broadcast(tables["productos"]):
        # The result is read twice, and without a broadcast it costs a shuffle, not just a scan.
        validated_df = materialize(validated_df)
    rejected_df = validated_df.filter(F.isnotnull("reject_reason")).select(
        *SALE_FIELDS, "reject_reason"
    )
    normalized_df = get_valid_rows(validated_df).withColumn(
        "estado", clean_whitespace("estado")
    )

    read_counts = {"read": sum(table.file_sizes())}
    # Quarantine rejects before the overwrite drops them, and only once per table version.
    quarantine = output.table("operaciones_apartadas")
    marks = {"operaciones": table.version}
    rejected_counts = append_and_count(
        quarantine, rejected_df, marks, rejected=F.lit(1)
    )
    clean_df = sort_by_id(_deduplicate_sales(normalized_df))
    loaded_counts = overwrite_and_count(
        table, clean_df, table.marks, duplicates=F.col("n_copies") - 1
    )
    loaded_counts["loaded"] = sum(table.file_sizes())
    output.report(
        "cleanse_stored_sales",
        **reconcile_counts(read_counts, loaded_counts, rejected_counts),
    )
    return table.read().select(*SALE_FIELDS, "n_copies")


def reprocess_date_range(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    first_day: date = date(2024, 3, 1),
    last_day: date = date(2024, 5, 31),
) -> DataFrame:
    """Cleanse a date range in a working copy of the sales partitioned by month.

    Returns each month's row count in the source, and its row count and units after cleansing. If
    ``out_dir`` already has a sales table, it is cleansed in place with its existing layout.
    """
    tables = Warehouse(spark, source)
    output = Output(spark, out_dir)
    table = output.working_copy(tables, "operaciones", by_month("fecha"))
    recleanse(table, output.before(source).dimensions, first_day, last_day)
    before_df = tables.sales.selectExpr("fecha", "1 AS n_before")
    after_df = table.read().selectExpr(
        "fecha", "1 AS n_after", "cantidad AS units_after"
    )
    months = union_all([before_df, after_df]).groupBy(month_start())
    return months.agg(*sum_columns("n_before", "n_after", "units_after"))


def recleanse(
    table: RecordTable, dimensions: Dimensions, first_day: date, last_day: date
) -> None:
    """Drop invalid and duplicate rows in a date range, rewriting only affected months or files."""
    in_range = F.coalesce(F.col("fecha").between(first_day, last_day), F.lit(False))

    def cleanse_range(df: DataFrame) -> DataFrame:
        valid_df = _deduplicate_sales(
            get_valid_rows(with_reject_reason(df.filter(in_range), dimensions))
        )
        return valid_df.select(df.columns).union(df.filter(~in_range))

    if table.layout == by_month("fecha"):
        first_month = first_day.replace(day=1).isoformat()
        months = [
            partition
            for partition in table.parts
            if first_month <= partition <= last_day.isoformat()
        ]
        table.replace(months, cleanse_range(table.read(months)))
    else:
        table.rewrite(
            table.located().filter(F.col("fecha").between(first_day, last_day)),
            cleanse_range,
        )


def _deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate on the sale fields, adding ``n_copies`` and keeping the max of other columns."""
    max_aggs = [
        F.max(c).alias(c) for c in sales.columns if c not in (*SALE_FIELDS, "n_copies")
    ]
    return sales.groupBy(SALE_FIELDS).agg(*max_aggs, F.count("*").alias("n_copies"))
