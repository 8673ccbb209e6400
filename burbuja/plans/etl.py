"""End-to-end ETL from the raw feed, geography file and product catalog to the sales view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from burbuja.functions.parsing import DATE_FORMATS
from burbuja.plans.cleansing import reconcile_counts, deduplicate_valid_lines
from burbuja.rules import star
from burbuja.rules.cleansing import validate_lines, get_rejected_lines
from burbuja.rules.geography import split_geography, with_region
from burbuja.sources.landing import round_trip_geography_csv
from burbuja.sources.records import sort_by_id
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Dimensions, Output, Source, Warehouse


def sales_etl(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Build a clean warehouse from the raw inputs, and return its view with each sale's region.

    Writes the three geography tables, the catalog, the deduplicated valid sales (with region, first
    line ID and line count) and the rejected lines to ``out_dir``, which can then be the source of
    any report or the target of further loads. Registers ``vista_operaciones``, which also reflects
    those later loads.

    Every table is rebuilt from the inputs and replaced atomically, so the job is safe to rerun
    after a failure.
    """
    tables = Warehouse(spark, source)
    output = Output(spark, out_dir)
    geography = split_geography(round_trip_geography_csv(tables, output))
    lookups = output.write_all(**geography._asdict(), productos=tables["productos"])
    regions = lookups.pop("departamento_region")
    dimensions = Dimensions(**lookups)

    lines = tables["operaciones_crudas"]
    validated_df = materialize(validate_lines(lines, dimensions, date_formats))
    clean_df = with_region(deduplicate_valid_lines(validated_df), regions)
    sales, rejected_df = output.write_all(
        operaciones=sort_by_id(clean_df),
        operaciones_rechazadas=get_rejected_lines(validated_df),
    ).values()
    output.report("sales_etl", **reconcile_counts(lines, sales, rejected_df))

    star.register_view(Warehouse(spark, output.folder), replace=True)
    return with_region(star.sales_view(sales, dimensions), regions)
