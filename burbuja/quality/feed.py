"""Data quality checks for the raw sales feed, by office and against the stored sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.calendar import month_start
from burbuja.functions.measures import safe_divide, total
from burbuja.functions.parsing import parse_date, parse_integer
from burbuja.functions.text import shape, clean_whitespace
from burbuja.operators.bloom import build_filter, probe_filter
from burbuja.operators.joins import semi_join_ids
from burbuja.operators.percentiles import exact_percentiles
from burbuja.rules.cleansing import REJECT_RULES, cast_sales, with_known_place_flags
from burbuja.rules.repairs import match_municipalities_by_name
from burbuja.schemas import SALE_FIELDS
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Output, Source, Warehouse


def profile_raw_formats(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the format patterns of each raw field to show which formats must be supported."""
    lines = Warehouse(spark, source)["operaciones_crudas"]
    field_values = lines.unpivot(
        ["id_linea", "origen"], SALE_FIELDS, "field_name", "value"
    )
    counts_by_office = field_values.groupBy(
        "field_name", shape("value").alias("shape"), "origen"
    ).agg(F.count("*").alias("n_lines"), F.min("id_linea").alias("first_line"))
    return counts_by_office.groupBy("field_name", "shape").agg(
        F.sum("n_lines").alias("n_lines"),
        F.count("*").alias("n_offices"),
        F.min("first_line").alias("first_line"),
    )


def reject_rates_by_office(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly reject rates per office, counting a line under every rule it violates."""
    tables = Warehouse(spark, source)
    lines = with_known_place_flags(
        cast_sales(tables["operaciones_crudas"]), tables.dimensions
    )
    conditions = {
        **REJECT_RULES,
        "rejected": " OR ".join(f"({rule})" for rule in REJECT_RULES.values()),
    }
    reject_counts = lines.groupBy("origen", month_start("recibido_en")).agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(F.expr(condition)).alias(f"n_{name}")
            for name, condition in conditions.items()
        ),
    )
    return reject_counts.withColumn("reject_rate", safe_divide("n_rejected", "n_lines"))


def reporting_delay(
    spark: SparkSession, source: Source, *, grace_days: int = 3
) -> DataFrame:
    """Summarize each office's reporting delay in days, to decide when a month can be closed."""
    lines = Warehouse(spark, source)["operaciones_crudas"]
    delay_days = F.date_diff(F.to_date("recibido_en"), parse_date("fecha"))
    delays = lines.select("origen", delay_days.alias("delay"))
    extra_aggs = [
        total(F.when(F.col("delay") > grace_days, F.col("frequency"))).alias("n_late"),
        total(F.when(F.col("delay") < 0, F.col("frequency"))).alias("n_future"),
    ]
    percentiles = {"median_delay": 50, "p95_delay": 95}
    summary = exact_percentiles(delays, "origen", "delay", percentiles, extra_aggs)
    return summary.withColumnRenamed("n_rows", "n_lines")


def reconcile_feed_with_store(spark: SparkSession, source: Source) -> DataFrame:
    """Classify feed records as new, unchanged or changed against stored sales before loading."""
    tables = Warehouse(spark, source)
    lines = materialize(cast_sales(tables["operaciones_crudas"]).select(SALE_FIELDS))
    feed_sales = lines.dropna(subset="id_registro").withColumn("fed", F.lit(True))
    stored_sales = semi_join_ids(tables.sales, feed_sales, "id_registro").withColumns(
        {"estado": clean_whitespace("estado"), "fed": F.lit(False)}
    )
    versions = (
        feed_sales.unionByName(stored_sales)
        .groupBy(SALE_FIELDS)
        .agg(F.bool_or("fed").alias("fed"), F.bool_or(~F.col("fed")).alias("stored"))
    )
    version_counts = versions.groupBy("id_registro").agg(
        F.count_if("fed").alias("n_feed_versions"),
        F.count_if("stored").alias("n_stored_versions"),
        F.count_if(F.expr("fed AND stored")).alias("n_shared_versions"),
    )
    change_status = (
        F.when(F.col("n_stored_versions") == 0, "new")
        .when(F.col("n_shared_versions") == F.col("n_feed_versions"), "same")
        .otherwise("changed")
    )
    return version_counts.filter("n_feed_versions > 0").withColumn(
        "verdict", change_status
    )


def recover_municipality_codes(
    spark: SparkSession, source: Source, *, max_edits: int = 2
) -> DataFrame:
    """Recover municipality codes by fuzzy matching lines that have a name instead of a code.

    The closest names are the candidates, with preference for those in the line's department. A code
    is assigned only when exactly one candidate remains.
    """
    tables = Warehouse(spark, source)
    return match_municipalities_by_name(
        tables["operaciones_crudas"], tables["municipios"], max_edits
    )


def flag_possibly_stored_records(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Flag raw lines whose record may already be stored; unflagged lines are definitely new.

    A Bloom filter of the stored ids is written to ``ids_almacenados``, at under two bytes per id.
    Later loads can pass it to `flag_possibly_stored_lines` without scanning the sales table.
    """
    tables = Warehouse(spark, source)
    bloom_filter = Output(spark, out_dir).write(
        "ids_almacenados", build_filter(tables.sales, "id_registro")
    )
    return flag_possibly_stored_lines(tables["operaciones_crudas"], bloom_filter)


def flag_possibly_stored_lines(lines: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return lines with a parseable record id, adding ``maybe_stored`` from the Bloom filter."""
    record_ids = lines.select(
        "id_linea", parse_integer("id_registro").alias("id_registro")
    ).dropna()
    return probe_filter(record_ids, bloom_filter, "id_registro", "maybe_stored")
