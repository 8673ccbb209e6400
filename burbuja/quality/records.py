"""Data quality checks for the stored sales records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.calendar import month_start
from burbuja.functions.measures import null_to_zero, total
from burbuja.operators.gaps import find_missing_ranges
from burbuja.operators.groups import top_per_group, union_all
from burbuja.operators.joins import lookup_join, with_size_stats, null_safe_join
from burbuja.schemas import SALE_FIELDS
from burbuja.sources.warehouse import Source, Warehouse


def conflicting_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the record ids with conflicting versions, and the fields that differ."""
    sales = Warehouse(spark, source).sales.filter(F.isnotnull("id_registro"))
    duplicate_ids = with_size_stats(
        sales.groupBy("id_registro").count().filter("count > 1").drop("count")
    )
    versions = (
        lookup_join(sales, duplicate_ids, "id_registro", "left_semi")
        .groupBy(SALE_FIELDS)
        .count()
    )
    differing_fields = [
        F.expr(
            f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        )
        for name in SALE_FIELDS[1:]
    ]
    records = versions.groupBy("id_registro").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.concat_ws(",", *differing_fields).alias("differing_fields"),
    )
    return records.filter("n_versions > 1")


def double_entry_suspects(
    spark: SparkSession, source: Source, *, max_gap: int = 5
) -> DataFrame:
    """Find likely duplicate entries: sales that match another with an id up to ``max_gap`` lower.

    The ids of matching sales are aggregated into bitmaps: the high bits cover a bucket of 32 ids,
    the low bits the previous bucket. No sort or self-join is needed, however often a sale occurs.
    """
    if not 1 <= max_gap <= 32:
        raise ValueError("max_gap must be from 1 to 32")
    match_keys = ["id_municipio", "id_producto", "fecha", "cantidad"]
    sales = Warehouse(spark, source).sales.select("id_registro", *match_keys).dropna()
    bucketed_sales = sales.selectExpr(
        "*", f"explode(sequence(0, int((id_registro & 31) + {max_gap} > 31))) AS ahead"
    ).selectExpr(
        *match_keys,
        "shiftright(id_registro, 5) + ahead AS run",
        "shiftleft(1L, int(id_registro & 31) + 32 - 32 * ahead) AS bit",
    )
    bitmaps = bucketed_sales.groupBy(*match_keys, "run").agg(
        F.bit_or("bit").alias("bits")
    )
    set_bits = bitmaps.filter("bit_count(bits) > 1").selectExpr(
        "*", "explode(filter(sequence(32, 63), i -> getbit(bits, i) = 1)) AS place"
    )
    gap_sql = (
        f"array_min(filter(sequence(1, {max_gap}), d -> getbit(bits, place - d) = 1))"
    )
    with_gaps = set_bits.selectExpr(
        "run * 32 + (place - 32) AS id_registro", *match_keys, f"{gap_sql} AS gap"
    )
    likely_duplicates = with_gaps.filter(F.isnotnull("gap"))
    return likely_duplicates.selectExpr(
        "id_registro", *match_keys, "id_registro - gap AS earlier_id"
    )


def record_id_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return record id ranges missing from the sales table, possibly lost during loading."""
    gaps = find_missing_ranges(Warehouse(spark, source).sales, "id_registro")
    return gaps.withColumn("n_missing", F.expr("try_subtract(gap_end + 1, gap_start)"))


def profile_sales_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sales column's null count, distinct count, range and most frequent value."""
    sales = Warehouse(spark, source).sales
    return union_all(profile_column(sales, name) for name in SALE_FIELDS)


def profile_column(df: DataFrame, column_name: str) -> DataFrame:
    """Profile a column from its value counts, without reading any other column."""
    value_counts = df.groupBy(F.col(column_name).alias("value")).agg(
        F.count("*").alias("n")
    )
    non_null_count = F.when(F.isnotnull("value"), F.col("n"))
    # Pre-aggregate by frequency so that the final aggregation compares few rows.
    frequency_stats = value_counts.groupBy(non_null_count.alias("frequency")).agg(
        F.sum("n").alias("n"),
        F.count("value").alias("n_values"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    return frequency_stats.agg(
        F.lit(column_name).alias("column_name"),
        total("n").alias("n_rows"),
        total(F.when(F.isnull("frequency"), F.col("n"))).alias("n_null"),
        total("n_values").alias("n_distinct"),
        F.min("least").cast("string").alias("min_value"),
        F.max("greatest").cast("string").alias("max_value"),
        F.max_by("least", "frequency").cast("string").alias("top_value"),
        null_to_zero(F.max("frequency")).alias("top_count"),
    )


def audit_sample(
    spark: SparkSession, source: Source, *, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Sample record ids reproducibly for manual review, stratified by department and month.

    The ids with the smallest hashes are selected, so row order and duplicates have no effect.
    ``weight`` is the number of records that each sampled record represents.
    """
    stratum_keys = ["id_departamento", "month_start"]
    sales = Warehouse(spark, source).sales.filter(F.isnotnull("id_registro"))
    population = sales.select(
        "id_departamento", month_start(), "id_registro"
    ).distinct()
    sample_hash = F.xxhash64(F.lit(seed), *stratum_keys, "id_registro")
    sample = top_per_group(
        population, stratum_keys, [sample_hash, "id_registro"], per_stratum, "draw"
    ).drop("draw")
    stratum_sizes = population.groupBy(stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return null_safe_join(sample, stratum_sizes, stratum_keys).withColumn(
        "weight", weight
    )
