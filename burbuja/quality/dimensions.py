"""Data quality checks for the dimension tables and the geography file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.measures import null_to_zero
from burbuja.functions.text import normalize_name
from burbuja.operators.graph import connected_components
from burbuja.operators.groups import union_all
from burbuja.operators.joins import lookup_join
from burbuja.operators.matching import one_edit_links
from burbuja.rules.geography import find_conflicts
from burbuja.schemas import DIMENSION_KEYS
from burbuja.sources.warehouse import Source, Warehouse


def dimension_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return missing, conflicting, duplicate and unused dimension keys with their sales counts."""
    tables = Warehouse(spark, source)
    return union_all(
        key_issues(tables[name], tables.sales, key).select(
            F.lit(name).alias("relation_name"), "*"
        )
        for name, key in DIMENSION_KEYS.items()
    )


def key_issues(dimension: DataFrame, sales: DataFrame, key: str) -> DataFrame:
    """Return a dimension's primary and foreign key violations, and its keys with no sales."""
    versions = dimension.groupBy(dimension.columns).count()
    dimension_counts = versions.groupBy(key).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_versions")
    )
    sales_counts = sales.groupBy(key).agg(F.count("*").alias("n_sales"))
    issue = (
        F.when(F.isnull("n_rows"), "missing")
        .when(F.col("n_versions") > 1, "conflicting")
        .when(F.col("n_rows") > 1, "repeated")
        .when(F.isnull("n_sales"), "unused")
    )
    audited_keys = dimension_counts.join(sales_counts, key, "full").select(
        F.col(key).alias("id"),
        issue.alias("issue"),
        null_to_zero("n_rows").alias("n_dimension_rows"),
        null_to_zero("n_sales").alias("n_sales"),
    )
    return audited_keys.dropna()


def geography_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the codes in the geography file with conflicting names, parents or regions."""
    return find_conflicts(Warehouse(spark, source)["geografia"])


def duplicate_product_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group likely duplicate products, using each group's smallest product id as its group id.

    Two products match if they have the same price and their names are within an edit distance of
    one, ignoring case, accents and whitespace. Groups are the connected components of the matches.
    """
    products = Warehouse(spark, source)["productos"].filter(F.isnotnull("id_producto"))
    candidates = products.select(
        F.col("id_producto").alias("id"),
        F.col("precio").alias("block"),
        normalize_name("nombre").alias("text"),
    )
    edges = one_edit_links(candidates.filter("block IS NOT NULL AND text != ''"))
    components = connected_components(edges).toDF("id_producto", "group_id")
    duplicate_counts = components.groupBy("group_id").agg(
        F.count("*").alias("n_others")
    )

    product_ids = (
        products.select("id_producto")
        .distinct()
        .join(components, "id_producto", "left")
    )
    product_groups = product_ids.withColumn(
        "group_id", F.coalesce("group_id", "id_producto")
    )
    return lookup_join(product_groups, duplicate_counts, "group_id", "left").select(
        "id_producto", "group_id", (null_to_zero("n_others") + 1).alias("group_size")
    )
