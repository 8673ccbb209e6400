"""Helpers for reading corpus tables and adding operator results as columns."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from burbuja.operators.joins import estimated_bytes, lookup_join, unique_column_name

_MIN_BYTES_PER_TASK = 2**19
_SMALL_TABLE_BYTES = 2**28


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a directory.

    Text processing is expensive per byte, so a small table with fewer files than cores is
    repartitioned to increase parallelism. Other tables keep their original partitioning.
    """
    df = spark.read.parquet(f"{directory}/{name}.parquet")
    n_bytes = estimated_bytes(df)
    n_tasks = min(spark.sparkContext.defaultParallelism, n_bytes // _MIN_BYTES_PER_TASK)
    needs_repartition = n_bytes < _SMALL_TABLE_BYTES and len(df.inputFiles()) < n_tasks
    return df.repartition(n_tasks) if needs_repartition else df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from local rows that has size statistics and needs no Python task."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with null replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a composite key from the document id and a hash of the text.

    It distinguishes documents even if ids are null or duplicated. Keys sort by id, nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnumbered"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def optimization_barrier(value: Column) -> Column:
    """Prevent the optimizer from inlining a column into downstream filters and projections."""
    return F.explode(F.array(value))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once per row."""
    tmp_col = unique_column_name("_fields", df)
    struct_df = df.select("*", optimization_barrier(struct).alias(tmp_col))
    names = struct_df.schema[tmp_col].dataType.names
    return struct_df.withColumns({name: F.col(tmp_col)[name] for name in names}).drop(
        tmp_col
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join documents to ``findings``, which must have at most one row per ``document`` key.

    Returns the joined DataFrame and the name of the added column, which holds a struct of findings
    or null for unmatched documents.
    """
    join_key = unique_column_name("_document", docs)
    findings_col = unique_column_name("_found", docs)
    value_cols = [name for name in findings.columns if name != "document"]
    lookup = findings.select(
        F.col("document").alias(join_key), F.struct(*value_cols).alias(findings_col)
    )
    joined = lookup_join(
        docs.withColumn(join_key, document_key()), lookup, join_key, "left"
    )
    return joined.drop(join_key), findings_col
