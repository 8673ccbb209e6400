"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from burbuja.sources.files import hadoop_path, unique_name

_APPLICATION = unique_name("burbuja")
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path under the `application_folder`."""
    return f"{application_folder(spark)}/{unique_name(prefix)}"


def application_folder(spark: SparkSession) -> str:
    """Get or create this process's scratch folder in `shared_folder`. It is deleted on exit."""
    file_system, location = hadoop_path(spark, f"{shared_folder(spark)}/{_APPLICATION}")
    if not file_system.exists(location):
        file_system.mkdirs(location)
        file_system.deleteOnExit(location)
    return file_system.makeQualified(location).toString()


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may do without one."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return folder or f"file://{tempfile.gettempdir()}"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage.

    Unlike an RDD checkpoint, the Parquet copy supports column pruning and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized] = path
    return materialized


def replace_materialized(previous: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next iteration's ``rows`` and delete any scratch copy of ``previous``."""
    materialized = materialize(rows)
    if path := _MATERIALIZED_PATHS.pop(previous, None):
        file_system, location = hadoop_path(rows.sparkSession, path)
        file_system.delete(location, True)
    return materialized


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
