"""Adaptive query execution (AQE) tuning that keeps tasks small as a job's input grows."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from burbuja.operators.joins import estimated_bytes, get_shuffle_partitions

_SHUFFLED_BYTES_PER_TASK = 2**25
_STORED_BYTES_PER_TASK = 2**22
_MAX_TASKS = 2**13


def fits_one_task(table: DataFrame) -> bool:
    """Return whether a stored table fits within the per-task size used by `small_tasks`."""
    return estimated_bytes(table) <= _STORED_BYTES_PER_TASK


@contextmanager
def small_tasks(table: DataFrame) -> Iterator[None]:
    """Temporarily tune shuffle partitioning for the size of a stored ``table``.

    The partition count scales with the table, and joins split every large partition. By default,
    Spark only splits those over 256 MB and five times the median. Options already set on the
    session are not overridden.
    """
    conf = table.sparkSession.conf
    n_tasks = min(estimated_bytes(table) // _STORED_BYTES_PER_TASK, _MAX_TASKS)
    aqe_options = {
        "advisoryPartitionSizeInBytes": _SHUFFLED_BYTES_PER_TASK,
        "skewJoin.skewedPartitionThresholdInBytes": _SHUFFLED_BYTES_PER_TASK,
        "skewJoin.skewedPartitionFactor": 0,
    }
    # Spark estimates the maximum possible size for DataFrames that are not backed by files.
    if n_tasks > get_shuffle_partitions(table) and table.inputFiles():
        aqe_options["coalescePartitions.initialPartitionNum"] = n_tasks
    settings = {
        f"spark.sql.adaptive.{name}": str(value) for name, value in aqe_options.items()
    }
    added_keys = [name for name in settings if conf.get(name, None) is None]
    for name in added_keys:
        conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in added_keys:
            conf.unset(name)
