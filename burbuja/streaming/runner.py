"""Run streaming queries that checkpoint to the job's output folder and keep state in tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from burbuja.session import empty_dataframe
from burbuja.sources.table import Marks
from burbuja.sources.warehouse import Output

Trigger = Mapping[str, str | bool]

# Process all available data, then stop. Use ``{"processingTime": "1 minute"}`` to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Marks], None],
    output: Output,
    name: str,
    *,
    output_mode: str = "append",
    trigger: Trigger = AVAILABLE_NOW,
) -> None:
    """Call ``process_batch`` with each micro-batch and its marks until the query terminates.

    On restart, Spark replays the unfinished batch with the same batch id. Table writes that pass
    the marks are idempotent, which gives exactly-once semantics. If the query reports no input
    rows, an empty batch is processed to ensure that the output tables exist.
    """
    spark = output.spark
    writer = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(df, {name: batch_id + 1})
        )
        .outputMode(output_mode)
        .option("checkpointLocation", output.path(f"_checkpoints/{name}"))
        .trigger(**trigger)
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not any(progress.numInputRows for progress in query.recentProgress):
        process_batch(empty_dataframe(spark, stream.schema), {name: 0})
