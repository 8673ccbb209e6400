"""Join the raw line and change log streams, allowing unbounded lateness on either side."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.calendar import seconds_between, time_bucket
from burbuja.functions.parsing import parse_integer
from burbuja.operators.groups import union_all
from burbuja.operators.joins import lookup_join
from burbuja.sources.landing import replay_as_stream
from burbuja.sources.records import FILE, sort_by_id
from burbuja.sources.scratch import cached
from burbuja.sources.table import Marks
from burbuja.sources.warehouse import Output, Source, Warehouse
from burbuja.streaming.runner import AVAILABLE_NOW, Trigger, run_stream


def stream_quick_corrections(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    n_batches: int = 3,
) -> DataFrame:
    """Match incoming lines with the updates and deletes logged for them within three days."""
    tables = Warehouse(spark, source)
    output = Output(spark, out_dir)
    lines = replay_as_stream(tables, output, "operaciones_crudas", n_batches)
    changes = replay_as_stream(tables, output, "operaciones_cambios", n_batches)
    return run_corrections_stream(lines, changes, output)


def run_corrections_stream(
    lines: DataFrame,
    changes: DataFrame,
    output: Output,
    trigger: Trigger = AVAILABLE_NOW,
    *,
    within_hours: int = 72,
) -> DataFrame:
    """Append a line and its quick correction to ``correcciones_rapidas`` once both have arrived.

    With unbounded lateness, a stream-stream join could never evict state, and a frequently resent
    record would skew one partition. Instead, a few columns from both sides are stored in
    ``eventos_vistos``, and each micro-batch is joined with the stored events for its record ids.
    """
    matches_table = output.table("correcciones_rapidas")
    state_table = output.records("eventos_vistos")
    record_id = parse_integer("id_registro").alias("id_registro")
    corrections = changes.filter("accion IN ('U', 'D')")
    events = union_all(
        [
            lines.select(record_id, "id_linea", "origen", "recibido_en"),
            corrections.select("id_registro", "id_cambio", "accion", "cambiado_en"),
        ]
    )

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        with cached(batch_df.dropna(subset="id_registro")) as new_events:
            past_events = (
                state_table.find(new_events)
                .drop(FILE)
                .withColumn("is_new", F.lit(False))
            )
            all_events = new_events.withColumn("is_new", F.lit(True)).unionByName(
                past_events
            )
            # Commit matches before state, so a replayed batch never treats its own events as old.
            matches_table.append(_new_matches(all_events, within_hours), marks)
            state_table.append(sort_by_id(new_events), marks)

    run_stream(events, process_batch, output, "corrections", trigger=trigger)
    return matches_table.read()


def _new_matches(events: DataFrame, within_hours: int) -> DataFrame:
    """Return the matches in which the line or the change is new in this batch.

    The join key includes a time bucket, so a change is compared only with lines in the same or
    previous bucket, rather than with every line for its record.
    """
    received_at = F.col("recibido_en")
    changed_at = F.col("cambiado_en")
    line_bucket, change_bucket = (
        time_bucket(ts, within_hours * 3600) for ts in (received_at, changed_at)
    )
    lines = events.dropna(subset="id_linea").select(
        "id_registro",
        line_bucket.alias("slot"),
        "id_linea",
        "origen",
        received_at,
        "is_new",
    )
    # Deduplicate changes; a redelivered change does not count as new.
    changes = (
        events.dropna(subset="id_cambio")
        .groupBy("id_registro", "id_cambio", "accion", changed_at)
        .agg(F.bool_and("is_new").alias("is_new_change"))
        .withColumn("slot", F.explode(F.array(change_bucket - 1, change_bucket)))
    )
    in_window = changed_at.between(
        received_at, received_at + F.make_dt_interval(hours=F.lit(within_hours))
    )
    pairs = lookup_join(lines, changes, ["id_registro", "slot"]).filter(
        "is_new OR is_new_change"
    )
    delay = seconds_between(received_at, changed_at).alias("delay_seconds")
    columns = ["id_linea", "id_cambio", "id_registro", "origen", "accion", delay]
    return pairs.filter(in_window).select(columns)
