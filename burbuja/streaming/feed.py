"""Streaming jobs that monitor the raw feed.

Each ``run_*_stream`` function accepts any stream with the expected schema, and each ``stream_*``
job runs it on a replay of the stored table. Late lines must always count, so no watermark is set.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burbuja.functions.calendar import time_bucket
from burbuja.functions.measures import sum_columns
from burbuja.operators.groups import latest
from burbuja.rules.cleansing import cast_sales
from burbuja.schemas import SALE_FIELDS
from burbuja.sources.landing import replay_as_stream
from burbuja.sources.scratch import cached
from burbuja.sources.table import Marks, partition_by_hash, partition_by_year
from burbuja.sources.warehouse import Output, Source, Warehouse
from burbuja.streaming.runner import AVAILABLE_NOW, Trigger, run_stream


def stream_feed_health(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    n_batches: int = 3,
) -> DataFrame:
    """Monitor the malformed line rate over a 24-hour sliding window, alerting above 10%."""
    tables = Warehouse(spark, source)
    output = Output(spark, out_dir)
    lines = replay_as_stream(tables, output, "operaciones_crudas", n_batches)
    return run_feed_health_stream(lines, output)


def run_feed_health_stream(
    lines: DataFrame,
    output: Output,
    trigger: Trigger = AVAILABLE_NOW,
    *,
    alert_percent: int = 10,
) -> DataFrame:
    """Upsert one row into ``salud_entradas`` per 24-hour window, sliding every six hours.

    A line is malformed if an id, the date or the quantity fails to parse. The streaming state
    holds two counts per window, with four windows per day.
    """
    health_table = output.table("salud_entradas", partition_by_year("window_start"))
    is_malformed = " OR ".join(
        f"{name} IS NULL" for name in SALE_FIELDS if name != "estado"
    )
    counts = (
        cast_sales(lines)
        .selectExpr("recibido_en", f"{is_malformed} AS unreadable")
        .groupBy(F.window("recibido_en", "24 hours", "6 hours"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if("unreadable").alias("n_unreadable"),
        )
    )
    windows = counts.selectExpr(
        "window.start AS window_start",
        "n_lines",
        "n_unreadable",
        f"n_unreadable * 100 > n_lines * {alert_percent} AS alert",
    )

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        with cached(batch_df) as updates:
            # Force evaluation so the state store advances, even if the batch is already committed.
            updates.count()
            health_table.upsert(
                updates, lambda df: latest(df, "window_start", "n_lines"), marks
            )

    run_stream(
        windows, process_batch, output, "health", output_mode="update", trigger=trigger
    )
    return health_table.read()


def stream_upload_sessions(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    n_batches: int = 3,
) -> DataFrame:
    """Group each office's lines into upload sessions with a 30-minute inactivity gap."""
    tables = Warehouse(spark, source)
    output = Output(spark, out_dir)
    lines = replay_as_stream(tables, output, "operaciones_crudas", n_batches)
    return run_sessions_stream(lines, output)


def run_sessions_stream(
    lines: DataFrame,
    output: Output,
    trigger: Trigger = AVAILABLE_NOW,
    *,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize incoming lines into ``sesiones_carga``. Late lines may merge two sessions.

    Lines in the same ``gap_minutes`` time bucket always share a session, so they are pre-aggregated
    before the shuffle. This leaves at most one row per office and bucket, regardless of volume.
    """
    sessions_table = output.table("sesiones_carga", partition_by_hash("origen", 8))
    bucket = time_bucket("recibido_en", 60 * gap_minutes).alias("slot")

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        spans = batch_df.groupBy("origen", bucket).agg(
            F.min("recibido_en").alias("session_start"),
            F.max("recibido_en").alias("session_end"),
            F.count("*").alias("n_lines"),
        )
        sessions_table.upsert(
            spans.drop("slot"), lambda df: merge_spans(df, gap_minutes), marks
        )

    run_stream(
        lines.select("origen", "recibido_en"),
        process_batch,
        output,
        "sessions",
        trigger=trigger,
    )
    return sessions_table.read()


def merge_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each office's time intervals that overlap or are at most ``gap_minutes`` apart."""
    window = Window.partitionBy("origen").orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = F.col("session_start") - max_prev_end > F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    numbered = spans.withColumn("opens", is_start).withColumn(
        "n", F.count_if("opens").over(window)
    )
    merged = numbered.groupBy("origen", "n").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *sum_columns("n_lines"),
    )
    return merged.drop("n")
