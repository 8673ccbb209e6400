"""Replay of archived feeds in their original form: files, batch deliveries and streams.

The loaders read from landing folders. These functions populate a landing folder row for row from
the feed's archive table, so that historical data follows the same ingestion path as new data.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burbuja.operators.joins import estimated_bytes
from burbuja.schemas import TABLES, ddl
from burbuja.sources.csv_files import (
    ENCODINGS,
    SEPARATORS,
    lossless_csv_writer,
    read_exact_csv,
)
from burbuja.sources.files import (
    Journal,
    get_file_stats,
    list_paths,
    escape_glob,
    unique_name,
)
from burbuja.sources.warehouse import Output, Warehouse

DIALECTS = [(encoding, separator) for encoding in ENCODINGS for separator in SEPARATORS]
MAX_BATCH_BYTES = 2**36

# Readers strip one CR before the LF, so writing CRLF preserves a trailing CR in the data.
_LINE_END = "\r\n"
_LINES_PER_PART = 50_000
_BYTE_ORDER_MARK = "\ufeff"


def round_trip_geography_csv(tables: Warehouse, output: Output) -> DataFrame:
    """Write ``geografia`` as CSV and read its five fields back as strings."""
    folder = _new_batch_folder(output, "geografia")
    lossless_csv_writer(tables["geografia"]).save(folder)
    return read_exact_csv(output.spark, folder, TABLES["geografia"])


def land_geography_files(
    tables: Warehouse, output: Output
) -> dict[tuple[str, str], list[str]]:
    """Restore the ``geografia_archivos`` files and return their paths by encoding and separator.

    Files with an unsupported encoding or separator are skipped.
    """
    folder = _new_batch_folder(output, "geografia_archivos")
    dialect_ids = [
        F.when(
            (F.col("codificacion") == encoding) & (F.col("separador") == separator),
            dialect_id,
        )
        for dialect_id, (encoding, separator) in enumerate(DIALECTS)
    ]
    # Casting binary to string and writing it as text preserves the original bytes.
    files = tables["geografia_archivos"].select(
        F.coalesce(*dialect_ids).alias("dialect"),
        "archivo",
        F.col("contenido").cast("string"),
    )
    files.dropna().write.partitionBy("dialect", "archivo").text(
        folder, lineSep=_LINE_END
    )
    return {
        dialect: list(
            list_paths(output.spark, f"{folder}/dialect={dialect_id}").values()
        )
        for dialect_id, dialect in enumerate(DIALECTS)
    }


def land_sales_files(tables: Warehouse, output: Output) -> str:
    """Restore the ``operaciones_csv`` exports to a folder, splitting large ones into part files.

    If the archive's files are unchanged since the last run, that run's folder is reused.
    """
    feed = "operaciones_csv"
    journal = _landing_journal(output, feed)
    file_stats = _get_feed_file_stats(tables, feed)
    if file_stats and journal.latest and journal.latest["files"] == file_stats:
        return f"{_landing_root(output, feed)}/{journal.latest['lot']}"
    folder = _new_batch_folder(output, feed)
    lines = tables[feed].selectExpr("*", f"id_renglon div {_LINES_PER_PART} AS part")
    rebalanced = lines.hint("rebalance", "archivo", "part")
    sorted_lines = rebalanced.sortWithinPartitions("archivo", "id_renglon")
    # Readers strip a BOM at the start of a file, so add a blank line before lines starting with one.
    bom_guard = F.when(
        F.col("texto").startswith(_BYTE_ORDER_MARK), _LINE_END
    ).otherwise("")
    output_lines = sorted_lines.select("archivo", F.concat(bom_guard, "texto"))
    output_lines.write.partitionBy("archivo").text(folder, lineSep=_LINE_END)
    journal.add({"lot": folder.rpartition("/")[2], "files": file_stats})
    return folder


def land_deliveries(
    tables: Warehouse, output: Output, feed: str, n_deliveries: int
) -> dict[str, str]:
    """Hash-partition a table's rows into deliveries and return all delivery paths by name.

    Landing is incremental: rows landed by an earlier run are skipped. A restarted job therefore
    sees the same deliveries, and rows added to the table arrive as new deliveries.

    A journal tracks the source files already landed, so only new files are read. It falls back to
    a row-level diff if a landed file was modified or deleted, if a run stopped before committing
    its journal entry, or if the table was supplied as a DataFrame.
    """
    spark = output.spark
    root = _landing_root(output, feed)
    journal = _landing_journal(output, feed)
    file_stats = _get_feed_file_stats(tables, feed)
    landed = journal.latest or {"lots": [], "files": {}}
    batches = list(list_paths(spark, root))
    df = tables[feed]
    files_unchanged = all(
        file_stats.get(path) == stats for path, stats in landed["files"].items()
    )
    if file_stats and files_unchanged and landed["lots"] == batches:
        new_paths = [
            escape_glob(path) for path in file_stats if path not in landed["files"]
        ]
        df = spark.read.schema(df.schema).parquet(*new_paths) if new_paths else None
    elif batches:
        df = df.exceptAll(_read_landed_rows(output, feed))
    if df is not None:
        bucketed = df.withColumn(
            "delivery", F.pmod(F.xxhash64(*df.columns), F.lit(n_deliveries))
        )
        bucketed.write.partitionBy("delivery").parquet(_new_batch_folder(output, feed))
        journal.add({"lots": list(list_paths(spark, root)), "files": file_stats})
    return {
        f"{batch}/{name}": path
        for batch, folder in list_paths(spark, root).items()
        for name, path in list_paths(spark, folder).items()
    }


def replay_as_stream(
    tables: Warehouse, output: Output, feed: str, n_batches: int
) -> DataFrame:
    """Stream a table in about ``n_batches`` micro-batches, or more to respect `MAX_BATCH_BYTES`."""
    land_deliveries(tables, output, feed, n_batches)
    # Files are not split across batches, so without headroom the last one would often not fit.
    batch_bytes = math.ceil(
        1.1 * estimated_bytes(_read_landed_rows(output, feed)) / n_batches
    )
    return (
        output.spark.readStream.schema(ddl(TABLES[feed]))
        .option("maxBytesPerTrigger", min(max(batch_bytes, 1), MAX_BATCH_BYTES))
        .parquet(_landing_root(output, feed), recursiveFileLookup=True)
    )


def _landing_journal(output: Output, feed: str) -> Journal:
    return Journal(output.spark, output.path(f"_landed/{feed}"))


def _get_feed_file_stats(tables: Warehouse, feed: str) -> dict[str, list[int]]:
    """Return the feed's file stats, or ``{}`` if partition columns prevent per-file reads."""
    file_stats = get_file_stats(tables[feed]) if tables.paths(feed) else {}
    is_partitioned = any(
        f"/{column}=" in path for path in file_stats for column in TABLES[feed]
    )
    return {} if is_partitioned else file_stats


def _read_landed_rows(output: Output, feed: str) -> DataFrame:
    reader = output.spark.read.schema(ddl(TABLES[feed]))
    return reader.parquet(_landing_root(output, feed), recursiveFileLookup=True)


def _landing_root(output: Output, feed: str) -> str:
    return output.path(f"_landing/{feed}")


def _new_batch_folder(output: Output, feed: str) -> str:
    return f"{_landing_root(output, feed)}/{unique_name('lot')}"
