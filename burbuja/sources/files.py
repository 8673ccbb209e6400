"""File utilities and a JSON journal for any file system accessible to the Spark session."""

import bisect
import json
import re
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, location = hadoop_path(spark, path)
    return file_system.makeQualified(location).toString()


def list_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """List a folder's paths, keyed and sorted by name, excluding those Spark treats as hidden."""
    file_system, location = hadoop_path(spark, folder)
    if not file_system.exists(location):
        return {}
    names = sorted(
        status.getPath().getName() for status in file_system.listStatus(location)
    )
    return {
        name: f"{folder}/{name}" for name in names if not name.startswith(("_", "."))
    }


def get_file_stats(df: DataFrame) -> dict[str, list[int]]:
    """Return the size and modification time of each input file of ``df``, keyed by path."""
    file_stats = {}
    for path in map(unquote, df.inputFiles()):
        file_system, location = hadoop_path(df.sparkSession, path)
        status = file_system.getFileStatus(location)
        file_stats[path] = [status.getLen(), status.getModificationTime()]
    return file_stats


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a file, overwriting any existing contents."""
    file_system, location = hadoop_path(spark, path)
    stream = file_system.create(location)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def file_row_index(df: DataFrame) -> Column:
    """Return each row's index in its Parquet file, or zero if not read directly from Parquet."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return F.lit(0)
    has_index = "row_index" in df.select(metadata).schema[0].dataType.names
    return metadata["row_index"] if has_index else F.lit(0)


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid for both folders and SQL tables."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


class Journal:
    """An append-only log of numbered JSON records in a folder, each committed atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder
        self.number = self._count()
        self.latest = self._read(self.number) if self.number else None

    def add(self, record: dict) -> None:
        """Append a record, failing if another writer has appended since this journal was opened."""
        file_system, temp_path = hadoop_path(
            self._spark, f"{self.folder}/{unique_name('_draft')}"
        )
        _, final_path = self._location(self.number + 1)
        write_text(self._spark, temp_path.toString(), json.dumps(record))
        if file_system.exists(final_path) or not file_system.rename(
            temp_path, final_path
        ):
            raise RuntimeError(f"another run is writing to {self.folder}")
        self.number += 1
        self.latest = record

    def _location(self, number: int):
        return hadoop_path(self._spark, f"{self.folder}/{number:010d}.json")

    def _count(self) -> int:
        """Count records by binary search; their numbers are contiguous, so no listing is needed."""

        def is_missing(number: int) -> bool:
            file_system, location = self._location(number)
            return not file_system.exists(location)

        upper = 1
        while not is_missing(upper):
            upper *= 2
        return (
            bisect.bisect_left(range(upper), True, upper // 2 + 1, key=is_missing) - 1
        )

    def _read(self, number: int) -> dict:
        file_system, location = self._location(number)
        stream = file_system.open(location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
