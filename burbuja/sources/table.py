"""Versioned Parquet tables with atomic commits, so an interrupted job can be rerun safely."""

from collections.abc import Callable, Iterable, Mapping
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from burbuja.schemas import ddl
from burbuja.session import empty_dataframe
from burbuja.sources.files import (
    Journal,
    hadoop_path,
    list_paths,
    escape_glob,
    qualified_path,
    unique_name,
)

Marks = Mapping[str, int]
# A SQL expression that computes a row's partition value.
Layout = str
# Maps each partition value to the folders or individual files that hold its rows.
Folders = dict[str, list[str]]

# Maximum rows per file, unless overridden by ``spark.sql.files.maxRecordsPerFile``.
ROWS_PER_FILE = 8_000_000
MAX_SMALL_WRITES = 16

_PART = "part"
_UNPARTITIONED = "all"
_SMALL_WRITE_BYTES = 2**27
# Maximum write tasks per partition, until it is large enough for Spark to split it further.
_WRITERS_PER_PART = 16


def by_month(column: str) -> Layout:
    """Partition by calendar month, with a separate partition for null dates."""
    return f"coalesce(string(trunc({column}, 'month')), 'undated')"


def partition_by_year(column: str) -> Layout:
    """Partition by year, with a separate partition for null dates."""
    return f"coalesce(string(year({column})), 'undated')"


def partition_by_hash(expression: str, n_partitions: int) -> Layout:
    """Hash-partition on a SQL expression into at most ``n_partitions`` partitions."""
    return f"string(pmod(xxhash64({expression}), {n_partitions}))"


class Table:
    """A versioned table that writes to new folders and commits each write atomically.

    ``<path>/_versions`` holds one manifest per version, listing the folders in use. Readers use
    the latest manifest, so they never see a partial write. Files are never modified or deleted;
    `unused_folders` lists those a retention job may remove.

    A write can carry idempotency markers, ``marks``, which map each input name to a sequence
    number. They are committed with the data, so a restarted job can check what was processed.

    ``layout`` is the partition expression, fixed by the first write. It allows partitions to be
    read and replaced individually. Whenever `MAX_SMALL_WRITES` small writes accumulate, they are
    compacted into one. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | None = None,
        on_publish: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self.path = qualified_path(spark, path)
        self._versions = Journal(spark, f"{self.path}/_versions")
        self._on_publish = on_publish
        self.layout = self._versions.latest["layout"] if self.exists else layout
        if layout not in (None, self.layout):
            raise ValueError(f"{path} is laid out by {self.layout}, not by {layout}")

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._versions.number

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self.version > 0

    @property
    def parts(self) -> list[str]:
        """The partition values in the current version."""
        return sorted(self._current("folders"))

    @property
    def paths(self) -> list[str]:
        """The data folders and files in the current version."""
        return [self._path_of(name) for name in self._names()]

    @property
    def schema(self) -> StructType:
        """The current schema, which is empty before the first write."""
        return (
            StructType.fromJson(self._current("schema"))
            if self.exists
            else StructType()
        )

    @property
    def marks(self) -> Marks:
        """The last committed sequence number for each input."""
        return self._current("marks")

    def has(self, marks: Marks) -> bool:
        """Return whether every input is committed at or beyond its given sequence number."""
        return all(
            self.marks.get(name, -1) >= sequence for name, sequence in marks.items()
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return self._scan(self._names(partitions))

    def start_from(self, paths: Iterable[str], schema: StructType) -> None:
        """Commit a version that references external Parquet files without copying them."""
        self._publish(
            schema,
            {_UNPARTITIONED: [qualified_path(self.spark, path) for path in paths]},
            {},
        )

    def add_columns(self, columns: Mapping[str, str]) -> None:
        """Add missing columns without rewriting data. They are null for existing rows."""
        if missing := {
            name: dtype
            for name, dtype in columns.items()
            if name not in self.schema.names
        }:
            merged_schema = StructType(
                [*self.schema, *StructType.fromDDL(ddl(missing))]
            )
            self._publish(merged_schema, self._current("folders"), self.marks)

    def overwrite(self, df: DataFrame, marks: Marks | None = None) -> DataFrame:
        """Replace all rows and marks, then read back the result."""
        self._publish(df.schema, self._write(df), marks or {})
        return self.read()

    def append(self, df: DataFrame, marks: Marks | None = None) -> None:
        """Append rows, unless ``marks`` are already committed."""
        self.replace([], df, marks)

    def replace(
        self, partitions: Iterable[str], df: DataFrame, marks: Marks | None = None
    ) -> None:
        """Atomically drop partitions and append rows, unless ``marks`` are already committed."""
        dropped = set(partitions)
        retained = {
            k: v for k, v in self._current("folders").items() if k not in dropped
        }
        self._add_to(retained, df, marks)

    def upsert(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        marks: Marks | None = None,
    ) -> None:
        """Rewrite affected partitions by applying ``merge_fn`` to their existing and new rows."""
        if marks and self.has(marks):
            return
        partitions = self.parts_of(df) if self.exists else []
        combined_df = self.read(partitions).unionByName(df) if self.exists else df
        self.replace(partitions, merge_fn(combined_df).select(df.columns), marks)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``. The layout bounds the result size."""
        if self.layout is None:
            return self.parts
        return [
            partition
            for (partition,) in df.selectExpr(self.layout).distinct().collect()
        ]

    def compact(self) -> None:
        """Compact each partition that spans multiple folders into a single folder."""
        fragmented = [
            partition
            for partition, names in self._current("folders").items()
            if len(names) > 1
        ]
        if fragmented:
            self.replace(fragmented, self.read(fragmented))

    def unused_folders(self) -> list[str]:
        """List unreferenced paths from old versions and uncommitted writes, even in-flight ones."""
        active_paths = set(self.paths)
        ancestors = {
            path.rsplit("/", depth)[0] for path in active_paths for depth in (1, 2)
        }
        unused, to_visit = [], [self.path]
        while to_visit:
            for path in list_paths(self.spark, to_visit.pop()).values():
                if path not in active_paths:
                    (to_visit if path in ancestors else unused).append(path)
        return unused

    def _current(self, field: str) -> dict:
        return self._versions.latest[field] if self.exists else {}

    def _names(self, partitions: Iterable[str] | None = None) -> list[str]:
        folders = self._current("folders")
        return [
            n
            for p in (folders if partitions is None else partitions)
            for n in folders.get(p, [])
        ]

    def _path_of(self, name: str) -> str:
        return name if urlparse(name).scheme else f"{self.path}/{name}"

    def _scan(
        self, names: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        paths = [escape_glob(self._path_of(name)) for name in sorted(names)]
        if not paths:
            return empty_dataframe(self.spark, schema or self.schema)
        return self.spark.read.schema(schema or self.schema).parquet(*paths)

    def _add_to(
        self,
        retained: Folders,
        df: DataFrame,
        marks: Marks | None,
        copied_dfs: Iterable[DataFrame] = (),
    ) -> None:
        if marks and self.has(marks):
            return
        schema = self._schema_with(df) if self.exists else df.schema
        folders = {partition: names for partition, names in retained.items() if names}
        for partition, new_folders in self._write(df, *copied_dfs).items():
            folders[partition] = folders.get(partition, []) + new_folders
        self._publish(schema, folders, {**self.marks, **(marks or {})})
        self._merge_small_writes()

    def _merge_small_writes(self) -> None:
        def is_small(write_dir: str) -> bool:
            file_system, location = hadoop_path(self.spark, self._path_of(write_dir))
            return (
                file_system.getContentSummary(location).getLength() < _SMALL_WRITE_BYTES
            )

        write_dirs = {
            name.partition("/")[0]
            for name in self._names()
            if not urlparse(name).scheme
        }
        latest = sorted(write_dirs, key=lambda name: int(name[1:].partition("_")[0]))[
            -MAX_SMALL_WRITES:
        ]
        if len(write_dirs) > MAX_SMALL_WRITES and all(map(is_small, latest)):
            to_compact = {
                name for name in self._names() if name.partition("/")[0] in latest
            }
            folders = self._current("folders").items()
            retained = {
                p: [name for name in names if name not in to_compact]
                for p, names in folders
            }
            self._add_to(retained, self._gathered(self._scan(to_compact)), None)

    def _schema_with(self, df: DataFrame) -> StructType:
        """Validate the schema of ``df`` and return the table schema to commit with it."""
        require_columns(df, self.read([]).dtypes, self.path)
        return self.schema

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows read from many small files so they are written to fewer files."""
        return df.hint("rebalance")

    def _details(self, folders: Folders) -> dict:
        """Return additional metadata to store in the version manifest."""
        return {}

    def _write(self, *dfs: DataFrame, split_files: bool = True) -> Folders:
        name = unique_name(f"v{self.version + 1}")
        target = f"{self.path}/{name}"
        max_records = int(self.spark.conf.get("spark.sql.files.maxRecordsPerFile"))
        options = {
            "maxRecordsPerFile": (max_records or ROWS_PER_FILE) if split_files else 0
        }
        if self.layout is None:
            for df in dfs:
                df.write.options(**options).parquet(target, "append")
            return {_UNPARTITIONED: [name]}
        # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        salt = F.spark_partition_id() % _WRITERS_PER_PART
        for df in dfs:
            salted_df = df.withColumns({_PART: F.expr(self.layout), "_salt": salt})
            rebalanced_df = salted_df.hint("rebalance", _PART, "_salt").drop("_salt")
            rebalanced_df.write.options(**options).partitionBy(_PART).parquet(
                target, "append"
            )
        subdirs = list_paths(self.spark, target)
        return {
            subdir.removeprefix(f"{_PART}="): [f"{name}/{subdir}"] for subdir in subdirs
        }

    def _publish(self, schema: StructType, folders: Folders, marks: Marks) -> None:
        definition = {"schema": schema.toNullable().jsonValue(), "layout": self.layout}
        contents = {"folders": folders, "marks": dict(marks), **self._details(folders)}
        self._versions.add(definition | contents)
        if self._on_publish:
            self._on_publish(self)


def require_columns(
    df: DataFrame, expected: Iterable[tuple[str, str]], table: str
) -> None:
    """Raise ``ValueError`` if the column names, order or types differ from ``expected``."""
    expected = list(expected)
    if df.dtypes != expected:
        raise ValueError(
            f"{table} has the columns {expected}, but the rows have {df.dtypes}"
        )


def require_mode(mode: str) -> None:
    """Raise ``ValueError`` unless the write mode is ``append`` or ``overwrite``."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"the mode must be 'append' or 'overwrite', not {mode!r}")
