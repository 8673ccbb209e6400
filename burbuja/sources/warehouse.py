"""Access to a job's input tables and output folder."""

import functools
import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from burbuja.schemas import TABLES, ddl
from burbuja.session import run_concurrently
from burbuja.sources.files import Journal, hadoop_path, qualified_path
from burbuja.sources.records import RecordTable
from burbuja.sources.scratch import scratch_path
from burbuja.sources.sql_names import update_sql_table
from burbuja.sources.table import Layout, Table, require_columns

logger = logging.getLogger(__name__)

Source = str | Mapping[str, DataFrame]


class Dimensions(NamedTuple):
    """The three dimension tables referenced by a sale's foreign keys."""

    departamentos: DataFrame
    municipios: DataFrame
    productos: DataFrame


class Warehouse:
    """A job's input tables, looked up by name and read with their declared schemas.

    ``source`` is a mapping of table names to DataFrames, or a folder. In a folder, a table is
    either ``<name>.parquet`` or a `Table` called ``<name>``, so one job can read another's
    output. Tables with data in ``override_dir`` take precedence over those in ``source``.
    """

    def __init__(
        self, spark: SparkSession, source: Source, override_dir: str | None = None
    ):
        self.spark = spark
        self._source = source
        self._own = override_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    @property
    def sales(self) -> DataFrame:
        """The sales fact table, ``operaciones``."""
        return self["operaciones"]

    @property
    def dimensions(self) -> Dimensions:
        """The department, municipality and product dimension tables."""
        return Dimensions(*(self[name] for name in Dimensions._fields))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, without enforcing the declared one."""
        if table := self.published(name):
            return table.read()
        if isinstance(self._source, Mapping):
            return self._source[name]
        if path := self._parquet_path(name):
            return self.spark.read.parquet(path)
        raise FileNotFoundError(
            f"{self._source} has neither {name}.parquet nor a table {name}"
        )

    def published(self, name: str) -> Table | None:
        """Return the committed `Table` that ``name`` resolves to, if any."""
        if self._own and (table := Table(self.spark, f"{self._own}/{name}")).parts:
            return table
        if isinstance(self._source, Mapping) or self._parquet_path(name):
            return None
        table = Table(self.spark, f"{self._source}/{name}")
        return table if table.exists else None

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet paths, or an empty list if it was passed as a DataFrame."""
        table = self.published(name)
        return table.paths if table else list(filter(None, [self._parquet_path(name)]))

    def _parquet_path(self, name: str) -> str | None:
        if isinstance(self._source, Mapping):
            return None
        path = f"{self._source}/{name}.parquet"
        file_system, location = hadoop_path(self.spark, path)
        return path if file_system.exists(location) else None

    def _open(self, name: str) -> DataFrame:
        columns = TABLES[name]
        if (path := self._parquet_path(name)) and not self.published(name):
            return self.spark.read.schema(ddl(columns)).parquet(path)
        df = self.as_stored(name).select(*columns)
        require_columns(df, columns.items(), name)
        return df


class Output:
    """The output folder for a job's tables and reports.

    If ``folder`` is omitted, a temporary folder is used until the application exits.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = qualified_path(
            spark, str(folder or scratch_path(spark, "output"))
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output folder."""
        return f"{self.folder}/{name}"

    def table(self, name: str, layout: Layout | None = None) -> Table:
        """Return a handle to an output table, which may not exist yet."""
        table_class = RecordTable if name == "operaciones" else Table
        return table_class(self.spark, self.path(name), layout, update_sql_table)

    def records(self, name: str) -> RecordTable:
        """Return an output table that supports lookups by record id."""
        return RecordTable(self.spark, self.path(name), on_publish=update_sql_table)

    def sales(self) -> RecordTable:
        """Return the ``operaciones`` table shared by all jobs that load or correct sales."""
        return self.records("operaciones")

    def before(self, source: Source) -> Warehouse:
        """Return a `Warehouse` that reads from this folder and falls back to ``source``."""
        return Warehouse(self.spark, source, self.folder)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read back the result."""
        return self.table(name).overwrite(df)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Call `write` concurrently for several independent tables."""
        writes = [
            functools.partial(self.write, name, df) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def working_copy(
        self, tables: Warehouse, name: str, layout: Layout | None = None
    ) -> Table:
        """Return a writable copy of an input table, initializing it on first use.

        If the output table already exists, it is reused with its existing partitioning.
        """
        table = self.table(name)
        return (
            table
            if table.exists
            else initialize_from_input(self.table(name, layout), tables, name)
        )

    def report(self, job: str, **metrics: int | str) -> None:
        """Log a run's metrics and persist them under ``_reports``."""
        logger.info(
            "%s: %s",
            job,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )
        Journal(self.spark, self.path(f"_reports/{job}")).add(metrics)

    def last_report(self, job: str) -> dict | None:
        """Return the metrics reported by a job's latest run."""
        return Journal(self.spark, self.path(f"_reports/{job}")).latest


def initialize_from_input(table: Table, tables: Warehouse, name: str) -> Table:
    """Initialize a table from an input, reusing the input's files unless it needs partitioning."""
    if table.layout is None and (paths := tables.paths(name)):
        table.start_from(paths, (tables.published(name) or tables[name]).schema)
    else:
        table.overwrite(tables[name])
    return table
