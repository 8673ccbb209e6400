"""Tables and views registered in the session catalog for use from Spark SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from burbuja.sources.sql_names import database_name, quoted, update_sql_table
from burbuja.sources.table import require_columns, require_mode
from burbuja.sources.warehouse import Output


class Database:
    """A SQL database over the published tables in one folder, created if it does not exist.

    Catalog entries reflect writes from any job and should be treated as read-only in SQL. A given
    location always maps to the same database. Definitions outlive the session only if it has a
    metastore.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.output = Output(spark, location)
        self.name = database_name(spark, self.output.folder, name)
        create_sql = f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION ?"
        spark.sql(create_sql, [self.output.folder])

    def qualified(self, relation: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return quoted(self.name, relation)

    def has(self, relation: str) -> bool:
        """Return whether the table or view exists in this database."""
        return self.spark.catalog.tableExists(self.qualified(relation))

    def read(self, relation: str) -> DataFrame:
        """Read a table or view as a DataFrame."""
        return self.spark.table(self.qualified(relation))

    def create_table(self, table: str, columns: Mapping[str, str]) -> None:
        """Register a table in the catalog, first creating it empty if it does not exist."""
        target = self.output.table(table)
        if not target.exists:
            target.add_columns(columns)
        update_sql_table(target, create=True)

    def is_loaded(self, table: str) -> bool:
        """Return whether anything has been loaded into a table."""
        return bool(self.output.table(table).parts)

    def load(self, table: str, rows: DataFrame, mode: str = "overwrite") -> None:
        """Append to or atomically overwrite a table, failing on a schema mismatch."""
        require_mode(mode)
        target = self.output.table(table)
        require_columns(rows, target.read([]).dtypes, table)
        (target.append if mode == "append" else target.overwrite)(rows)

    def add_column(self, table: str, column: str, data_type: str) -> None:
        """Append a nullable column to the schema if it is missing. Data files are not rewritten."""
        self.output.table(table).add_columns({column: data_type})

    def create_view(self, view: str, query: str, *, replace: bool = False) -> None:
        """Create a view from a query; fail if the name exists, unless ``replace`` is set."""
        create_clause = "CREATE OR REPLACE" if replace else "CREATE"
        self.spark.sql(f"{create_clause} VIEW {self.qualified(view)} AS {query}")
