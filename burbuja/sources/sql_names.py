"""Keep the SQL catalog entry of a committed table in sync with its current files."""

import hashlib
import os

from pyspark.sql import SparkSession

from burbuja.sources.files import Journal, hadoop_path, escape_glob
from burbuja.sources.table import Table


def database_name(spark: SparkSession, folder: str, name: str | None = None) -> str:
    """Return the database name for a folder's tables, persisting ``name`` if given.

    The most recently set name is used. The default is derived from a hash of the folder path.
    """
    journal = Journal(spark, f"{folder}/_database")
    if name and journal.latest != {"name": name}:
        journal.add({"name": name})
    if journal.latest:
        return journal.latest["name"]
    return f"ventas_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


def quoted(*identifiers: str) -> str:
    """Quote each identifier with backticks and join them into a qualified SQL name."""
    return ".".join(
        "`" + identifier.replace("`", "``") + "`" for identifier in identifiers
    )


def update_sql_table(table: Table, *, create: bool = False) -> None:
    """Sync a table's location and columns to the catalog.

    A missing catalog entry is created only if ``create`` is true.
    """
    spark, (folder, _, table_name) = table.spark, table.path.rpartition("/")
    name = quoted(database_name(spark, folder), table_name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION ?", [_location(table)])
        catalog_columns = spark.table(name).columns
        for field in table.schema:
            if field.name not in catalog_columns:
                column = f"{quoted(field.name)} {field.dataType.simpleString()}"
                spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({column})")
    elif create:
        columns = table.schema.toNullable().toDDL()
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet LOCATION ?",
            [_location(table)],
        )


def _location(table: Table) -> str:
    """Return one glob matching all of the table's paths, or an empty folder if it has none."""
    paths = [escape_glob(path) for path in table.paths]
    if len(paths) > 1:
        root = os.path.commonprefix(paths).rpartition("/")[0]
        return f"{root}/{{{','.join(path[len(root) + 1 :] for path in paths)}}}"
    if paths:
        return paths[0]
    file_system, empty_dir = hadoop_path(table.spark, f"{table.path}/_empty/rows")
    file_system.mkdirs(empty_dir)
    return escape_glob(empty_dir.toString())
