"""Normalization of the flat geography file into department, municipality and region tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burbuja.functions.parsing import parse_integer
from burbuja.functions.text import clean_whitespace
from burbuja.operators.groups import union_all
from burbuja.operators.joins import dimension_join
from burbuja.sources.table import Table
from burbuja.sources.warehouse import Warehouse

# Far above any country's department count, so one value per department is safe to collect.
MAX_DEPARTMENTS = 100_000

# Maps each attribute in the file to its (code column, value column) pair.
ATTRIBUTES = {
    "department_name": ("id_departamento", "departamento"),
    "department_region": ("id_departamento", "id_region"),
    "municipality_name": ("id_municipio", "municipio"),
    "municipality_department": ("id_municipio", "id_departamento"),
}


class Geography(NamedTuple):
    """Tables derived from a geography file, each with one row per code."""

    departamentos: DataFrame
    municipios: DataFrame
    departamento_region: DataFrame


def cast_geography(raw: DataFrame) -> DataFrame:
    """Clean whitespace in names and parse codes as integers; invalid codes become null."""
    return raw.select(
        parse_integer("codigo_departamento").alias("id_departamento"),
        clean_whitespace("departamento").alias("departamento"),
        parse_integer("codigo_municipio").alias("id_municipio"),
        clean_whitespace("municipio").alias("municipio"),
        parse_integer("codigo_region").alias("id_region"),
    )


def resolve_by_majority(rows: DataFrame, key: str, **attributes: str) -> DataFrame:
    """Return the mode of each attribute per non-null key, breaking ties by the smallest value."""
    modes = [
        F.mode(column, deterministic=True).alias(name)
        for name, column in attributes.items()
    ]
    return rows.filter(F.isnotnull(key)).groupBy(key).agg(*modes)


def split_geography(raw: DataFrame) -> Geography:
    """Split the file into geography tables, keeping the most frequent values for each code."""
    rows = cast_geography(raw)
    return Geography(
        resolve_by_majority(rows, "id_departamento", nombre="departamento"),
        resolve_by_majority(
            rows, "id_municipio", nombre="municipio", id_departamento="id_departamento"
        ),
        resolve_by_majority(rows, "id_departamento", id_region="id_region").dropna(),
    )


def find_conflicts(raw: DataFrame) -> DataFrame:
    """Return each candidate value and its row count for codes with conflicting attributes."""
    rows = cast_geography(raw)
    candidates = union_all(
        rows.select(
            F.lit(attribute).alias("attribute"),
            F.col(code_column).alias("code"),
            F.col(value_column).cast("string").alias("candidate"),
        )
        for attribute, (code_column, value_column) in ATTRIBUTES.items()
    )
    value_counts = (
        candidates.groupBy(candidates.columns)
        .agg(F.count("*").alias("n_rows"))
        .dropna()
    )
    conflicting_keys = (
        value_counts.groupBy("attribute", "code").count().filter("count > 1")
    )
    return value_counts.join(conflicting_keys, ["attribute", "code"], "left_semi")


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return raw rows lacking a parsable department or municipality code, with a reject reason."""

    def is_invalid(column: str) -> Column:
        return parse_integer(column).isNull()

    reason = (
        F.when(
            is_invalid("codigo_departamento") & is_invalid("codigo_municipio"),
            "no_code",
        )
        .when(is_invalid("codigo_departamento"), "no_department_code")
        .when(is_invalid("codigo_municipio"), "no_municipality_code")
    )
    return raw.withColumn("reject_reason", reason).filter(F.isnotnull("reject_reason"))


def merge_municipalities(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert municipalities into one row per id, keeping stored values where updates are null."""
    attributes = ["nombre", "id_departamento"]
    deduplicated = resolve_by_majority(
        stored, "id_municipio", **{name: name for name in attributes}
    )
    old = deduplicated.select("id_municipio", F.struct(*attributes).alias("old"))
    new = updates.select("id_municipio", F.struct(*attributes).alias("new"))
    merged_columns = [
        F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in attributes
    ]
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "kept")
        .when(F.struct(*merged_columns) == F.col("old"), "unchanged")
        .otherwise("updated")
    )
    joined = old.join(new, "id_municipio", "full")
    return joined.select("id_municipio", *merged_columns, action.alias("merge_action"))


def stored_regions(lookup: DataFrame) -> DataFrame:
    """Deduplicate the stored lookup, keeping the smallest region id for each department."""
    return lookup.groupBy("id_departamento").agg(F.min("id_region").alias("id_region"))


def with_region(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Set ``id_region`` from a lookup with one row per department, or to null if unmatched."""
    without_region = sales.drop("id_region")
    joined = dimension_join(without_region, regions, "id_departamento", "left")
    return joined.select(*without_region.columns, "id_region")


def with_region_for_table(
    table: Table, sales: DataFrame, tables: Warehouse
) -> DataFrame:
    """Set ``id_region`` from the stored lookup if the target table's schema has that column."""
    if "id_region" not in table.schema.names:
        return sales
    return with_region(sales, stored_regions(tables["departamento_region"]))
