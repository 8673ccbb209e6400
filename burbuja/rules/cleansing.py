"""Parsing and validation rules for raw sales. Values are never imputed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burbuja.functions.parsing import DATE_FORMATS, parse_date, parse_integer
from burbuja.functions.text import clean_whitespace
from burbuja.operators.joins import flag_ids, flag_matches
from burbuja.schemas import SALE_SCHEMA, SALE_FIELDS
from burbuja.sources.warehouse import Dimensions

# Reject conditions for a typed sale, evaluated on the output of `with_known_place_flags`.
# The first matching rule becomes the reject reason.
REJECT_RULES = {
    "bad_id": "id_registro IS NULL",
    "bad_date": "fecha IS NULL",
    "bad_quantity": "cantidad IS NULL OR cantidad <= 0",
    "unknown_department": "NOT known_department",
    "unknown_municipality": "NOT known_municipality",
    "unknown_product": "NOT known_product",
    "geo_mismatch": "known_department AND known_municipality AND NOT known_place",
}


def cast_sales(
    lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse the seven sale fields from strings, leaving other columns unchanged."""

    def parse_column(name: str, data_type: str) -> Column:
        if data_type == "date":
            return parse_date(name, date_formats)
        return (
            clean_whitespace(name)
            if data_type == "string"
            else parse_integer(name, data_type)
        )

    return lines.withColumns(
        {name: parse_column(name, data_type) for name, data_type in SALE_SCHEMA.items()}
    )


def with_known_id_flags(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add non-null ``known_department``, ``known_municipality`` and ``known_product`` flags."""
    sales = flag_matches(
        sales, dimensions.departamentos, "id_departamento", "known_department"
    )
    sales = flag_matches(
        sales, dimensions.municipios, "id_municipio", "known_municipality"
    )
    return flag_ids(sales, dimensions.productos, "id_producto", "known_product")


def unmatched_sales(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return sales with an unmatched foreign key, with a flag for each of the three dimensions."""
    flagged_sales = with_known_id_flags(sales, dimensions).selectExpr(
        *sales.columns,
        "NOT known_department AS no_department",
        "NOT known_municipality AS no_municipality",
        "NOT known_product AS no_product",
    )
    return flagged_sales.filter("no_department OR no_municipality OR no_product")


def with_known_place_flags(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Apply `with_known_id_flags` and add ``known_place`` for the department-municipality pair."""
    join_keys = ["id_departamento", "id_municipio"]
    flagged_sales = flag_matches(sales, dimensions.municipios, join_keys, "known_place")
    return with_known_id_flags(flagged_sales, dimensions)


def with_reject_reason(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add ``reject_reason`` to typed sales: the first match in `REJECT_RULES`, or null if valid."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in REJECT_RULES.items()
    )
    reason = F.expr(f"CASE {cases} END").alias("reject_reason")
    return with_known_place_flags(sales, dimensions).select(*sales.columns, reason)


def validate_lines(
    lines: DataFrame, dimensions: Dimensions, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Cast and validate raw lines, preserving the original fields of rejected lines in ``raw``."""
    typed_lines = cast_sales(
        lines.withColumn("raw", F.struct(*SALE_FIELDS)), date_formats
    )
    validated = with_reject_reason(typed_lines, dimensions)
    return validated.withColumn(
        "raw", F.when(F.isnotnull("reject_reason"), F.col("raw"))
    )


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows with a null ``reject_reason``, dropping the validation columns."""
    return validated.filter(F.isnull("reject_reason")).drop("raw", "reject_reason")


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rows rejected by `validate_lines` with their raw values and ``reject_reason``."""
    extra_columns = [
        c for c in validated.columns if c not in (*SALE_FIELDS, "raw", "reject_reason")
    ]
    return validated.filter(F.isnotnull("reject_reason")).select(
        *extra_columns, "raw.*", "reject_reason"
    )
