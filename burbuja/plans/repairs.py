"""Jobs that repair sales the cleansing rules would otherwise reject."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.operators.groups import union_all
from burbuja.operators.joins import lookup_join
from burbuja.rules.cleansing import (
    validate_lines,
    get_rejected_lines,
    with_reject_reason,
)
from burbuja.rules.geography import merge_municipalities, split_geography
from burbuja.rules.repairs import match_municipalities_by_name, repair_department_ids
from burbuja.schemas import SALE_FIELDS
from burbuja.sources.scratch import materialize
from burbuja.sources.warehouse import Dimensions, Output, Source, Warehouse

_IS_REPAIRED = "repair_action IN ('filled', 'corrected')"


def repair_departments(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Set each sale's department from its municipality, where the mapping is unambiguous.

    Writes the repaired ``operaciones``, and the changed rows to ``departamentos_reparados``.
    """
    tables = Warehouse(spark, source)
    output = Output(spark, out_dir)
    repaired_df = output.write(
        "operaciones", repair_department_ids(tables.sales, tables["municipios"])
    )
    output.write("departamentos_reparados", repaired_df.filter(_IS_REPAIRED))
    return repaired_df


def reprocess_rejected_lines(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Repair rejected raw lines and revalidate them against the latest dimensions.

    Municipalities entered by name are resolved to their codes, and the department is derived from
    the municipality. Locations and products also pass validation if they appear in the latest
    geography or the product change log. Returns every rejected line with its ``first_reason``, the
    ``repairs`` applied and any remaining ``reject_reason``. Recovered sales are deduplicated and
    written to ``operaciones_readmitidas``.
    """
    tables = Warehouse(spark, source)
    output = Output(spark, out_dir)
    validated_df = validate_lines(tables["operaciones_crudas"], tables.dimensions)
    rejected_df = materialize(validated_df.filter(F.isnotnull("reject_reason")))
    latest_dimensions = _get_latest_dimensions(tables)

    matches = match_municipalities_by_name(
        get_rejected_lines(rejected_df), latest_dimensions.municipios
    )
    resolved_ids = materialize(
        matches.selectExpr("id_linea", "id_municipio AS recovered").dropna()
    )
    resolved_df = lookup_join(rejected_df, resolved_ids, "id_linea", "left").withColumn(
        "id_municipio", F.coalesce("id_municipio", "recovered")
    )
    repairs = F.concat_ws(
        ",",
        F.when(F.isnotnull("recovered"), "municipality"),
        F.when(F.expr(_IS_REPAIRED), "department"),
    )
    repaired_df = repair_department_ids(
        resolved_df, latest_dimensions.municipios
    ).select(
        "id_linea",
        *SALE_FIELDS,
        F.col("reject_reason").alias("first_reason"),
        repairs.alias("repairs"),
    )
    revalidated_df = materialize(with_reject_reason(repaired_df, latest_dimensions))
    recovered_df = (
        revalidated_df.filter(F.isnull("reject_reason")).select(SALE_FIELDS).distinct()
    )
    output.write("operaciones_readmitidas", recovered_df)
    return revalidated_df


def _get_latest_dimensions(tables: Warehouse) -> Dimensions:
    geography = split_geography(tables["geografia"])
    return Dimensions(
        union_all([tables["departamentos"], geography.departamentos]),
        materialize(merge_municipalities(tables["municipios"], geography.municipios)),
        union_all(
            [tables["productos"], tables["productos_cambios"].select("id_producto")]
        ),
    )
