"""Repairs that infer values from dimension tables for rows that cleansing would reject."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burbuja.functions.parsing import parse_integer
from burbuja.functions.text import normalize_name
from burbuja.operators.joins import lookup_join
from burbuja.operators.matching import edit_distance_join
from burbuja.sources.scratch import materialize


def repair_department_ids(sales: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Set ``id_departamento`` from the municipality when it maps to exactly one department.

    Adds the original value as ``old_departamento`` and the outcome as ``repair_action``.
    """
    min_id = F.min("id_departamento")
    max_id = F.max("id_departamento")
    unique_department = F.when(min_id == max_id, min_id).alias("sure")
    department_lookup = municipalities.groupBy("id_municipio").agg(unique_department)
    action = (
        F.when(F.isnull("sure"), "unverified")
        .when(F.isnull("id_departamento"), "filled")
        .when(F.col("sure") != F.col("id_departamento"), "corrected")
        .otherwise("confirmed")
    )
    repaired = lookup_join(
        sales, department_lookup, "id_municipio", "left"
    ).withColumns(
        {
            "id_departamento": F.coalesce("sure", "id_departamento"),
            "old_departamento": F.col("id_departamento"),
            "repair_action": action,
        }
    )
    return repaired.select(*sales.columns, "old_departamento", "repair_action")


def match_municipalities_by_name(
    lines: DataFrame, municipalities: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Resolve ``id_municipio`` by fuzzy matching for raw lines with a name in place of the code.

    Candidates are the names with the smallest edit distance, narrowed to the line's department
    if any belong to it. The id is null unless exactly one candidate remains.
    """
    normalized_lines = lines.filter(F.col("id_municipio").rlike("[^0-9]")).select(
        "id_linea",
        normalize_name("id_municipio").alias("text"),
        parse_integer("id_departamento").alias("id_departamento"),
    )
    named_lines = materialize(normalized_lines.filter(F.col("text").rlike("[a-z]")))
    reference = municipalities.dropna(subset=["id_municipio", "nombre"])
    names = reference.select(
        normalize_name("nombre").alias("name"), "id_municipio", "id_departamento"
    ).distinct()

    matches = edit_distance_join(named_lines, names, max_edits)
    min_distances = matches.groupBy("text").agg(
        F.min("edit_distance").alias("edit_distance")
    )
    candidates = materialize(
        lookup_join(
            matches.join(min_distances, ["text", "edit_distance"]), names, "name"
        )
    )

    match_summary = F.struct(
        F.min("id_municipio").alias("id"),
        F.min("edit_distance").alias("edit_distance"),
        F.count_distinct("id_municipio").alias("n"),
    )
    for scope, keys in {
        "anywhere": ["text"],
        "at_home": ["text", "id_departamento"],
    }.items():
        named_lines = lookup_join(
            named_lines,
            candidates.groupBy(keys).agg(match_summary.alias(scope)),
            keys,
            "left",
        )
    return named_lines.selectExpr(
        "id_linea", "coalesce(at_home, anywhere) AS best"
    ).selectExpr(
        "id_linea",
        "if(best.n = 1, best.id, NULL) AS id_municipio",
        "best.edit_distance",
        "coalesce(best.n, 0) AS n_candidates",
    )
