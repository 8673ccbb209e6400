"""Explicit schemas for all input tables. Schemas are never inferred from data."""

from collections.abc import Mapping

SALE_SCHEMA = {
    "id_registro": "bigint",
    "id_departamento": "bigint",
    "id_municipio": "bigint",
    "id_producto": "bigint",
    "fecha": "date",
    "cantidad": "int",
    "estado": "string",
}
SALE_FIELDS = list(SALE_SCHEMA)

GEOGRAPHY_FIELDS = [
    "codigo_departamento",
    "departamento",
    "codigo_municipio",
    "municipio",
    "codigo_region",
]

TABLES = {
    "operaciones": SALE_SCHEMA,
    "departamentos": {"id_departamento": "bigint", "nombre": "string"},
    "municipios": {
        "id_municipio": "bigint",
        "nombre": "string",
        "id_departamento": "bigint",
    },
    "productos": {
        "id_producto": "bigint",
        "nombre": "string",
        "precio": "decimal(12,2)",
    },
    "departamento_region": {"id_departamento": "bigint", "id_region": "bigint"},
    "geografia": dict.fromkeys(GEOGRAPHY_FIELDS, "string"),
    "geografia_archivos": {
        "archivo": "string",
        "codificacion": "string",
        "separador": "string",
        "contenido": "binary",
    },
    "operaciones_crudas": {
        "id_linea": "bigint",
        "origen": "string",
        "recibido_en": "timestamp_ntz",
        **dict.fromkeys(SALE_FIELDS, "string"),
    },
    "operaciones_csv": {"id_renglon": "bigint", "archivo": "string", "texto": "string"},
    "operaciones_cambios": {
        "id_cambio": "bigint",
        "accion": "string",
        "cambiado_en": "timestamp_ntz",
        **SALE_SCHEMA,
    },
    "productos_cambios": {
        "id_cambio": "bigint",
        "id_producto": "bigint",
        "vigente_desde": "date",
        "nombre": "string",
        "precio": "decimal(12,2)",
        "id_sucesor": "bigint",
    },
}

DIMENSION_KEYS = {
    "departamentos": "id_departamento",
    "municipios": "id_municipio",
    "productos": "id_producto",
}
STAR_TABLES = ["operaciones", *DIMENSION_KEYS]


def ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
