"""Change data capture (CDC) rules for sales. A record's latest change has the highest id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burbuja.functions.measures import null_to_zero
from burbuja.operators.groups import latest, union_all
from burbuja.operators.ordered import SEGMENT, with_segments
from burbuja.schemas import SALE_FIELDS

IS_DELETE = "accion = 'D'"
IS_VERSION = "accion != 'D'"


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each record, ignoring changes with a null record id."""
    return latest(
        changes.filter(F.isnotnull("id_registro")), "id_registro", "id_cambio"
    )


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Drop duplicate deliveries and changes with a null record id."""
    return changes.filter(F.isnotnull("id_registro")).distinct()


def filter_newer_changes(
    latest_changes: DataFrame, stored: DataFrame, tombstones: DataFrame
) -> DataFrame:
    """Drop stale rows from ``latest_changes`` and add the ``is_stored`` and ``is_noted`` flags.

    ``stored`` and ``tombstones`` hold records with the ``id_cambio`` that last wrote or deleted
    them. A delete that already has a tombstone (``is_noted``) still applies while its record is
    stored, for example after an interrupted run.
    """
    history = union_all(
        [
            stored.selectExpr(
                "id_registro", "id_cambio AS written_by", "true AS is_stored"
            ),
            tombstones.selectExpr("id_registro", "id_cambio AS deleted_by"),
        ]
    )
    record_state = history.groupBy("id_registro").agg(
        *(F.max(c).alias(c) for c in history.columns[1:])
    )
    newer_changes = latest_changes.join(record_state, "id_registro", "left").filter(
        "(id_cambio <= written_by OR id_cambio < deleted_by) IS NOT TRUE"
    )
    return newer_changes.selectExpr(
        *latest_changes.columns,
        "is_stored IS TRUE AS is_stored",
        "id_cambio <=> deleted_by AS is_noted",
    )


def record_versions(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each record, with version numbers and validity intervals.

    The log is split into short segments, so a record with a long history spans several tasks.
    """
    segments = with_segments(deduplicate_changes(changes), ["id_registro", "id_cambio"])
    event = F.struct("cambiado_en", F.expr(IS_DELETE).alias("is_delete"))

    segment_stats = segments.groupBy("id_registro", SEGMENT).agg(
        F.count_if(F.expr(IS_VERSION)).alias("n_versions"),
        F.min_by(event, "id_cambio").alias("first_event"),
    )
    record_window = Window.partitionBy("id_registro").orderBy(SEGMENT)
    boundaries = segment_stats.select(
        "id_registro",
        SEGMENT,
        F.sum("n_versions")
        .over(record_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        F.lead("first_event").over(record_window).alias("after"),
    )
    # Safe to broadcast: only records that span segments remain, with at most three rows for each
    # of the few segment boundaries.
    boundary_lookup = F.broadcast(
        boundaries.dropna(how="all", subset=["before", "after"])
    )

    segment_window = Window.partitionBy("id_registro", SEGMENT).orderBy("id_cambio")
    versioned_changes = segments.join(
        boundary_lookup, ["id_registro", SEGMENT], "left"
    ).withColumns(
        {
            "version_no": null_to_zero("before")
            + F.count_if(F.expr(IS_VERSION)).over(segment_window),
            "next": F.coalesce(F.lead(event).over(segment_window), "after"),
        }
    )
    return versioned_changes.filter(IS_VERSION).select(
        "id_cambio",
        *SALE_FIELDS,
        F.col("version_no").cast("int"),
        F.col("cambiado_en").alias("valid_from"),
        F.col("next.cambiado_en").alias("valid_to"),
        F.coalesce("next.is_delete", F.lit(False)).alias("ended_by_delete"),
    )
