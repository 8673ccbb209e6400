"""Test versioned tables, the SQL catalog and the shared scratch directory."""

from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from burbuja.operators.groups import latest
from burbuja.plain_sql import load_plain_queries
from burbuja.plans.setup import add_region_column, create_tables, setup_warehouse
from burbuja.rules.star import VIEW_COLUMNS
from burbuja.schemas import STAR_TABLES, TABLES
from burbuja.sources import scratch
from burbuja.sources.catalog import Database
from burbuja.sources.table import MAX_SMALL_WRITES, Table, partition_by_hash, by_month
from burbuja.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, query
from tests.helpers import stopped_at


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_interrupted_write_preserves_previous_version(spark, out_dir):
    Table(spark, f"{out_dir}/t").overwrite(spark.range(3))
    with stopped_at("t", version=2):
        Table(spark, f"{out_dir}/t").overwrite(spark.range(10, 20))
    reopened = Table(spark, f"{out_dir}/t")
    assert ids(reopened) == [0, 1, 2] and len(reopened.unused_folders()) == 1


def test_append_with_batch_marker_is_idempotent(spark, out_dir):
    for batch_id in (0, 1, 1, 0):
        Table(spark, out_dir).append(
            spark.range(batch_id, batch_id + 1), {"feed": batch_id}
        )
    assert ids(Table(spark, out_dir)) == [0, 1]


def test_concurrent_writer_is_rejected(spark, out_dir):
    first_writer = Table(spark, out_dir)
    second_writer = Table(spark, out_dir)
    first_writer.append(spark.range(1))
    with pytest.raises(RuntimeError, match="another run"):
        second_writer.append(spark.range(5))
    assert ids(Table(spark, out_dir)) == [0]


def test_append_rejects_schema_mismatch(spark, out_dir):
    table = Table(spark, out_dir)
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="has the columns"):
        table.append(spark.range(1).selectExpr("int(id) AS id"))


def test_upsert_rejects_partitioning_mismatch(spark, out_dir):
    Table(spark, out_dir, partition_by_hash("id", 2)).append(spark.range(9))
    with pytest.raises(ValueError, match="laid out by"):
        Table(spark, out_dir, partition_by_hash("id", 3)).upsert(
            spark.range(9), lambda df: df.distinct()
        )


def test_upsert_rewrites_only_affected_partitions(spark, out_dir):
    table = Table(spark, out_dir, by_month("day"))
    rows = [(1, date(2024, 1, 5), 0), (2, date(2024, 2, 5), 0), (3, None, 0)]
    files_before = set(
        table.overwrite(
            spark.createDataFrame(rows, "id int, day date, v int")
        ).inputFiles()
    )
    updates_df = spark.createDataFrame(
        [(2, date(2024, 2, 9), 1)], "id int, day date, v int"
    )
    table.upsert(updates_df, lambda df: latest(df, "id", "v"))
    (replaced_file,) = files_before - set(table.read().inputFiles())
    (unused_dir,) = table.unused_folders()
    assert (
        unused_dir.endswith("2024-02-01") and urlparse(unused_dir).path in replaced_file
    )
    assert_same_rows(table.read(), [rows[0], (2, date(2024, 2, 9), 1), rows[2]])


def test_compaction_preserves_rows_and_batch_markers(spark, out_dir):
    table = Table(spark, out_dir, partition_by_hash("id", 2))
    for batch_id in range(3):
        table.append(spark.range(batch_id * 10, batch_id * 10 + 10), {"feed": batch_id})
    table.compact()
    assert ids(table) == list(range(30)) and table.has({"feed": 2})
    assert len(table.read().inputFiles()) == 2 and len(table.unused_folders()) == 3


def test_many_small_appends_trigger_compaction(spark, out_dir):
    for batch_id in range(MAX_SMALL_WRITES + 3):
        Table(spark, out_dir).append(
            spark.range(batch_id, batch_id + 1, 1, 1), {"feed": batch_id}
        )
    table = Table(spark, out_dir)
    assert ids(table) == list(range(MAX_SMALL_WRITES + 3)) and len(table.paths) == 4


def test_replace_materialized_deletes_only_its_own_files(spark, out_dir):
    input_df = Table(spark, out_dir).overwrite(spark.range(3))
    materialized_df = scratch.replace_materialized(input_df, input_df)
    files = [Path(urlparse(file).path) for file in materialized_df.inputFiles()]
    assert (
        scratch.replace_materialized(materialized_df, materialized_df).count()
        == input_df.count()
        == 3
    )
    assert not any(file.exists() for file in files)


def test_materialize_writes_to_configured_directory(spark):
    shared_dir = Path(scratch.shared_folder(spark).removeprefix("file:")).resolve()
    assert all(
        str(shared_dir) in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_directory():
    cluster_session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert scratch.shared_folder(cluster_session) == "hdfs:///shared"


def test_input_with_wrong_column_type_is_rejected(spark):
    departments_df = spark.createDataFrame(
        [("5", "Norte")], "id_departamento string, nombre string"
    )
    with pytest.raises(ValueError, match="departamentos has the columns"):
        Warehouse(spark, {"departamentos": departments_df})["departamentos"]


def test_catalog_tables_reject_schema_mismatch_and_add_columns_in_place(
    spark, tmp_path
):
    catalog = Database(spark, str(tmp_path / "it's here"))
    catalog.create_table("t", {"id": "bigint"})
    with pytest.raises(ValueError, match="has the columns"):
        catalog.load("t", spark.range(2).toDF("other"))
    catalog.load("t", spark.range(2))
    files = set(catalog.read("t").inputFiles())
    catalog.add_column("t", "extra", "int")
    catalog.add_column("t", "extra", "int")
    catalog.load("t", spark.range(5, 6).selectExpr("id", "9 AS extra"), "append")
    assert_same_rows(catalog.read("t"), [(0, None), (1, None), (5, 9)])
    assert files < set(catalog.read("t").inputFiles())


def expected_columns(data_dir, relation_name, columns, relation_sql):
    counts = query(data_dir, f"SELECT count(*), count(COLUMNS(*)) FROM {relation_sql}")[
        0
    ]
    return [
        (relation_name, column, i, counts[0], counts[i])
        for i, column in enumerate(columns, start=1)
    ]


def test_setup_recovers_from_failure_and_rejects_existing_view(
    spark, awkward_tables, out_dir
):
    expected = [
        row
        for t in STAR_TABLES
        for row in expected_columns(awkward_tables, t, TABLES[t], t)
    ]
    stats_df = create_tables(spark, awkward_tables, out_dir)
    assert_same_rows(stats_df.drop("data_type"), expected)
    assert all(
        TABLES[r.relation_name][r.column_name] == r.data_type
        for r in stats_df.collect()
    )

    view_sql = f"({load_plain_queries()['operations_view']})"
    expected += expected_columns(
        awkward_tables, "vista_operaciones", VIEW_COLUMNS, view_sql
    )
    expected.append(("operaciones", "id_region", 8, expected[0][3], 0))
    with mock.patch.object(Database, "add_column", side_effect=OSError), pytest.raises(
        OSError
    ):
        setup_warehouse(spark, awkward_tables, out_dir)
    assert_same_rows(setup_warehouse(spark, awkward_tables, out_dir), expected)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        setup_warehouse(spark, awkward_tables, out_dir)
    assert_same_rows(
        setup_warehouse(spark, awkward_tables, out_dir, replace_view=True), expected
    )


def test_setup_rejects_file_with_missing_column(spark, tiny, tmp_path):
    Warehouse(spark, tiny).sales.drop("estado").write.parquet(
        f"{tmp_path}/operaciones.parquet"
    )
    with pytest.raises(ValueError, match="operaciones has the columns"):
        setup_warehouse(spark, str(tmp_path))


def test_add_region_column_is_idempotent(spark, tiny, out_dir):
    first_result = add_region_column(spark, tiny, out_dir).collect()
    assert_same_rows(add_region_column(spark, tiny, out_dir), first_result)
