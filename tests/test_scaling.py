"""What the jobs shuffle, and what one task holds, once the catalog is too large to broadcast."""

import re
from decimal import Decimal
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.sql import functions as F

from burbuja.models import suspicion
from burbuja.operators import cross_products, joins, ordered, tasks
from burbuja.plans import setup
from burbuja.plans.files import export_view_files
from burbuja.plans.view import join_product, operations_view
from burbuja.reports import places, products
from burbuja.reports.listing import sort_by_names
from burbuja.rules.cleansing import with_known_id_flags
from burbuja.sources import records
from burbuja.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.helpers import (
    largest_partition_share,
    get_physical_plan,
    sale,
    track_shuffled_rows,
    make_source,
    stage_metric,
)

N_SALES = 30_000
REVENUE = Decimal(sum((1 + n % 7) * (n % 50 if n % 3 else 1) for n in range(N_SALES)))


@pytest.fixture
def shop(spark, tmp_path):
    """Made-up tables: a catalog over the broadcast threshold, a third of sales of one product."""
    tables = {
        "operaciones": spark.range(0, N_SALES, 1, 8).selectExpr(
            "id AS id_registro",
            "5L AS id_departamento",
            "id % 101 AS id_municipio",
            "if(id % 3 = 0, 1, id % 50) AS id_producto",
            "date_add(date'2024-01-01', int(id % 40)) AS fecha",
            "int(1 + id % 7) AS cantidad",
            "'F' AS estado",
        ),
        "departamentos": spark.sql("SELECT 5L AS id_departamento, 'Norte' AS nombre"),
        "departamento_region": spark.sql(
            "SELECT 5L AS id_departamento, 2L AS id_region"
        ),
        "municipios": spark.range(0, 101, 1, 1).selectExpr(
            "id AS id_municipio", "string(id) AS nombre", "5L AS id_departamento"
        ),
        "productos": spark.range(3000).selectExpr(
            "id AS id_producto",
            "sha2(string(id), 256) || ' 2 L' AS nombre",
            "cast(id AS decimal(12,2)) AS precio",
        ),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / "shop" / f"{name}.parquet"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    return str(tmp_path / "shop")


def test_an_upsert_into_every_file_shuffles_only_the_delivery(
    spark, output, no_broadcast
):
    stored = spark.range(-9000, 21_000, 1, 10).selectExpr(
        "nullif(id div 2, 7) id_registro", "0 v"
    )
    delivery = spark.range(-5000, 12_000, 50).selectExpr(
        "id AS id_registro", "1 AS v", "2 AS note"
    )
    table = output.sales()
    table.overwrite(stored)
    sizes = mock.patch.multiple(
        records, _IDS_PER_LOT=100, _ROWS_PER_RUN=6000, create=True
    )
    with sizes, track_shuffled_rows(spark) as counts:
        table.upsert(delivery, lambda rows: rows.filter("v = 1"))
        table.upsert(delivery, lambda rows: rows.distinct())
    assert 0 < max(counts) < 3000 and table.version == 3
    others = stored.join(delivery, "id_registro", "left_anti")
    assert_same_rows(
        table.read(), others.unionByName(delivery, allowMissingColumns=True)
    )
    opened = table.find(stored.filter("id_registro = 101")).inputFiles()
    assert len(set(table.read().inputFiles()).intersection(opened)) == 2


def test_products_are_validated_without_shuffling_the_sales(spark, shop):
    tables = Warehouse(spark, shop)
    sales = tables.sales.selectExpr(
        "id_departamento", "id_municipio", "nullif(id_registro - 70, 5) AS id_producto"
    )
    with track_shuffled_rows(spark) as counts:
        flagged = with_known_id_flags(sales, tables.dimensions).collect()
    assert max(counts) < N_SALES == len(flagged)
    listed = set(range(3000))
    assert all(row.known_product is (row.id_producto in listed) for row in flagged)


def test_the_setup_counts_the_view_in_small_tasks_and_restores_the_settings(
    spark, shop
):
    def run(rows):
        rows.collect()
        return rows

    settings = spark.conf.getAll
    with mock.patch.object(tasks, "_SHUFFLED_BYTES_PER_TASK", 2**15):
        with mock.patch.object(setup, "materialize", run):
            described = setup.setup_warehouse(spark, shop)
    assert "skew=true" in get_physical_plan(described) and spark.conf.getAll == settings
    assert described.filter("column_name = 'venta'").first().n_filled == N_SALES


def assert_sales_are_streamed(rows):
    plan = get_physical_plan(rows)
    assert (
        "ShuffledHashJoin [id_producto" in plan
        and "SortMergeJoin [id_producto" not in plan
    )


def test_sales_meet_the_catalog_unsorted_and_a_best_seller_is_divided(
    spark, shop, no_broadcast
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    whole = join_product(spark, shop)
    assert_sales_are_streamed(whole)

    def with_large_sales(rows):
        return 2**30 if "fecha" in rows.columns else 2**20

    with mock.patch.object(joins, "estimated_bytes", with_large_sales):
        divided = join_product(spark, shop)
        view = operations_view(spark, shop)
    assert_sales_are_streamed(divided)
    assert_same_rows(divided, whole)
    assert_same_rows(view, operations_view(spark, shop))
    assert largest_partition_share(divided) < 0.25 < largest_partition_share(whole)


def test_a_catalog_too_large_to_hash_is_merged(spark, shop):
    with mock.patch.object(joins, "_HASHED_BYTES", 100):
        assert "SortMergeJoin" in get_physical_plan(join_product(spark, shop))


def test_a_longer_listing_is_sorted_by_more_tasks(spark, shop):
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    with mock.patch.object(ordered, "_ROWS_PER_TASK", N_SALES // 20, create=True):
        listed = sort_by_names(spark, shop)
    assert largest_partition_share(listed) < 0.1
    rows, first_place = listed.collect(), {}
    for place, names in enumerate(sorted(row[1:4] for row in rows), start=1):
        assert rows[place - 1][1:] == (*names, first_place.setdefault(names, place))


def test_a_listing_shuffles_no_count_for_every_combination_of_names(spark, shop):
    with track_shuffled_rows(spark) as counts:
        listed = sort_by_names(spark, shop).collect()
    whole_tables = N_SALES, Warehouse(spark, shop)["productos"].count()
    assert (
        sum(n for n in counts if n not in whole_tables)
        < len({r[1:4] for r in listed}) / 2
    )


def test_long_place_names_do_not_weigh_on_the_shuffles_of_a_listing(spark, shop):
    tables = Warehouse(spark, shop)

    def shuffled_bytes(name):
        renamed = tables["municipios"].withColumn("nombre", name)
        source = {
            "operaciones": tables.sales,
            **tables.dimensions._asdict(),
            "municipios": renamed,
        }
        with stage_metric(spark, "shuffleWriteBytes") as sizes:
            sort_by_names(spark, source).collect()
        return sum(sizes)

    assert shuffled_bytes(F.sha2("nombre", 512)) < 1.1 * shuffled_bytes(F.col("nombre"))


def test_a_listing_divides_the_sales_of_one_product_in_one_place(spark, shop):
    tables = Warehouse(spark, shop)
    busy = tables.sales.withColumn(
        "id_municipio", F.expr("if(id_producto = 1, 7, id_municipio)")
    )
    listed = sort_by_names(spark, {"operaciones": busy, **tables.dimensions._asdict()})
    assert largest_partition_share(listed) < 0.2


def test_an_export_shuffles_the_sales_once(spark, shop):
    with track_shuffled_rows(spark) as counts:
        (figures,) = export_view_files(spark, shop).collect()
    assert figures.n_sales == N_SALES and counts.count(N_SALES) == 1


def test_python_holds_one_piece_of_a_tile_at_a_time(spark):
    band = cross_products._band

    def band_of_small_piece(piece, *arguments):
        if len(piece) > 5000:
            raise MemoryError(f"{len(piece)} entries at once")
        return band(piece, *arguments)

    # The columns from 1000 on occur once each, so most of them first appear in a later piece.
    entries = spark.range(120_000).selectExpr(
        "id div 10 AS r", "if(id % 997 = 0, 1000 + id, id % 37) AS c", "1 + id % 3 AS v"
    )
    pairs = (
        entries.toDF("r", "a", "x")
        .join(entries.toDF("r", "b", "y"), "r")
        .filter("a < b")
    )
    expected = pairs.selectExpr("a", "b", "double(x * y) dot", "1 n").groupBy("a", "b")
    small = {"_PIECE_ENTRIES": 3000, "_band": band_of_small_piece}
    with mock.patch.multiple(cross_products, create=True, **small):
        found = cross_products.cross_products(entries, "r", "c", "v")
        assert_same_rows(found, expected.sum("dot", "n"))


def test_product_totals_are_summed_from_unsorted_sales(spark, shop):
    with mock.patch.object(products, "materialize", wraps=products.materialize) as copy:
        assert products.top_products_by_region(spark, shop).count() == 20
    assert_sales_are_streamed(copy.call_args.args[0])


def test_the_rollup_is_summed_from_unsorted_sales(spark, shop):
    rolled = places.sales_by_geography_rollup(spark, shop)
    assert_sales_are_streamed(rolled)
    assert rolled.filter("geo_level = 'total'").first().n_sales == N_SALES


def test_the_rollup_sorts_no_sales_by_place_or_region(spark, shop, no_broadcast):
    rolled = places.sales_by_geography_rollup(spark, shop)
    assert (
        "Sort " not in get_physical_plan(rolled)
        and get_physical_plan(rolled).count("ShuffledHashJoin") == 4
    )
    totals = N_SALES, sum(1 + n % 7 for n in range(N_SALES)), REVENUE
    levels = [("municipality", 2), ("department", 2), ("region", 2), ("total", None)]
    by_level = rolled.groupBy("geo_level", "id_region").sum(
        "n_sales", "units", "revenue"
    )
    assert_same_rows(by_level, [(*level, *totals) for level in levels])


def test_moves_between_regions_are_summed_from_unsorted_sales(spark, shop):
    geography = make_source(spark, geografia=[("05", "Norte", "10", "Villa", "3")])[
        "geografia"
    ]
    geography.write.parquet(f"{shop}/geografia.parquet")
    moves = places.region_reassignment_impact(spark, shop)
    assert_sales_are_streamed(moves)
    assert_same_rows(moves.drop("revenue"), [(2, 3, 1, N_SALES)])


def test_moves_between_regions_sort_no_sales_by_place(spark, shop, no_broadcast):
    geography = make_source(spark, geografia=[("05", "Norte", "10", "Villa", "3")])[
        "geografia"
    ]
    geography.write.parquet(f"{shop}/geografia.parquet")
    moves = places.region_reassignment_impact(spark, shop)
    # Only the departments' totals are merged, with their old regions and with their new ones.
    assert get_physical_plan(moves).count("SortMergeJoin") == 2
    assert get_physical_plan(moves).count("ShuffledHashJoin") == 3
    assert_same_rows(moves, [(2, 3, 1, N_SALES, REVENUE)])


def test_departments_meet_each_region_lookup_in_tasks_of_their_own(spark, no_broadcast):
    source = make_source(
        spark,
        operaciones=[sale(id_departamento=n) for n in (5, 5, 6, 7, 8, 9, None)],
        departamentos=[(n, "Norte") for n in (5, 6, 7, 8, 8, None)],
        municipios=[(10, "Villa", 5)],
        productos=[(1, "Cola", Decimal(2))],
        departamento_region=[(5, 4), (5, 2), (6, 2), (7, None), (None, 1)],
        geografia=[
            (code, "Norte", "10", "Villa", "3") for code in ("05", "5", "7", None)
        ],
    )
    moves = places.region_reassignment_impact(spark, source)
    steps = re.findall(r"^[ :+-]*(\w+)", get_physical_plan(moves), re.MULTILINE)
    assert {below for step, below in pairwise(steps) if step == "Sort"} == {"Exchange"}
    assert_same_rows(
        moves,
        [
            (2, 3, 1, 2, 12),
            (2, None, 1, 1, 6),
            (None, 3, 1, 1, 6),
            (None, None, 1, 2, 12),
        ],
    )


def test_litres_are_summed_from_unsorted_sales(spark, shop):
    litres = products.litres_sold(spark, shop)
    assert_sales_are_streamed(litres)
    assert_same_rows(
        litres, [(5, 2024, N_SALES, 0, 2.0 * sum(1 + n % 7 for n in range(N_SALES)))]
    )


def test_scoring_shuffles_the_sales_only_to_drop_repeats_and_to_rank(spark, shop):
    with track_shuffled_rows(spark) as counts:
        scored = suspicion.score_suspicious_sales(spark, shop).collect()
    assert [row.suspicion_rank for row in scored] == list(range(1, N_SALES + 1))
    assert counts.count(N_SALES) == 2
