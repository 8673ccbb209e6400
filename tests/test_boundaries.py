"""Boundary tests for report thresholds and windows, with hand-computed expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from burbuja.plans.changes import sales_record_history
from burbuja.quality.outliers import unusual_sales_days
from burbuja.reports.prices import price_change_response
from burbuja.reports.products import product_abc_classes, top_products_by_region
from burbuja.reports.trends import moving_daily_sales
from burbuja.streaming.feed import stream_feed_health
from tests.comparing import assert_same_rows
from tests.helpers import make_raw_line, sale, make_source

DAY = date(2024, 6, 1)
LOOKUPS = {
    "departamentos": [(5, "Norte")],
    "municipios": [(10, "Villa", 5)],
    "productos": [(product, "Cola", Decimal(1)) for product in range(1, 13)],
    "departamento_region": [(5, 2)],
}


def after(n_days):
    return DAY + timedelta(days=n_days)


def test_abc_class_ends_exactly_at_cumulative_share_threshold(spark):
    for revenues, classes in [((80, 15, 5), "ABC"), ((79, 15, 6), "AAB")]:
        units = dict(enumerate(revenues, start=1))
        sales = [sale(id_producto=product, cantidad=n) for product, n in units.items()]
        ranked_df = product_abc_classes(
            spark, make_source(spark, operaciones=sales, **LOOKUPS)
        )
        assert_same_rows(
            ranked_df.select("id_producto", "abc_class"), zip(units, classes)
        )


def test_trailing_windows_exclude_sale_after_7_and_28_days(spark):
    daily_df = moving_daily_sales(
        spark, make_source(spark, operaciones=[sale(fecha=DAY)], **LOOKUPS)
    )
    metrics_by_day = {row.fecha: row[2:] for row in daily_df.collect()}
    assert metrics_by_day[after(-1)] == metrics_by_day[after(28)] == (0, 0, 0, 0)
    assert metrics_by_day[DAY] == (3, 3, 3, 1) and metrics_by_day[after(6)] == (
        0,
        3,
        3,
        1,
    )
    assert metrics_by_day[after(7)] == metrics_by_day[after(27)] == (0, 0, 3, 1)


def test_price_change_window_covers_28_days_before_and_after(spark):
    units = {-29: 1, -28: 2, -1: 4, 0: 8, 27: 16, 28: 32}
    source = make_source(
        spark,
        operaciones=[
            sale(fecha=after(day_offset), cantidad=n) for day_offset, n in units.items()
        ],
        productos_cambios=[(1, 1, DAY, None, Decimal(2), None)],
    )
    assert [tuple(row) for row in price_change_response(spark, source).collect()] == [
        (1, DAY, 2, 2, 6, 2, 24)
    ]


def test_exactly_three_times_baseline_is_not_an_outlier(spark):
    baseline_and_actual = {1: (1, 3), 2: (1, 4), 3: (3, 1), 4: (4, 1)}
    sales = [
        sale(id_municipio=municipality, fecha=after(-7 * weeks_ago))
        for municipality, (baseline, actual) in baseline_and_actual.items()
        for weeks_ago in range(9)
        for _ in range(baseline if weeks_ago else actual)
    ]
    source = make_source(spark, operaciones=sales)
    outliers_df = unusual_sales_days(spark, source, first_day=DAY, last_day=DAY)
    assert_same_rows(
        outliers_df, [(2, DAY, 4, 1.0, "spike"), (4, DAY, 1, 4.0, "slump")]
    )


def test_exactly_ten_percent_parse_failures_does_not_alert(spark):
    for n_lines, expected_alert in [(10, False), (9, True)]:
        lines = [make_raw_line(n, n, "3" if n else "three") for n in range(n_lines)]
        windows_df = stream_feed_health(
            spark, make_source(spark, operaciones_crudas=lines), n_batches=1
        )
        starts = [
            datetime(2024, 1, 2) - timedelta(hours=hours) for hours in (0, 6, 12, 18)
        ]
        assert_same_rows(
            windows_df, [(start, n_lines, 1, expected_alert) for start in starts]
        )


def test_previous_rank_can_be_outside_top_ten(spark):
    may_sales = [sale(id_producto=product, fecha=after(-1)) for product in range(1, 13)]
    source = make_source(
        spark, operaciones=[*may_sales, sale(id_producto=12, fecha=DAY)], **LOOKUPS
    )
    top_df = top_products_by_region(spark, source).select(
        "id_producto", "sales_rank", "previous_rank"
    )
    assert_same_rows(
        top_df, [*((rank, rank, None) for rank in range(1, 11)), (12, 1, 12)]
    )


def test_insert_after_delete_increments_version(spark):
    times = [datetime(2024, 6, day) for day in (1, 2, 3)]
    changes = [(n, action, times[n], *sale(7)) for n, action in enumerate("IDI")]
    history_df = sales_record_history(
        spark, make_source(spark, operaciones_cambios=changes)
    )
    expected = [
        (0, *sale(7), 1, *times[:2], True),
        (2, *sale(7), 2, times[2], None, False),
    ]
    assert_same_rows(history_df, expected)
