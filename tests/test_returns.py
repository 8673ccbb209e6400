"""Tests for matching returns to sales, checked against a sequential reference implementation."""

import random
import subprocess
import sys
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark import cloudpickle

from burbuja.operators import lots
from burbuja.reports.returns import match_returns_to_sales
from tests.comparing import assert_same_rows, query
from tests.helpers import sale, make_source


def match_withdrawals_brute_force(events):
    """Match each withdrawal to the latest lot in its group with enough remaining units (LIFO).

    ``events`` must be sorted (group, sort key, units) tuples. Yields (group, sort key, lot sort
    key, remaining units) per withdrawal; the last two are None if no lot matches.
    """
    lots_by_group = defaultdict(list)
    for group, sort_key, units in events:
        if units > 0:
            lots_by_group[group].append([sort_key, units])
        elif lot := next(
            (lot for lot in reversed(lots_by_group[group]) if lot[1] >= -units), None
        ):
            lot[1] += units
            yield group, sort_key, *lot
        else:
            yield group, sort_key, None, None


def is_sale_or_return(status, units):
    status = (status or "").strip(" \t\n\v\f\r\xa0").upper()
    return (status in ("F", "P") and units > 0) or (status == "D" and units < 0)


@pytest.mark.parametrize("tables", ["awkward_tables", "small"])
def test_returns_and_monthly_revenue_match_reference(
    request, spark, no_broadcast, tables, out_dir, output
):
    data_dir = request.getfixturevalue(tables)
    prices = dict(
        query(data_dir, "SELECT id_producto, min(precio) FROM productos GROUP BY 1")
    )
    events = {
        ((municipality, product), (day, record_id, -units), units)
        for record_id, _, municipality, product, day, units, status in query(
            data_dir, "FROM operaciones"
        )
        if None not in (record_id, municipality, product, day, units)
        and is_sale_or_return(status, units)
    }
    gross = Counter()
    for (_, product), (day, *_), units in events:
        if units > 0:
            gross[day.replace(day=1)] += units * (prices.get(product) or 0)
    net, expected = gross.copy(), []
    for (
        (municipality, product),
        (day, record_id, returned),
        lot,
        remaining,
    ) in match_withdrawals_brute_force(sorted(events)):
        sale_fields = [None] * 5
        price = prices.get(product)
        if lot:
            sale_fields = [
                lot[1],
                lot[0],
                -lot[2],
                remaining,
                None if price is None else remaining * price,
            ]
            net[lot[0].replace(day=1)] -= returned * (price or 0)
        expected.append(
            (record_id, municipality, product, day, -returned, *sale_fields)
        )

    assert_same_rows(match_returns_to_sales(spark, data_dir, out_dir), expected)
    revenue = output.table("ventas_netas").read()[
        "month_start", "gross_venta", "net_venta"
    ]
    assert_same_rows(revenue, [(month, gross[month], net[month]) for month in gross])
    unmatched = [row[:5] for row in expected if row[5] is None]
    assert_same_rows(output.table("devoluciones_sin_venta").read(), unmatched)


def test_return_is_not_split_and_skips_sales_with_insufficient_units(spark):
    units = [10, 4, -3, -3, -8, -1, -7, -(2**31)]
    rows = [
        sale(i, cantidad=n, estado="F" if n > 0 else " d\xa0")
        for i, n in enumerate(units)
    ]
    source = make_source(
        spark, operaciones=rows + rows, productos=[(1, "cola", Decimal("1.50"))]
    )
    matched = match_returns_to_sales(spark, source)[
        "id_registro", "sale_id", "units_left"
    ]
    expected_matches = [(2, 1, 1), (3, 0, 7), (5, 1, 0), (6, 0, 0)]
    assert_same_rows(matched, [*expected_matches, (4, None, None), (7, None, None)])


def test_match_withdrawals_resolves_lot_contention_across_segments(spark, monkeypatch):
    rng = random.Random(3)
    passes = []
    original_fn = lots._judged
    monkeypatch.setattr(
        lots, "_judged", lambda *dfs: passes.append(1) or original_fn(*dfs)
    )
    sizes = rng.choices([3, -2, 60, -25], [60, 30, 1, 2], k=900)
    events = sorted(
        (i % 5 // 3, i, size * rng.randint(1, 3)) for i, size in enumerate(sizes)
    )
    df = spark.createDataFrame(events, "shop int, turn int, change int")
    matched = lots.match_withdrawals(df, ["shop"], ["turn"], "change")
    assert_same_rows(
        matched["shop", "turn", "lot.turn", "units_left"],
        list(match_withdrawals_brute_force(events)),
    )
    assert len(passes) > 1


def test_match_segment_unpickles_on_worker_without_package(tmp_path):
    script = "import pickle, sys; sys.modules['burbuja'] = None; pickle.load(sys.stdin.buffer)"
    pickled_fn = cloudpickle.dumps(lots._match_segment)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_fn, cwd=tmp_path, check=True
    )
