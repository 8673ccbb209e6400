"""LIFO lot matching: allocate each withdrawal to the latest lot with enough remaining units.

Each allocation depends on the previous ones, but a large group need not run in a single task.
The ordered rows are split into segments, and each segment first matches its own withdrawals. Those
matches are final, because newer lots take priority and later segments cannot affect them. Unmatched
withdrawals are then iteratively routed to the nearest earlier segment with a large enough lot.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burbuja.operators.groups import union_all
from burbuja.operators.joins import lookup_join
from burbuja.operators.ordered import SEGMENT, with_segments
from burbuja.sources.scratch import materialize, replace_materialized

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEGMENT_KEYS = ["group", SEGMENT]


def match_withdrawals(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str], units: str
) -> DataFrame:
    """Match each withdrawal to the latest preceding lot in its group that can cover it in full.

    Rows with positive ``units`` are lots, and rows with negative ``units`` are withdrawals. The
    given columns must be non-null, and ``group_by`` and ``order_by`` must together be a unique key.

    Returns the ``group_by`` and ``order_by`` columns of each withdrawal; ``lot``, a struct of the
    matched lot's ``order_by`` columns; and ``units_left``, the lot's balance after the withdrawal.
    If no lot matches, both are null and the withdrawal consumes nothing.

    One pass is enough unless withdrawals from later segments compete for a lot. The number of
    passes grows with the longest chain of such conflicts.
    """
    events = rows.select(
        F.struct(*group_by).alias("group"),
        F.struct(*order_by).alias("moment"),
        F.col(units).cast("long").alias("units"),
    )
    local_results = materialize(
        _match_within_segments(with_segments(events, ["group", "moment"]))
    )
    stock = local_results.filter("units > 0")
    withdrawals = local_results.filter("units < 0")
    resolved = [withdrawals.filter("lot IS NOT NULL")]
    pending = withdrawals.filter("lot IS NULL")
    while not pending.isEmpty():
        sent = materialize(_with_target_segment(pending, stock))
        resolved.append(sent.filter("target IS NULL"))
        if (candidates := sent.filter("target IS NOT NULL")).isEmpty():
            break
        outcomes = materialize(_judged(candidates, stock))
        resolved.append(outcomes.filter("final"))
        if (pending := outcomes.filter("NOT final")).isEmpty():
            break
        stock = replace_materialized(
            stock, _remaining_stock(stock, resolved[-1], pending)
        )
    return union_all(resolved).select("group.*", "moment.*", "lot", "units_left")


def _with_target_segment(pending: DataFrame, stock: DataFrame) -> DataFrame:
    """Add ``target``: the nearest earlier segment with a large enough lot, or null if none."""
    max_units = stock.groupBy(_SEGMENT_KEYS).agg(F.max("units").alias("largest"))
    capacities = max_units.groupBy("group").agg(
        F.collect_list(F.struct(SEGMENT, "largest")).alias("offers")
    )
    eligible = F.filter(
        "offers",
        lambda x: (x[SEGMENT] < F.col(SEGMENT)) & (x["largest"] >= -F.col("units")),
    )
    joined = lookup_join(pending.select(stock.columns), capacities, "group", "left")
    nulls = {
        c: F.lit(None).cast(stock.schema[c].dataType) for c in ("lot", "units_left")
    }
    return joined.withColumns({"target": F.array_max(eligible[SEGMENT]), **nulls}).drop(
        "offers"
    )


def _judged(sent: DataFrame, stock: DataFrame) -> DataFrame:
    """Match withdrawals in their target segments and flag whether each outcome is ``final``.

    An outcome is provisional if this withdrawal or an earlier one failed to match in that segment
    or a later one, because the unmatched withdrawal is retried and may still take priority.
    """
    routed = sent.withColumn(SEGMENT, F.col("target")).drop("target")
    target_lots = lookup_join(
        stock, routed.select(_SEGMENT_KEYS).distinct(), _SEGMENT_KEYS, "left_semi"
    )
    attempts = materialize(
        _match_within_segments(target_lots.unionByName(routed)).filter("units < 0")
    )
    first_unmatched = F.min(F.when(F.isnull("lot"), F.col("moment")))
    window = Window.partitionBy("group").orderBy(F.desc(SEGMENT))
    cutoffs = attempts.groupBy(_SEGMENT_KEYS).agg(
        F.min(first_unmatched).over(window).alias("doubtful_from")
    )
    outcomes = lookup_join(attempts, cutoffs, _SEGMENT_KEYS).withColumn(
        "final", F.expr("coalesce(moment < doubtful_from, true)")
    )
    source_segments = sent.select("group", "moment", SEGMENT)
    return outcomes.drop(SEGMENT, "doubtful_from").join(
        source_segments, ["group", "moment"]
    )


def _remaining_stock(
    stock: DataFrame, resolved: DataFrame, pending: DataFrame
) -> DataFrame:
    """Return the remaining lot balances for groups that still have pending withdrawals."""
    balances = resolved.groupBy("group", F.col("lot").alias("moment")).agg(
        F.min("units_left").alias("rest")
    )
    active_lots = lookup_join(
        stock, pending.select("group").distinct(), "group", "left_semi"
    )
    joined = lookup_join(active_lots, balances, ["group", "moment"], "left")
    return (
        joined.withColumn("units", F.coalesce("rest", "units"))
        .drop("rest")
        .filter("units > 0")
    )


def _match_within_segments(events: DataFrame) -> DataFrame:
    """Return each segment's withdrawals with their lots, plus the stock left for later segments."""
    inputs = events.select(SEGMENT, "group", "moment", "units")
    schema = inputs.selectExpr(
        "*", "moment AS lot", "units AS units_left"
    ).schema.toNullable()
    return inputs.groupBy(SEGMENT).applyInArrow(_match_segment, schema)


def _match_segment(segment: pa.Table) -> pa.Table:
    flat = segment.select(["group", "moment"]).flatten()
    events = segment.take(
        pc.sort_indices(flat, [(key, "ascending") for key in flat.column_names])
    )
    keys = (column.to_numpy() for column in events["group"].flatten())
    group_ids = np.cumsum(np.any([key != np.roll(key, 1) for key in keys], axis=0))
    units = events["units"].to_numpy()
    withdrawals = np.flatnonzero(units < 0)
    group_starts = np.searchsorted(group_ids, group_ids[withdrawals])

    lots = _LotSegmentTree(units.clip(0))
    lot_indices = []
    units_left = []
    for start, end, n in np.column_stack(
        [group_starts, withdrawals, -units[withdrawals]]
    ).tolist():
        lot_index = lots.latest_with(n, start, end)
        lot_indices.append(lot_index)
        units_left.append(None if lot_index is None else lots.take(lot_index, n))

    # Only the last group can continue into a later segment.
    balances = np.array(lots.units)
    open_lots = np.flatnonzero((group_ids == group_ids[-1]) & (balances > 0))
    null_padding = [None] * len(open_lots)
    output_rows = events.take(np.concatenate([withdrawals, open_lots]))
    return pa.table(
        {
            **{name: output_rows[name] for name in (SEGMENT, "group", "moment")},
            "units": np.concatenate([units[withdrawals], balances[open_lots]]),
            "lot": events["moment"].take(
                pa.array(lot_indices + null_padding, pa.int64())
            ),
            "units_left": pa.array(units_left + null_padding, pa.int64()),
        }
    )


class _LotSegmentTree:
    """A max segment tree over the remaining ``units`` of a sequence of lots."""

    def __init__(self, units: np.ndarray):
        self.units = units.tolist()
        self._levels = [self.units]
        while len(units) > 1:
            units = np.maximum.reduceat(units, np.arange(0, len(units), 2))
            self._levels.append(units.tolist())

    def latest_with(self, n: int, start: int, end: int) -> int | None:
        """Return the index of the last lot in ``[start, end)`` with at least ``n`` units, if any."""
        level, node = 0, end - 1
        while node >= start >> level and self._levels[level][node] < n:
            level, node = (level, node - 1) if node % 2 else (level + 1, node // 2 - 1)
        if node < start >> level:
            return None
        for child_level in reversed(self._levels[:level]):
            node = 2 * node + (child_level[2 * node + 1] >= n)
        return node if node >= start else None

    def take(self, lot: int, n: int) -> int:
        """Deduct ``n`` units from a lot and return its remaining balance."""
        self.units[lot] -= n
        for level in range(1, len(self._levels)):
            node = lot >> level
            self._levels[level][node] = max(
                self._levels[level - 1][2 * node : 2 * node + 2]
            )
        return self.units[lot]
