"""Tiled computation of the Gram matrix (``A.T @ A``) of a sparse matrix."""

import itertools
import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burbuja.operators.joins import Keys, to_key_list

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRIP_ROWS = 2048
_PIECE_ENTRIES = 125_000
_TILE_KEYS = ["_chunk", "_low", "_high"]


def cross_products(
    entries: DataFrame,
    row: Keys,
    column: str,
    value: str,
    *,
    band_columns: int = 1536,
    chunk_entries: int = 2_000_000,
) -> DataFrame:
    """Compute the ``dot`` product and ``n_shared`` row count of columns ``a < b`` that share a row.

    ``entries`` must have one record per cell and is scanned twice. A self-join on the row key
    would emit every pair of entries in every row. Instead, columns are hashed into bands of about
    ``band_columns`` columns, and rows into chunks of about ``chunk_entries`` entries per band. Each
    task multiplies one tile (two bands of one chunk) and emits only the sums. A row or column adds
    just one row or column to a tile, however dense it is. Tiles are streamed to Python in small
    pieces of complete rows, and only the running sums stay in memory between pieces.
    """
    rows = to_key_list(row)
    n_entries, n_columns = entries.agg(
        F.count("*"), F.approx_count_distinct(column)
    ).first()
    n_bands = max(1, math.ceil(n_columns / band_columns))
    n_chunks = max(1, math.ceil(n_entries / n_bands / chunk_entries))
    n_cores = entries.sparkSession.sparkContext.defaultParallelism
    n_bands = max(n_bands, math.isqrt(2 * n_cores // n_chunks))
    n_band_pairs = n_bands * (n_bands + 1) // 2
    tile_entries = n_entries / n_chunks / n_bands * min(n_bands, 2)
    n_pieces = max(1, math.ceil(tile_entries / _PIECE_ENTRIES))

    replicated = entries.select(
        *rows,
        F.col(column).alias("_column"),
        F.col(value).cast("double").alias("_value"),
        F.pmod(F.xxhash64(*rows), F.lit(n_chunks)).alias("_chunk"),
        F.pmod(F.hash(*rows), F.lit(n_pieces)).alias("_piece"),
        F.pmod(F.xxhash64(column), F.lit(n_bands)).alias("_band"),
        F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1))).alias("_other"),
    ).withColumns(
        {"_low": F.least("_band", "_other"), "_high": F.greatest("_band", "_other")}
    )
    tile_id = F.expr(f"int(_chunk * {n_band_pairs} + _high * (_high + 1) div 2 + _low)")
    tiled = replicated.withColumn("_task", tile_id).repartitionById(
        n_chunks * n_band_pairs, "_task"
    )
    sums = tiled.sortWithinPartitions(*_TILE_KEYS, "_piece").mapInPandas(
        lambda batches: _multiply_tiles(batches, rows),
        "a bigint, b bigint, dot double, n_shared bigint",
    )
    if n_chunks == 1:
        return sums
    return sums.groupBy("a", "b").agg(
        F.sum("dot").alias("dot"), F.sum("n_shared").alias("n_shared")
    )


def _multiply_tiles(
    batches: Iterable[pd.DataFrame], rows: list[str]
) -> Iterator[pd.DataFrame]:
    """Yield the partial sums for each tile. Entries must be sorted by tile and piece."""
    runs = (
        run
        for batch in batches
        for run in batch.groupby([*_TILE_KEYS, "_piece"], sort=False)
    )
    for (_, low, high), tile in itertools.groupby(runs, lambda run: run[0][:-1]):
        pieces = (
            pd.concat([entries for _, entries in piece], ignore_index=True)
            for _, piece in itertools.groupby(tile, lambda run: run[0])
        )
        yield _multiply_tile(pieces, rows, low, high)


def _multiply_tile(
    pieces: Iterable[pd.DataFrame], rows: list[str], low: int, high: int
) -> pd.DataFrame:
    """Sum a tile's products over its pieces and row strips, for column pairs that share a row."""
    left_ids = right_ids = np.empty(0, dtype=np.int64)
    sums = np.zeros((2, 0, 0))
    for piece in pieces:
        # Order rows by entry count so that each strip is uniformly dense or uniformly sparse.
        row_sizes = piece.groupby(rows)._column.transform("size")
        piece["row"] = piece.groupby([row_sizes, *rows]).ngroup()
        prev_ids = left_ids, right_ids
        left_ids, left = _band(piece, low, left_ids)
        right_ids, right = _band(piece, high, right_ids)
        if sums.shape[1:] != (len(left_ids), len(right_ids)):
            i, j = np.ix_(*map(np.searchsorted, (left_ids, right_ids), prev_ids))
            resized = np.zeros((2, len(left_ids), len(right_ids)))
            resized[:, i, j] = sums
            sums = resized
        for strip in sorted(left.keys() & right.keys()):
            _accumulate_strip(left[strip], right[strip], *sums)
    dots, shared_counts = sums
    i, j = np.nonzero(np.triu(shared_counts, 1) if low == high else shared_counts)
    return pd.DataFrame(
        {
            "a": np.minimum(left_ids[i], right_ids[j]),
            "b": np.maximum(left_ids[i], right_ids[j]),
            "dot": dots[i, j],
            "n_shared": shared_counts[i, j].astype(np.int64),
        }
    )


def _band(
    piece: pd.DataFrame, band: int, known: np.ndarray
) -> tuple[np.ndarray, dict[int, pd.DataFrame]]:
    """Return a band's column ids seen so far and its cells by strip, with positional indices."""
    entries = piece[piece._band == band]
    ids = np.union1d(known, entries._column)
    columns = np.searchsorted(ids, entries._column)
    strips, rows = np.divmod(entries.row.to_numpy(), _STRIP_ROWS)
    cells = pd.DataFrame(
        {"row": rows, "column": columns, "value": entries._value.to_numpy()}
    )
    return ids, dict(iter(cells.groupby(strips)))


def _accumulate_strip(
    left: pd.DataFrame, right: pd.DataFrame, dots: np.ndarray, shared_counts: np.ndarray
) -> None:
    row_sizes = [np.bincount(side.row, minlength=_STRIP_ROWS) for side in (left, right)]
    if row_sizes[0] @ row_sizes[1] <= dots.size:
        # Sparse path: with no more products than tile cells, dense matrices would be mostly zeros.
        pairs = left.merge(right, on="row")
        flat_indices = (pairs.column_x * dots.shape[1] + pairs.column_y).to_numpy()
        np.add.at(
            dots.ravel(), flat_indices, (pairs.value_x * pairs.value_y).to_numpy()
        )
        np.add.at(shared_counts.ravel(), flat_indices, 1.0)
        return
    left_values, left_mask = _to_dense(left, dots.shape[0])
    right_values, right_mask = _to_dense(right, dots.shape[1])
    dots += left_values.T @ right_values
    shared_counts += left_mask.T @ right_mask


def _to_dense(cells: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    values = np.zeros((_STRIP_ROWS, width))
    mask = np.zeros(values.shape, dtype=np.float32)
    values[cells.row, cells.column] = cells.value
    mask[cells.row, cells.column] = 1
    return values, mask
