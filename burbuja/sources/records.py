"""Tables keyed by record id, where lookup cost scales with the incoming batch, not the table."""

import bisect
import itertools
import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from burbuja.functions.arrays import json_literal, count_up_to
from burbuja.operators.groups import union_all
from burbuja.operators.joins import (
    build_id_bitmaps,
    filter_by_bitmaps,
    lookup_join,
    semi_join_ids,
)
from burbuja.operators.ordered import nulls_last, running_totals
from burbuja.sources.scratch import cached, materialize
from burbuja.sources.table import Folders, Marks, Table, require_columns

KEY = "id_registro"
FILE = "_file"

# Files are processed in batches, each broadcasting about this many ids or bitmaps.
_IDS_PER_LOT = 500_000
# Adjacent files totalling up to this many rows form a run, which a rewrite may compact.
_ROWS_PER_RUN = 2_000_000
_RUNS_PER_BATCH = 64


class RecordTable(Table):
    """A `Table` that tracks the min and max `KEY` of each file for data skipping.

    Jobs attach different metadata to a record, such as its region or source line, so schemas are
    merged on write: incoming rows may add or omit columns, and missing values read as null.
    """

    def find(self, records: DataFrame) -> DataFrame:
        """Return the stored rows whose id appears in ``records``, with a `FILE` column.

        Files whose key range contains none of the ids are skipped. Large lookups are batched, so
        a file is shuffled only if its own range contains too many of the ids to broadcast.
        """
        if not self.exists:
            return records.limit(0).withColumn(FILE, F.lit(""))
        stats = {
            file: entry for file, entry in self._spans().items() if entry[0] is not None
        }
        bounds = sorted({b for low, high, _ in stats.values() for b in (low, high + 1)})
        bounds_array = json_literal(
            json.dumps([b for b in bounds if b < 2**63]), "array<bigint>"
        )
        buckets = records.dropna(subset=KEY).select(
            count_up_to(bounds_array, F.col(KEY))
        )
        bucket_counts = buckets.toDF("stretch").groupBy("stretch").count().collect()
        counts_by_start = {
            bounds[bucket - 1]: count for bucket, count in bucket_counts if bucket
        }
        starts = sorted(counts_by_start)
        cumsum = list(itertools.accumulate(map(counts_by_start.get, starts), initial=0))

        def max_bitmaps(files: list[str]) -> int:
            low = min(stats[f][0] for f in files)
            high = max(stats[f][1] for f in files)
            n_ids = (
                cumsum[bisect.bisect_right(starts, high)]
                - cumsum[bisect.bisect_left(starts, low)]
            )
            return min(n_ids, high // 64 - low // 64 + 1)

        files = [file for file in sorted(stats, key=stats.get) if max_bitmaps([file])]
        if sum(count for _, count in bucket_counts) <= _IDS_PER_LOT:
            return filter_by_bitmaps(
                self._located(files), F.broadcast(build_id_bitmaps(records, KEY)), KEY
            )
        broadcast_files = [
            file for file in files if max_bitmaps([file]) <= _IDS_PER_LOT
        ]
        if not broadcast_files:
            return semi_join_ids(self._located(files), records, KEY)

        bitmaps = materialize(build_id_bitmaps(records, KEY).orderBy("_word"))
        matches = [
            filter_by_bitmaps(
                self._located(set(files) - set(broadcast_files)), bitmaps, KEY
            )
        ]
        for batch in group_consecutive(
            broadcast_files, lambda b: max_bitmaps(b) <= _IDS_PER_LOT
        ):
            low, high = stats[batch[0]][0], max(stats[file][1] for file in batch)
            batch_bitmaps = F.broadcast(
                bitmaps.filter(F.col("_word").between(low // 64, high // 64))
            )
            matches.append(
                materialize(filter_by_bitmaps(self._located(batch), batch_bitmaps, KEY))
            )
        return union_all(matches)

    def located(self) -> DataFrame:
        """Return all rows, with their source file in the `FILE` column."""
        return self._located(self._names())

    def rewrite(
        self,
        matched: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        marks: Marks | None = None,
    ) -> None:
        """Rewrite files containing ``matched`` rows, applying ``transform`` to all their rows."""
        files = {
            self._name_of(uri) for (uri,) in matched.select(FILE).distinct().collect()
        }
        existing = self._scan(files) if self.exists else matched.drop(FILE)
        self._add_to(self._without(files), sort_by_id(transform(existing)), marks)

    def exchange(
        self, matched: DataFrame, rows: DataFrame, marks: Marks | None = None
    ) -> None:
        """Atomically delete all rows with a ``matched`` id and insert ``rows``.

        If the affected files are small, their retained rows are sorted together with the new rows.
        Otherwise the retained rows are copied as is, and only the new rows are shuffled.
        """
        match_counts = dict(matched.groupBy(FILE).count().collect())
        files = set(map(self._name_of, match_counts))
        stats = self._spans()
        retained_batches = []
        if sum(stats[file][2] for file in files) > _ROWS_PER_RUN:
            retained_batches = self._others(
                materialize(matched.select(KEY, FILE)), match_counts
            )
        else:
            existing = self._scan(files) if self.exists else matched.drop(FILE)
            retained = lookup_join(
                existing, matched.select(KEY).distinct(), KEY, "left_anti"
            )
            rows = union_all([retained.select(existing.columns), rows])
        self._add_to(self._without(files), sort_by_id(rows), marks, retained_batches)

    def upsert(
        self,
        rows: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        marks: Marks | None = None,
    ) -> None:
        """Upsert ``rows`` by id, applying ``merge`` to their union with the matching stored rows.

        Files with no matching id are left untouched, so inserting new ids rewrites nothing.
        """
        if marks and self.has(marks):
            return
        with cached(self.find(rows)) as matched:
            self.exchange(matched, merge(union_all([matched.drop(FILE), rows])), marks)

    def file_sizes(self) -> list[int]:
        """Return the row count of each file."""
        return [n_rows for _, _, n_rows in self._spans().values()]

    def sort_into(self, n_files: int) -> None:
        """Rewrite the table into files with equal row counts, globally sorted by id, nulls last."""
        marker = f"sorted into {n_files} files"
        if self.has({marker: self.version}):
            return
        df = self.read()
        # A unique tie-breaker lets rows with the same id be split across files.
        sort_keys = [*nulls_last(KEY), "_row"]
        indexed = df.withColumn("_row", F.monotonically_increasing_id())
        ranked = running_totals(indexed, [], sort_keys, {"_rows": F.lit(1)})
        partition_id = F.expr(f"int(_rows_before * {n_files} div _rows_overall)")
        partitioned = ranked.repartitionById(
            n_files, partition_id
        ).sortWithinPartitions(*sort_keys)
        self.layout = None
        written = self._write(partitioned.select(df.columns), split_files=False)
        self._publish(df.schema, written, {**self.marks, marker: self.version + 1})

    def _without(self, files: set[str]) -> Folders:
        ranges = self._ranges(self._current("folders"))
        return {
            partition: [
                path
                for name in names
                for path in ([name] if files.isdisjoint(ranges[name]) else ranges[name])
                if path not in files
            ]
            for partition, names in self._current("folders").items()
        }

    def _others(
        self, matched: DataFrame, match_counts: Mapping[str, int]
    ) -> Iterator[DataFrame]:
        """Yield the rows of the files in ``match_counts`` in batches, excluding ``matched`` ids.

        Each run of files is scanned separately, so no task mixes distant id ranges.
        """
        stats_by_name = self._spans()
        stats = {uri: stats_by_name[self._name_of(uri)] for uri in match_counts}

        def run_fits(run: list[str]) -> bool:
            return sum(stats[uri][2] for uri in run) <= _ROWS_PER_RUN

        def count_ids(batch: list[list[str]]) -> int:
            return sum(match_counts[uri] for run in batch for uri in run)

        def batch_fits(batch: list[list[str]]) -> bool:
            return len(batch) <= _RUNS_PER_BATCH and count_ids(batch) <= _IDS_PER_LOT

        for batch in group_consecutive(
            group_consecutive(sorted(stats, key=stats.get), run_fits), batch_fits
        ):
            existing = union_all(self._scan(map(self._name_of, run)) for run in batch)
            ids = (
                matched.filter(F.col(FILE).isin(*itertools.chain(*batch)))
                .select(KEY)
                .distinct()
            )
            if count_ids(batch) <= _ROWS_PER_RUN:
                ids = F.broadcast(ids)
            yield lookup_join(existing, ids, KEY, "left_anti").select(existing.columns)

    def _schema_with(self, rows: DataFrame) -> StructType:
        dtypes = dict(self.read([]).dtypes)
        shared = [name for name in rows.columns if name in dtypes]
        require_columns(
            rows.select(shared), [(name, dtypes[name]) for name in shared], self.path
        )
        return StructType(
            [*self.schema, *(f for f in rows.schema if f.name not in dtypes)]
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        return sort_by_id(rows)

    def _details(self, folders: Folders) -> dict:
        return {"ranges": self._ranges(folders)}

    def _ranges(self, folders: Folders) -> dict[str, dict[str, list]]:
        """Return the per-file min id, max id and row count for each name in ``folders``."""
        known = self._current("ranges")
        known = known | {
            file: {file: s} for files in known.values() for file, s in files.items()
        }
        ranges = {
            name: known.get(name, {}) for names in folders.values() for name in names
        }
        if new_names := ranges.keys() - known.keys():
            ids = self._located(new_names, StructType.fromDDL(f"{KEY} bigint"))
            for uri, *stats in (
                ids.groupBy(FILE).agg(F.min(KEY), F.max(KEY), F.count("*")).collect()
            ):
                name = file = self._name_of(uri)
                while name and name not in new_names:
                    name = name.rpartition("/")[0]
                ranges[name][file] = stats
        return ranges

    def _spans(self) -> dict[str, list]:
        ranges = self._ranges(self._current("folders"))
        return {
            file: stats for files in ranges.values() for file, stats in files.items()
        }

    def _located(
        self, names: Collection[str], schema: StructType | None = None
    ) -> DataFrame:
        df = self._scan(names, schema)
        return df.withColumn(FILE, F.col("_metadata.file_path") if names else F.lit(""))

    def _name_of(self, uri: str) -> str:
        return unquote(uri).replace(":///", ":/", 1).removeprefix(f"{self.path}/")


def sort_by_id(rows: DataFrame) -> DataFrame:
    """Sort rows by id so that each output file covers a narrow id range."""
    with_partition_id = rows.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.orderBy(F.asc_nulls_last(KEY), "_origin").drop("_origin")


def group_consecutive(items: Iterable, fits: Callable[[list], bool]) -> list[list]:
    """Greedily group consecutive items while ``fits`` holds; oversized items are grouped alone."""
    groups = []
    for item in items:
        if groups and fits([*groups[-1], item]):
            groups[-1].append(item)
        else:
            groups.append([item])
    return groups
