"""Change the number or sizes of a corpus's shards with minimal data movement.

A shard is a list of Parquet files. Resharding rewrites only the affected files and atomically
commits a manifest listing both new and unchanged files. Document text is never shuffled.
"""

import itertools
from collections import Counter, defaultdict
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from burbuja.llm.documents import create_local_dataframe, text_or_empty
from burbuja.llm.flow import min_cost_max_flow
from burbuja.operators.joins import lookup_join, unique_column_name
from burbuja.operators.ordered import running_totals
from burbuja.session import empty_dataframe
from burbuja.sources.files import Journal, escape_glob, unique_name

ROW_OVERHEAD = 16


class ShardFile(NamedTuple):
    """A data file in a shard, with its row count and total document size in bytes."""

    shard: int
    path: str
    n_rows: int
    n_bytes: int


class Shards(NamedTuple):
    """The ordered file list and schema of a sharded corpus."""

    files: list[ShardFile]
    schema: StructType

    def sizes(self) -> Counter[int]:
        """Return the size of each shard in bytes."""
        sizes: Counter[int] = Counter()
        for file in self.files:
            sizes[file.shard] += file.n_bytes
        return sizes


class Transfer(NamedTuple):
    """Bytes to move from shard ``old`` to shard ``new``, or to retain if the two are equal."""

    old: int
    new: int
    n_bytes: int


class _Block(NamedTuple):
    start: int
    end: int
    shard: int


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (zero if null) plus `ROW_OVERHEAD`."""
    return F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD


def open_shards(spark: SparkSession, corpus_dir: str) -> Shards:
    """Load shards from the latest manifest. Without one, treat each Parquet file as a shard."""
    manifest = Journal(spark, f"{corpus_dir}/_manifests").latest
    if manifest:
        files = [ShardFile(*file) for file in manifest["files"]]
        return Shards(files, StructType.fromJson(manifest["schema"]))
    docs = spark.read.parquet(escape_glob(corpus_dir), recursiveFileLookup=True)
    return Shards(
        [ShardFile(i, *stats) for i, stats in enumerate(_collect_file_stats(docs))],
        docs.schema,
    )


def read_shards(spark: SparkSession, shards: Shards) -> DataFrame:
    """Read documents, adding ``shard`` and ``slot``, a contiguous zero-based index per shard."""
    file_offsets, row_counts = [], Counter()
    for file in shards.files:
        file_offsets.append((file.path, file.shard, row_counts[file.shard]))
        row_counts[file.shard] += file.n_rows
    layout_df = create_local_dataframe(
        spark, file_offsets, "path string, shard int, first_slot bigint"
    )
    joined_df = lookup_join(
        _scan(spark, shards.files, shards.schema), layout_df, "path"
    )
    slot = F.col("first_slot") + F.col("row")
    document = (
        F.col("document").withField("shard", F.col("shard")).withField("slot", slot)
    )
    return joined_df.select(document.alias("document")).select("document.*")


def even_capacities(shards: Shards, n_shards: int) -> list[int]:
    """Return ``n_shards`` evenly sized capacities that sum to exactly the corpus size."""
    base_size, remainder = divmod(shards.sizes().total(), n_shards)
    return [base_size + (shard < remainder) for shard in range(n_shards)]


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Plan transfers between shards of the given ``sizes`` so that none exceeds its new capacity.

    Solves a minimum-cost flow problem where a byte costs 0 to keep, 1 to move within a zone and 2
    to move across ``zones``, such as racks or regions. Transfers are routed through one hub per
    zone, so the graph grows linearly with the shard count. The plan minimizes total bytes moved
    first, then cross-zone bytes.
    """
    total = sum(sizes.values())
    get_zone = (zones or {}).get
    if min(capacities, default=0) < 0 or sum(capacities) < total:
        raise ValueError(
            f"capacities cannot be negative, and must hold {total} bytes together"
        )
    arcs = []
    for shard, size in sorted(sizes.items()):
        old_node = ("old", shard)
        hub = ("zone", get_zone(shard))
        arcs += [
            ("source", old_node, size, 0),
            (old_node, ("new", shard), size, 0),
            (old_node, hub, size, 1),
        ]
    for shard, capacity in enumerate(capacities):
        new_node = ("new", shard)
        arcs += [
            (("zone", get_zone(shard)), new_node, capacity, 0),
            (new_node, "sink", capacity, 0),
        ]
    for zone in dict.fromkeys(map(get_zone, [*sizes, *range(len(capacities))])):
        arcs += [
            (("zone", zone), "between", total, 1),
            ("between", ("zone", zone), total, 0),
        ]
    flow_paths = min_cost_max_flow(arcs, "source", "sink")
    return sorted(
        Transfer(path[0][1], path[-2][1], n_bytes) for path, n_bytes in flow_paths
    )


def reshard(
    spark: SparkSession,
    shards: Shards,
    capacities: Sequence[int],
    out_dir: str,
    zones: Mapping[int, Hashable] | None = None,
) -> Shards:
    """Redistribute the corpus into one shard per entry in ``capacities``, using `plan_transfers`.

    Each source shard keeps its leading bytes and transfers the rest in contiguous blocks. Documents
    are never split, so a shard can differ from its planned size by about one document, and may be
    left empty when a document exceeds its capacity. Files with no planned moves are neither read
    nor rewritten; the new manifest in ``out_dir`` references them in place. No files are deleted,
    and an interrupted run commits nothing.

    Placement depends only on the length of ``text`` (zero if null). Every row is preserved exactly
    once and unchanged, including duplicates and null ids. An empty corpus produces no shard files.
    """
    manifests = Journal(spark, f"{out_dir}/_manifests")
    transfers = plan_transfers(shards.sizes(), capacities, zones)
    affected_files = {
        file: blocks
        for file, blocks in _blocks_by_file(shards.files, transfers).items()
        if any(block.shard != file.shard for block in blocks)
    }
    files = [file for file in shards.files if file not in affected_files]
    if affected_files:
        routes = _align_blocks_to_documents(
            affected_files,
            _find_boundary_documents(spark, affected_files, shards.schema),
        )
        affected_df = _scan(spark, list(affected_files), shards.schema)
        files += _rewrite_shards(
            affected_df, routes, f"{out_dir}/{unique_name('files')}"
        )
    files.sort(key=lambda file: file.shard)
    manifests.add(
        {"schema": shards.schema.jsonValue(), "files": files, "transfers": transfers}
    )
    return Shards(files, shards.schema)


def _located(docs: DataFrame) -> DataFrame:
    """Wrap each file scan row in a ``document`` struct and add ``path``, ``row`` and ``size``."""
    metadata = docs.metadataColumn("_metadata")
    return docs.select(
        F.replace(metadata["file_path"], F.lit(":///"), F.lit(":/")).alias("path"),
        metadata["row_index"].alias("row"),
        document_size().alias("size"),
        F.struct("*").alias("document"),
    )


def _scan(
    spark: SparkSession, files: Sequence[ShardFile], schema: StructType
) -> DataFrame:
    if not files:
        scan_schema = StructType.fromDDL("path string, row bigint, size bigint").add(
            "document", schema
        )
        return empty_dataframe(spark, scan_schema)
    paths = [escape_glob(unquote(file.path)) for file in files]
    return _located(spark.read.schema(schema).parquet(*paths))


def _collect_file_stats(docs: DataFrame) -> list[tuple[str, int, int]]:
    stats_df = _located(docs).groupBy("path").agg(F.count("*"), F.sum("size"))
    return sorted(map(tuple, stats_df.collect()))


def _blocks_by_file(
    files: Sequence[ShardFile], transfers: Sequence[Transfer]
) -> dict[ShardFile, list[_Block]]:
    """Map each source shard's transfers to byte ranges in its files, with retained bytes first."""
    pending = defaultdict(list)
    for source, target, n_bytes in sorted(
        transfers, key=lambda t: (t.old == t.new, -t.new)
    ):
        pending[source].append((target, n_bytes))
    file_blocks = defaultdict(list)
    for file in files:
        start = 0
        while start < file.n_bytes:
            target, n_bytes = pending[file.shard].pop()
            block_size = min(n_bytes, file.n_bytes - start)
            file_blocks[file].append(_Block(start, start + block_size, target))
            if block_size < n_bytes:
                pending[file.shard].append((target, n_bytes - block_size))
            start += block_size
    return file_blocks


def _find_boundary_documents(
    spark: SparkSession,
    file_blocks: Mapping[ShardFile, list[_Block]],
    schema: StructType,
) -> list[tuple[str, int, int, int]]:
    """Return the path, row index and byte range of each document containing a block boundary."""
    boundaries = [
        (file.path, block.start)
        for file, blocks in file_blocks.items()
        for block in blocks[1:]
    ]
    if not boundaries:
        return []
    scan_df = _scan(
        spark, [file for file, blocks in file_blocks.items() if len(blocks) > 1], schema
    )
    offsets_df = running_totals(
        scan_df.drop("document"), ["path"], ["row"], {"bytes": "size"}
    )
    candidates_df = lookup_join(
        offsets_df,
        create_local_dataframe(spark, boundaries, "path string, cut bigint"),
        "path",
    )
    boundary_df = candidates_df.filter("bytes_before <= cut AND cut < bytes_through")
    return list(
        {
            tuple(r)
            for r in boundary_df[
                "path", "row", "bytes_before", "bytes_through"
            ].collect()
        }
    )


def _align_blocks_to_documents(
    file_blocks: Mapping[ShardFile, list[_Block]],
    boundary_docs: Sequence[tuple[str, int, int, int]],
) -> list[tuple[str, int, int, int]]:
    """Return the path, row range and target shard of each block.

    A document spanning several blocks is assigned to the shard that would otherwise have the
    largest deficit. Documents are assigned largest first so smaller ones can offset the imbalance.
    """
    blocks_by_path = {file.path: blocks for file, blocks in file_blocks.items()}
    surplus, first_rows = Counter(), {}
    for path, row, start, end in sorted(boundary_docs, key=lambda d: (d[2] - d[3], d)):
        overlaps = (
            (b, min(b.end, end) - max(b.start, start)) for b in blocks_by_path[path]
        )
        overlap_bytes = {block: n_bytes for block, n_bytes in overlaps if n_bytes > 0}
        target_block = min(
            overlap_bytes, key=lambda block: surplus[block.shard] - overlap_bytes[block]
        )
        surplus[target_block.shard] += end - start
        for block, n_bytes in overlap_bytes.items():
            surplus[block.shard] -= n_bytes
            if block.start >= start:
                first_rows[path, block] = row + (block.start > target_block.start)
    routes = []
    for file, blocks in file_blocks.items():
        bounds = [first_rows.get((file.path, block), 0) for block in blocks] + [
            file.n_rows
        ]
        spans = zip(itertools.pairwise(bounds), blocks)
        routes += [(file.path, *row_range, block.shard) for row_range, block in spans]
    return routes


def _rewrite_shards(
    scan_df: DataFrame, routes: Sequence[tuple], out_dir: str
) -> list[ShardFile]:
    spark = scan_df.sparkSession
    schema = scan_df.schema["document"].dataType
    shard_col = unique_column_name("shard", scan_df.select("document.*"))
    routes_df = create_local_dataframe(
        spark, routes, "path string, first_row bigint, end_row bigint, shard int"
    )
    routed_df = lookup_join(scan_df, routes_df, "path").filter(
        "first_row <= row AND row < end_row"
    )
    output_df = routed_df.select("document.*", F.col("shard").alias(shard_col))
    output_df.write.partitionBy(shard_col).parquet(out_dir)
    written_df = spark.read.schema(schema).parquet(
        escape_glob(out_dir), recursiveFileLookup=True
    )
    return [
        ShardFile(
            int(path.split("/")[-2].removeprefix(f"{shard_col}=")),
            path,
            n_rows,
            n_bytes,
        )
        for path, n_rows, n_bytes in _collect_file_stats(written_df)
    ]
