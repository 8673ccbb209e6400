"""Tests for shard transfer planning and resharding."""

import itertools
import random
from collections import Counter

import pytest

from burbuja.llm.flow import min_cost_max_flow
from burbuja.llm.queries import balanced_shards
from burbuja.llm.sharding import (
    even_capacities,
    open_shards,
    plan_transfers,
    read_shards,
    reshard,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import documents, make_text


@pytest.mark.parametrize("seed", range(5))
def test_min_cost_flow_matches_brute_force_assignment(seed):
    rng, n = random.Random(seed), 6
    costs = [[rng.randrange(20) for _ in range(n)] for _ in range(n)]
    arcs = [(i, n + j, 1, costs[i][j]) for i in range(n) for j in range(n)]
    arcs += [
        arc for i in range(n) for arc in [("source", i, 1, 0), (n + i, "sink", 1, 0)]
    ]
    flow_costs = [
        costs[i][j - n] for (i, j, _), _ in min_cost_max_flow(arcs, "source", "sink")
    ]
    totals = (
        sum(map(list.__getitem__, costs, p)) for p in itertools.permutations(range(n))
    )
    assert len(flow_costs) == n and sum(flow_costs) == min(totals)


@pytest.mark.parametrize("n_new", [1500, 2500])
def test_plan_moves_only_excess_bytes_and_prefers_same_zone(n_new):
    rng = random.Random(n_new)
    sizes = Counter({shard: rng.randrange(1000) for shard in range(2000)})
    capacities = [rng.randrange(500, 900) for _ in range(n_new)]
    zones = {shard: shard // 500 for shard in range(2500)}
    transfers = plan_transfers(sizes, capacities, zones)
    capacity_by_shard = Counter(dict(enumerate(capacities)))
    sent = Counter()
    received = Counter()
    excess = Counter()
    for source_shard, target_shard, n_bytes in transfers:
        sent[source_shard] += n_bytes
        received[target_shard] += n_bytes
    for shard, zone in zones.items():
        excess[zone] += sizes[shard] - capacity_by_shard[shard]
    assert sent == sizes and received <= capacity_by_shard
    assert (
        sum(t.n_bytes for t in transfers if t.old != t.new)
        == (sizes - capacity_by_shard).total()
    )
    assert (
        sum(t.n_bytes for t in transfers if zones[t.old] != zones[t.new])
        == (+excess).total()
    )


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError, match="must hold 10 bytes"):
        plan_transfers({0: 10}, [4, 5])


def test_reshard_preserves_rows_and_reuses_unchanged_files(spark, tmp_path):
    rows = (
        [(i, make_text(i, i % 50)) for i in range(300)]
        + [(7, "same")] * 150
        + [(None, None)]
    )
    source_dir = f"{tmp_path}/odd [name] 100%"
    out_dir = f"{tmp_path}/shards"
    documents(spark, rows).write.parquet(source_dir)
    source_shards = open_shards(spark, source_dir)
    five_shards = reshard(
        spark, source_shards, even_capacities(source_shards, 5), out_dir
    )
    sizes = five_shards.sizes()
    assert max(sizes.values()) - min(sizes.values()) <= 2 * (16 + len(make_text(0, 49)))

    four_shards = reshard(spark, five_shards, [sizes.total()] * 4, out_dir)
    assert {file for file in five_shards.files if file.shard < 4} < set(
        four_shards.files
    )
    assert open_shards(spark, out_dir) == four_shards
    sharded_df = read_shards(spark, four_shards)
    assert_same_rows(
        sharded_df.select("doc_id", "text", "path"), [(*row, "own") for row in rows]
    )
    counts = Counter(row.shard for row in sharded_df.collect())
    expected_slots = [
        (shard, slot) for shard in range(4) for slot in range(counts[shard])
    ]
    assert_same_rows(sharded_df.select("shard", "slot"), expected_slots)


@pytest.mark.parametrize(
    "rows", [[], [(1, "ñ" * 500_000), (2, ""), (3, None)]], ids=len
)
def test_fewer_documents_than_shards(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sharded_df = balanced_shards(spark, str(tmp_path)).select("doc_id", "size")
    assert_same_rows(
        sharded_df, [(i, 16 + len((text or "").encode())) for i, text in rows]
    )
