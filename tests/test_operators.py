"""Tests for generic operators against brute-force references and under data skew."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from burbuja.operators import ordered
from burbuja.operators.asof import build_timelines, value_as_of
from burbuja.operators.bloom import build_filter, probe_filter
from burbuja.operators.clipping import clip_outliers
from burbuja.operators.cross_products import cross_products
from burbuja.operators.gaps import find_missing_ranges
from burbuja.operators.graph import connected_components, resolve_chains
from burbuja.operators.groups import collect_at_most, top_per_group
from burbuja.operators.itemsets import top_itemsets
from burbuja.operators.joins import lookup_join, null_safe_join, semi_join_ids
from burbuja.operators.matching import one_edit_links, edit_distance_join
from burbuja.operators.ordered import (
    sort_with_rank_by_counts,
    sort_with_rank,
    nulls_last,
    running_totals,
)
from burbuja.operators.percentiles import exact_percentiles
from tests.comparing import assert_same_rows
from tests.helpers import (
    sigma_clip,
    components,
    edit_distance,
    largest_partition_share,
    get_physical_plan,
)


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows.

    Disables AQE partition coalescing so the session keeps its eight shuffle partitions.
    """
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(0, 90_000, 1, 16).selectExpr("if(id % 3 = 0, 500, id) AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffled_lookup_join_matches_regular_join(spark, no_broadcast, how):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 1, nullif(id % 50, 2)) AS key", "id % 7 AS x"
    )
    lookup = spark.range(40).selectExpr("nullif(id % 30, 5) AS key", "id AS y")
    assert_same_rows(lookup_join(df, lookup, "key", how), df.join(lookup, "key", how))
    assert_same_rows(
        lookup_join(df, lookup, "key", how, null_safe=True),
        null_safe_join(df, lookup, "key", how),
    )


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, small_partitions):
    skewed = skewed.withColumn("payload", F.sha2(F.rand(1).cast("string"), 256))
    lookup = spark.range(90_000).selectExpr("id AS key", "nullif(id, -1) AS value")
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(skewed, lookup, "key"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    joined = lookup_join(skewed, lookup.alias("again"), "key")
    assert "Broadcast" not in get_physical_plan(joined)
    assert (
        largest_partition_share(joined)
        < 0.25
        < largest_partition_share(skewed.repartition("key"))
    )


def test_skew_join_applies_between_aggregations_on_join_key(
    spark, skewed, no_broadcast, small_partitions
):
    df = skewed.withColumn("payload", F.sha2(F.rand(1).cast("string"), 256))
    joined = lookup_join(df, skewed.groupBy("key").count(), "key")
    summary = joined.groupBy("key").agg(F.max("payload"), F.max("count"))
    summary.collect()
    assert "skew=true" in get_physical_plan(summary)


def test_rank_by_counts_splits_hot_key_and_materializes_only_counts(skewed):
    with mock.patch.object(
        ordered, "materialize", wraps=ordered.materialize
    ) as materialize_spy:
        ranked = sort_with_rank_by_counts(skewed, ["key"], "position")
    assert [call.args[0].count() for call in materialize_spy.call_args_list] == [60_000]
    keys, ranks = zip(*ranked.collect())
    assert list(keys) == sorted(keys) and list(ranks) == list(
        np.searchsorted(keys, keys) + 1
    )
    assert largest_partition_share(ranked) < 0.25


@pytest.mark.parametrize("drawn", ["false", "key IS NULL", "key > 45"])
def test_ranks_do_not_depend_on_sample(spark, drawn):
    df = spark.range(500).selectExpr("nullif(id % 50, 49) AS key")
    ranked = sort_with_rank_by_counts(df, ["key"], "position", sample=df.filter(drawn))
    keys = [*range(49), None]
    assert ranked.collect() == [
        (key, 10 * n + 1) for n, key in enumerate(keys) for _ in range(10)
    ]


def test_bitmap_semi_join_keeps_matching_ids(spark, rng):
    left_ids, right_ids = (
        [rng.randrange(-300, 300) for _ in range(200)] + [None, -(2**63)] for _ in "ab"
    )
    dfs = [
        spark.createDataFrame([(i,) for i in ids], "id bigint")
        for ids in (left_ids, right_ids)
    ]
    assert_same_rows(
        semi_join_ids(*dfs, "id"),
        [(i,) for i in left_ids if i is not None and i in right_ids],
    )


def test_top_per_group_limits_before_shuffle(skewed):
    plan = get_physical_plan(
        top_per_group(skewed.withColumn("x", F.rand(1)), "key", ["x"], 3, "rank")
    )
    assert "Partial" in plan.partition("Exchange")[2]


def test_collect_at_most_raises_above_limit(spark):
    assert len(collect_at_most(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="at most 3 ids"):
        collect_at_most(spark.range(4), 3, "ids")


def test_running_totals(spark, rng):
    rows = [
        (
            rng.choice([1, 1, None, rng.randrange(99)]),
            rng.choice([None, 5, rng.randrange(300)]),
            amount,
        )
        for amount in [None, -4, 1, 7] * 300
    ]
    df = spark.createDataFrame(rows, "g int, k int, x int")
    expected = []
    for group, key, amount in rows:
        sort_key = 999 if key is None else key
        group_rows = [
            (999 if k is None else k, x or 0) for g, k, x in rows if g == group
        ]
        sums = (
            sum(x for k, x in group_rows if k < limit)
            for limit in (sort_key, sort_key + 1, 1000)
        )
        expected.append((group, key, amount, *sums))
    assert_same_rows(running_totals(df, ["g"], nulls_last("k"), {"x": "x"}), expected)


def test_sort_with_rank_orders_rows_and_spreads_ties_across_partitions(skewed):
    ranked = sort_with_rank(skewed, ["key"], "position")
    rows = ranked.collect()
    rank_by_key = {}
    for row_number, key in enumerate(sorted(row.key for row in rows), start=1):
        assert tuple(rows[row_number - 1]) == (
            key,
            rank_by_key.setdefault(key, row_number),
        )
    assert len(rows) == 90_000 and largest_partition_share(ranked) < 0.25
    assert (
        get_physical_plan(ranked.alias("fresh")).count("Exchange rangepartitioning")
        == 1
    )


@pytest.mark.parametrize("values_per_task", [1_000_000, 1])
def test_exact_percentiles_with_single_or_multiple_tasks(spark, rng, values_per_task):
    groups = {
        None: [3],
        1: [1, 2, 3, 4],
        2: [rng.randrange(-200, 200) for _ in range(700)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, (9, None)], "k int, v int")
    percentiles = {"least": 0, "half": 50, "nearly_all": 99}
    expected = [
        (
            key,
            len(values),
            *np.percentile(values, [0, 50, 99], method="inverted_cdf").tolist(),
        )
        for key, values in groups.items()
    ]
    actual = exact_percentiles(
        df, "k", "v", percentiles, values_per_task=values_per_task
    )
    assert_same_rows(actual, expected)


def test_value_as_of(spark, rng):
    def make_date(offset):
        return date(2024, 1, 1) + timedelta(days=offset)

    history = [
        (size, make_date(n), n)
        for size in (1, 2, 3, 7, 8, 9, 64)
        for n in rng.sample(range(70), size)
    ]
    timelines = build_timelines(
        spark.createDataFrame(history, "key int, since date, v int"),
        "key",
        "since",
        "v",
    )
    lookups = timelines.withColumn(
        "day", F.explode(F.lit([None, *map(make_date, range(-1, 72))]))
    )
    for key, as_of, actual in lookups.select(
        "key", "day", value_as_of("timeline", "day")
    ).collect():
        assert actual == max(
            (v for k, d, v in history if k == key and as_of and d <= as_of),
            default=None,
        )


def test_missing_ranges(spark, rng):
    centres = [-(2**63) + 200, -(2**43), 0, 2**22, 2**43, 2**63 - 200]
    ids = sorted(
        {
            c + i
            for c in centres
            for i in range(-200, 200)
            if i > 50 or rng.random() < 0.8
        }
    )
    ids = sorted({*ids, *range(6400, 6463)})
    df = spark.createDataFrame([(i,) for i in [*ids, *ids[:9], None]], "id bigint")
    expected = [(a + 1, b - 1) for a, b in itertools.pairwise(ids) if b - a > 1]
    assert_same_rows(find_missing_ranges(df, "id"), expected)


def test_resolve_chains_handles_paths_and_cycles(spark):
    edges = {**{n: n + 1 for n in range(100)}, 200: 50, 300: 300, 400: 401, 401: 400}
    edges.update({n: n - 1 for n in range(402, 440)})
    expected = [(n, 100, 100 - n) for n in range(100)] + [(200, 100, 51)]
    expected += [(n, None, None) for n in edges if n >= 300]
    df = spark.createDataFrame(edges.items(), "node bigint, target bigint")
    assert_same_rows(resolve_chains(df), expected)


def test_connected_components(spark, rng):
    path = rng.sample(range(150), 150)
    edges = [
        *itertools.pairwise(path),
        *((260, n) for n in range(200, 260)),
        (999, 999),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    groups = components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(group)) for node, group in groups.items() if node != min(group)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )


def random_words(rng, count):
    return [
        "".join(rng.choices("abñ\U0001f964", k=rng.randrange(9))) for _ in range(count)
    ]


def test_one_edit_links_match_brute_force_components(spark, rng):
    words = random_words(rng, 250) + ["x" * 300, "x" * 150 + "y" + "x" * 150]
    entries = [
        (i, 0 if len(word) > 9 else rng.randrange(3), word)
        for i, word in enumerate(words)
    ]
    reference_edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(entries, 2)
        if a[1] == b[1] and edit_distance(a[2], b[2]) <= 1
    ]
    edges = one_edit_links(
        spark.createDataFrame(entries, "id bigint, block int, text string")
    )
    ids = set(range(len(words)))
    assert components(ids, edges.collect()) == components(ids, reference_edges)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, rng, max_edits):
    texts = set(random_words(rng, 120))
    names = set(random_words(rng, 120))
    actual = edit_distance_join(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        spark.createDataFrame([(name,) for name in names], "name string"),
        max_edits,
    )
    all_pairs = [
        (text, name, edit_distance(text, name)) for text in texts for name in names
    ]
    assert_same_rows(actual, [pair for pair in all_pairs if pair[2] <= max_edits])


@pytest.mark.parametrize("sizes", [{}, {"band_columns": 7, "chunk_entries": 300}])
def test_cross_products(spark, sizes):
    generator = np.random.default_rng(3)
    matrix = generator.integers(1, 9, (5000, 30)) * (
        generator.random((5000, 30)) < 0.03
    )
    matrix[0], matrix[:, 0] = 2, 3
    cells = [(int(r), int(c), int(matrix[r, c])) for r, c in zip(*matrix.nonzero())]
    dot_products = matrix.T @ matrix
    cooccurrences = np.sign(matrix).T @ np.sign(matrix)
    pairs = itertools.combinations(range(30), 2)
    expected = [
        (a, b, float(dot_products[a, b]), int(cooccurrences[a, b])) for a, b in pairs
    ]
    entries = spark.createDataFrame(cells, "r bigint, c bigint, v bigint")
    assert_same_rows(cross_products(entries, "r", "c", "v", **sizes), expected)


@pytest.mark.parametrize(
    ("chances", "n_seeds"),
    [
        ([0.2] * 14, 5),
        ([1] * 9, 5),
        ([1 / (14 - i) for i in range(14)], 5),
        ([0.3] * 12, 2),
    ],
    ids=["flat", "saturated", "steep", "useless seeds"],
)
def test_top_itemsets(spark, rng, chances, n_seeds):
    baskets = {
        (place, period): [
            item for item, prob in enumerate(chances) if rng.random() < prob
        ]
        for place in range(2)
        for period in range(-30, 70)
    }
    nonempty_baskets = [items for items in baskets.values() if items]
    counts = Counter(
        s
        for items in nonempty_baskets
        for n in (1, 2, 3)
        for s in itertools.combinations(items, n)
    )
    expected = []
    for size in (2, 3):
        ranked = sorted((-n, s) for s, n in counts.items() if len(s) == size and n > 1)
        for rank, (_, items) in enumerate(ranked[:8], start=1):
            expected_support = np.prod(
                [counts[(item,)] / len(nonempty_baskets) for item in items]
            )
            lift = float(counts[items] / len(nonempty_baskets) / expected_support)
            expected.append((size, rank, *(*items, None)[:3], counts[items], lift))
    basket_items = [
        (*basket, item) for basket, items in baskets.items() for item in items
    ]
    df = spark.createDataFrame(basket_items, "place bigint, period bigint, item bigint")
    assert_same_rows(top_itemsets(df, k=8, n_seeds=n_seeds, n_first_items=6), expected)


@pytest.mark.parametrize("values_per_task", [100_000, 1])
def test_clip_outliers_with_single_or_multiple_tasks(spark, rng, values_per_task):
    groups = {
        1: [7],
        2: [4] * 30,
        # With nine equal values, the tenth is exactly three standard deviations from the mean.
        3: [1] * 9 + [2**31 - 1],
        4: [1] * 10 + [2],
        5: [rng.randrange(1, 20) for _ in range(200)] + [60, 300, 9000, 2**31 - 1],
    }
    df = spark.createDataFrame(
        [(k, v) for k, vs in groups.items() for v in vs], "k bigint, v int"
    )
    actual = clip_outliers(df, "k", "v", values_per_task=values_per_task)
    assert_same_rows(
        actual, [(key, *sigma_clip(values)) for key, values in groups.items()]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = build_filter(spark.range(0, 100_000, 2), "id")
    probed = probe_filter(spark.range(100_000), bloom, "id", "maybe")
    rates = dict(
        probed.groupBy(F.col("id") % 2).agg(F.avg(F.col("maybe").cast("int"))).collect()
    )
    assert rates[0] == 1 and rates[1] < 0.005
