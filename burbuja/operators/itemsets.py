"""Exact top-k frequent item pairs and triples, without enumerating each basket's combinations."""

import itertools
import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.functions.arrays import json_literal
from burbuja.functions.bits import bitmap_bit_mask, bitmap_word_index
from burbuja.operators.cross_products import cross_products
from burbuja.operators.groups import top_per_group, union_all
from burbuja.operators.joins import lookup_join, with_size_stats
from burbuja.sources.scratch import materialize

MIN_BASKETS = 2


class Cutoff(NamedTuple):
    """The support and first two items (tie-breakers) of the lowest-ranked qualifying itemset."""

    n_baskets: int = MIN_BASKETS
    a: int = 2**63 - 1
    b: int = 2**63 - 1


def top_itemsets(
    basket_items: DataFrame, k: int, *, n_seeds: int = 24, n_first_items: int = 512
) -> DataFrame:
    """Return the top ``k`` pairs and top ``k`` triples ``a < b < c`` by support, with their lift.

    ``basket_items`` has one row per ``item`` and basket, where a basket is a ``place`` and an
    integer ``period``. It is scanned several times. Ties are broken by ascending item id.

    By the Apriori property, an itemset's support never exceeds that of its subsets. All itemsets
    meeting a minimum support can therefore be built from the items, then the pairs, that meet it.
    Itemsets of the ``n_seeds`` most frequent items give a safe lower bound for that threshold.
    Since the bound may be far too low, the search starts at a threshold that admits about
    ``n_first_items`` items and halves it until ``k`` itemsets of each size qualify. Neither
    parameter affects the result.
    """
    supports = materialize(
        basket_items.groupBy("item").agg(F.count("*").alias("support"))
    )
    top_items = supports.orderBy(F.desc("support"), "item").take(
        max(n_first_items, n_seeds + 1)
    )
    seeds = _enumerate_itemsets(
        basket_items.sparkSession, [row.item for row in top_items[:n_seeds]]
    )
    top_k = materialize(_top_k_per_size(_count_support(basket_items, seeds), k))
    cutoff_support, triple_cutoff = _compute_cutoffs(top_k, k)

    # The search is complete for itemsets with at least this support.
    min_support = top_items[n_seeds].support + 1 if len(top_items) > n_seeds else 0
    while cutoff_support < min_support:
        min_support = max(cutoff_support, min(min_support // 2, top_items[-1].support))
        pairs = _frequent_pairs(basket_items, supports, min_support)
        triples = _count_support(
            basket_items, materialize(_candidate_triples(pairs, triple_cutoff))
        )
        candidates = union_all([top_k.drop("set_size", "set_rank"), pairs, triples])
        top_k = materialize(_top_k_per_size(candidates.distinct(), k))
        cutoff_support, triple_cutoff = _compute_cutoffs(top_k, k)
    return _with_lift(
        top_k, supports, basket_items.select("place", "period").distinct().count()
    )


def _enumerate_itemsets(spark: SparkSession, items: list[int]) -> DataFrame:
    itemsets = [
        dict(zip("abc", itemset))
        for size in (2, 3)
        for itemset in itertools.combinations(sorted(items), size)
    ]
    literal = json_literal(
        json.dumps(itemsets), "array<struct<a: bigint, b: bigint, c: bigint>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(literal))


def _compute_cutoffs(top_k: DataFrame, k: int) -> tuple[int, Cutoff]:
    """Return the lowest support that could still rank in the top ``k``, and the triple cutoff."""
    kth_rows = (
        top_k.filter(F.col("set_rank") == k)
        .select("set_size", *Cutoff._fields)
        .collect()
    )
    cutoffs = {2: Cutoff(), 3: Cutoff()} | {
        size: Cutoff(*fields) for size, *fields in kth_rows
    }
    return min(cutoff.n_baskets for cutoff in cutoffs.values()), cutoffs[3]


def _top_k_per_size(itemsets: DataFrame, k: int) -> DataFrame:
    frequent = itemsets.filter(F.col("n_baskets") >= MIN_BASKETS)
    with_size = frequent.selectExpr("if(c IS NULL, 2, 3) AS set_size", "*")
    return top_per_group(
        with_size, "set_size", [F.desc("n_baskets"), "a", "b", "c"], k, "set_rank"
    )


def _count_support(basket_items: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the baskets containing each candidate by intersecting bitmaps of 64 periods each."""
    items = candidates.selectExpr("explode(array(a, b, c)) AS item").distinct()
    bitmaps = materialize(
        lookup_join(basket_items, items, "item", "left_semi")
        .groupBy("item", "place", bitmap_word_index("period").alias("word"))
        .agg(F.bit_or(bitmap_bit_mask("period")).alias("bits"))
    )

    def get_bitmaps(item_col: str) -> DataFrame:
        return bitmaps.withColumnsRenamed(
            {"item": item_col, "bits": f"bits_{item_col}"}
        )

    joined = lookup_join(
        get_bitmaps("a"), candidates.selectExpr("*", "coalesce(c, b) AS last"), "a"
    )
    for item_col in ("b", "last"):
        joined = joined.join(get_bitmaps(item_col), [item_col, "place", "word"])
    support = F.expr("sum(bit_count(bits_a & bits_b & bits_last))")
    return joined.groupBy("a", "b", "c").agg(support.alias("n_baskets"))


def _frequent_pairs(
    basket_items: DataFrame, supports: DataFrame, min_support: int
) -> DataFrame:
    frequent = with_size_stats(
        supports.filter(F.col("support") >= min_support).select("item")
    )
    entries = lookup_join(basket_items, frequent, "item", "left_semi").withColumn(
        "one", F.lit(1)
    )
    pairs = cross_products(entries, ["place", "period"], "item", "one")
    pair_counts = pairs.selectExpr("a", "b", "n_shared AS n_baskets")
    return materialize(pair_counts.filter(F.col("n_baskets") >= min_support))


def _candidate_triples(pairs: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Return triples whose pairs all meet the cutoff and whose first pair passes the tie-break."""
    frequent = pairs.filter(F.col("n_baskets") >= cutoff.n_baskets)
    prefixes = frequent.filter(
        f"n_baskets > {cutoff.n_baskets} OR a < {cutoff.a} OR (a = {cutoff.a} AND b <= {cutoff.b})"
    )
    triples = lookup_join(
        prefixes.select("a", "b"), frequent.selectExpr("a AS b", "b AS c"), "b"
    )
    return lookup_join(
        triples, frequent.selectExpr("a", "b AS c"), ["a", "c"], "left_semi"
    )


def _with_lift(itemsets: DataFrame, supports: DataFrame, n_baskets: int) -> DataFrame:
    by_item = itemsets.selectExpr("*", "explode(array(a, b, c)) AS item").join(
        supports, "item"
    )
    expected_frequency = F.product(F.col("support") / n_baskets)
    lift = F.col("n_baskets") / n_baskets / expected_frequency
    by_itemset = by_item.groupBy("set_size", "set_rank", "a", "b", "c", "n_baskets")
    return by_itemset.agg(lift.alias("lift"))
