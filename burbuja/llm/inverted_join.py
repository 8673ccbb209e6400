"""Set similarity clustering using an inverted index of MinHash coordinates.

Each set is indexed under every (coordinate, value) of its signature. Two signatures that agree in
*T* of *K* coordinates share a posting list among the *K - T + 1* shortest of each, their *prefix*.
Only those lists are merged. The longer ones are skipped, and each candidate pair's full collision
count is computed by comparing the two signatures. This is the short/long list split from Li et al.,
"Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008).

A large cluster of near-duplicates makes even the prefix lists long. Three steps avoid an all-pairs
comparison, and none of them introduces false negatives:

1. Members of long lists are re-indexed under their rarest shingles, where a posting's position
   gives an exact upper bound on the size of any matching set.
2. Members of each long list are compared with one pivot. Members that are then in the same
   connected component need not be compared.
3. The remaining candidate pairs are enumerated in tiles of bounded size.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burbuja.llm.documents import optimization_barrier
from burbuja.operators.graph import connected_components
from burbuja.operators.joins import lookup_join, with_size_stats, semi_join_ids
from burbuja.session import empty_dataframe
from burbuja.sources.scratch import materialize

MAX_SHORT_LIST_SIZE = 32
_TILE_SIDE = 512


def find_shared_postings(postings: DataFrame) -> DataFrame:
    """Return the postings whose ``token`` occurs more than once, with that token's ``count``."""
    counts = postings.groupBy("token").count().filter("count > 1")
    return lookup_join(postings, counts, "token")


def find_similar_groups(
    sets: DataFrame, similarity: Fraction, n_collisions: int
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a smaller node.

    ``sets`` has a unique ``node``, its ``shingles``, their ``size`` and their ``signature``. Two
    nodes share an edge if their signatures agree in at least ``n_collisions`` coordinates and
    their Jaccard similarity is at least ``similarity``.
    """

    def merge_groups(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = _confirmed(pairs, sets, similarity, n_collisions)
        return connected_components(edges.union(groups))

    groups = empty_dataframe(sets.sparkSession, "node bigint, root bigint")
    postings = _unresolved_postings(
        _build_postings(sets, similarity, n_collisions), groups
    )
    n_pairs = _estimate_long_list_pairs(postings)
    prev_n_pairs = float("inf")
    while 0 < n_pairs < prev_n_pairs / 2:
        non_pivots = postings.filter("node != pivot")
        groups = merge_groups(groups, non_pivots.selectExpr("node AS a", "pivot AS b"))
        postings = _unresolved_postings(non_pivots, groups)
        n_pairs, prev_n_pairs = _estimate_long_list_pairs(postings), n_pairs
    return merge_groups(groups, _remaining_pairs(postings))


def _select_prefix_tokens(
    sets: DataFrame, tokens: str, min_overlap: Column
) -> DataFrame:
    """Select each set's rarest shared tokens, as long as at least ``min_overlap`` are ``left``."""
    postings = find_shared_postings(
        sets.select("node", "size", F.explode(tokens).alias("token"))
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(F.desc("count"), "token")
    ranked = postings.withColumn("left", F.row_number().over(by_frequency_desc))
    return materialize(ranked.filter(F.col("left") >= min_overlap))


def _build_postings(
    sets: DataFrame, similarity: Fraction, n_collisions: int
) -> DataFrame:
    """Build the inverted index; ``reach`` is the maximum size of a set that a posting can match."""
    p, q = similarity.as_integer_ratio()

    def with_size_bound(postings: DataFrame, overlap_col: str) -> DataFrame:
        reach_expr = f"{overlap_col} * {p + q}L div {p} - size AS reach"
        return postings.selectExpr("token", "node", "size", reach_expr)

    by_coordinate = _select_prefix_tokens(sets, "signature", F.lit(n_collisions))
    postings = with_size_bound(
        by_coordinate.filter(F.col("count") <= MAX_SHORT_LIST_SIZE), "size"
    )
    skewed = by_coordinate.filter(F.col("count") > MAX_SHORT_LIST_SIZE)
    if skewed.isEmpty():
        return postings
    min_overlap = F.expr(f"(size * {p} + {q - 1}) div {q}")
    by_shingle = _select_prefix_tokens(
        semi_join_ids(sets, skewed, "node"), "shingles", min_overlap
    )
    return postings.union(with_size_bound(by_shingle, "left"))


def _unresolved_postings(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the postings that may still connect two groups, with posting list statistics.

    These are the list's ``n_members``, its largest group ``main``, the number of members outside
    that group (``n_outside``), and the ``pivot``, the member with the largest ``reach - size``.
    """
    members = lookup_join(postings, groups, "node", "left").selectExpr(
        "token", "node", "size", "reach", "coalesce(root, node) AS group"
    )
    slack = F.col("reach") - F.col("size")
    group_stats = members.groupBy("token", "group").agg(
        F.count("*").alias("n"),
        # The smaller set of a matching pair must have reach >= size.
        F.min(F.when(slack >= 0, F.col("size"))).alias("smallest"),
        F.max("reach").alias("furthest"),
        F.max(F.struct(slack, F.xxhash64("token", "node"), "node")).alias("roomiest"),
    )
    list_stats = group_stats.groupBy("token").agg(
        F.sum("n").alias("n_members"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        F.max(F.struct("n", "group"))["group"].alias("main"),
        F.max("roomiest")["node"].alias("pivot"),
        F.min("smallest").alias("smallest"),
        F.max("furthest").alias("furthest"),
    )
    with_stats = lookup_join(members, list_stats.filter("n_outside > 0"), "token")
    candidates = with_stats.filter("reach >= smallest AND size <= furthest")
    return materialize(candidates.drop("smallest", "furthest"))


def _estimate_long_list_pairs(postings: DataFrame) -> float:
    outside_main = postings.filter(
        f"group != main AND n_outside > {MAX_SHORT_LIST_SIZE}"
    )
    return outside_main.agg(F.sum(F.col("n_members").cast("double"))).first()[0] or 0


def _remaining_pairs(postings: DataFrame) -> DataFrame:
    """Pair members outside their list's main group with size-compatible members of other groups."""
    n_rows, n_columns = (
        F.ceil(F.col(n) / _TILE_SIDE) for n in ("n_outside", "n_members")
    )
    member = F.struct("node", "size", "reach", "group", "main")
    outside_main = postings.filter("group != main").select(
        "token",
        member.alias("a"),
        F.pmod(F.xxhash64("node"), n_rows).alias("row"),
        F.explode(F.sequence(F.lit(0), n_columns - 1)).alias("column"),
    )
    all_members = postings.select(
        "token",
        member.alias("b"),
        F.explode(F.sequence(F.lit(0), n_rows - 1)).alias("row"),
        F.pmod(F.xxhash64("node"), n_columns).alias("column"),
    )
    pairs = outside_main.join(all_members, ["token", "row", "column"])
    return pairs.filter(
        "(b.group = b.main OR a.group < b.group) AND a.size <= b.reach AND b.size <= a.reach"
    ).selectExpr("a.node AS a", "b.node AS b")


def _confirmed(
    pairs: DataFrame, sets: DataFrame, similarity: Fraction, n_collisions: int
) -> DataFrame:
    """Filter candidate pairs by signature collision count, then by exact Jaccard similarity."""
    p, q = similarity.as_integer_ratio()

    def filter_pairs(
        pairs: DataFrame, column: str, predicate: Callable[..., Column]
    ) -> DataFrame:
        for side in "ab":
            values = sets.select(
                F.col("node").alias(side), F.col(column).alias(f"of_{side}")
            )
            pairs = lookup_join(pairs, values, side)
        overlaps = pairs.select(
            "a",
            "b",
            (F.size("of_a").cast("long") + F.size("of_b")).alias("both"),
            optimization_barrier(
                F.size(F.array_intersect("of_a", "of_b")).cast("long")
            ).alias("shared"),
        )
        return overlaps.filter(predicate(F.col("shared"), F.col("both"))).select(
            "a", "b"
        )

    candidates = filter_pairs(
        with_size_stats(pairs.distinct()), "signature", lambda n, _: n >= n_collisions
    )
    return filter_pairs(
        candidates, "shingles", lambda n, total_size: q * n >= p * (total_size - n)
    )
