"""Finding benchmark items inside documents, with built-in functions only.

Windows of a document as long as an item get a SimHash (Charikar, 2002). The items within a Hamming
radius are found by multi-index hashing (Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing", 2012), and each of them is then compared with the window exactly.
"""

import functools
import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burbuja.functions.arrays import json_literal
from burbuja.llm.documents import (
    document_key,
    optimization_barrier,
    join_findings,
    text_or_empty,
)
from burbuja.llm.expressions import find_all, indices, let, ngram_at, array_sum
from burbuja.operators.joins import lookup_join, get_shuffle_partitions
from burbuja.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A larger benchmark is held against the corpus in several scans.
ANCHORS_PER_SCAN = 2_000_000

_SIMHASH_BITS = 64
_BLOCK_WIDTHS = (8, 16)
# The weight of a shingle that only one item has. Whole numbers keep the sums exact.
_FULL_WEIGHT = 1000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.8,
    radius: int = 15,
    shingle_words: int = 5,
) -> DataFrame:
    """Find the items of ``benchmark``, rows with ``item_id`` and ``text``, that each text holds.

    Words are runs of letters and digits, in lower case. A window of as many words as an item, or
    fewer at the end of a text, matches it if their 64-bit SimHashes over words differ in at most
    ``radius`` bits and their similarity is at least ``min_similarity``. That is the weighted share
    of the item's distinct shingles which the window holds. A shingle weighs less the more items
    have it, so the wording that frames many questions counts for little. Every such window is
    found, wherever it starts and however long the text is.

    Adds ``contaminated``, the greatest ``similarity`` or zero, and ``leaks``: for each item found,
    its ``item_id`` and the ``similarity``, ``distance`` in bits and ``first_word`` of the best
    window. Ties go to the nearer window, and then to the earlier.

    Null and empty texts are clean, and so is every text if the benchmark is empty. An item too
    short for one shingle matches nothing. Items with the same words are one, under their smallest
    id. Ids of either table may be null or repeated.

    Most of a corpus has no shingle in common with a benchmark and so can match nothing. The scan
    passes over those stretches without fingerprinting them, and shuffles only the others. A stretch
    that many documents share is fingerprinted and compared once.
    """
    if (
        not 0 < min_similarity <= 1
        or not 0 <= radius <= _SIMHASH_BITS
        or shingle_words < 1
    ):
        raise ValueError(
            "the similarity, the radius or the length of shingles is out of range"
        )
    items = materialize(_weight_item_shingles(benchmark, shingle_words))
    places = _find_candidate_passages(
        docs, _select_anchor_shingles(items, min_similarity), shingle_words
    )
    passages = places.drop("document", "offset").distinct()
    whole_items = items.selectExpr(
        "item AS passage", "words", "size", "0 AS last_start"
    )
    block_bits = _choose_block_width(_estimate_windows_per_size(places), radius)
    near = _match_within_radius(
        _compute_simhashes(passages),
        _compute_simhashes(whole_items),
        radius,
        block_bits,
    )
    leaks = _group_leaks_by_document(
        _verified(near, passages, items, min_similarity, shingle_words), places
    )

    joined, found = join_findings(docs, materialize(leaks))
    listed = F.coalesce(F.col(found)["leaks"], F.array())
    summary = {
        "contaminated": F.isnotnull(found),
        "similarity": F.coalesce(F.array_max(listed["similarity"]), F.lit(0.0)),
        "leaks": listed,
    }
    return joined.withColumns(summary).drop(found)


def _words() -> Column:
    return find_all(F.lower(text_or_empty()), WORD_PATTERN)


def _shingle_at(start: Column, width: int) -> Column:
    return F.xxhash64(*ngram_at(F.col("words"), start, width))


def _shingle_starts(width: int) -> Column:
    return indices(F.size("words") - width + 1)


def _weight_item_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    """Each distinct item with its ``tiers``: its shingles, gathered by their weight."""
    items = (
        benchmark.groupBy(_words().alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumns({"item": F.xxhash64("words"), "size": F.size("words")})
    )
    shingles = (
        items.withColumn("start", F.explode(_shingle_starts(width)))
        .select("item", _shingle_at(F.col("start"), width).alias("shingle"))
        .distinct()
    )
    weight = F.round(_FULL_WEIGHT / (1 + F.floor(F.log2(F.count("*"))))).cast("long")
    weights = shingles.groupBy("shingle").agg(weight.alias("weight"))
    tiers = (
        lookup_join(shingles, weights, "shingle")
        .groupBy("item", "weight")
        .agg(F.collect_list("shingle").alias("shingles"))
        .groupBy("item")
        .agg(F.collect_list(F.struct("weight", "shingles")).alias("tiers"))
    )
    total = array_sum(
        F.col("tiers"), lambda tier: tier["weight"] * F.size(tier["shingles"])
    )
    return items.join(tiers, "item").withColumn("total_weight", total)


def _select_anchor_shingles(items: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs of ``shingle`` and ``size`` such that every matching window of that size holds one.

    They are each item's heaviest shingles, taken until the others alone would fall short.
    """
    shingles = items.select(
        "item", "size", "total_weight", F.inline("tiers")
    ).withColumn("shingle", F.explode("shingles"))
    lightest_first = Window.partitionBy("item").orderBy("weight", "shingle")
    share = F.sum("weight").over(lightest_first) / F.col("total_weight")
    reached = shingles.select("shingle", "size", share.alias("share"))
    return materialize(
        reached.filter(F.col("share") >= min_similarity).drop("share").distinct()
    )


def _find_candidate_passages(
    docs: DataFrame, anchors: DataFrame, width: int
) -> DataFrame:
    """The stretches of ``words`` in which a window of some ``size`` holds an anchor.

    Such windows start from zero to ``last_start`` in a passage, which begins at ``offset`` in its
    ``document``. Anchors less than a window apart mostly share a passage, and equal passages have
    the same ``passage`` key wherever they stand.
    """
    shingles = (
        docs.select(document_key().alias("document"), _words().alias("words"))
        .withColumn("position", F.explode(_shingle_starts(width)))
        .withColumn("shingle", _shingle_at(F.col("position"), width))
    )
    position, size = F.col("position"), F.col("size")
    around = F.greatest(position - position % size - size, F.lit(0))
    first_start = F.greatest(F.min(position) + width - size, F.lit(0))
    n_scans = max(1, math.ceil(anchors.count() / ANCHORS_PER_SCAN))

    def scan(turn: int) -> DataFrame:
        some_anchors = anchors.filter(F.pmod("shingle", F.lit(n_scans)) == turn)
        hits = shingles.join(F.broadcast(some_anchors), "shingle").withColumns(
            {"around": around, "words": F.slice("words", around + 1, 3 * size)}
        )
        merged = hits.groupBy("document", "size", "around").agg(
            F.first("words").alias("words"),
            first_start.alias("offset"),
            (F.max(position) - first_start).alias("last_start"),
        )
        cut = merged.withColumn(
            "words", F.expr("slice(words, offset - around + 1, last_start + size)")
        )
        key = F.unhex(F.md5(F.concat_ws(" ", "size", "last_start", "words")))
        return materialize(cut.drop("around").withColumn("passage", key))

    return functools.reduce(DataFrame.union, map(scan, range(n_scans)))


def _compute_simhashes(passages: DataFrame) -> DataFrame:
    """The SimHash of each window of the passages.

    As the window slides, one word enters and one leaves, so the votes for each bit are a running
    sum and a window costs the same whatever its size.
    """

    def hash_at(i: Column) -> Column:
        return F.when(
            F.get("words", i).isNotNull(), F.xxhash64(F.get("words", i))
        ).otherwise(0)

    end, size = F.col("end"), F.col("size")
    # Dealing out whole passages spares their many single words the window's shuffle.
    dealt = passages.repartition(get_shuffle_partitions(passages), "passage")
    steps = dealt.withColumn(
        "end", F.explode(indices(F.col("last_start") + size))
    ).select(
        "passage",
        "size",
        (end - size + 1).alias("start"),
        (F.least(end + 1, F.size("words")) - (end - size + 1)).alias("n_words"),
        hash_at(end).alias("entering"),
        hash_at(end - size).alias("leaving"),
    )
    so_far = "PARTITION BY passage ORDER BY start ROWS UNBOUNDED PRECEDING"
    majorities = (
        f"if(2 * sum(getbit(entering, {bit}) - getbit(leaving, {bit})) OVER ({so_far}) > n_words, "
        f"shiftleft(1L, {bit}), 0L)"
        for bit in range(_SIMHASH_BITS)
    )
    fingerprint = f"{' | '.join(majorities)} AS fingerprint"
    return steps.selectExpr("passage", "size", "start", fingerprint).filter(
        "start >= 0"
    )


def _estimate_windows_per_size(passages: DataFrame) -> float:
    """About how many windows of distinct passages there are for each size."""
    n_windows = F.approx_count_distinct("passage") * F.avg(F.col("last_start") + 1)
    return (
        passages.agg(F.try_divide(n_windows, F.approx_count_distinct("size"))).first()[
            0
        ]
        or 0
    )


def _bit_flip_masks(block_bits: int, radius: int) -> list[int]:
    """The ways in which a block can differ by at most its share of the radius."""
    share = radius // (_SIMHASH_BITS // block_bits)
    return [flip for flip in range(2**block_bits) if flip.bit_count() <= share]


def _choose_block_width(n_windows: float, radius: int) -> int:
    """The width with the fewest index entries and chance meetings; all find the same windows.

    Wide blocks list an item under more values, but far fewer unrelated windows have one of them.
    """

    def rows_per_item(bits: int) -> float:
        n_entries = _SIMHASH_BITS // bits * len(_bit_flip_masks(bits, radius))
        return n_entries * (1 + n_windows / 2**bits)

    return min(_BLOCK_WIDTHS, key=rows_per_item)


def _match_within_radius(
    windows: DataFrame, items: DataFrame, radius: int, block_bits: int
) -> DataFrame:
    """For each ``passage`` and ``item``, the ``windows`` whose fingerprints are near the item's.

    If two fingerprints differ in at most ``radius`` bits, some block of them differs in at most
    its share of these. So an item is listed under every value that near to each of its blocks.
    """
    blocks = F.array(
        *(
            F.shiftright("fingerprint", shift).bitwiseAND(2**block_bits - 1)
            for shift in range(0, _SIMHASH_BITS, block_bits)
        )
    )
    flips = json_literal(json.dumps(_bit_flip_masks(block_bits, radius)), "array<int>")
    by_block = F.posexplode(blocks).alias("block", "bits")
    index = (
        items.select("*", by_block)
        .withColumn("flip", F.explode(flips))
        .selectExpr(
            "size",
            "block",
            "bits ^ flip AS bits",
            "passage AS item",
            "fingerprint AS own",
        )
    )
    probes = windows.select("*", by_block)
    pairs = lookup_join(probes, materialize(index), ["size", "block", "bits"])
    return (
        pairs.withColumn("distance", F.expr("bit_count(fingerprint ^ own)"))
        .filter(F.col("distance") <= radius)
        .groupBy("passage", "item")
        .agg(F.collect_set(F.struct("distance", "start")).alias("windows"))
    )


def _verified(
    near: DataFrame,
    passages: DataFrame,
    items: DataFrame,
    min_similarity: float,
    width: int,
) -> DataFrame:
    """The ``best`` window of each ``passage`` for each ``item``, if it is similar enough."""

    def weight_of(held: Column) -> Column:
        return array_sum(
            F.col("tiers"),
            lambda tier: tier["weight"]
            * F.size(F.array_intersect(tier["shingles"], held)),
        )

    def scored(window: Column) -> Column:
        weight = let(
            F.slice("shingles", window["start"] + 1, F.col("size") - width + 1),
            weight_of,
        )
        return F.struct(
            (F.col("total_weight") - weight).alias("missing"),
            window["distance"].alias("distance"),
            window["start"].alias("first_word"),
        )

    shingles = F.transform(
        _shingle_starts(width), lambda start: _shingle_at(start, width)
    )
    known = items.select("item", "item_id", "tiers", "total_weight")
    return (
        lookup_join(lookup_join(near, passages, "passage"), known, "item")
        .withColumn("shingles", optimization_barrier(shingles))
        .withColumn(
            "best", optimization_barrier(F.array_min(F.transform("windows", scored)))
        )
        .withColumn(
            "similarity", F.expr("(total_weight - best.missing) / total_weight")
        )
        .filter(F.col("similarity") >= min_similarity)
        .select("passage", "item", "item_id", "similarity", "best")
    )


def _group_leaks_by_document(matches: DataFrame, places: DataFrame) -> DataFrame:
    """The ``leaks`` of each ``document`` that has any."""
    placed = lookup_join(
        places.select("passage", "document", "offset"), matches, "passage"
    )
    in_document = F.col("best").withField(
        "first_word", F.expr("offset + best.first_word")
    )
    best = placed.groupBy("document", "item", "item_id").agg(
        F.max("similarity").alias("similarity"), F.min(in_document).alias("best")
    )
    leak = F.struct("item_id", "similarity", "best.distance", "best.first_word")
    return best.groupBy("document").agg(
        F.sort_array(F.collect_list(leak)).alias("leaks")
    )
