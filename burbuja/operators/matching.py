"""Fuzzy string matching by edit distance, using equi-joins with no false negatives.

An edit inserts, deletes or substitutes one code point.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burbuja.operators.joins import lookup_join, get_shuffle_partitions


def one_edit_links(records: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` that connect all ids whose texts are at most one edit apart.

    ``records`` has the columns ``id``, ``block`` and ``text``. Only texts in the same block are
    compared. Each text is expanded into patterns with a wildcard at one character or insertion
    point. Texts that share a pattern are all within one edit of each other, so linking each to the
    smallest id connects them without enumerating pairs. Texts are deduplicated first, so a pattern
    matches at most one text per wildcard value. Patterns are compared by a 128-bit hash.
    """
    texts = records.groupBy("block", "text").agg(F.min("id").alias("a"))
    exact_links = lookup_join(records, texts, ["block", "text"]).selectExpr(
        "a", "id AS b"
    )

    # The patterns are far larger than the texts, so repartition explicitly to prevent coalescing.
    partitioned = texts.repartition(get_shuffle_partitions(texts), "block", "text")
    splits = partitioned.selectExpr(
        "*", "explode(sequence(0, 2 * length(text))) AS cut"
    ).selectExpr(
        "a",
        "block",
        "left(text, cut div 2) AS head",
        "substring(text, (cut + 3) div 2) AS tail",
    )
    patterns = splits.selectExpr(
        "a", "xxhash64(block, head, tail) AS high", "xxhash64(tail, head, block) AS low"
    )
    fuzzy_links = patterns.select(
        "a", F.min("a").over(Window.partitionBy("high", "low")).alias("b")
    )
    return exact_links.unionByName(fuzzy_links).filter("a != b")


def edit_distance_join(texts: DataFrame, names: DataFrame, max_edits: int) -> DataFrame:
    """Return all ``text`` and ``name`` pairs within ``max_edits``, with their ``edit_distance``.

    If a name is split into ``max_edits + 1`` pieces, at least one is unchanged by that many edits
    and stays near its original position (Li et al., "Pass-Join", 2011). Each text therefore probes
    an index with a fixed number of substrings, regardless of its length, and the edit distance is
    computed only for the resulting candidates.
    """
    n_pieces = max_edits + 1
    start = f"piece * size div {n_pieces}"
    width = f"(piece + 1) * size div {n_pieces} - {start}"
    index = (
        names.select("name")
        .distinct()
        .selectExpr(
            "name",
            "length(name) AS size",
            f"explode(sequence(0, {max_edits})) AS piece",
        )
        .selectExpr("*", f"substring(name, {start} + 1, {width}) AS content")
    )
    # For some unchanged piece i, at most i edits precede it and at most max_edits - i follow it.
    probes = ", ".join(
        f"struct({length_diff} AS growth, {piece} AS piece, {shift} AS shift)"
        for length_diff in range(-max_edits, max_edits + 1)
        for piece in range(n_pieces)
        for shift in range(-piece, piece + 1)
        if abs(length_diff - shift) <= max_edits - piece
    )
    substrings = (
        texts.select("text")
        .distinct()
        .selectExpr("text", f"inline(array({probes}))")
        .selectExpr("*", "length(text) - growth AS size")
        .filter(f"size >= 0 AND {start} + shift >= 0")
        .selectExpr("*", f"substring(text, {start} + shift + 1, {width}) AS content")
    )
    candidates = lookup_join(substrings, index, ["size", "piece", "content"])
    distance = F.levenshtein("text", "name", max_edits).alias("edit_distance")
    return (
        candidates.select("text", "name", distance)
        .filter("edit_distance >= 0")
        .distinct()
    )
