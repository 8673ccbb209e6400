"""Near-duplicate detection and removal using MinHash, verified against full shingle sets."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burbuja.llm.documents import document_key, text_or_empty, expand_struct
from burbuja.llm.inverted_join import find_shared_postings, find_similar_groups
from burbuja.llm.minhash import min_collisions, shingle_sets
from burbuja.operators.joins import lookup_join, unique_column_name, semi_join_ids
from burbuja.sources.scratch import materialize

N_COORDINATES = 128
# Coordinates indexed for every document. Only those with enough collisions get a full signature.
N_PREFILTER_COORDINATES = 32
# Maximum false negative rate of each collision filter, for a pair exactly at the threshold.
MISS_RATE = 1e-7


def find_near_duplicates(
    docs: DataFrame, min_similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``min_similarity``.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A document's set is the
    distinct ``shingle_words``-word shingles of its full text; a shorter text is a single shingle.
    The threshold is inclusive, and every edge is verified against the full shingle sets.

    Returns one row per input row, with only these columns: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ID in the group) and ``kept`` (whether the document is the
    group's representative, which has that ID).

    A text that is null or has no words has no shingles and forms its own group. Null IDs sort
    last, and different texts with the same ID are different documents, ordered by hash. Rows with
    the same ID and text count as one document and get the same result.
    """
    return _assign_representatives(docs, min_similarity, shingle_words).selectExpr(
        "document.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "document = leader AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, min_similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return one row, with all its columns, for each document that `find_near_duplicates` keeps."""
    assignments = _assign_representatives(docs, min_similarity, shingle_words)
    key = unique_column_name("_document", docs)
    duplicates = materialize(
        assignments.groupBy(
            F.col("document").alias(key), F.expr("document = leader AS kept")
        )
        .count()
        .filter("NOT kept OR count > 1")
    )
    keyed = docs.withColumn(key, document_key())
    deduped = lookup_join(keyed, duplicates.select(key), key, "left_anti")
    repeated = duplicates.filter("kept").select(key)
    if not repeated.isEmpty():
        deduped = deduped.union(
            lookup_join(keyed, repeated, key, "left_semi").dropDuplicates([key])
        )
    return deduped.drop(key)


def _assign_representatives(
    docs: DataFrame, min_similarity: float, width: int
) -> DataFrame:
    """Return each row's ``document`` key, set ``size`` and its group's minimum key, ``leader``."""
    if not 0.5 <= min_similarity <= 1 or width < 1:
        raise ValueError(
            "min_similarity must be from 0.5 to 1, and a shingle needs a word"
        )
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    sketch = shingle_sets(F.col("text"), width, N_PREFILTER_COORDINATES, listed=False)
    sketches = materialize(expand_struct(texts, sketch).drop("text"))
    # Deduplicate identical shingle sets so that each is processed only once from here on.
    distinct_sketches = materialize(
        sketches.filter("size > 0")
        .groupBy("set_key")
        .agg(
            F.min("document").alias("document"), F.first("signature").alias("signature")
        )
    )

    sets = _candidate_sets(texts, distinct_sketches, min_similarity, width)
    n_collisions = min_collisions(N_COORDINATES, min_similarity, MISS_RATE)
    groups = find_similar_groups(
        sets, Fraction(min_similarity).limit_denominator(), n_collisions
    )
    members = (
        sets.join(groups, "node", "left")
        .selectExpr("set_key", "coalesce(root, node) AS root")
        .join(distinct_sketches.select("set_key", "document"), "set_key", "right")
        .selectExpr(
            "set_key", "document", "coalesce(binary(string(root)), set_key) AS group"
        )
    )
    min_keys = members.groupBy("group").agg(F.min("document").alias("leader"))
    representatives = lookup_join(members, min_keys, "group").select(
        "set_key", "leader"
    )
    return lookup_join(sketches, representatives, "set_key", "left").selectExpr(
        "document", "size", "coalesce(leader, document) AS leader"
    )


def _candidate_sets(
    texts: DataFrame, sketches: DataFrame, min_similarity: float, width: int
) -> DataFrame:
    """Compute full shingle sets and signatures for documents that pass the collision prefilter.

    Re-reading their texts is much cheaper than storing the shingle sets of all documents.
    """
    numeric_id = F.coalesce("document.doc_id", F.lit(0)).cast("long").alias("number")
    postings = find_shared_postings(
        sketches.select(numeric_id, F.explode("signature").alias("token"))
    )
    n_collisions = min_collisions(N_PREFILTER_COORDINATES, min_similarity, MISS_RATE)
    candidate_ids = (
        postings.groupBy("number").count().filter(F.col("count") >= n_collisions)
    )
    candidates = semi_join_ids(
        texts.select(numeric_id, "text"), candidate_ids, "number"
    ).select("text")
    sets = expand_struct(
        candidates, shingle_sets(F.col("text"), width, N_COORDINATES, listed=True)
    )
    distinct_sets = sets.drop("text").dropDuplicates(["set_key"])
    return materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )
