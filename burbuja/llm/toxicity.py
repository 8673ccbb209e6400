"""Toxicity scoring with a factorization machine over hashed term features.

Each term has a weight and a latent vector, and each pair of terms in a text contributes the dot
product of their vectors. This captures interactions, such as an insult and a group mention that
are toxic together but harmless on their own.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burbuja.llm import factorization
from burbuja.llm.batches import (
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    make_batched_udf,
    parent_indices,
    split_words,
    to_struct_array,
)
from burbuja.llm.documents import create_local_dataframe, text_or_empty, expand_struct
from burbuja.llm.factorization import FactorizationMachine, SparseRows
from burbuja.sources.scratch import materialize

N_BUCKETS = 2**22
# Word prefixes are also terms, so inflections and compounds share features with the base word.
STEM_LENGTHS = (3, 4, 6)

_MIN_EXAMPLES_PER_TERM = 3
_TERMS_SCHEMA = "struct<buckets: array<int>, values: array<float>>"


class ToxicityModel(NamedTuple):
    """A fitted factorization machine and the sorted hash ``buckets`` it uses as features."""

    buckets: np.ndarray
    machine: FactorizationMachine


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 6_000_000,
    n_factors: int = 4,
) -> ToxicityModel:
    """Train on the full text of labelled documents; ``labels`` has ``doc_id`` and ``toxic``.

    Training runs in a single task, capped at ``max_examples`` texts and ``max_terms`` total terms
    even when ids are duplicated. Each class supplies up to half of the ids. The result is
    deterministic for the same input tables.

    Labels with nulls or no matching document are dropped, and examples are deduplicated by text
    and label. Unless both classes are present, the model classifies nothing as toxic.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean")).dropna().distinct()
    )
    negative_df, positive_df = (
        valid_labels.filter(F.col("toxic") == is_toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples // 2)
        for is_toxic in (False, True)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample_df = texts.join(
        F.broadcast(negative_df.union(positive_df)), "doc_id"
    ).select("text", "toxic")
    terms = make_batched_udf(_term_lists, _TERMS_SCHEMA)(F.col("text"))
    examples_df = sample_df.distinct().select(
        "toxic", F.xxhash64("text", "toxic").alias("draw"), terms.alias("terms")
    )
    params_df = (
        _limit_examples(materialize(examples_df), max_examples, max_terms)
        .repartition(1)
        .sortWithinPartitions("draw")
        .mapInArrow(
            functools.partial(_fit, n_factors=n_factors),
            "buckets array<int>, bias array<double>, weights array<float>, factors array<float>",
        )
    )
    # Spark launches no task when there are no examples, so fit an empty model on the driver.
    params = params_df.toArrow() or next(_fit(iter(()), n_factors))
    buckets, bias, weights, factors = (
        pc.list_flatten(column).to_numpy() for column in params.columns
    )
    factors = factors.reshape(len(buckets), n_factors)
    return ToxicityModel(buckets, FactorizationMachine(bias, weights, factors))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full text, and a ``toxic`` flag (``score >= threshold``).

    Only ``text`` is read. Term frequencies are normalized by word count, so length alone does not
    raise the score. Null or empty text is scored using only the model's bias.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = model.machine.probabilities(
            hash_terms(texts).renumbered(_build_bucket_index(model.buckets))
        )
        return to_struct_array(score=scores, toxic=scores >= threshold)

    score_udf = make_batched_udf(score_batch, "struct<score: double, toxic: boolean>")
    return expand_struct(docs, score_udf(text_or_empty()))


def hash_terms(texts: pa.Array) -> SparseRows:
    """Hash each text's terms into a sparse vector of ``sqrt(term count / word count)`` values."""
    words = split_words(pc.replace_substring_regex(texts, r"[^\pL\pM\pN\s]+", " "))
    n_distinct = max(len(words.distinct), 1)
    pair_keys, pair_counts = np.unique(
        parent_indices(words.offsets) * n_distinct + words.places, return_counts=True
    )
    text_idx, word_idx = np.divmod(pair_keys, n_distinct)

    lowercase_words = pc.utf8_lower(words.distinct)
    word_lengths = pc.utf8_length(lowercase_words).to_numpy()[word_idx]
    keys, counts = [], []
    for prefix_len in (0, *STEM_LENGTHS):
        terms = (
            pc.utf8_slice_codeunits(lowercase_words, 0, prefix_len)
            if prefix_len
            else lowercase_words
        )
        encoded = terms.dictionary_encode()
        buckets = ((hash_strings(encoded.dictionary) + prefix_len) % N_BUCKETS).astype(
            np.int64
        )
        has_prefix = word_lengths >= prefix_len
        keys.append(
            text_idx[has_prefix] * N_BUCKETS
            + buckets[encoded.indices.to_numpy()][word_idx[has_prefix]]
        )
        counts.append(pair_counts[has_prefix])
    occurrence_keys = np.repeat(np.concatenate(keys), np.concatenate(counts))
    unique_keys, term_counts = np.unique(occurrence_keys, return_counts=True)

    text_idx, buckets = np.divmod(unique_keys, N_BUCKETS)
    values = np.sqrt(term_counts / np.diff(words.offsets)[text_idx], dtype=np.float32)
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    return SparseRows(buckets.astype(np.int32), values, offsets)


def _term_lists(texts: pa.Array) -> pa.Array:
    buckets, values, offsets = hash_terms(texts)
    return to_struct_array(
        buckets=to_list_array(buckets, offsets), values=to_list_array(values, offsets)
    )


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    """Build a lookup array from hash bucket to its index in ``buckets``, or -1 if absent."""
    bucket_index = np.full(N_BUCKETS, -1, np.int32)
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index


def _limit_examples(
    examples_df: DataFrame, max_examples: int, max_terms: int
) -> DataFrame:
    """Select the first examples by ``draw``, skipping any that exceed the remaining term budget."""
    sizes_df = (
        examples_df.select("draw", F.size("terms.buckets"))
        .orderBy("draw")
        .limit(max_examples)
    )
    selected_keys, remaining_terms = [], max_terms
    for sample_key, n_terms in sizes_df.collect():
        if n_terms <= remaining_terms:
            selected_keys.append((sample_key,))
            remaining_terms -= n_terms
    keys_df = create_local_dataframe(
        examples_df.sparkSession, selected_keys, "draw bigint"
    )
    return examples_df.join(F.broadcast(keys_df), "draw", "left_semi")


def _read_examples(batches: Iterator[pa.RecordBatch]) -> tuple[SparseRows, np.ndarray]:
    """Concatenate record batches into a sparse feature matrix and a label array."""
    batch_arrays = [
        [np.empty(0, dtype) for dtype in (np.int32, np.float32, np.int32, bool)]
    ]
    for batch in batches:
        buckets, values = batch["terms"].flatten()
        columns = (
            buckets.flatten(),
            values.flatten(),
            buckets.value_lengths(),
            batch["toxic"],
        )
        batch_arrays.append(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
    buckets, values, lengths, labels = map(np.concatenate, zip(*batch_arrays))
    return SparseRows(buckets, values, lengths_to_offsets(lengths)), labels


def _fit(batches: Iterator[pa.RecordBatch], n_factors: int) -> Iterator[pa.RecordBatch]:
    features, labels = _read_examples(batches)
    buckets = np.flatnonzero(
        np.bincount(features.columns) >= _MIN_EXAMPLES_PER_TERM
    ).astype(np.int32)
    features = features.renumbered(_build_bucket_index(buckets))
    model = factorization.fit(features, labels, len(buckets), n_factors)
    params = {"buckets": buckets, **model._asdict()}
    yield pa.record_batch(
        {name: pa.array([param.ravel()]) for name, param in params.items()}
    )
