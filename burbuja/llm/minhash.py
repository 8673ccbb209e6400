"""Word shingle sets and their MinHash signatures (Broder, 1997)."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from burbuja.llm.batches import (
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    make_batched_udf,
    parent_indices,
    split_words,
    to_struct_array,
)


def shingle_sets(
    text: Column, width: int, n_coordinates: int, *, listed: bool
) -> Column:
    """Return a struct column summarizing the distinct ``width``-word shingles of a text.

    Its fields are ``size``, the shingle count; ``set_key``, a 128-bit hash of the set; the MinHash
    ``signature``; and, if ``listed`` is true, ``shingles``, the 64-bit shingle hashes. Each
    signature entry hashes a coordinate with its value, so equal entries have the same coordinate.
    """

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = _distinct_shingles(texts, width)
        shingles = np.concatenate(sets)
        offsets = lengths_to_offsets(np.array([len(s) for s in sets]))
        return to_struct_array(
            size=np.diff(offsets),
            set_key=pa.array(
                [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()
            ),
            signature=_compute_signatures(shingles, offsets, n_coordinates),
            **(
                {"shingles": to_list_array(shingles.view(np.int64), offsets)}
                if listed
                else {}
            ),
        )

    fields = "size: bigint, set_key: binary, signature: array<bigint>"
    fields += ", shingles: array<bigint>" if listed else ""
    return make_batched_udf(sketch_batch, f"struct<{fields}>")(text)


def min_collisions(n_coordinates: int, similarity: float, miss_rate: float) -> int:
    """Return the highest collision threshold that stays within ``miss_rate`` at ``similarity``."""
    cdf = 0.0
    for n in range(n_coordinates):
        n_combinations = math.comb(n_coordinates, n)
        cdf += n_combinations * similarity**n * (1 - similarity) ** (n_coordinates - n)
        if cdf > miss_rate:
            return n
    return n_coordinates


def _distinct_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than the shingle width still yields a single shingle.
    starts = words.offsets + width * np.arange(len(texts) + 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    positions = np.arange(len(words.places)) + width * parent_indices(words.offsets)
    padded[positions] = hash_strings(words.distinct)[words.places]
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        shingles = _mix64(shingles + padded[offset : offset + len(shingles)])
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + n]) for start, n in zip(starts, counts)
    )
    return [np.concatenate([s[:1], s[1:][s[1:] != s[:-1]]]) for s in sorted_shingles]


def _compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_coordinates: int
) -> pa.Array:
    nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][nonempty]
    multipliers = _mix64(np.arange(1, n_coordinates + 1, dtype=np.uint64)) | np.uint64(
        1
    )
    minima = np.stack(
        [np.minimum.reduceat(shingles * m, starts) for m in multipliers], axis=1
    )
    entries = _mix64(minima + multipliers).view(np.int64).ravel()
    return to_list_array(entries, lengths_to_offsets(nonempty * n_coordinates))


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer with full avalanche."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
