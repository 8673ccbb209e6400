"""Vectorized text processing within a task, using flat arrays of bounded size.

A list of lists is stored as its flattened *values* and its *offsets*: the start index of each
list, followed by the end index of the last one.
"""

import gc
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use about 30 times as much memory as the input text.
MAX_BATCH_TEXT_BYTES = 2**20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts; ``places`` holds indices into ``distinct``."""

    distinct: pa.Array
    places: np.ndarray
    offsets: np.ndarray


def make_batched_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF. Its first argument must be the array of texts.

    Each call receives about `MAX_BATCH_TEXT_BYTES` of text, or more if a single text is longer.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers are reused, and the previous task's model stays in memory until reference
        # cycles are collected.
        gc.collect()
        for batch in batches:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch.field(0)).fill_null(0).to_numpy()
            )
            split_points = (
                np.flatnonzero(np.diff(cumulative_bytes // MAX_BATCH_TEXT_BYTES)) + 1
            )
            for start, end in zip([0, *split_points], [*split_points, len(batch)]):
                yield function(*batch[start:end].flatten())
        pa.default_memory_pool().release_unused()

    udf = F.arrow_udf(process_batches, return_type)
    return lambda *columns: udf(
        F.struct(*(c.alias(f"_{i}") for i, c in enumerate(columns)))
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. Texts must not be null."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.values, "")
    encoded = tokens.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, stable across processes."""
    encoded: Iterable[bytes] = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))
