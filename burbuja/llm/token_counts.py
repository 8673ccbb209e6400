"""Update token counts incrementally after edits, without re-encoding the whole document.

Each document has a `SegmentTree` over groups of consecutive pre-tokens. The tree is a regular
column, so it can be persisted with the text and reused for the next batch of edits.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burbuja.llm.batches import (
    lengths_to_offsets,
    make_batched_udf,
    ranges,
    to_struct_array,
)
from burbuja.llm.documents import text_or_empty, expand_struct
from burbuja.llm.segment_tree import Leaf, SegmentTree
from burbuja.llm.tokenizer import Tokenizer, split_chunks

CHUNKS_PER_LEAF = 16

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_TOKEN_COUNT_SCHEMA = f"n_tokens: bigint, token_tree: {_TREE_SCHEMA}"


class _Edit(NamedTuple):
    start: int
    end: int
    replacement: str


class _Region(NamedTuple):
    first: Leaf
    last: Leaf
    edits: list[_Edit]


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_tokens`` for each full text, and the ``token_tree`` used by `apply_edits`.

    Null or empty text has zero tokens. Does not read ``doc_id`` or trigger a shuffle.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        trees = [
            SegmentTree.over(*leaf_counts)
            for leaf_counts in _iter_segment_counts(texts, tokenizer)
        ]
        return to_struct_array(**_tree_columns(trees))

    return expand_struct(
        docs,
        make_batched_udf(count_batch, f"struct<{_TOKEN_COUNT_SCHEMA}>")(
            text_or_empty()
        ),
    )


def apply_edits(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply each row's ``edits`` to its ``text``, and update its ``token_tree`` and ``n_tokens``.

    ``edits`` is an array of structs, each replacing ``length`` characters at ``start`` with
    ``replacement``. Offsets are zero-based and refer to the original text. Only segments that
    overlap or are adjacent to an edit are re-encoded; ``n_recounted_chars`` is their new length.
    The resulting counts match a full re-encode of the edited text.

    Edits are applied in ``start`` order, with ties in input order. Ranges are clipped to the text
    bounds and to exclude overlap with earlier edits. Edits with a null ``start`` are ignored. A
    null length is treated as zero, and a null replacement or text as empty. Rows without edits are
    unchanged. If a tree is null or its length does not match the text, the full text is recounted.
    """

    def recount_batch(
        texts: pa.Array, stored_trees: pa.Array, edit_lists: pa.Array
    ) -> pa.Array:
        trees = []
        new_texts = []
        pending_updates = []
        edited_spans = []
        n_recounted = np.zeros(len(texts), np.int64)
        rows = zip(texts.to_pylist(), _read_trees(stored_trees), edit_lists.to_pylist())
        for row_idx, (text, tree, raw_edits) in enumerate(rows):
            old_text = text or ""
            edits = _sort_edits(raw_edits or [], len(old_text))
            if tree and tree.chars[1] == len(old_text):
                regions = _find_affected_regions(tree, edits)
            else:
                tree = SegmentTree.over([len(old_text)], [0])
                full_text_leaf = Leaf(0, 0, len(old_text))
                regions = [_Region(full_text_leaf, full_text_leaf, edits)]
            # Process right to left, because replacing leaves may shift the indices of later ones.
            for first, last, region_edits in reversed(regions):
                pending_updates.append((tree, first.number, last.number))
                edited_spans.append(
                    _apply_edits_to_span(old_text, first.start, last.end, region_edits)
                )
                n_recounted[row_idx] += len(edited_spans[-1])
            trees.append(tree)
            new_texts.append(
                _apply_edits_to_span(old_text, 0, len(old_text), edits)
                if edits
                else text
            )

        segment_counts = _iter_segment_counts(
            pa.array(edited_spans, pa.string()), tokenizer
        )
        for (tree, first, last), leaf_counts in zip(pending_updates, segment_counts):
            tree.replace(first, last, *leaf_counts)
        text_array = pa.array(new_texts, pa.string())
        return to_struct_array(
            text=text_array, **_tree_columns(trees), n_recounted_chars=n_recounted
        )

    recount_udf = make_batched_udf(
        recount_batch,
        f"struct<text: string, {_TOKEN_COUNT_SCHEMA}, n_recounted_chars: bigint>",
    )
    return expand_struct(
        docs, recount_udf(F.col("text"), F.col("token_tree"), F.col("edits"))
    )


def _iter_segment_counts(
    texts: pa.Array, tokenizer: Tokenizer
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield each text's character and token counts per segment of `CHUNKS_PER_LEAF` chunks."""
    chunks = split_chunks(texts)
    _, id_offsets = tokenizer.encode_chunks(chunks.distinct)
    n_chunks = np.diff(chunks.offsets)
    is_leaf_start = ranges(np.zeros_like(n_chunks), n_chunks) % CHUNKS_PER_LEAF == 0
    char_counts, token_counts = (
        np.add.reduceat(counts[chunks.places], np.flatnonzero(is_leaf_start)).tolist()
        for counts in (pc.utf8_length(chunks.distinct).to_numpy(), np.diff(id_offsets))
    )
    bounds = lengths_to_offsets(is_leaf_start)[chunks.offsets].tolist()
    return (
        (char_counts[start:end], token_counts[start:end])
        for start, end in zip(bounds, bounds[1:])
    )


def _tree_columns(trees: list[SegmentTree]) -> dict[str, pa.Array]:
    chars, tokens = (pa.array(sums, pa.list_(pa.int32())) for sums in zip(*trees))
    totals = pa.array([tree.tokens[1] for tree in trees], pa.int64())
    return {
        "n_tokens": totals,
        "token_tree": to_struct_array(chars=chars, tokens=tokens),
    }


def _read_trees(stored_trees: pa.Array) -> Iterator[SegmentTree | None]:
    for chars, tokens in zip(
        *(sums.to_numpy(zero_copy_only=False) for sums in stored_trees.flatten())
    ):
        yield None if chars is None else SegmentTree(chars.tolist(), tokens.tolist())


def _sort_edits(raw_edits: list[dict | None], n_chars: int) -> list[_Edit]:
    valid_edits = [edit for edit in raw_edits if edit and edit["start"] is not None]
    edits, last_end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], last_end), n_chars)
        last_end = min(max(edit["start"] + (edit["length"] or 0), start), n_chars)
        edits.append(_Edit(start, last_end, edit["replacement"] or ""))
    return edits


def _find_affected_regions(tree: SegmentTree, edits: list[_Edit]) -> list[_Region]:
    """Group edits into leaf ranges, padded by a character so their ends remain chunk boundaries."""
    regions = []
    for edit in edits:
        first = tree.leaf_at(edit.start - 1)
        region_edits = []
        if regions and first.number <= regions[-1].last.number:
            first, _, region_edits = regions.pop()
        region_edits.append(edit)
        regions.append(_Region(first, tree.leaf_at(edit.end), region_edits))
    return regions


def _apply_edits_to_span(text: str, start: int, end: int, edits: list[_Edit]) -> str:
    """Return ``text[start:end]`` with the edits in that span applied."""
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join(parts) + text[start:end]
