"""Vectorized byte-pair encoding (BPE) merges, applied in rounds over a flat array of symbols."""

from collections.abc import Sequence

import numpy as np

from burbuja.llm.batches import lengths_to_offsets, parent_indices

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules in rank order, each a (left, right, result) triple of token IDs."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        token_lengths: dict[int, int] = {}
        for left, right, result in merges:
            length = token_lengths.setdefault(left, 1) + token_lengths.setdefault(
                right, 1
            )
            if result in token_lengths:
                raise ValueError(
                    "each token must come from one merge, before any that uses it"
                )
            token_lengths[result] = length
        self._longest_token = max(token_lengths.values(), default=1)

        lefts, rights, results = np.array(merges, np.int64).reshape(-1, 3).T
        keys = _pair_keys(lefts, rights)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._results = results.astype(np.int32)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to words given as symbols and offsets, and return tokens and offsets.

        Equivalent to repeatedly merging the lowest-ranked pair in each word, leftmost first. Each
        round processes all words at once and drops finished words from the active set.
        """
        tokens = symbols.copy()
        keep_mask = np.ones(len(symbols), bool)
        positions = np.arange(len(symbols))
        word_ids = parent_indices(offsets)
        ranks = self._ranks_at(positions, tokens, word_ids)
        while len(positions):
            is_word_start = np.diff(word_ids, prepend=-1) != 0
            min_ranks = self._lowest_nearby(ranks, is_word_start)
            active = min_ranks < _NO_MERGE
            to_merge = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks)), ranks
            )
            tokens[positions[to_merge]] = self._results[ranks[to_merge]]
            keep_mask[positions[to_merge + 1]] = False

            word_ids = np.cumsum(is_word_start | ~active)
            active[to_merge + 1] = False
            ranks[to_merge] = ranks[to_merge - 1] = -1
            positions = positions[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks_at(changed, tokens[positions], word_ids)
        return tokens[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _ranks_at(
        self, lefts: np.ndarray, tokens: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the ranks of the pairs starting at ``lefts`` by binary search on sorted keys."""
        rights = np.minimum(lefts + 1, len(tokens) - 1)
        keys = _pair_keys(tokens[lefts], tokens[rights])
        idx = np.searchsorted(self._keys, keys)
        is_merge = (
            (self._keys[idx] == keys)
            & (word_ids[lefts] == word_ids[rights])
            & (lefts < rights)
        )
        return np.where(is_merge, self._ranks[idx], _NO_MERGE)

    def _lowest_nearby(
        self, ranks: np.ndarray, is_word_start: np.ndarray
    ) -> np.ndarray:
        """Return the minimum rank in each pair's neighborhood, within the same word.

        The neighborhood extends at least the maximum token length in each direction. A more distant
        merge can never consume either symbol of the pair, so a very long word is merged at many
        positions at once and needs only a few more rounds than a short one.
        """
        is_chunk_start = is_word_start.copy()
        is_chunk_start[:: self._longest_token] = True
        starts = np.flatnonzero(is_chunk_start)
        chunk_mins = np.minimum.reduceat(ranks, starts)
        same_word = ~is_word_start[starts[1:]]
        min_ranks = chunk_mins.copy()
        np.minimum(min_ranks[1:], chunk_mins[:-1], out=min_ranks[1:], where=same_word)
        np.minimum(min_ranks[:-1], chunk_mins[1:], out=min_ranks[:-1], where=same_word)
        return np.repeat(min_ranks, np.diff(starts, append=len(ranks)))


def _pair_keys(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
    return lefts.astype(np.int64) << 32 | rights


def _drop_overlapping_pairs(pairs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical symbols, or none if its first is deferred."""
    is_run_start = np.diff(pairs, prepend=-2) != 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, pairs, 0))
    return pairs[
        ((pairs - run_starts) % 2 == 0) & (ranks[run_starts - 1] != ranks[run_starts])
    ]
