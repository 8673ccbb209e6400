"""Segment tree of character and token counts over consecutive segments of a text."""

from operator import add
from typing import NamedTuple


class Leaf(NamedTuple):
    """A segment's leaf index and character range ``[start, end)``."""

    number: int
    start: int
    end: int


class SegmentTree(NamedTuple):
    """Array-backed sum tree: node 1 is the root, and node ``n`` sums nodes ``2n`` and ``2n + 1``.

    Leaves occupy the second half of each array. Unused leaves are zero.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, char_counts: list[int], token_counts: list[int]) -> "SegmentTree":
        """Build a tree from per-segment character and token counts."""
        return cls(_build_sum_tree(char_counts), _build_sum_tree(token_counts))

    def leaf_at(self, position: int) -> Leaf:
        """Return the leaf containing a character position, clamped to the bounds of the text."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return Leaf(node - len(self.chars) // 2, start, start + self.chars[node])

    def replace(
        self, first: int, last: int, char_counts: list[int], token_counts: list[int]
    ) -> None:
        """Replace leaves ``first`` through ``last`` (inclusive) with new segments.

        Only those leaves and their ancestors are updated, and a single extra segment is merged into
        its neighbour. With more than one extra, the tree is rebuilt from its leaf counts. Leaves
        before ``first`` keep their indices.
        """
        leaf_offset = len(self.chars) // 2
        n_slots = last - first + 1
        if len(char_counts) <= n_slots + 1:
            for sums, counts in zip(self, (char_counts, token_counts)):
                leaf_counts = [*counts[: n_slots - 1], sum(counts[n_slots - 1 :])]
                _set_leaves(
                    sums,
                    leaf_offset + first,
                    leaf_counts + [0] * (n_slots - len(leaf_counts)),
                )
        else:
            tail_nodes = [
                node
                for node in range(leaf_offset + last + 1, 2 * leaf_offset)
                if self.chars[node]
            ]
            for sums, counts in zip(self, (char_counts, token_counts)):
                sums[:] = _build_sum_tree(
                    [
                        *sums[leaf_offset : leaf_offset + first],
                        *counts,
                        *(sums[n] for n in tail_nodes),
                    ]
                )


def _set_leaves(sums: list[int], low: int, counts: list[int]) -> None:
    high = low + len(counts) - 1
    sums[low : high + 1] = counts
    while low > 1:
        low, high = low // 2, high // 2
        for node in range(low, high + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    level = leaves + [0] * (2 ** max(len(leaves) - 1, 0).bit_length() - len(leaves))
    nodes = level
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]
