"""Exact Jaccard similarity join of two bounded set collections using dual-tree traversal.

Each token that occurs in at least two sets is assigned a bit. In a signature tree, a leaf stores
one set's bitmap, and an internal node stores the bitwise OR of its children's bitmaps and their
size range. These give an upper bound on the overlap between any two sets in a pair of subtrees, so
node pairs that cannot reach the threshold are pruned. The bound is exact at the leaves.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from reviewloom.llm.arrays import Ragged, is_duplicated

FAN_OUT = 4

_WORDS_PER_STEP = 2**18
"""Limit on the number of 64-bit bitmap words compared in one batch."""


@dataclass(frozen=True)
class Nodes:
    """The nodes at one tree level. The children of node i start at index `FAN_OUT * i`."""

    bitmaps: np.ndarray
    min_size: np.ndarray

    max_size: np.ndarray
    """Counts only shared tokens, since other tokens cannot contribute to an overlap."""

    def __len__(self) -> int:
        return len(self.bitmaps)

    def take(self, indices: np.ndarray) -> "Nodes":
        """Return the nodes at the given indices."""
        return Nodes(
            self.bitmaps[indices], self.min_size[indices], self.max_size[indices]
        )

    def parents(self) -> "Nodes":
        """Aggregate these nodes into their parent level."""
        child_offsets = np.arange(0, len(self), FAN_OUT)
        return Nodes(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.minimum.reduceat(self.min_size, child_offsets),
            np.maximum.reduceat(self.max_size, child_offsets),
        )

    def may_link(self, other: "Nodes", threshold: Fraction) -> np.ndarray:
        """Return a mask of the node pairs whose Jaccard upper bound is at least `threshold`."""
        common_bits = np.bitwise_count(self.bitmaps & other.bitmaps).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(common_bits, np.minimum(self.max_size, other.max_size))
        min_union = self.min_size + other.min_size - max_overlap
        return max_overlap * threshold.denominator >= min_union * threshold.numerator


def build_shared_token_bitmaps(sets: Ragged) -> np.ndarray:
    """Build a bitmap of 64-bit words for each set, with one bit per token shared between sets."""
    shared = sets.where(is_duplicated(sets.values))
    tokens, bit_indices = np.unique(shared.values, return_inverse=True)
    bitmaps = np.zeros((len(sets), len(tokens) // 64 + 1), np.uint64)
    word_indices = shared.rows * bitmaps.shape[1] + bit_indices // 64
    np.add.at(
        bitmaps.ravel(),
        word_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitmaps


def find_similar_pairs(
    sets: Ragged, threshold: Fraction, is_left: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of non-empty sets with Jaccard similarity >= `threshold`.

    If given, `is_left` splits the sets into two join sides, and only cross-side pairs are returned.
    """
    bitmaps = build_shared_token_bitmaps(sets)
    leaves = Nodes(
        bitmaps, sets.counts, np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    )
    # Sort by leading token, then by number of unshared tokens, to tighten the node bounds.
    order = np.lexsort(
        (leaves.min_size - leaves.max_size, bitmaps[:, 0] & -bitmaps[:, 0])
    )
    is_self_join = is_left is None
    left, right = (
        (order, order)
        if is_self_join
        else (order[is_left[order]], order[~is_left[order]])
    )
    if not len(left) or not len(right):
        return left[:0], right[:0]

    height = max(math.ceil(math.log(max(len(left), len(right)), FAN_OUT)), 1)
    left_tree = _build_tree(leaves.take(left), height)
    right_tree = left_tree if is_self_join else _build_tree(leaves.take(right), height)
    pairs = _traverse(left_tree, right_tree, threshold)
    return left[pairs[:, 0]], right[pairs[:, 1]]


def _build_tree(leaves: Nodes, height: int) -> list[Nodes]:
    """Build the tree levels bottom-up, excluding the root."""
    levels = [leaves]
    while len(levels) < height:
        levels.append(levels[-1].parents())
    return levels


def _traverse(left: list[Nodes], right: list[Nodes], threshold: Fraction) -> np.ndarray:
    """Find similar leaf pairs by expanding node pairs depth-first in batches."""
    child_pairs = np.indices((FAN_OUT, FAN_OUT)).reshape(2, -1).T
    batch_size = max(
        _WORDS_PER_STEP // (len(child_pairs) * left[0].bitmaps.shape[1]), 1
    )
    roots = np.zeros((1, 2), np.int64)
    matches = [roots[:0]]
    stack = [(len(left) - 1, roots)]
    while stack:
        level, parents = stack.pop()
        pairs = (parents[:, None] * FAN_OUT + child_pairs).reshape(-1, 2)
        is_valid = (pairs[:, 0] < len(left[level])) & (pairs[:, 1] < len(right[level]))
        if left is right:
            is_valid &= (
                pairs[:, 0] <= pairs[:, 1] if level else pairs[:, 0] < pairs[:, 1]
            )
        pairs = pairs[is_valid]
        left_nodes = left[level].take(pairs[:, 0])
        right_nodes = right[level].take(pairs[:, 1])
        pairs = pairs[left_nodes.may_link(right_nodes, threshold)]
        if level == 0:
            matches.append(pairs)
        else:
            stack += [
                (level - 1, pairs[i : i + batch_size])
                for i in range(0, len(pairs), batch_size)
            ]
    return np.concatenate(matches)
