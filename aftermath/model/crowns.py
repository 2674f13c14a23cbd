"""Bitmap-based traversal of a decision tree's top levels, 64 rows at a time.

Per-row traversal costs two table lookups per level. Near the root there are so few nodes that it
is cheaper to keep a bitmap of each node's rows and apply the splits to whole bitmaps.
"""

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row's bin indices are packed into one 64-bit word, which fits up to twelve features.
BIN_BITS = 5
BINS = 1 << BIN_BITS

# Each level doubles the number of bitmaps. Up to this depth, a row's path fits in one byte.
_MOST_LEVELS = 8
_PATH_BITS = 1 << np.arange(_MOST_LEVELS, dtype=np.uint8)[:, None]


@dataclass(frozen=True)
class TreeTopLevels:
    """Lookup tables for tree traversal. Bit `n` of a path is set if it goes right at level `n`.

    `tests` maps each level and path prefix to the index of the bitmap of rows that go right.
    `ends` maps each complete path through the top levels to the node it reaches.

    The remaining `steps` levels are traversed per row. At node `n`, the row's bin index at bit
    `shifts[n]` is added to `offsets[n]`, and the sum is shifted right by `BIN_BITS`. The result is
    the left child, or the right child if the addition carries.
    """

    tests: list[np.ndarray]
    ends: np.ndarray
    steps: int
    shifts: np.ndarray
    offsets: np.ndarray

    def walk(self, bitmaps: np.ndarray) -> np.ndarray:
        """Return the path of each row encoded by `to_bitmaps`, including trailing padding rows."""
        node_masks = np.empty((len(self.ends), bitmaps.shape[1]), np.int64)
        branch_masks = np.empty((len(self.tests), bitmaps.shape[1]), np.int64)
        node_masks[0] = -1
        for bitmap_ids, branch_mask in zip(self.tests, branch_masks):
            left = node_masks[: len(bitmap_ids)]
            right = node_masks[len(bitmap_ids) : 2 * len(bitmap_ids)]
            bitmaps.take(bitmap_ids, axis=0, out=right, mode="clip")
            right &= left
            left ^= right
            np.bitwise_or.reduce(right, out=branch_mask)
        bits = np.unpackbits(branch_masks.view(np.uint8), axis=1)
        bits *= _PATH_BITS[: len(bits)]
        return np.bitwise_or.reduce(bits)

    def descend(
        self, paths: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray | int, np.ndarray]:
        """Traverse the remaining levels and return per-row indices and an index-to-node table.

        At depth 0, the scalar index 0 applies to all rows.
        """
        if not self.steps:
            return paths.astype(np.intp) if self.tests else 0, self.ends
        node_ids = self.ends.take(paths)
        for _ in range(self.steps):
            node_ids = add_bins(
                words, self.shifts.take(node_ids), self.offsets.take(node_ids)
            )
            node_ids >>= BIN_BITS
        return node_ids, np.arange(len(self.offsets))


def build_top_levels(
    features: np.ndarray, split_bins: np.ndarray, left_children: np.ndarray, depth: int
) -> TreeTopLevels:
    """Build the tables for traversing a tree from its root (node 0) down to `depth`.

    Bins up to and including a node's split bin go to its left child, and the rest go to the right
    child at the next index. A leaf has a negative left child index, and its rows stay in place.
    """
    is_split = left_children > 0
    features = np.where(is_split, features, 0).astype(np.int64)
    split_bins = np.where(is_split, split_bins, BINS - 1)
    next_nodes = np.where(is_split, left_children, np.arange(len(left_children)))
    bitmap_ids, frontier = [], np.zeros(1, np.int64)
    for _ in range(min(depth, _MOST_LEVELS)):
        bitmap_ids.append(features[frontier] * BINS + split_bins[frontier])
        frontier = np.concatenate(
            [next_nodes[frontier], next_nodes[frontier] + is_split[frontier]]
        )
    offsets = next_nodes * BINS + (BINS - 1 - split_bins)
    return TreeTopLevels(
        bitmap_ids, frontier, depth - len(bitmap_ids), features * BIN_BITS, offsets
    )


def to_bitmaps(words: np.ndarray, num_features: int) -> np.ndarray:
    """Build one bitmap per feature and split bin, marking the rows with a higher bin index."""
    padded = np.pad(words, (0, -len(words) % 64))
    split_bins = np.arange(BINS, dtype=np.uint8)[:, None]
    feature_bins = [
        (padded >> i * BIN_BITS).astype(np.uint8) & BINS - 1
        for i in range(num_features)
    ]
    return np.vstack(
        [np.packbits(bins > split_bins, axis=1) for bins in feature_bins]
    ).view(np.int64)


def add_bins(words: np.ndarray, shifts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Extract each row's bin index at the given bit shift and add the row's start offset."""
    sums = words >> shifts
    sums &= BINS - 1
    sums += starts
    return sums
