"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of a word's adjacent pairs.

Leaf i stores `rank * width + i` for the pair starting at symbol i, and each internal node stores
the minimum of its children. The root therefore identifies the leftmost pair with the lowest rank.
A merge updates three leaves, and each update propagates to the root in logarithmic time.
"""

import numpy as np
import pandas as pd

from aftermath.llm.batches import lengths_to_offsets, concat_ranges

# Sentinel for end-of-word padding and symbols removed by a merge. Never part of a mergeable pair.
_GAP = -1
# With fewer words of a given width than this, a scalar loop is faster than vectorized merging.
_MIN_BATCH_WORDS = 16


class Merges:
    """A tokenizer's merge rules in rank order: token id pairs and the tokens they produce."""

    def __init__(self, pairs: np.ndarray, merged_ids: np.ndarray):
        self._pairs = pd.Index(_pair_key(pairs[:, 0], pairs[:, 1]))
        self._rank_by_pair = {
            pair: rank for rank, pair in enumerate(self._pairs.tolist())
        }
        self._results = merged_ids
        self._unmergeable = len(merged_ids)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each word until no rule applies. Return the tokens and their offsets."""
        tokens = symbols.copy()
        lengths = np.diff(offsets)
        # Use the next power of two above the word length so each tree always ends in padding.
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            word_idx = np.flatnonzero(widths == width)
            symbol_idx = concat_ranges(offsets[word_idx], lengths[word_idx])
            grid_idx = concat_ranges(
                np.arange(len(word_idx)) * width, lengths[word_idx]
            )
            grid = np.full((len(word_idx), width), _GAP)
            grid.ravel()[grid_idx] = symbols[symbol_idx]
            if len(word_idx) >= _MIN_BATCH_WORDS:
                self._merge_together(grid)
            else:
                grid[:] = [self._merge_one(word) for word in grid.tolist()]
            tokens[symbol_idx] = grid.ravel()[grid_idx]
        is_token = tokens != _GAP
        return tokens[is_token], lengths_to_offsets(is_token)[offsets]

    def _merge_one(self, symbols: list[int]) -> list[int]:
        width = len(symbols)
        get_rank = self._rank_by_pair.get
        unmergeable = self._unmergeable
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def encode_leaf(pos: int) -> int:
            return (
                get_rank(_pair_key(symbols[pos], symbols[next_pos[pos]]), unmergeable)
                * width
                + pos
            )

        tree = [0] * width + [encode_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < unmergeable * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._results[rank]), _GAP
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left, right):
                node, min_value = width + pos, encode_leaf(pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return symbols

    def _merge_together(self, grid: np.ndarray) -> None:
        """Vectorized, in-place `_merge_one`. Each iteration merges one pair per word (row)."""
        num_words, width = grid.shape
        trees = np.empty((num_words, 2 * width), np.int64)
        ranks = self._ranks(grid.ravel(), np.roll(grid, -1, axis=1).ravel())
        trees[:, width:] = ranks.reshape(grid.shape) * width + np.arange(width)
        for level in reversed(range(width.bit_length() - 1)):
            children = trees[:, 2 << level : 4 << level]
            trees[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        symbols = grid.ravel()
        nodes = trees.ravel()
        grid_idx = np.arange(grid.size).reshape(num_words, -1)
        next_pos = np.roll(grid_idx, -1, axis=1).ravel()
        prev_pos = np.roll(grid_idx, 1, axis=1).ravel()
        starts = grid_idx[:, 0]
        while len(starts := starts[nodes[2 * starts + 1] < self._unmergeable * width]):
            rank, pos = np.divmod(nodes[2 * starts + 1], width)
            left = starts + pos
            right = next_pos[left]
            symbols[left], symbols[right] = self._results[rank], _GAP
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left

            changed = np.concatenate([prev_pos[left], left, right])
            pos = changed & (width - 1)
            tree_offset = np.tile(2 * starts, 3)
            node = width + pos
            ranks = self._ranks(symbols[changed], symbols[next_pos[changed]])
            nodes[tree_offset + node] = ranks * width + pos
            for _ in range(width.bit_length() - 1):
                child, node = tree_offset + node, node >> 1
                nodes[tree_offset + node] = np.minimum(nodes[child], nodes[child ^ 1])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(_pair_key(left, right))
        return np.where(ranks < 0, self._unmergeable, ranks)


def _pair_key(left, right):
    return left << 32 | right
