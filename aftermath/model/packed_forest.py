"""Vectorised batch scoring for random forests.

MLlib traverses each tree's node objects row by row, which for 80 trees costs far more than reading
the row. Here a batch is converted to bitmaps once, and each tree evaluates them level by level.
Leaf values are summed in MLlib's order, so the predictions match exactly.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from aftermath.model.crowns import (
    BIN_BITS,
    BINS,
    TreeTopLevels,
    build_top_levels,
    to_bitmaps,
)

# Pickle this module by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class _Tree:
    """A tree's traversal structure and per-node predictions."""

    crown: TreeTopLevels
    predictions: np.ndarray


@dataclass(frozen=True)
class PackedForest:
    """The packed trees, and each feature's sorted split `thresholds` across all of them."""

    thresholds: list[np.ndarray]
    trees: list[_Tree]

    def predict(self, inputs: pa.Array) -> pa.Array:
        """Return a prediction for each feature array."""
        return pa.array(self._walk(pack_binned_inputs(inputs, self.thresholds)))

    def _walk(self, words: np.ndarray) -> np.ndarray:
        bitmaps = to_bitmaps(words, len(self.thresholds))
        total = np.zeros(len(words))
        for tree in self.trees:
            positions, nodes = tree.crown.descend(
                tree.crown.walk(bitmaps)[: len(words)], words
            )
            total += tree.predictions.take(nodes).take(positions)
        return total / len(self.trees)


def read_forest(spark: SparkSession, folder: str, num_features: int) -> PackedForest:
    """Read and pack the MLlib forest in `folder`, which has `num_features` numeric features."""
    node_data = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
    threshold = F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(np.inf))
    fields = "split.featureIndex", threshold, "leftChild", "rightChild", "prediction"
    table = node_data.select("treeID", "id", *fields).toArrow()
    ordered = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, ids, *columns = (column.to_numpy() for column in ordered.columns)

    features, split_values = columns[:2]
    thresholds = [np.unique(split_values[features == i]) for i in range(num_features)]
    if max(map(len, thresholds)) >= BINS:
        raise ValueError(f"The forest cuts an input into more than {BINS} bins.")
    by_tree = zip(
        *[np.split(column, np.flatnonzero(ids == 0)[1:]) for column in columns]
    )
    return PackedForest(
        thresholds, [_pack_tree(thresholds, *nodes) for nodes in by_tree]
    )


def pack_binned_inputs(
    inputs: pa.Array, thresholds: Sequence[Sequence[float]]
) -> np.ndarray:
    """Pack each row's bins into one word. A value's bin is the number of thresholds below it."""
    columns = inputs.flatten().to_numpy().reshape(-1, len(thresholds)).T.copy()
    words = np.zeros(len(inputs), np.int64)
    for i, (values, edges) in enumerate(zip(columns, thresholds)):
        # With so few thresholds, vectorised comparisons are faster than a binary search per value.
        bins = np.full(len(values), len(edges), np.uint8)
        for edge in edges:
            bins -= values <= edge
        words |= bins.astype(np.int64) << i * BIN_BITS
    return words


def _pack_tree(
    thresholds: Sequence[np.ndarray],
    features: np.ndarray,
    split_values: np.ndarray,
    left_children: np.ndarray,
    right_children: np.ndarray,
    predictions: np.ndarray,
) -> _Tree:
    """Pack a tree, reindexing its nodes so the root is followed by each split's two children."""
    is_split = left_children >= 0
    children = np.column_stack([left_children, right_children])
    order = np.append(0, children[is_split])
    new_ids = np.argsort(order)

    split_bins = np.full(len(split_values), BINS - 1)
    for i, edges in enumerate(thresholds):
        split_bins[features == i] = np.searchsorted(edges, split_values[features == i])

    depth, level = 0, order[:1]
    while len(level := children[level[is_split[level]]].ravel()):
        depth += 1
    left_ids = np.where(is_split, new_ids[left_children], -1)
    top_levels = build_top_levels(
        features[order], split_bins[order], left_ids[order], depth
    )
    return _Tree(top_levels, predictions[order])
