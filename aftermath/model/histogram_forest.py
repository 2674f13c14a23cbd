"""Random forest training for large tables, without storing per-row, per-tree state.

MLlib stores a bootstrap count and a node id for each row and tree, about 1 KB per row, and rewrites
the ids at every level. Here a row takes 16 bytes: its packed bins and its label. Each pass
regenerates the counts from the seed, routes the rows to the frontier nodes and sums their labels by
bin. The histograms are shuffled by tree, and only each node's best split is collected. Usually only
the smaller sibling is aggregated; the other's histograms are subtracted from the parent's totals.

The algorithm matches MLlib's: a Poisson bootstrap of all rows per tree, 32 bins per feature, a
random third of the features per node, and the split with the largest variance reduction.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.model.crowns import (
    BIN_BITS,
    BINS,
    TreeTopLevels,
    build_top_levels,
    to_bitmaps,
)
from aftermath.model.packed_forest import pack_binned_inputs
from aftermath.model.splits import SEED, seeded_id_hash
from aftermath.model.trees import Node, to_mllib_forest
from aftermath.plans.staging import cached, materialize

# Pickle this module by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Resolution of the log-scale buckets used to compute bin thresholds: about 0.1% of the value.
_CELLS_PER_DOUBLING = 512

# Sized so that a block's arrays fit in the CPU cache and a task's histograms within 100 MB.
_BLOCK_ROWS = 32_000
_NODES_PER_PASS = 16_384

# Each tree processes this many consecutive blocks (about 30 MB) to keep its histograms in CPU cache.
_BLOCKS_PER_STACK = 16
_MOST_PAIRED_SLOTS = 8

# Smaller nodes often have tied splits, and rounding error from subtraction must not break the tie.
_LEAST_DERIVED_WEIGHT = 1_000

# A task bins about this many rows (roughly 50 MB of inputs) before shuffling them to their blocks.
_ROWS_PER_SHIPMENT = 500_000

_DRAWS = 1 << 16
_BLOCKS = "block int, words binary, labels binary"
_CHOICES = """
    tree long, sums binary,
    splits array<struct<node: long, feature: long, bin: long, gain: double, sums: array<double>>>
"""


@dataclass(frozen=True)
class _Frontier:
    """The `nodes` of a tree to split next, with their paths from the root and candidate features.

    `slots` holds the histogram index of each directly aggregated node, and is negative elsewhere.
    Each frontier node without a slot has an entry in `derived`: its index in `nodes`, its
    sibling's index, and its parent's index in the previous pass.
    """

    crown: TreeTopLevels
    slots: np.ndarray
    nodes: list[int]
    candidates: np.ndarray
    derived: list[tuple[int, int, int]]


@dataclass(frozen=True)
class _Block:
    """The rows of one block, deserialised for a pass."""

    number: int
    words: np.ndarray
    labels: np.ndarray
    bitmaps: np.ndarray

    @classmethod
    def of(cls, record: dict, width: int) -> "_Block":
        words = np.frombuffer(record["words"], np.int64)
        labels = np.frombuffer(record["labels"])
        return cls(record["block"], words, labels, to_bitmaps(words, width))


def fit_forests(
    examples: DataFrame,
    rows: int,
    width: int,
    shapes: Sequence[tuple[int, int]],
    bootstrap: bool = True,
    values: DataFrame | None = None,
) -> list[RandomForestRegressionModel]:
    """Fit forests that predict `label` from the `width` finite features in `inputs`.

    `rows` is the number of examples. They are binned once and reused to fit a forest for each
    (tree count, depth) pair in `shapes`. Sampling and aggregation use blocks determined only by
    `incident_id`, so the same rows produce the same forests on any cluster and file layout.

    Bin thresholds come from value counts: the number of `rows` for each `value` of each zero-based
    `input`. Pass these as `values` if they can be computed more cheaply than from the examples.
    """
    values = values or examples.selectExpr(
        "posexplode(inputs) AS (input, value)", "1L AS rows"
    )
    spark = examples.sparkSession
    thresholds = _compute_bin_thresholds(values, width)
    copies = _poisson_quantiles() if bootstrap else np.ones(_DRAWS, np.uint8)
    with cached(_blocks(examples, rows, thresholds)) as blocks:
        return [
            to_mllib_forest(
                spark,
                _grow_trees(blocks, copies, width, trees, depth),
                thresholds,
                depth,
            )
            for trees, depth in shapes
        ]


def _grow_trees(
    blocks: DataFrame, copies: np.ndarray, width: int, trees: int, depth: int
) -> list[list[Node]]:
    subset_size = width if trees == 1 else math.ceil(width / 3)
    rng = np.random.default_rng(SEED)
    forest = [[Node(depth=0)] for _ in range(trees)]
    pending = {tree: [0] for tree in range(trees)}
    parents = {tree: [] for tree in range(trees)}
    best_splits = None

    while pending := {tree: nodes for tree, nodes in pending.items() if nodes}:
        nodes_per_tree = max(1, _NODES_PER_PASS // len(pending))
        frontiers = {}
        for tree, queue in pending.items():
            nodes, pending[tree] = queue[:nodes_per_tree], queue[nodes_per_tree:]
            features = rng.permuted(np.tile(np.arange(width), (len(nodes), 1)), axis=1)
            frontiers[tree] = _build_frontier(
                forest[tree], nodes, features[:, :subset_size], parents[tree]
            )
            parents[tree] = [
                node for node in nodes if forest[tree][node].depth + 1 < depth
            ]

        parent_counts = {tree: len(parents[tree]) for tree in frontiers}
        best_splits = _find_best_splits(
            blocks, frontiers, copies, width, best_splits, parent_counts
        )
        for split in (
            best_splits.select("tree", F.inline("splits")).toArrow().to_pylist()
        ):
            nodes = forest[split["tree"]]
            node = nodes[split["node"]]
            left = Node(node.depth + 1, *split["sums"][:2])
            right = Node(node.depth + 1, *split["sums"][2:])
            node.weight, node.total = (
                left.weight + right.weight,
                left.total + right.total,
            )
            if split["gain"] > 0 and node.depth < depth:
                node.feature, node.bin, node.gain = map(
                    split.get, ("feature", "bin", "gain")
                )
                node.left, node.right = len(nodes), len(nodes) + 1
                nodes += [left, right]
                if left.depth < depth:
                    pending[split["tree"]] += [node.left, node.right]
    return forest


def _compute_bin_thresholds(values: DataFrame, width: int) -> list[list[float]]:
    """Return the upper bounds of each feature's approximate quantile bins, except the last bin.

    All rows are counted. The number of buckets depends on the value range, not on the row count.
    """
    value = F.col("value")
    # Identical to `log2`, but avoids recomputing ln(2) for every value.
    log2_value = F.ln(F.abs(value)) / math.log(2)
    bucket_keys = F.signum(value), F.floor(log2_value * _CELLS_PER_DOUBLING)
    buckets = (
        values.groupBy("input", *bucket_keys)
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.sum("rows").alias("rows"),
        )
        .select("input", "low", "high", "rows")
        .toArrow()
        .sort_by("low")
    )
    features, *columns = (column.to_numpy() for column in buckets.columns)

    def find_edges(low: list[float], high: list[float], rows: list[int]) -> list[float]:
        edges = []
        cumulative = 0
        per_bin = sum(rows) / BINS
        for i in range(1, len(rows)):
            cumulative += rows[i - 1]
            if (
                len(rows) <= BINS
                or cumulative + rows[i] / 2 > (len(edges) + 1) * per_bin
            ):
                edges.append(high[i - 1] / 2 + low[i] / 2)
        return edges

    return [
        find_edges(*[column[features == n].tolist() for column in columns])
        for n in range(width)
    ]


def _blocks(
    examples: DataFrame, rows: int, thresholds: Sequence[Sequence[float]]
) -> DataFrame:
    """Group the examples into numbered blocks, with `words` and `labels` serialised as bytes.

    Rows are shuffled in the same packed format, as block fragments.
    Each partition emits histograms for every node, so the partition count grows sublinearly.
    """
    num_partitions = math.ceil(math.sqrt(rows / 8_000))
    num_blocks = num_partitions * math.ceil(rows / num_partitions / _BLOCK_ROWS)

    def to_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, _ROWS_PER_SHIPMENT):
            chunks = table["inputs"].chunks
            words = np.concatenate(
                [pack_binned_inputs(inputs, thresholds) for inputs in chunks]
            )
            block_ids = table["block"].to_numpy()
            order = np.argsort(block_ids)
            unique_ids, starts = np.unique(block_ids[order], return_index=True)
            fragments = {
                name: [
                    fragment.tobytes()
                    for fragment in np.split(values[order], starts[1:])
                ]
                for name, values in (
                    ("words", words),
                    ("labels", table["label"].to_numpy()),
                )
            }
            yield pa.record_batch({"block": unique_ids, **fragments})

    def merge_fragments(fragments: pa.Table) -> pa.Table:
        words = np.frombuffer(b"".join(fragments["words"].to_pylist()), np.int64)
        labels = np.frombuffer(b"".join(fragments["labels"].to_pylist()))
        order = np.lexsort((labels, words))
        packed = {
            "words": [words[order].tobytes()],
            "labels": [labels[order].tobytes()],
        }
        return pa.table({"block": fragments["block"][:1], **packed})

    block = F.pmod(seeded_id_hash("block"), num_blocks).cast("int").alias("block")
    return (
        examples.select(block, "inputs", "label")
        .mapInArrow(to_fragments, _BLOCKS)
        .repartitionById(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(merge_fragments, _BLOCKS)
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least `rows` rows. The last table may be smaller."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, count = [], 0
    if count:
        yield pa.Table.from_batches(buffer)


def _poisson_quantiles() -> np.ndarray:
    """Return a lookup table that maps each uniform draw to a Poisson(1) bootstrap count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(cdf, (np.arange(_DRAWS) + 0.5) / _DRAWS).astype(np.uint8)


def _bootstrap_sample(
    copies: np.ndarray, block: int, tree: int, rows: int, mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and counts of a block's rows sampled for a tree, filtered by `mask`.

    Each random word yields four draws. `copies` is sorted, so one comparison finds out-of-bag rows.
    """
    rng = np.random.PCG64(np.array([SEED, block, tree + 1], np.uint32))
    draws = (
        rng.random_raw(math.ceil(rows / 4)).astype("<u8", copy=False).view("<u2")[:rows]
    )
    is_in_bag = draws >= int(copies.searchsorted(np.uint8(1)))
    indices = np.flatnonzero(is_in_bag if mask is None else is_in_bag & mask)
    return indices, copies.take(draws.take(indices))


def _build_frontier(
    tree: Sequence[Node],
    nodes: list[int],
    candidates: np.ndarray,
    parents: Sequence[int] = (),
) -> _Frontier:
    """Build a tree's frontier. `parents` lists the nodes whose histograms the previous pass saved.

    Subtracting a much larger label sum would lose too much precision, so if the smaller sibling
    has such a sum, it is derived instead of aggregated.
    """
    positions = {node: position for position, node in enumerate(nodes)}
    is_summed, derived = np.ones(len(nodes), bool), []
    for position, parent in enumerate(tree[node] for node in parents):
        if parent.left in positions and parent.right in positions:
            summed, sibling = sorted(
                (parent.left, parent.right), key=lambda node: tree[node].weight
            )
            if abs(tree[summed].total) > 2 * abs(tree[sibling].total):
                summed, sibling = sibling, summed
            if tree[sibling].weight >= _LEAST_DERIVED_WEIGHT:
                is_summed[positions[sibling]] = False
                derived.append((positions[sibling], positions[summed], position))

    splits = np.array([(node.feature, node.bin, node.left) for node in tree]).T
    slots = np.full(len(tree), -1, np.int16)
    slots[np.compress(is_summed, nodes)] = np.arange(is_summed.sum())
    depth = max(tree[node].depth for node in nodes)
    return _Frontier(
        build_top_levels(*splits, depth), slots, nodes, candidates, derived
    )


def _find_best_splits(
    blocks: DataFrame,
    frontiers: dict[int, _Frontier],
    copies: np.ndarray,
    width: int,
    previous_pass: DataFrame | None,
    kept: dict[int, int],
) -> DataFrame:
    """Compute each tree's `splits`, one per frontier node, in a single pass over the rows.

    `sums` holds the first `kept` nodes' histograms, which the next call reads from `previous_pass`.
    """
    num_partitions = min(
        len(frontiers), blocks.sparkSession.sparkContext.defaultParallelism
    )
    build_histograms = partial(_build_partition_histograms, frontiers, copies, width)
    partials = blocks.mapInArrow(build_histograms, "tree long, part long, sums binary")
    if previous_pass:
        parents = previous_pass.filter(F.col("tree").isin(*frontiers))
        partials = partials.union(parents.selectExpr("tree", "-1L AS part", "sums"))
    return materialize(
        partials.repartitionById(num_partitions, F.col("tree").cast("int"))
        .sortWithinPartitions("tree", "part")
        .mapInArrow(partial(_choose_splits, frontiers, width, kept), _CHOICES)
    )


def _build_partition_histograms(
    frontiers: dict[int, _Frontier],
    copies: np.ndarray,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's histogram for each tree, indexed by feature, slot and bin.

    Each entry stores a weight and a label sum as a complex number, so one addition updates both.
    When there are few slots, features are paired in joint histograms, so one addition covers two.
    """
    sums = {
        tree: np.zeros(
            (width, len(frontier.nodes) - len(frontier.derived), BINS), complex
        )
        for tree, frontier in frontiers.items()
    }
    records = _iter_records(batches)
    while blocks := [
        _Block.of(record, width) for record in islice(records, _BLOCKS_PER_STACK)
    ]:
        for tree, frontier in frontiers.items():
            num_slots = sums[tree].shape[1]
            group_size = 2 if num_slots <= _MOST_PAIRED_SLOTS else 1
            histograms = np.zeros(
                (math.ceil(width / group_size), num_slots, BINS**group_size), complex
            )
            for block in blocks:
                _add_rows(histograms, *_get_in_bag_rows(block, tree, frontier, copies))
            if group_size == 2:
                pairs = histograms.reshape(-1, num_slots, BINS, BINS)
                histograms = np.array(
                    [pair.sum(axis) for pair in pairs for axis in (1, 2)]
                )
            sums[tree] += histograms[:width]

    partition_id = TaskContext.get().partitionId()
    for tree, histograms in sums.items():
        yield pa.record_batch(
            {"tree": [tree], "part": [partition_id], "sums": [histograms.tobytes()]}
        )


def _get_in_bag_rows(
    block: _Block, tree: int, frontier: _Frontier, copies: np.ndarray
) -> tuple[np.ndarray | int, np.ndarray, np.ndarray]:
    """Return the slots, packed words and weighted labels of the rows to aggregate for a tree."""
    top_levels = frontier.crown
    num_rows = len(block.words)
    if top_levels.tests:
        positions, nodes = top_levels.descend(
            top_levels.walk(block.bitmaps)[:num_rows], block.words
        )
        slots = frontier.slots.take(nodes).take(positions)
        indices, weights = _bootstrap_sample(
            copies, block.number, tree, num_rows, slots >= 0
        )
        slots = slots.take(indices).astype(np.int64)
    else:
        slots, (indices, weights) = 0, _bootstrap_sample(
            copies, block.number, tree, num_rows
        )
    weighted = np.empty(len(indices), complex)
    weighted.real = weights
    np.multiply(block.labels.take(indices), weighted.real, out=weighted.imag)
    return slots, block.words.take(indices), weighted


def _add_rows(
    histograms: np.ndarray,
    slots: np.ndarray | int,
    words: np.ndarray,
    weighted: np.ndarray,
) -> None:
    """Add each row to its slot in every histogram, at the bin encoded in its packed word."""
    size = histograms.shape[2]
    bits = size.bit_length() - 1
    offsets = slots << bits
    indices = np.empty_like(words)
    for i, histogram in enumerate(histograms.reshape(len(histograms), -1)):
        np.right_shift(words, i * bits, out=indices)
        indices &= size - 1
        indices += offsets
        np.add.at(histogram, indices, weighted)


def _merge_histograms(
    frontier: _Frontier, width: int, partials: Iterator[dict]
) -> np.ndarray:
    """Merge partial histograms by node, feature and bin. A negative `part` marks parent data."""
    summed, parents = 0, None
    for record in partials:
        bin_sums = np.frombuffer(record["sums"], complex)
        if record["part"] < 0:
            parents = bin_sums.reshape(-1, width, BINS)
        else:
            summed += bin_sums
    sums = np.empty((len(frontier.nodes), width, BINS), complex)
    sums[frontier.slots[frontier.nodes] >= 0] = summed.reshape(
        width, -1, BINS
    ).swapaxes(0, 1)
    for node, sibling, parent in frontier.derived:
        sums[node] = parents[parent] - sums[sibling]
    # Weights are exact, so any label sum left in a zero-weight bin is rounding error.
    sums[sums.real == 0] = 0
    return sums


def _choose_splits(
    frontiers: dict[int, _Frontier],
    width: int,
    kept: dict[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each tree's histograms in input order and find each frontier node's best split."""
    for tree, partials in groupby(
        _iter_records(batches), key=lambda record: record["tree"]
    ):
        frontier = frontiers[tree]
        positions = np.arange(len(frontier.nodes))
        histograms = _merge_histograms(frontier, width, partials)
        sums = histograms[positions[:, None], frontier.candidates]
        left = sums.cumsum(2)[..., :-1]
        right = sums[..., :0:-1].cumsum(2)[..., ::-1]

        mean_diff = left.imag / left.real.clip(1) - right.imag / right.real.clip(1)
        gains = (
            left.real
            * right.real
            / (left.real + right.real).clip(1) ** 2
            * mean_diff**2
        )
        candidate, split_bin = np.divmod(
            gains.reshape(len(positions), -1).argmax(1), BINS - 1
        )
        best = positions, candidate, split_bin
        splits = pa.record_batch(
            {
                "node": frontier.nodes,
                "feature": frontier.candidates[positions, candidate],
                "bin": split_bin,
                "gain": gains[best],
                "sums": np.column_stack([left[best], right[best]]).view(float).tolist(),
            }
        )
        split_list = pa.ListArray.from_arrays(
            [0, len(positions)], splits.to_struct_array()
        )
        parents = histograms[: kept[tree]].tobytes()
        yield pa.record_batch({"tree": [tree], "sums": [parents], "splits": split_list})


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because each row is large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()
