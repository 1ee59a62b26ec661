"""Distributed tree ensembles, grown level by level from histograms aggregated across partitions.

MLlib keeps several objects per row and scans every feature of every row at each level. Here the bin indices
of several features are packed into one small integer code, and executors cache the codes in columnar blocks.
Each pass aggregates only the smaller child of each split and derives its sibling by histogram subtraction.
Splits and leaves follow MLlib's rules. Only histograms, whose size is independent of the row count, are
collected to the driver.

When the features have few bins, boosting builds pairwise (crossed) histograms. These give the child histograms
for any split of a node, so a single pass over the data grows two levels.
"""

from __future__ import annotations

import math
import operator
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each split in a tree takes one bit of a 64-bit mask, which limits the depth.
MAX_DEPTH = 6
MAX_CODES = 4_096
MAX_CROSSED_CODES = 256
MAX_CROSSED_GROUPS = 5
MAX_CROSSED_CELLS = 300_000
RESULTS_SUMMED_AT_ONCE = 64
ROWS_PER_BLOCK = 130_000
HISTOGRAM_CELLS_PER_PASS = 2_000_000
TREES_PER_LINEAGE = 40

# A block of rows: packed codes, labels, and one of random draws, current predictions or current errors.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# Histogram input: packed codes, row subset indices and weights.
# A complex weight accumulates a count (real part) and a target (imaginary part) in one operation.
Entries = tuple[Sequence[np.ndarray], np.ndarray, np.ndarray]


class Packing:
    """Groups features and packs each group's bin indices into one code. Histograms concatenate all features' bins."""

    def __init__(
        self,
        sizes: Sequence[int],
        unordered: Sequence[bool],
        max_codes: int = MAX_CODES,
    ):
        self.sizes = list(sizes)
        self.unordered = list(unordered)
        self.bins = sum(sizes)
        self.spans = [
            slice(sum(sizes[:i]), sum(sizes[: i + 1])) for i in range(len(sizes))
        ]
        self.groups: list[list[int]] = []
        for feature in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            candidates = [
                group
                for group in self.groups
                if self._codes_in(group) * sizes[feature] <= max_codes
            ]
            if candidates:
                candidates[0].append(feature)
            else:
                self.groups.append([feature])
        self.widths = [self._codes_in(group) for group in self.groups]

    def _codes_in(self, group: Sequence[int]) -> int:
        return math.prod(self.sizes[feature] for feature in group)

    def codes(self, bin_columns: Sequence[str]) -> list[Column]:
        """Return one column per group that encodes its features' bin indices as a mixed-radix integer."""

        def append_bin(code: Column, feature: int) -> Column:
            return code * self.sizes[feature] + F.col(bin_columns[feature]).cast("int")

        return [
            reduce(append_bin, group, F.lit(0)).alias(f"_code_{i}")
            for i, group in enumerate(self.groups)
        ]

    def histogram(
        self, entries: Iterable[Entries], num_subsets: int, kind: type = complex
    ) -> np.ndarray:
        """Sum the weights by row subset and bin."""
        joint_hists = [np.zeros(width * num_subsets, kind) for width in self.widths]
        for codes, subset, weights in entries:
            for hist, code in zip(joint_hists, codes):
                np.add.at(
                    hist, _cell_indices(len(hist), code, num_subsets, subset), weights
                )
        sums = np.zeros((num_subsets, self.bins), kind)
        for group, hist in zip(self.groups, joint_hists):
            for feature in group:
                hist = hist.reshape(self.sizes[feature], -1, num_subsets)
                sums[:, self.spans[feature]] = np.einsum("brp->pb", hist)
                hist = hist.sum(axis=0)
        return sums


class CrossedPacking(Packing):
    """A packing whose groups are small enough to build a joint histogram for every pair of groups."""

    def __init__(self, sizes: Sequence[int], unordered: Sequence[bool]):
        super().__init__(sizes, unordered, MAX_CROSSED_CODES)
        self.crossings = list(combinations(range(len(self.groups)), 2))

    def is_small(self, classes: int) -> bool:
        """Return whether the pairwise histograms cost less than the passes they save."""
        num_cells = classes * sum(
            self.widths[i] * self.widths[j] for i, j in self.crossings
        )
        return (
            1 < len(self.groups) <= MAX_CROSSED_GROUPS
            and max(num_cells, self.bins**2) <= MAX_CROSSED_CELLS
        )

    def _members(self, group: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return a group's bin indices and a bin-by-code indicator matrix marking the codes that contain each bin."""
        digits = np.indices([self.sizes[feature] for feature in group]).reshape(
            len(group), -1
        )
        indicators = [
            np.arange(self.sizes[feature])[:, None] == digit
            for feature, digit in zip(group, digits)
        ]
        return np.r_[*(self.spans[feature] for feature in group)], np.vstack(
            indicators
        ).astype(float)

    def _possible_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        feature = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return np.nonzero((feature[:, None] < feature) | np.eye(self.bins, dtype=bool))

    def crossed_histogram(
        self, entries: Iterable[Entries], num_subsets: int
    ) -> np.ndarray:
        """Sum the weights by row subset and by each pair of bins that can co-occur in a row."""
        joint_hists = [
            np.zeros((self.widths[i], num_subsets, self.widths[j]), complex)
            for i, j in self.crossings
        ]
        for codes, subset, weights in entries:
            cells = [
                _cell_indices(w * num_subsets, c, num_subsets, subset)
                for w, c in zip(self.widths[:-1], codes)
            ]
            for hist, (i, j) in zip(joint_hists, self.crossings):
                np.add.at(
                    hist.reshape(-1),
                    _cell_indices(hist.size, cells[i], self.widths[j], codes[j]),
                    weights,
                )
        bins, indicators = zip(*map(self._members, self.groups))
        matrix = np.zeros((num_subsets, self.bins, self.bins), complex)
        marginals = {}
        for hist, (i, j) in zip(joint_hists, self.crossings):
            bin_by_code = (
                indicators[i] @ hist.reshape(len(hist), -1).view(float)
            ).view(complex)
            bin_by_bin = (
                bin_by_code.reshape(-1, num_subsets, self.widths[j]).swapaxes(0, 1)
                @ indicators[j].T
            )
            matrix[:, bins[i][:, None], bins[j]] = matrix[
                :, bins[j], bins[i][:, None]
            ] = bin_by_bin
            if i == 0:
                marginals[j] = hist.sum(axis=0)
        for k, marginal in (marginals | {0: joint_hists[0].sum(axis=2).T}).items():
            matrix[:, bins[k][:, None], bins[k]] = (
                indicators[k] * marginal[:, None]
            ) @ indicators[k].T
        return matrix[:, *self._possible_pairs()]

    def squared(self, crossed: np.ndarray) -> np.ndarray:
        """Expand crossed histograms into symmetric bin-by-bin matrices with the per-bin histograms on the diagonal."""
        i, j = self._possible_pairs()
        matrix = np.zeros((*crossed.shape[:-1], self.bins, self.bins), complex)
        matrix[..., i, j] = matrix[..., j, i] = crossed
        return matrix


def select_boosting_packing(packing: Packing, classes: int) -> Packing:
    """Select the fastest packing of these features for boosting. The choice does not affect the fitted trees."""
    crossed = CrossedPacking(packing.sizes, packing.unordered)
    return crossed if crossed.is_small(classes) else packing


def _cell_indices(
    num_cells: int, high: np.ndarray, base: int, low: np.ndarray
) -> np.ndarray:
    """Compute the flat indices ``high * base + low``, widening the dtype only as needed to hold ``num_cells``."""
    indices = np.multiply(
        high, base, dtype=np.promote_types(high.dtype, np.min_scalar_type(num_cells))
    )
    indices += low
    return indices


class Tree:
    """An array-backed tree in which node ``n`` has children ``2n`` and ``2n + 1``. Leaves route all rows left.

    ``turns`` holds one bitmask per bin, with bit ``n`` set if node ``n`` routes that bin to its right child.
    """

    def __init__(self, bins: int, depth: int):
        self.levels = 0
        self.turns = np.zeros(bins, np.uint64)
        self.feature = np.full(2 << depth, -1)
        self.value = np.zeros(2 << depth)
        self.rows = np.zeros(2 << depth)

    @property
    def _word(self) -> np.dtype:
        return np.min_scalar_type(2**2**self.levels - 1)

    def routes(self, packing: Packing) -> dict[int, np.ndarray]:
        """Build a lookup table from code to routing bitmask for each feature group the tree splits on."""
        bitmasks = self.turns.astype(self._word)
        lookups = (
            reduce(np.bitwise_or.outer, (bitmasks[packing.spans[i]] for i in group))
            for group in packing.groups
        )
        return {group: lookup for group, lookup in enumerate(lookups) if lookup.any()}

    def nodes(self, routes: Mapping[int, np.ndarray], codes: np.ndarray) -> np.ndarray:
        """Return the node each row reaches on the deepest level."""
        bitmasks = np.zeros(codes.shape[1], self._word)
        node_ids = np.ones(codes.shape[1], self._word)
        for group, lookup in routes.items():
            bitmasks |= lookup.take(codes[group], mode="clip")
        for _ in range(self.levels):
            node_ids += node_ids + (bitmasks >> node_ids & 1)
        return node_ids

    @property
    def pairs(self) -> int:
        """The number of sibling pairs on the deepest level. The root counts as one pair."""
        return 1 << max(self.levels - 1, 0)

    def rows_to_count(
        self, packing: Packing, codes: np.ndarray
    ) -> tuple[np.ndarray | slice, np.ndarray]:
        """Select the rows in each pair's smaller sibling, with their pair indices. At the root, select all rows."""
        if not self.levels:
            return slice(None), np.zeros(codes.shape[1], np.uint8)
        node_ids = self.nodes(self.routes(packing), codes).astype(np.uint8)
        num_pairs = self.pairs
        pair_idx = (node_ids >> 1) - num_pairs
        side_mask = np.min_scalar_type(2**num_pairs - 1).type(
            self._right_is_smaller() @ (1 << np.arange(num_pairs))
        )
        row_idx = np.flatnonzero((side_mask >> pair_idx ^ node_ids) & 1 == 0)
        return row_idx, pair_idx[row_idx]

    @property
    def largest(self) -> int:
        """The offset within the deepest level of the node with the most rows."""
        return int(self.rows[1 << self.levels : 2 << self.levels].argmax())

    def rows_beside_largest(
        self, packing: Packing, codes: np.ndarray
    ) -> tuple[np.ndarray | slice, np.ndarray]:
        """Select the rows outside the largest node, with their node's offset among the remaining nodes.

        At the root, select all rows.
        """
        if not self.levels:
            return self.rows_to_count(packing, codes)
        offsets = self.nodes(self.routes(packing), codes).astype(np.uint8) - (
            1 << self.levels
        )
        row_idx = np.flatnonzero(offsets != self.largest)
        offsets = offsets[row_idx]
        return row_idx, offsets - (offsets > self.largest)

    def _right_is_smaller(self) -> np.ndarray:
        left, right = self.rows[1 << self.levels : 2 << self.levels].reshape(-1, 2).T
        return right < left

    def with_siblings(
        self, child_hists: np.ndarray, parents: np.ndarray | None
    ) -> np.ndarray:
        """Return all histograms on the deepest level, deriving each missing sibling by subtraction from its parent."""
        if parents is None:
            return child_hists
        left = np.where(
            self._right_is_smaller()[:, None, None], parents - child_hists, child_hists
        )
        return np.stack([left, parents - left], axis=1).reshape(
            -1, *child_hists.shape[1:]
        )

    def grow(
        self,
        packing: Packing,
        sums: np.ndarray,
        feature_mask: np.ndarray | None = None,
        by_mean: bool = True,
    ) -> None:
        """Add a level, splitting each node to maximise variance reduction (equivalent to Gini for 0/1 targets).

        ``sums`` holds row counts, weights and weighted targets per node and bin; ``feature_mask`` marks each node's
        candidate features. Categories are ordered by mean target if ``by_mean`` is set, and otherwise by target sum,
        as in MLlib's binary classification trees.
        """
        level_start = 1 << self.levels
        offsets = np.arange(level_start)
        best_gain = np.zeros(level_start)
        totals = sums[:, :, packing.spans[0]].sum(axis=2)
        children = np.stack([totals, np.zeros_like(totals)], axis=2)
        goes_right = np.zeros((level_start, packing.bins), np.uint64)
        for i, span in enumerate(packing.spans):
            hist = sums[:, :, span]
            keys = np.divide(
                hist[2],
                hist[1] if by_mean else 1,
                out=np.full(hist[1].shape, np.inf),
                where=hist[0] > 0,
            )
            order = np.argsort(
                keys if packing.unordered[i] else np.zeros_like(keys),
                axis=1,
                kind="stable",
            )
            hist = hist[:, offsets[:, None], order]
            left = hist.cumsum(axis=2)[:, :, :-1]
            right = hist[:, :, ::-1].cumsum(axis=2)[:, :, -2::-1]
            gains = _split_gains(left, right) * (
                1 if feature_mask is None else feature_mask[:, i, None]
            )
            improved = np.flatnonzero(gains.max(axis=1) > best_gain * (1 + 1e-12))
            split = gains[improved].argmax(axis=1)
            (
                best_gain[improved],
                self.feature[level_start + improved],
                goes_right[improved],
            ) = (gains[improved, split], i, 0)
            goes_right[improved, span] = (
                np.argsort(order[improved], axis=1) > split[:, None]
            )
            children[:, improved] = np.stack(
                [left[:, improved, split], right[:, improved, split]], axis=2
            )
        self.turns = self.turns | np.bitwise_or.reduce(
            goes_right << (level_start + offsets[:, None]).astype(np.uint64)
        )
        for start, (counts, weight, target) in (
            (level_start, totals),
            (2 * level_start, children.reshape(3, -1)),
        ):
            self.rows[start : 2 * start], self.value[start : 2 * start] = (
                counts,
                _safe_divide(target, weight),
            )
        self.levels += 1

    def prune(self) -> None:
        """Merge sibling leaves that predict the same class, as MLlib does. Their rows get the parent's value."""
        parents = range(1, 1 << self.levels)
        for node in reversed(parents):
            left, right = self.value[2 * node : 2 * node + 2] > 0.5
            if left == right and self.feature[2 * node : 2 * node + 2].max() < 0:
                self.feature[node] = -1
        for node in parents:
            if self.feature[node] < 0:
                self.value[2 * node : 2 * node + 2] = self.value[node]


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(numerator.shape), where=denominator > 0
    )


def _split_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each split's reduction in squared error, or zero if the child means differ only by rounding error."""
    left_mean = _safe_divide(left[2], left[1])
    right_mean = _safe_divide(right[2], right[1])
    diff = np.abs(left_mean - right_mean)
    return (
        _safe_divide(left[1] * right[1], left[1] + right[1])
        * diff**2
        * (diff > 1e-9 * np.abs(left_mean))
    )


def sum_leaf_values(
    packing: Packing, trees: Sequence[Tree], batches: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """For each batch of codes, yield every row's leaf values summed across the trees."""
    tree_routes = [(tree, tree.routes(packing)) for tree in trees]
    for codes in batches:
        total = np.zeros(codes.shape[1])
        for tree, routes in tree_routes:
            total += tree.value.take(
                tree.nodes(routes, codes).astype(np.intp), mode="clip"
            )
        yield total


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine Arrow batches into blocks, each serialized as a single row with one binary value per column."""
    for first_batch in batches:
        buffer = [first_batch]
        while (
            sum(map(len, buffer)) < ROWS_PER_BLOCK
            and (next_batch := next(batches, None)) is not None
        ):
            buffer.append(next_batch)
        columns = pa.Table.from_batches(buffer).columns
        yield pa.record_batch(
            [[column.to_numpy().tobytes()] for column in columns],
            first_batch.schema.names,
        )


def _unpack(packing: Packing, classes: int, packed: Sequence[bytes]) -> Block:
    *columns, labels, draws = packed
    codes = np.stack([np.frombuffer(column, np.int32) for column in columns])
    code_type = np.min_scalar_type(max(packing.widths) - 1)
    label_type = np.uint8 if classes > 1 else float
    return (
        codes.astype(code_type),
        np.frombuffer(labels).astype(label_type),
        np.frombuffer(draws, np.uint64),
    )


def _persist_blocks(blocks: RDD) -> RDD:
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


@contextmanager
def _cached_blocks(rows: DataFrame, packing: Packing, classes: int) -> Iterator[RDD]:
    packed_df = rows.mapInArrow(
        _pack, ", ".join(f"{name} binary" for name in rows.columns)
    )
    blocks = _persist_blocks(packed_df.rdd.map(partial(_unpack, packing, classes)))
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _update_predictions(
    packing: Packing, trees: Sequence[Tree], classes: int, afresh: bool, block: Block
) -> Block:
    """Add the trees' output to the predictions. Regression stores only the errors, halving the data read per pass."""
    codes, labels, current = block
    (leaf_sums,) = sum_leaf_values(packing, trees, [codes])
    if afresh and classes == 1:
        return codes, labels[:0], leaf_sums - labels
    return codes, labels, leaf_sums if afresh else current + leaf_sums


def _boosting_entries(
    packing: Packing, tree: Tree, classes: int, is_first: bool, block: Block
) -> Entries:
    """Build a block's histogram entries. The first tree fits the labels; later trees fit the negative gradient."""
    select_rows = (
        tree.rows_beside_largest
        if isinstance(packing, CrossedPacking)
        else tree.rows_to_count
    )
    row_idx, node_idx = select_rows(packing, block[0])
    codes = [code[row_idx] for code in block[0]]
    current = block[2][row_idx]
    weights = np.ones(len(current), complex)
    if classes == 1:
        subset, weights.imag = node_idx, current * (-1 if is_first else -2)
    else:
        labels = block[1][row_idx]
        sign = 2.0 * labels - 1
        subset, weights.imag = 2 * node_idx + labels, (
            sign if is_first else 4 * sign / (1 + np.exp(2 * sign * current))
        )
    return codes, subset, weights


def _boosting_histogram(
    packing: Packing, tree: Tree, classes: int, is_first: bool, blocks: Iterator[Block]
) -> Iterator[np.ndarray]:
    """Aggregate a partition's row counts and target sums by sibling pair, class and bin."""
    entries = map(partial(_boosting_entries, packing, tree, classes, is_first), blocks)
    yield packing.histogram(entries, tree.pairs * classes).reshape(
        tree.pairs, classes, -1
    )


def _crossed_histogram(
    packing: CrossedPacking,
    tree: Tree,
    classes: int,
    is_first: bool,
    blocks: Iterator[Block],
) -> Iterator[np.ndarray]:
    """Aggregate a partition's row counts and target sums by selected node, class and bin pair."""
    entries = map(partial(_boosting_entries, packing, tree, classes, is_first), blocks)
    num_nodes = max((1 << tree.levels) - 1, 1)
    yield packing.crossed_histogram(entries, num_nodes * classes).reshape(
        num_nodes, classes, -1
    )


def _summed(histograms: RDD) -> np.ndarray:
    has_few_partitions = histograms.getNumPartitions() <= RESULTS_SUMMED_AT_ONCE
    return (
        histograms.reduce(operator.add)
        if has_few_partitions
        else histograms.treeReduce(operator.add)
    )


def _apply_class_weights(histograms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    counts = histograms.real
    targets = histograms.imag * (histograms.real > 0)
    return np.stack([counts.sum(axis=1), weights @ counts, weights @ targets])


def _grow_by_levels(
    blocks: RDD, packing: Packing, weights: np.ndarray, depth: int, is_first: bool
) -> Tree:
    tree = Tree(packing.bins, depth)
    level_hists = None
    for _ in range(depth):
        hists = _summed(
            blocks.mapPartitions(
                partial(_boosting_histogram, packing, tree, len(weights), is_first)
            )
        )
        level_hists = tree.with_siblings(hists, level_hists)
        tree.grow(packing, _apply_class_weights(level_hists, weights))
    return tree


def _grow_by_two_levels(
    blocks: RDD,
    packing: CrossedPacking,
    weights: np.ndarray,
    depth: int,
    is_first: bool,
) -> Tree:
    tree, root_hist = Tree(packing.bins, depth), None
    while tree.levels < depth:
        crossed = _summed(
            blocks.mapPartitions(
                partial(_crossed_histogram, packing, tree, len(weights), is_first)
            )
        )
        if root_hist is None:
            root_hist = crossed[0]
        else:
            crossed = np.insert(
                crossed, tree.largest, root_hist - crossed.sum(axis=0), axis=0
            )
        matrices = packing.squared(crossed)
        parents = matrices.diagonal(axis1=2, axis2=3)
        tree.grow(packing, _apply_class_weights(parents, weights))
        if tree.levels < depth:
            right_slices = (
                mat[:, tree.turns >> node & 1 == 1]
                for node, mat in enumerate(matrices, len(matrices))
            )
            right = np.stack([right_slice.sum(axis=1) for right_slice in right_slices])
            children = np.stack([parents - right, right], axis=1).reshape(
                -1, *right.shape[1:]
            )
            tree.grow(packing, _apply_class_weights(children, weights))
    return tree


def fit_boosted_trees(
    rows: DataFrame,
    packing: Packing,
    class_weights: Sequence[float],
    num_trees: int,
    depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit gradient-boosted trees whose leaf values sum to the prediction, or to half the log-odds for two classes.

    ``rows`` holds the packed codes, a double label and a random bigint. A single class weight selects regression.
    """
    trees = []
    classes = len(class_weights)
    weights = np.array(class_weights)
    grow_tree = (
        _grow_by_two_levels if isinstance(packing, CrossedPacking) else _grow_by_levels
    )
    with _cached_blocks(rows, packing, classes) as blocks:
        cached: list[RDD] = []
        try:
            for i in range(num_trees):
                # Periodically recompute from the base blocks to keep the lineage short without checkpointing.
                afresh = i % TREES_PER_LINEAGE == 0
                source, pending = (
                    (blocks, trees[:]) if afresh else (cached[-1], trees[-1:])
                )
                cached.append(
                    _persist_blocks(
                        source.map(
                            partial(
                                _update_predictions, packing, pending, classes, afresh
                            )
                        )
                    )
                )
                tree = grow_tree(cached[-1], packing, weights, depth, i == 0)
                while len(cached) > 1:
                    cached.pop(0).unpersist()
                tree.value *= learning_rate if i else 1.0
                trees.append(tree)
        finally:
            for predictions in cached:
                predictions.unpersist()
    return trees


def _forest_histograms(
    packing: Packing, trees: Sequence[Tree], salts: np.ndarray, block: Block
) -> np.ndarray:
    """Count rows by tree, sibling pair, class and bin, using a Poisson(1) bootstrap sample for each tree."""
    codes, labels, draws = block[0].astype(np.intp), *block[1:]
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    inverse_cdf = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    histograms = []
    for tree, salt in zip(trees, salts):
        row_idx, pair_idx = tree.rows_to_count(packing, codes)
        weights = inverse_cdf.take(
            (draws[row_idx] * salt >> np.uint64(48)).view(np.int64), mode="clip"
        ).astype(float)
        entries = (
            [code[row_idx] for code in block[0]],
            2 * pair_idx + labels[row_idx],
            weights,
        )
        histograms.append(
            packing.histogram([entries], 2 * tree.pairs, float).reshape(
                tree.pairs, 2, -1
            )
        )
    return np.stack(histograms)


def fit_random_forest(
    rows: DataFrame,
    packing: Packing,
    class_weights: Sequence[float],
    num_trees: int,
    depth: int,
    seed: int,
) -> list[Tree]:
    """Fit a random forest whose leaf values sum to the probability of class 1.

    ``rows`` has the same schema as for :func:`fit_boosted_trees`. Each node considers a random subset of
    ``ceil(sqrt(num_features))`` features.
    """
    trees = []
    weights = np.array(class_weights)
    num_features = len(packing.sizes)
    with _cached_blocks(rows, packing, 2) as blocks:
        for tree_ids in batched(
            range(num_trees),
            max(HISTOGRAM_CELLS_PER_PASS // (packing.bins << depth - 1), 1),
        ):
            rngs = [
                np.random.default_rng([seed % 2**64, tree_id]) for tree_id in tree_ids
            ]
            salts = np.array(
                [rng.integers(2**64, dtype=np.uint64) for rng in rngs]
            ) | np.uint64(1)
            tree_batch, level_hists = [Tree(packing.bins, depth) for _ in tree_ids], [
                None
            ] * len(tree_ids)
            for level in range(depth):
                hists = blocks.map(
                    partial(_forest_histograms, packing, tree_batch, salts)
                ).treeReduce(operator.add)
                for i, (tree, rng) in enumerate(zip(tree_batch, rngs)):
                    counts = level_hists[i] = tree.with_siblings(
                        hists[i], level_hists[i]
                    )
                    mask = rng.random((1 << level, num_features)).argsort(
                        axis=1
                    ) < math.ceil(math.sqrt(num_features))
                    sums = np.stack(
                        [
                            counts.sum(axis=1),
                            weights @ counts,
                            weights[1] * counts[:, 1],
                        ]
                    )
                    tree.grow(packing, sums, mask, by_mean=False)
            trees += tree_batch
    for tree in trees:
        tree.prune()
        tree.value /= num_trees
    return trees
