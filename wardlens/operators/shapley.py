"""Exact Shapley (SHAP) values for a boosted regression model, as defined by Lundberg, Erion and Lee (2018).

The model is a sum over leaves, and each leaf depends only on the few features on its decision path.
A leaf's contribution to each feature is therefore determined by which path conditions a row satisfies.
Contributions are precomputed once per leaf and summed into lookup tables for leaves with the same
feature set. Executors then perform vectorized lookups on batches of rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.learners import Ensemble, PackedTreeModel, TreeModel
from wardlens.sources import folders
from wardlens.sources.scratch import output_folder

MAX_TABLE_CELLS = 8_192


class _PathCondition(NamedTuple):
    """Mask of one feature's bins that lead to a leaf, and the fraction of training rows that pass its splits."""

    bins: np.ndarray
    share: float


def _leaves(
    spark: SparkSession, model: TreeModel
) -> Iterator[tuple[float, dict[int, _PathCondition]]]:
    """Yield each leaf's weighted value and decision path, read from the saved MLlib node table."""
    model_dir = output_folder(spark, None)
    model.fitted.save(model_dir)
    node_rows = (
        spark.read.parquet(folders.join(model_dir, "data"))
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}
    bins = [np.arange(size) for size in model.bins.sizes]
    for tree_id, weight in enumerate(model.fitted.treeWeights):
        stack = [(nodes[tree_id, 0], {})]
        while stack:
            node, path = stack.pop()
            if node.leftChild < 0:
                yield weight * node.prediction, path
                continue
            feature = node.split.featureIndex
            split = node.split.leftCategoriesOrThreshold
            left_mask = (
                np.isin(bins[feature], split)
                if node.split.numCategories > 0
                else bins[feature] <= split[0]
            )
            path_mask, cover_fraction = path.get(feature, (True, 1.0))
            for child, child_mask in (
                (nodes[tree_id, node.leftChild], left_mask),
                (nodes[tree_id, node.rightChild], ~left_mask),
            ):
                condition = _PathCondition(
                    path_mask & child_mask,
                    cover_fraction * child.rawCount / node.rawCount,
                )
                stack.append((child, path | {feature: condition}))


def _packed_leaves(
    model: PackedTreeModel,
) -> Iterator[tuple[float, dict[int, _PathCondition]]]:
    """Yield each leaf's value and decision path from a packed tree model."""
    spans = model.bins.packing.spans
    for tree in model.trees:
        stack = [(1, {})]
        while stack:
            node, path = stack.pop()
            feature = int(tree.feature[node])
            if feature < 0:
                yield float(tree.value[node]), path
                continue
            right_mask = (tree.turns[spans[feature]] >> node & 1).astype(bool)
            path_mask, cover_fraction = path.get(feature, (True, 1.0))
            for child, child_mask in (
                (2 * node, ~right_mask),
                (2 * node + 1, right_mask),
            ):
                condition = _PathCondition(
                    path_mask & child_mask,
                    cover_fraction * float(tree.rows[child] / tree.rows[node]),
                )
                stack.append((child, path | {feature: condition}))


@cache
def _coalitions(players: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean membership matrix of all coalitions, and each coalition's weight in each Shapley value."""
    membership = (np.arange(2**players)[:, None] >> np.arange(players)) & 1
    num_other_members = membership.sum(axis=1, keepdims=True) - membership
    denominators = players * np.vectorize(math.comb)(players - 1, num_other_members)
    return membership.astype(bool), (2 * membership - 1) / denominators


def _leaf_contributions(value: float, path: dict[int, _PathCondition]) -> np.ndarray:
    """Compute a leaf's contribution per path feature (rows) and bitmask of satisfied conditions (columns)."""
    membership, weights = _coalitions(len(path))
    cover_fractions = np.array([condition.share for condition in path.values()])
    # Features in the coalition use their condition's outcome (0 or 1); the rest use their training cover fraction.
    leaf_probabilities = np.where(
        membership[None, :, :], membership[:, None, :], cover_fractions
    ).prod(axis=2)
    return np.ascontiguousarray((value * leaf_probabilities @ weights).T)


def _build_contribution_tables(
    leaves: Sequence[tuple[float, dict[int, _PathCondition]]],
) -> Iterator[tuple[dict, np.ndarray]]:
    """Sum the contributions of leaves with the same feature set into lookup tables of bounded size.

    Bins that satisfy the same conditions share a table index. Yields ``(bin_offsets, contributions)``
    pairs: summing a row's bin offsets across features gives its column in ``contributions``, which has
    one row per feature.
    """
    leaves_by_features = defaultdict(list)
    for value, path in leaves:
        if path:
            leaves_by_features[tuple(sorted(path))].append(
                (value, dict(sorted(path.items())))
            )
    for features, group in leaves_by_features.items():
        bin_masks = (
            np.array([path[feature].bins for _, path in group], np.intp)
            for feature in features
        )
        unique_masks, bin_indices = zip(
            *(np.unique(masks, axis=1, return_inverse=True) for masks in bin_masks)
        )
        shape = [masks.shape[1] for masks in unique_masks]
        if math.prod(shape) > MAX_TABLE_CELLS and len(group) > 1:
            yield from _build_contribution_tables(group[: len(group) // 2])
            yield from _build_contribution_tables(group[len(group) // 2 :])
            continue
        contributions = np.zeros((len(features), math.prod(shape)))
        for leaf_index, leaf in enumerate(group):
            bitmasks = sum(
                np.ix_(
                    *(
                        masks[leaf_index] << bit
                        for bit, masks in enumerate(unique_masks)
                    )
                )
            )
            contributions += _leaf_contributions(*leaf)[:, bitmasks.ravel()]
        yield {
            feature: bin_indices[axis].ravel() * math.prod(shape[axis + 1 :])
            for axis, feature in enumerate(features)
        }, contributions


def with_shapley_values(rows: DataFrame, model: Ensemble) -> DataFrame:
    """Add ``baseline``, the mean training prediction, and a ``shapley`` struct of per-feature contributions.

    The contributions sum to the row's prediction minus the baseline.
    """
    spark = rows.sparkSession
    leaves = list(
        _packed_leaves(model)
        if isinstance(model, PackedTreeModel)
        else _leaves(spark, model)
    )
    baseline = sum(
        value * math.prod(condition.share for condition in path.values())
        for value, path in leaves
    )
    broadcast_tables = spark.sparkContext.broadcast(
        list(_build_contribution_tables(leaves))
    )
    feature_names = list(model.bins.columns)

    def explain_batch(batch: pd.DataFrame) -> pd.DataFrame:
        binned_features = np.ascontiguousarray(batch.to_numpy(dtype=np.intp).T)
        shapley_values = np.zeros(binned_features.shape)
        for bin_offsets, contributions in broadcast_tables.value:
            cell_indices = sum(
                offsets.take(binned_features[feature], mode="clip")
                for feature, offsets in bin_offsets.items()
            )
            for feature, feature_contributions in zip(bin_offsets, contributions):
                shapley_values[feature] += feature_contributions.take(
                    cell_indices, mode="clip"
                )
        return pd.DataFrame(shapley_values.T, columns=feature_names)

    shapley_udf = F.pandas_udf(
        explain_batch, ", ".join(f"`{name}` double" for name in feature_names)
    )
    explanation_cols = F.lit(baseline).alias("baseline"), shapley_udf(
        F.struct(*model.bins.columns.values())
    ).alias("shapley")
    return model.bins.assign(rows).select(*rows.columns, *explanation_cols)
