"""Distributed logistic regression for large datasets, using Newton's method on sums aggregated across partitions.

MLlib builds a vector object twice per row, caches eight bytes per value and makes dozens of passes.
This module reads the rows once into columnar blocks cached on the executors, storing small integers in one
byte. Each pass sums the Hessian along with the gradient, so it reaches the same optimum in a few passes.
Only these sums are collected to the driver, and their size is independent of the row count.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.errors import JobError

# Pickle this module's functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PASSES = 1_000
# Convergence tolerance on the step size. The error after a Newton step is roughly the step size squared.
MAX_ITERATIONS = 1e-6
LOSS_TOLERANCE = 1e-12
RESULTS_MERGED_AT_ONCE = 1_024

# Row count, and the encoded bytes of each feature column and the label column.
Block = tuple[int, list[bytes]]
# Row count, and each feature's mean and sum of squared deviations.
Moments = tuple[int, np.ndarray, np.ndarray]
# Loss value, gradient and Hessian.
Loss = tuple[float, np.ndarray, np.ndarray]


def _encode_values(values: np.ndarray) -> bytes:
    """Serialize the values as uint8 if the cast is lossless, otherwise as float64."""
    with np.errstate(invalid="ignore"):
        downcast = values.astype(np.uint8)
    return (downcast if np.array_equal(downcast, values) else values).tobytes()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        values = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
        columns = list(map(_encode_values, np.ascontiguousarray(values.T)))
        yield pa.record_batch([[len(batch)], [columns]], ["size", "columns"])


def _unpack(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into a matrix of shape ``(features, rows)`` and a label vector."""
    num_rows, columns = block
    *values, labels = (
        np.frombuffer(column, np.uint8 if len(column) == num_rows else float)
        for column in columns
    )
    return np.array(values, float), labels


def _moments(block: Block) -> Moments:
    """Compute a block's moments, shifting by the first value so that a constant feature has exactly zero variance."""
    values, labels = _unpack(block)
    offsets = values - values[:, :1]
    return (
        len(labels),
        values[:, 0] + offsets.mean(axis=1),
        offsets.var(axis=1) * len(labels),
    )


def _merge_moments(left: Moments, right: Moments) -> Moments:
    num_rows = left[0] + right[0]
    delta = right[1] - left[1]
    right_fraction = right[0] / num_rows
    return (
        num_rows,
        left[1] + delta * right_fraction,
        left[2] + right[2] + delta**2 * left[0] * right_fraction,
    )


def _loss(
    means: np.ndarray,
    scales: np.ndarray,
    class_weights: np.ndarray,
    model: np.ndarray,
    block: Block,
) -> Loss:
    values, labels = _unpack(block)
    design = np.ones((len(model), len(labels)))
    np.subtract(values, means[:, None], out=design[1:])
    design[1:] *= scales[:, None]
    sign = 1.0 - 2.0 * labels
    weights = class_weights[labels]
    neg_margins = sign * (model @ design)
    losses = np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins)))
    weighted_errors = weights * np.exp(neg_margins - losses)
    return (
        weights @ losses,
        design @ (sign * weighted_errors),
        (design * (weighted_errors * np.exp(-losses))) @ design.T,
    )


def _add_losses(left: Loss, right: Loss) -> Loss:
    return tuple(a + b for a, b in zip(left, right))


def _reduce_partials(rdd: RDD, merge: Callable[[tuple, tuple], tuple]) -> tuple:
    return (
        rdd.reduce(merge)
        if rdd.getNumPartitions() <= RESULTS_MERGED_AT_ONCE
        else rdd.treeReduce(merge)
    )


def _minimize_loss(
    loss_fn: Callable[[np.ndarray], Loss], num_features: int
) -> np.ndarray:
    """Return the intercept and coefficients that minimise the L2-penalised loss, by Newton's method with step halving."""
    penalty = np.diag([0.0] + [1.0] * num_features)
    model = np.zeros(num_features + 1)
    step = np.zeros(num_features + 1)
    best_loss = np.inf
    for _ in range(MAX_PASSES):
        candidate = model - step
        penalty_terms = (
            candidate @ penalty @ candidate / 2,
            penalty @ candidate,
            penalty,
        )
        loss, gradient, hessian = _add_losses(loss_fn(candidate), penalty_terms)
        if loss <= best_loss * (1 + LOSS_TOLERANCE):
            model = candidate
            step = np.linalg.solve(hessian, gradient)
            best_loss = loss
        else:
            step = step / 2
        if np.abs(step).max() <= MAX_ITERATIONS:
            return model - step
    raise JobError(f"The logistic model did not settle in {MAX_PASSES} passes.")


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: str, class_weights: Sequence[float]
) -> tuple[list[float], list[float], list[float]]:
    """Return the feature means, their standard deviations, and the intercept followed by the standardised coefficients.

    The model minimises the total weighted log loss plus an L2 penalty of half the squared coefficients.
    """
    # Spark checks the size of every Arrow column after each row, so one array transfers faster than many columns.
    array_df = df.select(
        F.array(*(F.col(name).cast("double") for name in (*features, label))).alias(
            "numbers"
        )
    )
    packed_df = array_df.mapInArrow(_pack, "size bigint, columns array<binary>")
    blocks = packed_df.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        num_rows, means, sum_sq = _reduce_partials(blocks.map(_moments), _merge_moments)
        stds = np.sqrt(sum_sq / num_rows)
        if not np.isfinite(stds).all():
            raise JobError("The features of a logistic model must be finite.")
        scales = np.divide(1, stds, out=np.zeros_like(stds), where=stds > 0)
        block_loss = partial(_loss, means, scales, np.array(class_weights))
        model = _minimize_loss(
            lambda candidate: _reduce_partials(
                blocks.map(partial(block_loss, candidate)), _add_losses
            ),
            len(features),
        )
    finally:
        blocks.unpersist()
    return means.tolist(), stds.tolist(), model.tolist()
