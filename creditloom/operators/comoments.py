"""Per-partition aggregation of co-moments for pairwise correlations.

Over a hundred columns produce thousands of pairs, each computed on rows where both are non-null.
That is far too many SQL aggregates but only a few matrix products, so each task reduces its Arrow
batches with NumPy and Spark merges the partial results.
"""

import sys
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_SCHEMA = (
    "a bigint, b bigint, n double, mean_a double, mean_b double,"
    " squares_a double, squares_b double, products double"
)


class PairwiseMoments(NamedTuple):
    """Square matrices whose entry [a, b] describes column a on rows where a and b are non-null."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def batch_moments(values: np.ndarray) -> PairwiseMoments:
    """Compute pairwise counts, means and centred sums of a matrix, treating NaN as missing.

    Each pair is shifted by a pivot row in which both values are present. This avoids catastrophic
    cancellation for large values and gives exactly zero variance for a column that is constant on
    the pair's rows. One mostly complete row usually works as the pivot for nearly all pairs.
    """
    present = ~np.isnan(values)
    weights = present.astype(np.float64)
    n = weights.T @ weights
    moments = PairwiseMoments(n, np.zeros_like(n), np.zeros_like(n), np.zeros_like(n))
    non_null_counts = present.sum(axis=1)
    pending_pairs = n > 0
    while pending_pairs.any():
        a, b = np.argwhere(pending_pairs)[0]
        pivot = np.argmax(non_null_counts * (present[:, a] & present[:, b]))
        columns = np.flatnonzero(
            present[pivot] & (pending_pairs & present[pivot]).any(axis=1)
        )
        block = np.ix_(columns, columns)
        offsets = values[pivot, columns]
        shifted = np.where(present[:, columns], values[:, columns] - offsets, 0.0)
        sums = shifted.T @ weights[:, columns]
        moments.mean[block] = offsets[:, None] + sums / n[block]
        moments.squares[block] = (
            np.square(shifted).T @ weights[:, columns] - sums**2 / n[block]
        )
        moments.products[block] = shifted.T @ shifted - sums * sums.T / n[block]
        pending_pairs[block] = False
    return moments


def merge_moments(left: PairwiseMoments, right: PairwiseMoments) -> PairwiseMoments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1983)."""
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    return PairwiseMoments(
        n,
        left.mean + delta * right_weight,
        left.squares + right.squares + delta**2 * left.n * right_weight,
        left.products + right.products + delta * delta.T * left.n * right_weight,
    )


def pair_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Reduce batches of ``width`` double columns to one ``PAIR_SCHEMA`` row per observed pair."""
    zero_moments = PairwiseMoments(*np.zeros((4, width, width)))
    matrices = (batch.to_tensor(null_to_nan=True).to_numpy() for batch in batches)
    n, mean, squares, products = reduce(
        merge_moments, map(batch_moments, matrices), zero_moments
    )
    a, b = np.nonzero(np.triu(n, k=1))
    yield pa.record_batch(
        {
            "a": a,
            "b": b,
            "n": n[a, b],
            "mean_a": mean[a, b],
            "mean_b": mean[b, a],
            "squares_a": squares[a, b],
            "squares_b": squares[b, a],
            "products": products[a, b],
        }
    )
