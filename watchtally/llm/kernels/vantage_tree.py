"""The lower levels of a vantage-point tree, built over the fingerprints of one shard.

By the triangle inequality, two points at most ``slack`` apart differ by at most ``slack`` in their distance
to any vantage point. A node therefore assigns points with ``distance < threshold + slack`` to its inner branch
and points with ``distance >= threshold`` to its outer branch. Every close pair shares at least one branch,
so no cross-branch comparisons are needed.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Maximum fraction of points in either branch. Above this, the overlap outweighs the benefit of splitting.
MAX_BRANCH_SHARE = 0.75

_LEAF_SIZE = 256
_MAX_VANTAGE_ATTEMPTS = 4
_COMPARISONS_PER_BLOCK = 1 << 20


class HammingMetric(NamedTuple):
    """Hamming distance over the bits of ``mask``, where ``slack`` is the maximum distance of a matching pair."""

    mask: int
    slack: int


def tree_metrics(radius: int) -> list[tuple[HammingMetric, HammingMetric]]:
    """Return the candidate split metrics for each of the two trees.

    A pair within ``radius`` bits is within ``radius // 2`` on at least one 32-bit half. Each tree indexes one
    half, so its branches overlap far less than they would on all 64 bits. Points that match on that half are
    split by the full distance instead.
    """
    return [
        (HammingMetric(half_mask, radius // 2), HammingMetric(-1, radius))
        for half_mask in (2**32 - 1, -(2**32))
    ]


def shard_pairs(radius: int, shard: pa.Table) -> pa.Table:
    """Return the fingerprint pairs ``a < b`` that the shard's tree finds within ``radius``. May contain duplicates."""
    points, metrics = _unpack_shard(shard, radius)
    left, right = map(np.concatenate, zip(*find_close_pairs(points, metrics, radius)))
    return pa.table({"a": points[left], "b": points[right]})


def shard_links(radius: int, shard: pa.Table) -> pa.Table:
    """Return edges ``(a, b)`` with the same connected components as :func:`shard_pairs`, at most one per ``b``."""
    points, metrics = _unpack_shard(shard, radius)
    parents = np.arange(len(points))
    for left, right in find_close_pairs(points, metrics, radius):
        while len(left):
            left = _find_roots(parents, left)
            right = _find_roots(parents, right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    non_roots = np.flatnonzero(parents != np.arange(len(points)))
    return pa.table(
        {"a": points[_find_roots(parents, non_roots)], "b": points[non_roots]}
    )


def find_close_pairs(
    points: np.ndarray, metrics: Sequence[HammingMetric], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of index pairs within ``radius``. Only pairs within every metric's slack are sure to be found."""
    bits = points.view(np.uint64)
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_bits = bits[indices]
        if len(indices) > _LEAF_SIZE and (branches := _split_node(node_bits, metrics)):
            stack += [indices[branch] for branch in branches]
            continue
        step = max(1, _COMPARISONS_PER_BLOCK // len(indices))
        for start in range(0, len(indices), step):
            rows, columns = np.nonzero(
                np.bitwise_count(
                    node_bits[start : start + step, None] ^ node_bits[start:]
                )
                <= radius
            )
            yield indices[start + rows[rows < columns]], indices[
                start + columns[rows < columns]
            ]


def _unpack_shard(
    shard: pa.Table, radius: int
) -> tuple[np.ndarray, Sequence[HammingMetric]]:
    return (
        np.sort(shard["fingerprint"].to_numpy()),
        tree_metrics(radius)[shard["tree"][0].as_py()],
    )


def _split_node(
    bits: np.ndarray, metrics: Sequence[HammingMetric]
) -> tuple[np.ndarray, ...]:
    """Return masks for the inner and outer branches, or an empty tuple if the cluster is too dense to split."""
    for mask, slack in metrics:
        for vantage in bits[:: len(bits) // _MAX_VANTAGE_ATTEMPTS]:
            distances = np.bitwise_count((bits ^ vantage) & np.uint64(mask % 2**64))
            cumulative_counts = np.concatenate(
                ([0], np.cumsum(np.bincount(distances, minlength=65 + slack)))
            )
            max_branch_sizes = np.maximum(
                cumulative_counts[slack : slack + 65],
                len(bits) - cumulative_counts[:65],
            )
            threshold = int(max_branch_sizes.argmin())
            if max_branch_sizes[threshold] <= MAX_BRANCH_SHARE * len(bits):
                return distances < threshold + slack, distances >= threshold
    return ()


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find the roots of ``nodes`` in a union-find forest, applying path halving in place."""
    while not np.array_equal(node_parents := parents[nodes], nodes):
        parents[nodes] = parents[node_parents]
        nodes = parents[nodes]
    return nodes
