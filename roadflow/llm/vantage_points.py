"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees.

Each node computes every fingerprint's distance d to its vantage point. Fingerprints with d above a threshold go to
the outer branch, and those with d up to the threshold plus the search radius go to the inner branch, so the branches
overlap at the boundary. By the triangle inequality, the distances of a matching pair differ by at most the radius.
At least one branch therefore contains both fingerprints, and no cross-branch comparison is needed.

The top of the tree is fitted on a sample and routes every fingerprint to shards. A task then builds the subtree for
each shard. The sample only balances the shards; it has no effect on which pairs are found.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from roadflow.llm.runtime import map_batches, map_groups
from roadflow.scaling.limits import IntSetting
from roadflow.session import task_count

FINGERPRINTS_PER_SHARD = IntSetting("spark.roadflow.fingerprintsPerShard", 2**22)
# Routing tree sample: target fingerprints per shard, maximum total size and maximum sampling fraction.
SAMPLE_PER_SHARD = 256
MAX_SAMPLE = 2**22
MAX_SAMPLE_SHARE = 0.25

_SMALLEST_USEFUL_SHARD = 2**12
_LARGEST_DENSE_SHARD = 2**17
# Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio, an odd value with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEAF_SIZE = 384
_VANTAGE_TRIALS, _TRIAL_POINTS = 8, 1024
_DISTANCES_PER_BATCH = 2**20
_EDGE_SCHEMA = "left long, right long"


def find_pairs_within_radius(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return all pairs ``left`` < ``right`` within a Hamming distance of ``radius``.

    The input must be a materialized table of distinct ``fingerprint`` values.
    """

    def find_shard_pairs(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        left, right = map(
            np.concatenate, zip(*_search_pairs(points, radius), strict=True)
        )
        return pa.table({"left": points[left], "right": points[right]})

    return _map_shards(fingerprints, radius, find_shard_pairs).distinct()


def find_spanning_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges that form the same connected components as ``find_pairs_within_radius``.

    Each shard emits at most one edge per fingerprint.
    """

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        parents = np.arange(len(points))
        for left, right in _search_pairs(points, radius):
            while len(left):
                left = _find_roots(parents, left)
                right = _find_roots(parents, right)
                left, right = left[left != right], right[left != right]
                np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        non_roots = np.flatnonzero(parents != np.arange(len(points)))
        return pa.table(
            {
                "left": points[_find_roots(parents, non_roots)],
                "right": points[non_roots],
            }
        )

    return _map_shards(fingerprints, radius, find_shard_edges)


def route_to_shards(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return (``shard``, ``fingerprint``) rows such that any two fingerprints within ``radius`` bits share a shard."""
    spark = fingerprints.sparkSession
    n_fingerprints = fingerprints.count()
    balanced_size = max(
        math.ceil(n_fingerprints / task_count(spark)), _SMALLEST_USEFUL_SHARD
    )
    shard_size = min(balanced_size, FINGERPRINTS_PER_SHARD.of(fingerprints))
    sample_fraction = min(
        SAMPLE_PER_SHARD / shard_size,
        MAX_SAMPLE / max(n_fingerprints, 1),
        MAX_SAMPLE_SHARE,
    )
    sample_df = fingerprints.filter(
        shiftrightunsigned(xxhash64("fingerprint"), 32) < sample_fraction * 2**32
    )
    sample = np.sort(sample_df.select("fingerprint").toArrow()[0].to_numpy())
    tree = spark.sparkContext.broadcast(
        _fit_routing_tree(sample, sample_fraction, radius, shard_size, count())
    )

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids, shard_points = zip(
                *_route_points(tree.value, batch["fingerprint"].to_numpy()), strict=True
            )
            shard_column = np.repeat(
                shard_ids, [len(points) for points in shard_points]
            )
            yield pa.record_batch(
                {"shard": shard_column, "fingerprint": np.concatenate(shard_points)}
            )

    return map_batches(
        fingerprints.select("fingerprint"),
        route_batches,
        "shard long, fingerprint long",
    )


@dataclass(frozen=True, slots=True)
class _VantagePointSplit:
    vantage: np.int64
    threshold: int
    radius: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks selecting the points in the inner and outer branches."""
        distances = _hamming_distances(points, self.vantage)
        return distances <= self.threshold + self.radius, distances > self.threshold


@dataclass(frozen=True, slots=True)
class _BlockPairSplit:
    """Fallback for clusters too dense for vantage-point pruning: hash into blocks, with one shard per block pair."""

    n_blocks: int

    def sides(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Return boolean masks selecting the points in each shard."""
        blocks = (points.view(np.uint64) * _HASH_MULTIPLIER >> 32) % self.n_blocks
        return (
            (blocks == left) | (blocks == right)
            for left, right in combinations(range(self.n_blocks), 2)
        )


def _find_best_split(points: np.ndarray, radius: int) -> _VantagePointSplit | None:
    """Return the split that leaves the fewest pairs to compare, trying all thresholds for a few vantage points.

    Returns None if no split meaningfully reduces the number of pairs.
    """
    rng = np.random.default_rng(len(points))
    sample = (
        points if len(points) <= _TRIAL_POINTS else rng.choice(points, _TRIAL_POINTS)
    )
    vantage_points = rng.choice(points, _VANTAGE_TRIALS)
    counts = np.array(
        [
            np.bincount(row, minlength=65 + radius)
            for row in _hamming_distances(vantage_points[:, None], sample)
        ]
    )
    counts = counts.cumsum(axis=1)
    split_costs = counts[:, radius:] ** 2 + (len(sample) - counts[:, :65]) ** 2
    best_idx, threshold = np.unravel_index(split_costs.argmin(), split_costs.shape)
    return (
        _VantagePointSplit(vantage_points[best_idx], int(threshold), radius)
        if split_costs.min() < 0.97 * len(sample) ** 2
        else None
    )


def _fit_routing_tree(
    sample: np.ndarray,
    sample_fraction: float,
    radius: int,
    shard_size: int,
    shard_ids: Iterator[int],
) -> tuple | int:
    """Fit a routing tree on ``sample``, returning a shard id for a leaf or a (split, subtrees) tuple otherwise."""
    estimated_size = len(sample) / sample_fraction
    dense_shard_size = min(shard_size, _LARGEST_DENSE_SHARD)
    if estimated_size <= dense_shard_size:
        return next(shard_ids)
    split = _find_best_split(sample, radius)
    if split is None:
        n_blocks = math.ceil(2 * estimated_size / dense_shard_size)
        return _BlockPairSplit(n_blocks), list(
            islice(shard_ids, math.comb(n_blocks, 2))
        )
    if estimated_size <= shard_size:
        return next(shard_ids)
    return split, [
        _fit_routing_tree(sample[mask], sample_fraction, radius, shard_size, shard_ids)
        for mask in split.sides(sample)
    ]


def _route_points(
    tree: tuple | int, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    if isinstance(tree, int):
        yield tree, points
        return
    split, subtrees = tree
    for subtree, mask in zip(subtrees, split.sides(points), strict=True):
        if mask.any():
            yield from _route_points(subtree, points[mask])


def _search_pairs(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within ``radius``, leaf by leaf. Overlapping branches can produce duplicates."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        if len(node_points) > _LEAF_SIZE and (
            split := _find_best_split(node_points, radius)
        ):
            stack += [indices[mask] for mask in split.sides(node_points)]
            continue
        batch_size = max(_DISTANCES_PER_BATCH // len(node_points), 1)
        for start in range(0, len(node_points), batch_size):
            within_radius = (
                _hamming_distances(
                    node_points[start : start + batch_size, None], node_points[start:]
                )
                <= radius
            )
            left, right = np.divmod(
                np.flatnonzero(within_radius), len(node_points) - start
            )
            yield indices[start + left[left < right]], indices[
                start + right[left < right]
            ]


def _map_shards(fingerprints: DataFrame, radius: int, func) -> DataFrame:
    if not 0 <= radius <= 64:
        raise ValueError("The radius must be from 0 to 64 bits.")
    n_tasks = task_count(fingerprints.sparkSession)
    return map_groups(
        route_to_shards(fingerprints, radius), ["shard"], func, _EDGE_SCHEMA, n_tasks
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find roots of ``nodes``, compressing paths in ``parents`` in place."""
    while not np.array_equal(parent_nodes := parents[nodes], nodes):
        parents[nodes] = parents[parent_nodes]
        nodes = parents[nodes]
    return nodes


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
