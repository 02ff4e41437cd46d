"""Hamming-distance self-join of 64-bit fingerprints using a pairwise binary trie traversal.

The traversal visits pairs of nodes at the same depth, tracks the Hamming distance between their
prefixes, and prunes a pair as soon as it exceeds the maximum distance.

No pruning is possible near the root. However, by the pigeonhole principle, fingerprints within
distance ``d`` match exactly in at least one of any ``d + 1`` disjoint bit blocks. We therefore build
one trie per block, with that block as the key prefix, and start the traversal below the prefix with
each node paired with itself. Spark keeps expanding any pair that has too many fingerprints for one
task; tasks then finish the traversal locally.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.llm.arrays import lengths_to_offsets, find_run_starts
from hopweave.operators.skew import broadcast_if_small, compact_partitions
from hopweave.session import get_shuffle_partitions
from hopweave.storage import materialize

BITS = 64

# Identifies a node pair by its trie, the smaller of the two prefixes, and their XOR.
PAIR_KEY = ["trie", "node", "flips"]

# Maximum fingerprints in a node pair handled by one task, and trie levels per Spark iteration.
FINGERPRINTS_PER_TASK = 50_000
STEP_BITS = 4

# Maximum number of node pairs that a task expands at once.
MAX_FRONTIER_PAIRS = 2**16


def find_spanning_links(
    points: DataFrame,
    max_distance: int,
    fingerprints_per_task: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return (``src``, ``dst``) edges that span the connected components of the similarity graph.

    ``points`` has one row per distinct ``fingerprint``, with an ``id``. Every pair within
    ``max_distance`` is found, but each task emits only a spanning forest of its pairs, so dense
    clusters produce few edges.
    """
    if not 0 <= max_distance < BITS or fingerprints_per_task < 2:
        raise ConfigurationError(
            "the distance must be 0 to 63, and a task hold two fingerprints"
        )
    depth = BITS // (max_distance + 1)
    trie_keys = _build_trie_keys(points, max_distance + 1, depth)
    edge_dfs = []
    while True:
        trie_keys = materialize(_assign_node_pairs(trie_keys, depth))
        num_rows = trie_keys.count()
        pair_sizes = trie_keys.groupBy(PAIR_KEY).agg(
            F.count("*").alias("size"),
            (F.min("side") != F.max("side")).alias("two_sided"),
        )
        skewed_pairs = materialize(
            compact_partitions(
                pair_sizes.filter(F.col("size") > fingerprints_per_task), num_rows
            )
        )
        unskewed_keys = trie_keys.join(
            broadcast_if_small(skewed_pairs), PAIR_KEY, "left_anti"
        )
        edge_dfs.append(
            _traverse_to_leaves(
                unskewed_keys, max_distance, math.ceil(num_rows / fingerprints_per_task)
            )
        )

        skewed_pairs = skewed_pairs.filter("two_sided OR flips = 0")
        if skewed_pairs.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        step = min(STEP_BITS, BITS - depth)
        trie_keys = trie_keys.join(
            broadcast_if_small(skewed_pairs), PAIR_KEY, "left_semi"
        )
        trie_keys = _expand_node_pairs(trie_keys, step, max_distance)
        depth = depth + step


def _build_trie_keys(points: DataFrame, num_tries: int, block_bits: int) -> DataFrame:
    """Emit one ``key`` per fingerprint and trie, rotated so that the trie's block is the prefix."""
    rotations = (
        F.shiftleft("fingerprint", shift).bitwiseOR(
            F.shiftrightunsigned("fingerprint", (BITS - shift) % BITS)
        )
        for shift in range(0, num_tries * block_bits, block_bits)
    )
    keys = F.posexplode(F.array(*rotations)).alias("trie", "key")
    return points.select("id", keys, F.lit(0).cast("bigint").alias("flips"))


def _assign_node_pairs(trie_keys: DataFrame, depth: int) -> DataFrame:
    """Add the pair's ``node`` and the ``side`` of the pair that each key belongs to."""
    prefix = F.shiftrightunsigned("key", BITS - depth)
    paired_prefix = prefix.bitwiseXOR(F.col("flips"))
    return trie_keys.withColumns(
        {"node": F.least(prefix, paired_prefix), "side": prefix > paired_prefix}
    )


def _expand_node_pairs(trie_keys: DataFrame, step: int, max_distance: int) -> DataFrame:
    """Descend ``step`` levels and pair each key's node with every node within ``max_distance``."""
    flip_masks = [mask for mask in range(2**step) if mask.bit_count() <= max_distance]
    expanded = trie_keys.withColumn("change", F.explode(F.lit(flip_masks)))
    flips = F.shiftleft("flips", step).bitwiseOR(F.col("change")).alias("flips")
    return expanded.select("id", "trie", "key", flips).filter(
        F.bit_count("flips") <= max_distance
    )


def _traverse_to_leaves(
    trie_keys: DataFrame, max_distance: int, num_tasks: int
) -> DataFrame:
    num_buckets = max(num_tasks, get_shuffle_partitions(trie_keys.sparkSession))
    bucketed = trie_keys.withColumn(
        "bundle", F.pmod(F.xxhash64(*PAIR_KEY), F.lit(num_buckets))
    )
    return bucketed.groupBy("bundle").applyInArrow(
        lambda bucket: _link_bundle(bucket, max_distance), "src bigint, dst bigint"
    )


def _link_bundle(bucket: pa.Table, max_distance: int) -> pa.Table:
    """Traverse a bucket of node pairs and link each ID to the smallest ID in its component."""
    keys = bucket["key"].to_numpy().view(np.uint64)
    order = np.lexsort(
        [keys, *(bucket[name].to_numpy() for name in ("side", *PAIR_KEY))]
    )
    trie, node, flips, side, ids = (
        bucket[n].to_numpy()[order] for n in (*PAIR_KEY, "side", "id")
    )

    starts = find_run_starts(trie, node, flips)
    ends = np.append(starts[1:], len(keys))
    splits = ends - np.add.reduceat(side, starts, dtype=np.int64)
    node_pairs = np.stack(
        [starts, splits, np.where(flips[starts] == 0, starts, splits), ends]
    )

    ids, id_indices = np.unique(ids, return_inverse=True)
    parents = np.arange(len(ids))
    for matches in find_near_pairs(keys[order], node_pairs, max_distance):
        parents = _union_components(parents, id_indices[matches])
    is_non_root = parents != np.arange(len(ids))
    return pa.table({"src": ids[parents[is_non_root]], "dst": ids[is_non_root]})


def find_near_pairs(
    keys: np.ndarray, node_pairs: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield (2, n) index arrays of the key pairs within ``max_distance`` under ``node_pairs``.

    A node is a range of distinct, ascending ``keys``. ``node_pairs`` has four rows: left start,
    left end, right start and right end. The two nodes of a pair must be identical or disjoint.
    """
    stack = [
        (
            BITS,
            _prune_frontier(
                np.vstack([node_pairs, np.zeros_like(node_pairs[0])]), max_distance
            ),
        )
    ]
    while stack:
        remaining_bits, frontier = stack.pop()
        while remaining_bits and frontier.size:
            if frontier.shape[1] > MAX_FRONTIER_PAIRS:
                stack.append((remaining_bits, frontier[:, MAX_FRONTIER_PAIRS:].copy()))
                frontier = frontier[:, :MAX_FRONTIER_PAIRS]
            remaining_bits -= 1
            cumulative_ones = lengths_to_offsets(
                (keys >> np.uint64(remaining_bits)).astype(np.int64) & 1
            )
            frontier = _prune_frontier(
                _expand_frontier(frontier, cumulative_ones), max_distance
            )
        yield frontier[[0, 2]]


def _expand_frontier(frontier: np.ndarray, cumulative_ones: np.ndarray) -> np.ndarray:
    """Expand each node pair into its child pairs. The last row is the Hamming distance so far."""
    left, left_end, right, right_end, distance = frontier
    left_split = left_end - (cumulative_ones[left_end] - cumulative_ones[left])
    right_split = right_end - (cumulative_ones[right_end] - cumulative_ones[right])
    return np.hstack(
        [
            np.stack([left, left_split, right, right_split, distance]),
            np.stack([left_split, left_end, right_split, right_end, distance]),
            np.stack([left, left_split, right_split, right_end, distance + 1]),
            # Skip self-pairs, for which this case is symmetric to the previous one.
            np.stack([left_split, left_end, right, right_split, distance + 1])[
                :, left != right
            ],
        ]
    )


def _prune_frontier(frontier: np.ndarray, max_distance: int) -> np.ndarray:
    """Keep the node pairs within ``max_distance`` that can still yield two distinct keys."""
    left, left_end, right, right_end, distance = frontier
    has_keys = (left_end - left > (left == right)) & (right_end > right)
    return frontier[:, has_keys & (distance <= max_distance)]


def _union_components(parents: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest where each node points to its component's minimum."""
    edges = parents[edges]
    while (edges[0] != edges[1]).any():
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        edges = parents[edges]
    return parents
