"""Exact search for pairs of 64-bit fingerprints within a Hamming radius, using vantage-point trees.

Spark builds the upper levels until every node is a shard small enough for one task, which builds the rest.
Fingerprints near a split boundary are replicated to both branches, so no pair is missed across shards. Because
of this overlap, the cost grows as roughly n^1.25 for n distinct fingerprints.
"""

import hashlib
import math
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    get,
    greatest,
    lit,
    ln,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from watchtally.distributed.joins import lookup_join
from watchtally.llm.kernels.vantage_tree import (
    MAX_BRANCH_SHARE,
    shard_links,
    shard_pairs,
    tree_metrics,
)
from watchtally.sources.workspace import release, restage, stage

SHARD_SIZE = 1 << 15

_NODE_KEYS = ["tree", "node"]
_LEVELS_PER_PASS = 6
_EXPECTED_BRANCH_FRACTION = 0.62


def find_pairs_within_radius(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values within ``radius`` bits, with their ``distance``."""
    pairs = _search_shards(
        partial(shard_pairs, radius), fingerprints, radius, shard_size
    )
    return pairs.distinct().withColumn(
        "distance", bit_count(col("a").bitwiseXOR(col("b")))
    )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return a sparse set of edges ``(a, b)`` with the same connected components as :func:`find_pairs_within_radius`."""
    return _search_shards(
        partial(shard_links, radius), fingerprints, radius, shard_size
    )


def _search_shards(
    kernel: Callable, fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    shards = assign_tree_shards(fingerprints, radius, shard_size).groupBy(*_NODE_KEYS)
    return shards.applyInArrow(lambda shard: kernel(shard), "a BIGINT, b BIGINT")


def assign_tree_shards(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Assign each distinct, non-null ``fingerprint`` to every shard (``tree``, ``node``) that must search it.

    A node exceeds ``shard_size`` only if its fingerprints differ in too few bits for any split to
    shrink it, which in turn bounds their number.
    """
    if not 0 <= radius < 64 or shard_size < 1:
        raise ValueError(
            "The radius must be from 0 to 63, and a shard must hold something"
        )
    trees = explode(sequence(lit(0), lit(len(tree_metrics(radius)) - 1))).alias("tree")
    distinct_fingerprints = fingerprints.select("fingerprint").dropna().distinct()
    members = stage(
        distinct_fingerprints.select(
            trees, lit(0).cast("long").alias("node"), "fingerprint"
        ),
        "tree",
    )
    for first_level in count(0, _LEVELS_PER_PASS):
        oversized = stage(
            members.groupBy(*_NODE_KEYS).count().filter(col("count") > shard_size),
            "oversized",
        )
        if oversized.isEmpty():
            return members
        splits = stage(
            _choose_splits(
                lookup_join(members, oversized, _NODE_KEYS),
                first_level,
                radius,
                shard_size,
            ),
            "splits",
        )
        if splits.isEmpty():
            return members
        members = restage(
            members,
            _route_to_child_nodes(lookup_join(members, splits, _NODE_KEYS, "left")),
            "tree",
        )
        release(oversized, splits)


def _vantage_point(level: int) -> int:
    """Return a deterministic vantage point for ``level``. It spreads distances as widely as a node member would."""
    return int.from_bytes(hashlib.sha256(str(level).encode()).digest()[:8], signed=True)


def _masked_hamming_distance(split: Column) -> Column:
    return bit_count(
        col("fingerprint").bitwiseXOR(split.vantage).bitwiseAND(split.mask)
    )


def _choose_splits(
    members: DataFrame, first_level: int, radius: int, shard_size: int
) -> DataFrame:
    """Choose the most balanced ``splits`` for each node's next levels, using distance histograms of all its members."""
    vantage_points = [
        _vantage_point(level)
        for level in range(first_level, first_level + _LEVELS_PER_PASS)
    ]
    candidates = [
        [
            {"vantage": point, **metric._asdict()}
            for point in vantage_points
            for metric in metrics
        ]
        for metrics in tree_metrics(radius)
    ]
    candidates = from_json(
        lit(str(candidates)),
        "ARRAY<ARRAY<STRUCT<vantage: BIGINT, mask: BIGINT, slack: INT>>>",
    )
    histograms = (
        members.withColumn("option", explode(get(candidates, "tree")))
        .groupBy(
            *_NODE_KEYS,
            "count",
            "option",
            _masked_hamming_distance(col("option")).alias("threshold")
        )
        .agg(F.count("*").alias("at_distance"))
        .repartition(*_NODE_KEYS)
    )

    def count_below_threshold(margin: int) -> Column:
        window = (
            Window.partitionBy(*_NODE_KEYS, "option")
            .orderBy("threshold")
            .rangeBetween(-64, margin - 1)
        )
        return coalesce(F.sum("at_distance").over(window), lit(0))

    n_inner = when(
        col("option.slack") == radius, count_below_threshold(radius)
    ).otherwise(count_below_threshold(radius // 2))
    branch_share = greatest(n_inner, col("count") - count_below_threshold(0)) / col(
        "count"
    )
    split = struct(
        "share", "option.vantage", "option.mask", "option.slack", "threshold"
    )
    levels_needed = ceil(
        ln(shard_size / col("count")) / math.log(_EXPECTED_BRANCH_FRACTION)
    ).cast("int")
    return (
        histograms.withColumn("share", branch_share)
        .filter(col("share") <= MAX_BRANCH_SHARE)
        .groupBy(*_NODE_KEYS, "count", "option.vantage")
        .agg(F.min(split).alias("split"))
        .groupBy(*_NODE_KEYS, "count")
        .agg(
            F.slice(sort_array(collect_list("split")), 1, levels_needed).alias("splits")
        )
    )


def _route_to_child_nodes(members: DataFrame) -> DataFrame:
    """Route each fingerprint through its node's ``splits``, replicating it to both branches where they overlap."""

    def apply_split(nodes: Column, split: Column) -> Column:
        def child_nodes(condition: Column, branch_name: str) -> Column:
            children = transform(nodes, lambda node: xxhash64(node, lit(branch_name)))
            return when(condition, children).otherwise(array())

        distance = _masked_hamming_distance(split)
        is_inner = distance < split.threshold + split.slack
        is_outer = distance >= split.threshold
        return concat(child_nodes(is_inner, "inner"), child_nodes(is_outer, "outer"))

    nodes = coalesce(aggregate("splits", array("node"), apply_split), array("node"))
    return members.select("tree", explode(nodes).alias("node"), "fingerprint")
