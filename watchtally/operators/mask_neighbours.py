"""Nearest-neighbour search over titles, using only the few heavy accounts encoded as bits of each title's ``mask``.

Titles sorted by mask form the leaves of a binary tree. Each node stores the bitwise OR and AND of its masks,
which bound its titles' similarity to any query title, so the search prunes nodes that cannot contain a neighbour.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, explode, lit, pmod, sequence

from watchtally.distributed.ranking import top_rows_per

PAIRS_SCHEMA = (
    "movie_id LONG, other_movie_id LONG, both_audiences LONG, masked LONG, counted LONG"
)

_TITLES_PER_TREE = 1 << 20
_SEARCHES_PER_TASK = 1 << 16
_NODES_PER_BATCH = 1 << 19
_THRESHOLD_DECAY = 0.88


def find_mask_neighbours(titles: DataFrame, k: int, min_common: int) -> DataFrame:
    """Return candidate pairs, in ``PAIRS_SCHEMA``, that include each title's top ``k`` neighbours by mask.

    ``titles`` is a materialised table of ``movie_id, viewers, mask``. Among titles with the same mask, those
    with the fewest viewers are the most similar to any query, so only ``k + 1`` of them are indexed.
    """
    queries = titles.select("movie_id", "viewers", "mask").filter(
        bit_count("mask") >= min_common
    )
    leaves = top_rows_per(queries, "mask", ["viewers", "movie_id"], k + 1).select(
        queries.columns
    )
    n_queries = max(queries.count(), 1)
    bucket_counts = {
        "tree": math.ceil(n_queries / _TITLES_PER_TREE),
        "batch": math.ceil(n_queries / _SEARCHES_PER_TASK),
    }

    def bucket_and_replicate(
        df: DataFrame, bucket_column: str, replica_column: str
    ) -> DataFrame:
        bucketed = df.withColumn(
            bucket_column, pmod(F.hash("movie_id"), lit(bucket_counts[bucket_column]))
        )
        return bucketed.withColumn(
            replica_column,
            explode(sequence(lit(0), lit(bucket_counts[replica_column] - 1))),
        )

    search = make_tree_search(k, min_common)
    leaf_rows = bucket_and_replicate(leaves, "tree", "batch").withColumn(
        "is_leaf", lit(True)
    )
    query_rows = bucket_and_replicate(queries, "batch", "tree").withColumn(
        "is_leaf", lit(False)
    )
    return (
        leaf_rows.unionByName(query_rows)
        .groupBy(*bucket_counts)
        .applyInArrow(lambda table: search(table)[0], PAIRS_SCHEMA)
    )


def make_tree_search(
    k: int, min_common: int
) -> Callable[[pa.Table], tuple[pa.Table, int]]:
    """Build the per-group search function, which returns the pairs and the number of nodes visited.

    It is a closure so that executors need only NumPy and Arrow.
    """

    def search(table: pa.Table) -> tuple[pa.Table, int]:
        table = table.sort_by("mask")
        ids, viewers, masks, is_leaf = (
            np.asarray(table[name])
            for name in ("movie_id", "viewers", "mask", "is_leaf")
        )
        leaves = np.flatnonzero(is_leaf)
        pending = np.flatnonzero(~is_leaf)

        # Each node stores the OR of its masks, their AND, and the minimum number of viewers outside the mask.
        padding = (0, (1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves))
        columns = (
            (masks[leaves], 0),
            (masks[leaves], -1),
            ((viewers - np.bitwise_count(masks))[leaves], viewers.max()),
        )
        levels = [
            [
                np.pad(values, padding, constant_values=identity)
                for values, identity in columns
            ]
        ]
        while len(levels[0][0]) > 1:
            merges = zip((np.bitwise_or, np.bitwise_and, np.minimum), levels[0])
            levels.insert(
                0, [merge(values[::2], values[1::2]) for merge, values in merges]
            )

        # Lower the similarity threshold until a title has enough neighbours or the threshold prunes no nodes.
        threshold = 1.0
        n_visited = 0
        final_pairs = [np.empty((2, 0), np.int64)]
        while len(pending):
            stack = [(0, pending, np.zeros_like(pending))]
            matches = [np.empty((2, 0), np.int64)]
            has_pruned_nodes = np.zeros(len(ids), bool)
            while stack:
                level, queries, nodes = stack.pop()
                if len(queries) > _NODES_PER_BATCH:
                    stack += [
                        (level, queries[offset::2], nodes[offset::2])
                        for offset in (0, 1)
                    ]
                    continue
                n_visited += len(queries)
                any_bits, all_bits, min_other_viewers = (
                    values[nodes] for values in levels[level]
                )
                overlap = np.bitwise_count(masks[queries] & any_bits)
                upper_bound = overlap / (
                    viewers[queries]
                    + np.bitwise_count(all_bits & ~masks[queries])
                    + min_other_viewers
                )
                meets_threshold = (
                    upper_bound
                    >= threshold * np.bitwise_count(masks[queries]) / viewers[queries]
                )
                has_pruned_nodes[
                    queries[(overlap >= min_common) & ~meets_threshold]
                ] = True
                queries, nodes = (
                    values[(overlap >= min_common) & meets_threshold]
                    for values in (queries, nodes)
                )
                if level + 1 < len(levels):
                    stack.append(
                        (
                            level + 1,
                            np.repeat(queries, 2),
                            (2 * nodes[:, None] + [0, 1]).ravel(),
                        )
                    )
                else:
                    matches.append(np.stack([queries, leaves[nodes]]))
            pairs = np.hstack(matches)
            pairs = pairs[:, ids[pairs[0]] != ids[pairs[1]]]
            is_done = (
                np.bincount(pairs[0], minlength=len(ids)) >= k
            ) | ~has_pruned_nodes
            final_pairs.append(pairs[:, is_done[pairs[0]]])
            pending = pending[~is_done[pending]]
            threshold = threshold * _THRESHOLD_DECAY

        a, b = np.hstack(final_pairs)
        mask_overlap = np.bitwise_count(masks[a] & masks[b]).astype(np.int64)
        result = {
            "movie_id": ids[a],
            "other_movie_id": ids[b],
            "both_audiences": viewers[a] + viewers[b],
        }
        return (
            pa.table(
                result
                | {"masked": mask_overlap, "counted": np.zeros_like(mask_overlap)}
            ),
            n_visited,
        )

    return search
