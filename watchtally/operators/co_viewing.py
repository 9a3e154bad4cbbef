"""Titles with similar audiences, exactly, without writing out the pairs of titles in each history.

Common viewers are the cells of a sparse matrix product. Titles are cut into blocks of bounded audience, and
each block is stored once. A task reads two blocks, counts in memory and hands on only each title's best
neighbours. Two kinds of outlier get extra care:

* A hit with too many viewers for one block has them dealt to several, whose counts are then added.
* A shared account or bot may have seen most of the catalog. The longest histories therefore take no
  part in the counting. Each is one bit in a ``mask`` per title, two masks give their overlap, and titles
  that have nothing else in common are found by a bounded search.
"""

import math
from collections.abc import Callable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    sequence,
)

from watchtally.distributed.blocks import (
    batch_cutter,
    best_picker,
    deal,
    pair_blocks,
    stage_blocks,
)
from watchtally.distributed.joins import lookup_join
from watchtally.distributed.ordered import with_global_running_totals
from watchtally.distributed.ranking import top_rows, top_rows_per
from watchtally.functions.numbers import bit_mask, zero_if_null
from watchtally.operators.mask_neighbours import PAIRS_SCHEMA, find_mask_neighbours
from watchtally.sources.workspace import release, stage

MIN_COMMON_VIEWERS = 2

_MASK_BITS = 63
_MIN_BLOCKS = 6
_TITLE_FIELDS = ("movie_id", "viewers", "mask", "parts")


def co_watched_titles(
    plays: DataFrame,
    k: int = 10,
    long_history: int = 2_000,
    cells_per_block: int = 2_000_000,
) -> DataFrame:
    """For each title, the ``k`` others with the highest Jaccard similarity of audiences.

    Every viewer counts, and a pair needs two common viewers. ``long_history`` and ``cells_per_block``
    shape the work, never the result.
    """
    watched = stage(plays.select("user_id", "movie_id").distinct(), "audiences")
    visits, titles = _build_interactions(watched, long_history)
    blocks = stage_blocks(
        _build_title_blocks(visits, titles, cells_per_block), "audience-blocks"
    )
    release(watched)
    others = blocks.toDF(*(f"other_{name}" for name in blocks.columns))
    common = col("common_viewers")
    neighbours = (
        pair_blocks(blocks, others, col("block") <= col("other_block"))
        .mapInArrow(_make_block_pair_counter(k, cells_per_block), PAIRS_SCHEMA)
        .union(find_mask_neighbours(titles, k, MIN_COMMON_VIEWERS))
        .groupBy("movie_id", "other_movie_id", "both_audiences")
        .agg((F.sum("counted") + F.max("masked")).alias("common_viewers"))
        .filter(common >= MIN_COMMON_VIEWERS)
        .select(
            "movie_id",
            "other_movie_id",
            common,
            (common / (col("both_audiences") - common)).alias("jaccard"),
        )
    )
    return top_rows_per(neighbours, "movie_id", [desc("jaccard"), "other_movie_id"], k)


def _build_interactions(
    watched: DataFrame, long_history: int
) -> tuple[DataFrame, DataFrame]:
    """The viewer and title pairs that are counted, and all titles with their ``viewers`` and ``mask``.

    Plays without a ``user_id`` count as one shared account.
    """
    is_nameless = isnull("user_id")
    lengths = (
        watched.groupBy("user_id")
        .count()
        .filter(is_nameless | (col("count") > long_history))
    )
    longest = top_rows(
        lengths, [is_nameless.desc(), desc("count"), "user_id"], _MASK_BITS
    )
    masked_accounts = stage(
        longest.select("user_id", bit_mask(col("place") - 1).alias("bit")),
        "masked-accounts",
    )
    marked = lookup_join(watched, masked_accounts, "user_id", "left")
    audiences = marked.groupBy("movie_id").agg(
        F.count("*").alias("viewers"), zero_if_null(bit_or("bit")).alias("mask")
    )
    return marked.filter(isnull("bit")).drop("bit"), stage(audiences, "titles")


def _build_title_blocks(
    visits: DataFrame, titles: DataFrame, cells_per_block: int
) -> DataFrame:
    """Per block: its ``titles`` in order of id, its ``users``, and the titles that each has ``seen``, as indexes.

    Titles with audiences of like size share a block. The hits, which have viewers in common with nearly
    every title, then compete within a few blocks, and few of those pairs are handed on.
    """
    n_visits = titles.agg(zero_if_null(F.sum("viewers"))).first()[0]
    size = max(1, min(cells_per_block, math.ceil(n_visits / _MIN_BLOCKS)))
    ranked = with_global_running_totals(
        titles, ["viewers", "movie_id"], visits=col("viewers")
    )
    first = floor((col("visits") - col("viewers")) / size)
    parts = floor(col("viewers") / size)
    placed = ranked.select(
        *titles.columns, first.alias("first"), greatest(parts, lit(1)).alias("parts")
    )
    placed = stage(placed, "placed-titles")
    first = col("first")
    parts = col("parts")
    members = placed.select(explode(sequence(first, first + parts - 1)), *_TITLE_FIELDS)
    dealt = lookup_join(visits, placed, "movie_id").select(
        first + deal(parts, "user_id"), "user_id", "movie_id"
    )

    def pack(seen: pa.Table, own: pa.Table) -> pa.Table:
        seen, own = seen.sort_by("user_id"), own.sort_by("movie_id")
        fields = np.array([np.asarray(own[name]) for name in _TITLE_FIELDS], np.int64)
        users, lengths = np.unique(
            np.asarray(seen["user_id"], np.int64), return_counts=True
        )
        indexes = np.searchsorted(fields[0], np.asarray(seen["movie_id"])).astype(
            np.int32
        )
        arrays = {
            "titles": fields,
            "users": users,
            "lengths": lengths.astype(np.int32),
            "seen": indexes,
        }
        return pa.table(
            {"block": own["block"][:1]}
            | {name: [values.tobytes()] for name, values in arrays.items()}
        )

    return (
        dealt.toDF("block", "user_id", "movie_id")
        .groupBy("block")
        .cogroup(members.toDF("block", *_TITLE_FIELDS).groupBy("block"))
        .applyInArrow(
            pack, "block LONG, titles BINARY, users BINARY, lengths BINARY, seen BINARY"
        )
    )


def _make_block_pair_counter(
    k: int, cells_at_once: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The work on pairs of blocks, as a closure so that executors need only NumPy and Arrow to run it."""
    batches = batch_cutter(cells_at_once)
    best = best_picker(k)

    def unpack(row: dict, side: str) -> SimpleNamespace:
        ids, viewers, masks, parts = np.frombuffer(
            row[f"{side}titles"], np.int64
        ).reshape(len(_TITLE_FIELDS), -1)
        kinds = {"users": np.int64, "lengths": np.int32, "seen": np.int32}
        visits = {
            name: np.frombuffer(row[side + name], kind) for name, kind in kinds.items()
        }
        return SimpleNamespace(
            ids=ids, viewers=viewers, masks=masks, is_split=parts > 1, **visits
        )

    def meetings(
        own: SimpleNamespace, other: SimpleNamespace
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Titles of the two blocks and their counted viewers, in order of id, for some own titles at a time."""
        _, mine, theirs = np.intersect1d(
            own.users, other.users, assume_unique=True, return_indices=True
        )
        partners = np.full(len(own.users), -1)
        partners[mine] = theirs
        partners = np.repeat(partners, own.lengths)
        ends = other.lengths.cumsum()
        anchors, users = np.divmod(
            np.sort((own.seen.astype(np.int64) << 32 | partners)[partners >= 0]),
            1 << 32,
        )
        for batch in batches(anchors, other.lengths[users]):
            # Every visit meets its viewer's titles in the other block. A meeting is numbered by its cell of the matrix.
            reach = other.lengths[users[batch]]
            met = other.seen[
                np.arange(reach.sum())
                + np.repeat(ends[users[batch]] - reach.cumsum(), reach)
            ]
            cells, counted = np.unique(
                np.repeat(anchors[batch] << 32, reach) | met, return_counts=True
            )
            yield cells >> 32, cells & 0xFFFFFFFF, counted

    def closest(
        own: SimpleNamespace, other: SimpleNamespace, pairs: np.ndarray
    ) -> np.ndarray:
        a, b, masked, counted = pairs
        common = masked + counted
        return pairs[:, best(a, common / (own.viewers[a] + other.viewers[b] - common))]

    def named(
        own: SimpleNamespace, other: SimpleNamespace, pairs: np.ndarray
    ) -> pa.RecordBatch:
        a, b, masked, counted = pairs
        figures = {
            "both_audiences": own.viewers[a] + other.viewers[b],
            "masked": masked,
            "counted": counted,
        }
        return pa.record_batch(
            {"movie_id": own.ids[a], "other_movie_id": other.ids[b]} | figures
        )

    def neighbours(
        own: SimpleNamespace, other: SimpleNamespace, both_ways: bool
    ) -> Iterator[pa.RecordBatch]:
        backwards, reverse = [], [1, 0, 2, 3]
        for a, b, counted in meetings(own, other):
            masked, is_partial = (
                np.bitwise_count(own.masks[a] & other.masks[b]),
                own.is_split[a] | other.is_split[b],
            )
            kept = np.flatnonzero(is_partial | (counted + masked >= MIN_COMMON_VIEWERS))
            kept = kept[own.ids[a[kept]] != other.ids[b[kept]]]
            pairs = np.stack([values[kept] for values in (a, b, masked, counted)])
            partial = pairs[:, is_partial[kept]]
            final = pairs[:, ~is_partial[kept]]
            yield named(own, other, np.hstack([partial, closest(own, other, final)]))
            if both_ways:
                yield named(other, own, partial[reverse])
                backwards.append(final[reverse])
                if sum(found.shape[1] for found in backwards) > cells_at_once + k * len(
                    other.ids
                ):
                    backwards = [closest(other, own, np.hstack(backwards))]
        if backwards:
            yield named(other, own, closest(other, own, np.hstack(backwards)))

    def count(pairs_of_blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in pairs_of_blocks for row in batch.to_pylist()):
            found = neighbours(
                unpack(row, ""),
                unpack(row, "other_"),
                both_ways=row["block"] != row["other_block"],
            )
            yield from filter(len, found)

    return count
