"""Viewer acquisition by title, and title bundles selected for audience reach."""

from collections.abc import Iterator
from itertools import accumulate, islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    desc,
    explode,
    getbit,
    lag,
    last,
    lit,
    sequence,
    struct,
    when,
)

from watchtally.distributed.joins import lookup_join
from watchtally.distributed.ranking import top_rows
from watchtally.functions.numbers import bit_mask, exact_sum, narrow_to_long
from watchtally.functions.times import DAY_S, period_index
from watchtally.operators.catalog import titles
from watchtally.operators.plays import deduplicate_timed_plays
from watchtally.sources.workspace import restage, stage

_MAX_CANDIDATES = 63
_BUNDLE_SCHEMA = "place INT, movie_id BIGINT, viewers BIGINT, added_viewers BIGINT, reached_viewers BIGINT, reach DOUBLE"


def title_acquisition(plays: DataFrame, inactivity_days: int = 28) -> DataFrame:
    """Attribute each viewing spell, including all its plays and minutes, to the title that started it.

    A spell starts with a viewer's first play (``new_viewers``) or with a play starting at least ``inactivity_days``
    after the previous play's start (``comebacks``). Such a gap cannot occur within a period of that length, so
    plays are pre-aggregated by viewer and period, and only the aggregates are sorted.
    """
    inactivity_s = inactivity_days * DAY_S
    periods = deduplicate_timed_plays(plays).groupBy(
        "user_id", period_index(col("start_s"), inactivity_s).alias("period")
    )
    period_totals = periods.agg(
        F.min(struct("start_s", "duration_minutes", "movie_id")).alias("first"),
        F.max("start_s").alias("last_start_s"),
        count("*").alias("plays"),
        exact_sum("duration_minutes").alias("minutes"),
    )
    viewer_window = Window.partitionBy("user_id").orderBy("period")
    gap_s = col("pause_s")
    entry_movie_id = when(
        gap_s.isNull() | (gap_s >= inactivity_s), col("first.movie_id")
    )
    return (
        period_totals.withColumn(
            "pause_s", col("first.start_s") - lag("last_start_s").over(viewer_window)
        )
        .withColumn(
            "movie_id", last(entry_movie_id, ignorenulls=True).over(viewer_window)
        )
        .groupBy("movie_id")
        .agg(
            count_if(gap_s.isNull()).alias("new_viewers"),
            count_if(gap_s >= inactivity_s).alias("comebacks"),
            F.sum("plays").alias("spell_plays"),
            narrow_to_long(F.sum("minutes")).alias("spell_minutes"),
        )
    )


def title_bundle_reach(plays: DataFrame, catalog: DataFrame, k: int = 20) -> DataFrame:
    """Greedily select up to ``k`` catalog titles by the number of additional viewers reached, breaking ties by id.

    ``reach`` is the cumulative fraction of all viewers covered by the titles selected so far. All counts are exact.
    """
    viewer_titles = stage(plays.select("user_id", "movie_id").distinct(), "watched")
    n_viewers = viewer_titles.select("user_id").distinct().count()
    catalog_viewer_titles = lookup_join(
        viewer_titles, titles(catalog).select("movie_id"), "movie_id", "left_semi"
    )
    gains = dict(islice(_greedy_max_coverage(catalog_viewer_titles), k))
    viewer_counts = dict(
        viewer_titles.filter(col("movie_id").isin(list(gains)))
        .groupBy("movie_id")
        .count()
        .collect()
    )
    rows = [
        (
            rank,
            movie_id,
            viewer_counts[movie_id],
            gains[movie_id],
            n_reached,
            n_reached / n_viewers,
        )
        for rank, (movie_id, n_reached) in enumerate(
            zip(gains, accumulate(gains.values())), start=1
        )
    ]
    return plays.sparkSession.createDataFrame(rows, _BUNDLE_SCHEMA)


def _greedy_max_coverage(viewer_titles: DataFrame) -> Iterator[tuple[int, int]]:
    """Yield ``(movie_id, marginal_gain)`` in greedy order until no title adds viewers.

    Marginal gains never increase, so each pass takes the top candidates and builds a per-viewer bitmask with one
    bit per candidate. Titles are selected from the bitmasks alone until the best excluded title could rank higher.
    """
    uncovered = stage(viewer_titles, "unreached")
    while True:
        gains = uncovered.groupBy("movie_id").count()
        top_titles = stage(
            top_rows(gains, [desc("count"), "movie_id"], _MAX_CANDIDATES + 1),
            "shortlist",
        )
        ranked = [
            (-gain, movie_id) for _, movie_id, gain in sorted(top_titles.collect())
        ]
        if not ranked:
            return
        title_bits = top_titles.filter(col("place") <= _MAX_CANDIDATES).select(
            "movie_id", bit_mask(col("place") - 1).alias("bit")
        )
        viewer_masks = (
            lookup_join(uncovered, title_bits, "movie_id")
            .groupBy("user_id")
            .agg(bit_or("bit").alias("mask"))
        )
        mask_counts = stage(viewer_masks.groupBy("mask").count(), "masks")

        selected_mask = 0
        best_excluded = ranked[_MAX_CANDIDATES:]
        while candidates := _compute_marginal_gains(mask_counts, selected_mask):
            neg_gain, movie_id, bit_index = min(
                (-gain, ranked[bit_index][1], bit_index)
                for bit_index, gain in candidates
            )
            if best_excluded and (neg_gain, movie_id) > best_excluded[0]:
                break
            yield movie_id, -neg_gain
            selected_mask |= 1 << bit_index
        covered_viewers = viewer_masks.filter(
            col("mask").bitwiseAND(selected_mask) != 0
        ).select("user_id")
        uncovered = restage(
            uncovered,
            lookup_join(uncovered, covered_viewers, "user_id", "left_anti"),
            "unreached",
        )


def _compute_marginal_gains(
    mask_counts: DataFrame, selected_mask: int
) -> list[tuple[int, int]]:
    """Return ``(bit_index, marginal_gain)`` for each candidate that adds viewers not covered by ``selected_mask``."""
    uncovered_masks = mask_counts.filter(col("mask").bitwiseAND(selected_mask) == 0)
    exploded = uncovered_masks.withColumn(
        "place", explode(sequence(lit(0), lit(_MAX_CANDIDATES - 1)))
    )
    return (
        exploded.filter(getbit("mask", "place") == 1)
        .groupBy("place")
        .sum("count")
        .collect()
    )
