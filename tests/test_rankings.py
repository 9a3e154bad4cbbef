"""Tests for watch time per genre and binge counts."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from tests.support import catalog_frame, plays_frame, rows
from watchtally import (
    binge_counts,
    enrich_plays,
    enriched_genre_watch_time,
    genre_watch_time,
    play_gaps,
    top_binge_watchers,
    top_genres,
)
from watchtally.operators.enrichment import filter_matched_plays

NOON = "2026-01-10 12:00:00"
MAX_LONG = 2**63 - 1


def watch_time(spark, plays, catalog, **options):
    """Return minutes per genre, asserting that plays plus catalog and enriched plays give the same totals."""
    plays = plays_frame(spark, plays)
    catalog = catalog_frame(spark, catalog)
    totals = rows(genre_watch_time(plays, catalog, **options))
    assert totals == rows(
        enriched_genre_watch_time(enrich_plays(plays, catalog), **options)
    )
    return dict(totals)


def test_each_exploded_genre_gets_full_duration(spark):
    plays = [(1, 1, 10, NOON), (1, 2, 1, NOON)]
    catalog = [(1, "a", "Drama, Drama,"), (2, "b", "Drama|Drama")]
    assert watch_time(spark, plays, catalog) == {"Drama": 12, " Drama": 10, "": 10}


def test_duplicate_join_keys_fan_out_and_unmatched_plays_are_dropped(spark):
    plays = [(1, 1, 10, NOON)] * 2 + [(1, 9, 10, NOON)]
    assert watch_time(
        spark, plays, [(1, "a", "Drama")] * 3 + [(None, "b", "Drama")]
    ) == {"Drama": 60}


@pytest.mark.parametrize(
    ("period", "minutes"), [("2026", 110), ("2026-02", 100), (None, 1111)]
)
def test_period_filters_by_raw_timestamp_prefix(spark, period, minutes):
    plays = [
        (1, 1, 1, "2025-12-31 23:59:59"),
        (1, 1, 10, NOON),
        (1, 1, 100, "2026-02-30"),
        (1, 1, 1000, "never"),
    ]
    assert watch_time(spark, plays, [(1, "a", "Drama")], period=period) == {
        "Drama": minutes
    }


def test_total_is_null_and_ranks_last_only_when_final_sum_overflows(spark):
    durations = [
        (1, MAX_LONG),
        (1, 1),
        (2, MAX_LONG),
        (2, MAX_LONG),
        (2, -MAX_LONG),
        (3, -5),
        (4, -5),
    ]
    plays = plays_frame(
        spark, [(1, movie, minutes, NOON) for movie, minutes in durations]
    )
    catalog = catalog_frame(
        spark, [(1, "", "over"), (2, "", "back"), (3, "", "b"), (4, "", "a")]
    )
    totals = genre_watch_time(plays, catalog)
    assert rows(top_genres(totals)) == [
        (1, "back", MAX_LONG),
        (2, "a", -5),
        (3, "b", -5),
        (4, "over", None),
    ]
    assert rows(top_genres(totals, k=2)) == [(1, "back", MAX_LONG), (2, "a", -5)]


def test_invalid_timestamp_or_end_time_overflow_produces_null_gap(spark):
    plays = [
        (1, 1, 10, "2026-01-10 12:45:00"),
        (1, 1, 10, "2026-01-10 12:61:00"),
        (1, 1, MAX_LONG, "2026-01-10 13:00:00"),
        (1, 1, 10, "2026-01-10 13:05:00"),
        (1, 1, 10, "2026-01-10 13:15:30"),
    ]
    gaps = (
        play_gaps(plays_frame(spark, plays))
        .orderBy("played_at")
        .select("gap_minutes", "is_binge")
        .collect()
    )
    assert gaps == [(None, False)] * 4 + [(0.5, True)]


def test_top_binge_watchers_breaks_ties_by_id_and_excludes_zero_counts(spark):
    plays = [
        (user, 1, 10, time) for user in (3, 2) for time in (NOON, "2026-01-10 12:15:00")
    ] + [(1, 1, 10, NOON)]
    assert rows(top_binge_watchers(binge_counts(plays_frame(spark, plays)))) == [
        (1, 2, 1),
        (2, 3, 1),
    ]


def generate_edge_case_plays(seed):
    """Generate plays across a year boundary with many tied start times, negative durations and invalid timestamps."""
    rng, plays = random.Random(seed), []
    for _ in range(400):
        start = datetime(2025, 12, 31, 21) + timedelta(
            minutes=5 * rng.randrange(72), seconds=rng.choice([0, 0, 1])
        )
        played_at = f"{str(start)[:-2]}61" if rng.random() < 0.05 else str(start)
        play = (
            rng.choice([1, 1, 1, 2, 3, 4]),
            rng.randrange(4),
            rng.choice([-20, -19, -3, 0, 1, 5, 30]),
            played_at,
        )
        plays += [play] * rng.choice([1, 1, 3])
    return plays


def brute_force_binge_counts(plays, limit):
    counts = Counter()
    for prev, curr in pairwise(
        sorted((user, time, minutes, movie) for user, movie, minutes, time in plays)
    ):
        if (
            prev[0] == curr[0]
            and not prev[1].endswith("61")
            and not curr[1].endswith("61")
        ):
            elapsed_minutes = (
                datetime.fromisoformat(curr[1]) - datetime.fromisoformat(prev[1])
            ) / timedelta(minutes=1)
            counts[curr[0]] += 0 < elapsed_minutes - prev[2] < limit
    return +counts


@pytest.mark.parametrize(("seed", "limit"), [(1, 20), (2, 20), (3, 4)])
def test_binge_counts_match_brute_force(spark, seed, limit):
    records = generate_edge_case_plays(seed)
    catalog_ids = [1, 2, 3, 3]
    expected = brute_force_binge_counts(
        [play for play in records for movie in catalog_ids if movie == play[1]], limit
    )
    plays = plays_frame(spark, records)
    catalog = catalog_frame(spark, [(movie,) for movie in catalog_ids])
    for matched in (
        enrich_plays(plays, catalog),
        filter_matched_plays(plays.repartition(5), catalog),
    ):
        assert dict(rows(binge_counts(matched, limit))) == expected
        assert (
            Counter(
                gap.user_id
                for gap in play_gaps(matched, limit).filter("is_binge").collect()
            )
            == expected
        )
