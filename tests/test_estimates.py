"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, when

from tests.support import catalog_frame, rows, sql_rows
from watchtally.operators import sketches
from watchtally.plans import estimates
from watchtally.plans.core_sql import CATALOG_PIECES_SQL, PARSE_PLAYS_SQL, PLAY_GAPS_SQL
from watchtally.plans.viewing_sql import TIMED_ARCHIVE_SQL

GENRE_PLAYS_SQL = f"play_archive JOIN ({CATALOG_PIECES_SQL}) ON movie_id = id"


def assert_close_counts(result, exact):
    """Assert that the last column is within 5% or 3 of the exact count and all other columns are equal."""
    estimated = rows(result)
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.05, abs=3
    )


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_genre_reach(spark, data_dir):
    exact_sql = f"SELECT genre, country, count(*), count(DISTINCT user_id) FROM {GENRE_PLAYS_SQL} GROUP BY ALL"
    assert_close_counts(
        estimates.approx_genre_reach(spark, data_dir), sql_rows(data_dir, exact_sql)
    )


def test_reach_rollup(spark, data_dir):
    exact_sql = f"""SELECT grain, date_trunc(grain, started)::DATE, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM ({TIMED_ARCHIVE_SQL})) GROUP BY ALL"""
    assert_close_counts(
        estimates.approx_reach_rollup(spark, data_dir), sql_rows(data_dir, exact_sql)
    )


def test_audience_overlap(spark, data_dir):
    audiences = group_by_key(
        sql_rows(data_dir, f"SELECT DISTINCT genre, user_id FROM {GENRE_PLAYS_SQL}")
    )
    estimated = rows(estimates.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in estimated] == list(combinations(sorted(audiences), 2))
    for genre_a, genre_b, overlap in estimated:
        a = set(audiences[genre_a])
        b = set(audiences[genre_b])
        assert overlap >= 0 and abs(overlap - len(a & b)) <= max(3, 0.05 * len(a | b))


def test_gap_quantiles(spark, data_dir):
    gaps_sql = f"SELECT hour(played_at::TIMESTAMP), gap_minutes FROM ({PLAY_GAPS_SQL}) WHERE gap_minutes > 0"
    by_hour = group_by_key(sql_rows(data_dir, gaps_sql))
    estimated = rows(estimates.approx_gap_quantiles(spark, data_dir))
    expected_counts = [
        (hour, pct, len(gaps))
        for hour, gaps in by_hour.items()
        for pct in (10, 25, 50, 75, 90)
    ]
    assert [row[:3] for row in estimated] == expected_counts
    for hour, pct, n_gaps, gap in estimated:
        lower_rank = bisect_left(by_hour[hour], gap)
        upper_rank = bisect_right(by_hour[hour], gap)
        assert lower_rank < upper_rank
        assert (
            100 * lower_rank <= (pct + 1) * n_gaps
            and 100 * upper_rank >= (pct - 1) * n_gaps
        )


def test_heavy_hitters(spark, data_dir):
    ids_sql = f"SELECT unnest(['user', 'movie']) AS kind, unnest([user_id, movie_id]) AS id FROM ({PARSE_PLAYS_SQL})"
    exact = {
        row[:2]: row[2]
        for row in sql_rows(
            data_dir, f"SELECT *, count(*) FROM ({ids_sql}) GROUP BY ALL"
        )
    }
    n_plays = sum(exact.values()) / 2
    reported = {
        row[:2]: row[2] for row in rows(estimates.approx_heavy_hitters(spark, data_dir))
    }
    assert {key for key, n in exact.items() if n >= 0.005 * n_plays} <= set(reported)
    for key, estimate in reported.items():
        assert (
            exact[key] >= 0.004 * n_plays
            and abs(estimate - exact[key]) <= 0.001 * n_plays
        )


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    user = when(row_id % 200 == 0, -1).when(row_id % 260 == 1, -2).otherwise(row_id)
    plays = spark.range(600_000).select(
        user.alias("user_id"), (row_id % 3).alias("movie_id")
    )
    catalog = catalog_frame(spark, [(0, "", "a"), (1, "", "a|b"), (2, "", "b")])

    reach = rows(sketches.approx_genre_reach(plays, catalog))
    assert reach == [
        (genre, None, 400_000, pytest.approx(396_500, rel=0.05)) for genre in "ab"
    ]
    assert rows(sketches.approx_audience_overlap(plays, catalog)) == [
        ("a", "b", pytest.approx(198_000, rel=0.05))
    ]
    frequent_users = rows(sketches.approx_heavy_hitters(plays).filter("kind = 'user'"))
    assert frequent_users == [("user", -1, pytest.approx(3_000, abs=600))]
