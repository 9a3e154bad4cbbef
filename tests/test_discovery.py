"""Tests for title similarity, viewer similarity and the binge transition graph against brute-force references."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, catalog_frame, plays_frame, rows, sql_rows
from watchtally.operators.co_viewing import co_watched_titles
from watchtally.operators.duplicate_titles import duplicate_title_groups
from watchtally.operators.lookalikes import (
    generate_candidate_pairs,
    rank_titles_by_rarity,
    similar_viewers,
)
from watchtally.operators.mask_neighbours import make_tree_search
from watchtally.plans import discovery
from watchtally.plans.discovery_sql import SEQUENCED_PLAYS_SQL, TITLE_TRANSITIONS_SQL
from watchtally.sources.workspace import stage


def plays_from_histories(spark, histories):
    return plays_frame(
        spark,
        [
            (user, movie, 1, "")
            for user, movies in enumerate(histories)
            for movie in movies
        ],
    )


@pytest.mark.parametrize(
    ("long_history", "cells_per_block"), [(2_000, 2_000_000), (25, 400), (3, 60)]
)
def test_co_watched_titles_are_independent_of_partitioning(
    spark, long_history, cells_per_block
):
    rng = random.Random(long_history)
    histories = [{0, *rng.sample(range(40), rng.randrange(1, 8))} for _ in range(120)]
    histories += [set(rng.sample(range(90), 70)) for _ in range(3)]
    audiences = {
        movie: {user for user, history in enumerate(histories) if movie in history}
        for movie in range(90)
    }

    expected = []
    for movie, users in audiences.items():
        pairs = [
            (other, len(users & other_users), len(users | other_users))
            for other, other_users in audiences.items()
            if other != movie
        ]
        ranked = sorted(
            (-common / union, other, common)
            for other, common, union in pairs
            if common >= 2
        )
        expected += [
            (movie, rank, other, common, -key)
            for rank, (key, other, common) in enumerate(ranked[:3], 1)
        ]
    assert_same_rows(
        rows(
            co_watched_titles(
                plays_from_histories(spark, histories), 3, long_history, cells_per_block
            )
        ),
        expected,
    )


def test_tree_search_is_subquadratic_for_titles_sharing_only_bots():
    comparison_counts = []
    for n_titles in (4_000, 16_000):
        rng = np.random.default_rng(n_titles)
        ids = np.arange(n_titles)
        masks = rng.integers(0, 2**20, n_titles)
        viewers = np.bitwise_count(masks) + rng.integers(0, 2, n_titles)
        columns = {"movie_id": ids, "viewers": viewers, "mask": masks}
        task = pa.concat_tables(
            pa.table(columns | {"is_leaf": [is_leaf] * n_titles})
            for is_leaf in (True, False)
        )
        pairs, n_comparisons = make_tree_search(10, 2)(task)
        actual = set(
            zip(pairs["movie_id"].to_pylist(), pairs["other_movie_id"].to_pylist())
        )
        for movie in range(200):
            common = np.bitwise_count(masks & masks[movie]) * (ids != movie)
            nearest = np.argsort(
                -(common / (viewers + viewers[movie] - common)), kind="stable"
            )[:10]
            assert all((movie, other) in actual for other in nearest.tolist())
        comparison_counts.append(n_comparisons)
    assert (
        comparison_counts[1] < 8 * comparison_counts[0]
    ), "Four times the titles have 16 times the pairs"


def test_candidate_pairs_grow_subquadratically_on_small_catalog(spark):
    rng = random.Random(6)
    histories = [rng.sample(range(200), 18) for _ in range(6_000)]
    for user in range(0, 400, 2):
        histories[user + 1] = histories[user][:12] + rng.sample(
            sorted(set(range(200)) - set(histories[user])), 6
        )
    plays = plays_from_histories(spark, histories)
    subset_pairs, full_pairs = (
        generate_candidate_pairs(
            stage(rank_titles_by_rarity(plays.filter(f"user_id < {n}")), "histories"),
            32,
        )
        for n in (1_500, 6_000)
    )
    assert (
        full_pairs.count() < 8 * subset_pairs.count()
    ), "Four times the accounts have 16 times the pairs"
    expected = {(user, user + 1, 12, 0.5) for user in range(0, 400, 2)}
    actual = set(rows(similar_viewers(plays)))
    assert actual <= expected and len(actual) >= 0.9 * len(expected)


def test_similar_viewers_finds_all_pairs_at_or_above_threshold(spark):
    rng, histories = random.Random(4), [set(range(400))]
    for size in (9, 10, 15, 16, 17, 31, 32, 33, 64, 100):
        titles = rng.sample(range(400), 2 * size)
        histories += [
            set(titles[:size]),
            set(titles[:size]),
            set(titles),
            set(titles[size // 3 :][:size]),
        ]
        histories += [
            set(rng.sample(titles, rng.randrange(size, 2 * size))) for _ in range(6)
        ]
    expected = [
        (
            a,
            b,
            len(titles_a & titles_b),
            len(titles_a & titles_b) / len(titles_a | titles_b),
        )
        for (a, titles_a), (b, titles_b) in combinations(enumerate(histories), 2)
        if min(len(titles_a), len(titles_b)) >= 10
        and 2 * len(titles_a & titles_b) >= len(titles_a | titles_b)
    ]
    assert_same_rows(
        rows(similar_viewers(plays_from_histories(spark, histories))), expected
    )


def are_one_edit_apart(a, b):
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        a[prefix_length + i :] == b[prefix_length + j :]
        for i, j in [(1, 1), (0, 1), (1, 0)]
    )


def test_duplicate_titles_are_grouped_for_any_name_length_and_edit_position(spark):
    rng, names = random.Random(5), []
    for length in (1, 2, 5, 20, 127, 128, 129, 511, 512, 513, 514, 5_000):
        variants = ["".join(rng.choices("ab😀", k=length))]
        for _ in range(12):
            name = rng.choice(variants)
            for _ in range(rng.choice([1, 1, 2])):
                position = rng.choice(
                    [
                        0,
                        len(name),
                        len(name) // 4,
                        len(name) // 2,
                        rng.randrange(len(name) + 1),
                    ]
                )
                name = (
                    name[:position]
                    + rng.choice(["", "a", "é"])
                    + name[position + rng.randrange(2) :]
                )
            variants.append(name)
        names += filter(None, variants)

    groups = {movie: {movie} for movie in range(len(names))}
    for a, b in combinations(groups, 2):
        if are_one_edit_apart(names[a], names[b]):
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    catalog = [(movie, name, None, None, "2020") for movie, name in enumerate(names)]
    other_year_title = (-1, names[-1], None, None, "2021")
    assert rows(
        duplicate_title_groups(catalog_frame(spark, [*catalog, other_year_title]))
    ) == [
        (movie, min(group), len(group))
        for movie, group in groups.items()
        if len(group) > 1
    ]


def test_pagerank_matches_stationary_distribution(spark, data_dir):
    edges = sql_rows(data_dir, TITLE_TRANSITIONS_SQL)
    index = {
        movie: i
        for i, movie in enumerate(
            sorted({movie for edge in edges for movie in edge[:2]})
        )
    }
    transition_matrix = np.zeros((len(index), len(index)))
    for movie, successor, _, probability in edges:
        transition_matrix[index[movie], index[successor]] = 0.85 * probability
    scores = np.ones(len(index)) / max(len(index), 1)
    transition_matrix += np.outer(1 - transition_matrix.sum(axis=1), scores)
    for _ in range(300):
        scores = scores @ transition_matrix
    assert_same_rows(
        rows(discovery.title_pagerank(spark, data_dir)),
        zip(index, scores.tolist()),
        tolerance=1e-6,
    )


def test_binge_values_match_linear_system_solution(spark, data_dir):
    by_title = defaultdict(list)
    outcomes_sql = f"SELECT movie_id, duration_minutes, if(continued, next_movie_id, NULL) FROM ({SEQUENCED_PLAYS_SQL})"
    for movie, minutes, successor in sql_rows(data_dir, outcomes_sql):
        by_title[movie].append((max(minutes, 0), successor))
    index = {movie: i for i, movie in enumerate(by_title)}
    mean_minutes = np.zeros(len(index))
    transition_matrix = np.zeros((len(index), len(index)))
    for movie, plays in by_title.items():
        for minutes, successor in plays:
            mean_minutes[index[movie]] += minutes / len(plays)
            if successor is not None:
                transition_matrix[index[movie], index[successor]] += 1 / len(plays)
    values = np.linalg.solve(np.eye(len(index)) - transition_matrix, mean_minutes)
    expected = zip(
        index,
        map(len, by_title.values()),
        mean_minutes.tolist(),
        transition_matrix.sum(axis=1).tolist(),
        values.tolist(),
    )
    assert_same_rows(
        rows(discovery.title_binge_value(spark, data_dir)), expected, tolerance=1e-6
    )
