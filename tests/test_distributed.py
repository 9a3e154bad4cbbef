"""Tests for distributed join, ordering and iteration primitives against simple reference implementations."""

import random
import statistics
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lag, lead, lit, xxhash64

from tests.support import frame, rows, settings
from watchtally.distributed import linear_system as solver
from watchtally.distributed.components import connected_components
from watchtally.distributed.expansion import repeat_rows
from watchtally.distributed.joins import lookup_join, salted_lookup
from watchtally.distributed.linear_system import solve_linear_system
from watchtally.distributed.matrix import SparseMatrix
from watchtally.distributed.ordered import (
    with_global_running_totals,
    with_lag_lead,
    with_running_totals,
)


@pytest.fixture
def sequences(spark):
    rng = random.Random(1)
    records = [
        (rng.choice([1, 1, 1, 2, None]), time, rng.choice([None, -2, 1, 5]))
        for time in range(-60, 60)
    ]
    return frame(spark, [*records, (3, 0, 7)], "key LONG, time LONG, amount LONG")


@pytest.mark.parametrize("stretch_length", [1, 7, 1000])
def test_bucketed_windows_match_native_windows(sequences, stretch_length):
    bucket = floor(col("time") / stretch_length)
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("time")

    neighbours = with_lag_lead(
        sequences, "key", ["time"], bucket, previous=["amount"], following=["amount"]
    )
    lag_lead_columns = lag("amount").over(ordered_window), lead("amount").over(
        ordered_window
    )
    assert rows(neighbours) == rows(sequences.select("*", *lag_lead_columns))

    filled = sequences.fillna({"amount": 0})
    totals = with_running_totals(filled, ["key"], ["time"], bucket, total=col("amount"))
    assert rows(totals) == rows(
        filled.select(
            "*", F.sum("amount").over(ordered_window), F.sum("amount").over(key_window)
        )
    )


def test_global_running_totals_continue_across_range_partitions(spark):
    numbers = spark.range(300_000).select(xxhash64("id").alias("number"))
    ranked = with_global_running_totals(
        numbers, [desc("number")], place=lit(1)
    ).toPandas()
    assert ranked.sort_values("number", ascending=False).place.tolist() == list(
        range(1, 300_001)
    )


def test_lookup_join_is_null_safe_and_distinguishes_null_from_zero(spark):
    keys = frame(spark, [(None,), (0,), (1,)], "key LONG")
    lookup = frame(
        spark, [(None, "none"), (1, "one"), (1, "uno")], "key LONG, name STRING"
    )
    assert rows(lookup_join(keys, lookup, "key", "left")) == [
        (None, "none"),
        (0, None),
        (1, "one"),
        (1, "uno"),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, sequences, how):
    lookup = frame(
        spark,
        [(1, "one"), (1, "uno"), (3, "three"), (4, "four")],
        "key LONG, name STRING",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows(salted_lookup(sequences, lookup, "key", how)) == rows(
            sequences.join(lookup, "key", how)
        )


def test_repeat_rows_expands_counts_into_numbered_rows(spark):
    counts = frame(spark, [(-1,), (0,), (1,), (20_001,)], "n LONG")
    assert rows(repeat_rows(counts, col("n"), "number")) == [
        (n, i + 1) for n in (1, 20_001) for i in range(n)
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(3).sample(range(-1000, 1000), 340)
    chain, star, cycle, pair = (
        nodes[start:end] for start, end in pairwise(accumulate([0, 200, 100, 38, 2]))
    )
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise(cycle + cycle[:2]),
        pair,
        pair[::-1],
    ]
    expected = sorted(
        (node, min(group), len(group))
        for group in (chain, star, cycle, pair)
        for node in group
    )
    assert (
        rows(
            connected_components(frame(spark, [*edges, (5000, 5000)], "a LONG, b LONG"))
        )
        == expected
    )


def test_sparse_matrix_product_matches_numpy_with_uneven_blocks(spark):
    rng = np.random.default_rng(4)
    weights = rng.integers(0, 3, (7, 7)).astype(float)
    vectors = rng.integers(-9, 9, (7, 9)).astype(float)
    terms = [
        (int(row), int(column), weights[row, column])
        for row, column in np.argwhere(weights)
    ]
    entries = frame(spark, terms, "row LONG, column LONG, weight DOUBLE")
    vectors_df = frame(
        spark, enumerate(vectors.tolist()), "column LONG, vector ARRAY<FLOAT>"
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "2"}):
        for block_bytes in (16, 1_000):
            product = SparseMatrix(entries, len(terms), 7, 9, block_bytes).times(
                vectors_df
            )
            assert rows(product) == list(enumerate((weights @ vectors).tolist()))


def linear_system(spark, weights, constants):
    terms = [
        (int(node), int(source), weights[node, source])
        for node, source in np.argwhere(weights)
    ]
    return (
        frame(spark, enumerate(constants), "node LONG, value DOUBLE"),
        frame(spark, terms, "node LONG, source LONG, weight DOUBLE"),
    )


def test_slowly_converging_system_is_solved_within_tolerance(spark):
    weights = np.zeros((30, 30))
    weights[range(20), range(1, 21)] = 1.0
    weights[20, 21] = weights[21, 20] = weights[22, 22] = 0.995
    constants = np.array([0.0, 3.0] * 15)
    solution = [
        value
        for _, value in rows(
            solve_linear_system(*linear_system(spark, weights, constants))
        )
    ]
    assert solution == pytest.approx(
        np.linalg.solve(np.eye(30) - weights, constants), rel=1e-6
    )


def test_long_chain_is_solved_in_logarithmic_number_of_passes(spark, monkeypatch):
    passes = []
    original_without_loops = solver._without_loops
    monkeypatch.setattr(
        solver,
        "_without_loops",
        lambda system: passes.append(1) or original_without_loops(system),
    )
    nodes = spark.range(10_000).toDF("node")
    chain_edges = nodes.where("node < 9999").selectExpr(
        "node", "node + 1 AS source", "0.5D AS weight"
    )
    terms = chain_edges.union(nodes.selectExpr("node", "node", "0.5D"))
    solution = solve_linear_system(
        nodes.withColumn("value", lit(1.0)), terms, max_passes=2, has_long_chains=True
    )
    assert rows(solution) == [(node, 2.0 * (10_000 - node)) for node in range(10_000)]
    assert len(passes) <= 15


def test_solver_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        solve_linear_system(
            *linear_system(spark, 1 - np.eye(2), [1.0, 1.0]), max_passes=1
        )
