import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_frame,
    indexed_documents_frame,
    records,
    split_words,
)
from tests.support import frame, rows, settings
from watchtally.llm.mixing import Corpus, apply_mix_plan

pytestmark = pytest.mark.usefixtures("without_python_tasks")


def weights_frame(spark, weights):
    return frame(spark, list(weights.items()), "source STRING, weight DOUBLE")


def collect_by_source(plan):
    grouped = defaultdict(list)
    for record in records(plan):
        grouped[record["source"]].append(record)
    return grouped


def solve_rates_by_bisection(sizes, target, max_epochs):
    def compute_rates(tilt):
        return [min(max_epochs, math.exp(min(tilt * size, 50))) for size in sizes]

    low, high = -50.0, 50.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if math.sumprod(compute_rates(mid), sizes) < target
            else (low, mid)
        )
    return compute_rates(high)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    sources = (
        ["big"] * 500
        + ["middle"] * 200
        + ["small"] * 20
        + [None] * 100
        + ["unlisted"] * 30
    )
    texts = ["word " * (1 + int(rng.lognormvariate(3, 1))) for _ in sources]
    return documents_frame(
        spark,
        [
            (doc_id, texts[doc_id], None, source)
            for doc_id, source in enumerate(sources)
        ],
    )


@pytest.fixture(scope="module")
def weights(spark):
    return weights_frame(
        spark, {"big": 1, "middle": 5, "small": 5, None: 2, "absent": 9}
    )


@pytest.fixture(scope="module")
def plan(documents, weights):
    return Corpus(documents).plan_mix(weights)


@pytest.fixture(scope="module")
def plan_by_length(documents, weights):
    return Corpus(documents).plan_mix(weights, keep_lengths=True)


def test_redistributes_excess_from_capped_source_by_weight(plan):
    sources = {source: group[0] for source, group in collect_by_source(plan).items()}
    capped_target = 3 * sources["small"]["source_size"]
    remaining = (
        sum(source["source_size"] for source in sources.values()) - capped_target
    )
    expected = {
        "big": remaining / 8,
        "middle": remaining * 5 / 8,
        "small": capped_target,
        None: remaining * 2 / 8,
        "unlisted": 0,
    }
    assert {
        name: source["target"] for name, source in sources.items()
    } == pytest.approx(expected)


def test_newton_rates_match_bisection(plan):
    for group in collect_by_source(plan).values():
        expected = solve_rates_by_bisection(
            [record["size"] for record in group], group[0]["target"], 3
        )
        assert [record["rate"] for record in group] == pytest.approx(expected, abs=1e-4)


def test_keep_lengths_preserves_length_distribution_per_source(plan_by_length):
    length_buckets = defaultdict(list)
    for record in records(plan_by_length):
        length_buckets[record["source"], record["size"].bit_length()].append(record)
    for bucket in length_buckets.values():
        sizes = [record["size"] for record in bucket]
        expected = solve_rates_by_bisection(
            sizes, bucket[0]["target"] * sum(sizes) / bucket[0]["source_size"], 3
        )
        word_counts = [record["rate"] * record["size"] for record in bucket]
        assert word_counts == pytest.approx(
            [rate * size for rate, size in zip(expected, sizes)], abs=0.01
        )


@pytest.mark.parametrize("budget, taken", [(0.4, 800), (0.6, 1_200)])
def test_short_documents_offset_rounding_error_of_long_document(spark, budget, taken):
    documents = indexed_documents_frame(
        spark, ["word " * 1_000, *["word " * 10] * 100, None, ""]
    )
    plan = records(
        Corpus(documents).plan_mix(
            weights_frame(spark, {None: 1}), budget, keep_lengths=True
        )
    )
    assert sum(record["copies"] * record["size"] for record in plan) == taken
    assert all(record["copies"] <= min(record["size"], 1) for record in plan)


def test_rounding_error_is_at_most_half_the_largest_document(plan, plan_by_length):
    for group in [
        *collect_by_source(plan).values(),
        *collect_by_source(plan_by_length).values(),
    ]:
        assert all(
            record["copies"] in (math.floor(record["rate"]), math.ceil(record["rate"]))
            for record in group
        )
        sampled_words = sum(record["copies"] * record["size"] for record in group)
        assert (
            abs(sampled_words - group[0]["target"])
            <= max(record["size"] for record in group) / 2 + 0.1
        )


def test_plan_is_deterministic_across_partitioning_and_join_strategies(
    spark, documents, weights, plan, without_broadcasts
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert rows(
            Corpus(documents.repartition(5)).plan_mix(weights).drop("key")
        ) == rows(plan.drop("key"))


def test_mix_matches_plan_for_edge_case_and_duplicate_rows(spark):
    input_rows = [
        (doc_id, text, None, "odd")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "word " * 200_000])
    ]
    input_rows += [(7, "said again", None, "hot")] * 30 + [
        (None, "no id", None, "hot"),
        (None, "no id", None, None),
    ]
    documents = documents_frame(spark, input_rows).withColumns(
        {name: lit("mine") for name in ("copies", "key", "size")}
    )
    plan = Corpus(documents).plan_mix(
        weights_frame(spark, {"odd": 10_000, "hot": 1, None: 1}), budget=2.0
    )
    plan_records, expected = records(plan), Counter()
    assert Counter(record["size"] for record in plan_records) == Counter(
        len(split_words(text)) for _, text, _, _ in input_rows
    )
    for record in plan_records:
        assert record["size"] > 0 or record["copies"] == 0
        expected[record["doc_id"], record["source"]] += record["copies"]
    assert (
        expected[7, "hot"] + expected[None, "hot"] == 20 and expected[None, None] == 3
    )

    mixed_df = apply_mix_plan(documents, plan)
    assert mixed_df.columns == documents.columns
    assert (
        Counter((record["doc_id"], record["source"]) for record in records(mixed_df))
        == +expected
    )


def test_oversized_budget_is_capped_at_max_epochs(documents, weights):
    plan = Corpus(documents).plan_mix(weights, budget=5.0, max_epochs=1)
    assert {
        record["copies"] for record in records(plan) if record["source"] != "unlisted"
    } == {1}


def test_empty_corpus_returns_empty_mix(spark, weights):
    empty_df = indexed_documents_frame(spark, [])
    assert apply_mix_plan(empty_df, Corpus(empty_df).plan_mix(weights)).count() == 0
