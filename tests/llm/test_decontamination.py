import math
import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents_frame,
    replace_words,
    indexed_documents_frame,
    generate_text,
    records,
)
from tests.support import assert_same_rows, frame, get_query_plan, rows
from watchtally.llm import decontamination
from watchtally.llm.decontamination import (
    MatchRule,
    decontaminate,
    find_leaks,
    with_contamination,
)

pytestmark = pytest.mark.usefixtures("without_python_tasks")


def benchmark_frame(spark, items):
    return frame(spark, list(items), "item_id BIGINT, text STRING")


def shingles_of(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    ngrams = (words[i : i + 5] for i in range(len(words) - 4))
    return [
        reduce(
            lambda seed, word: xxhash.xxh64_intdigest(word.encode(), seed), ngram, 42
        )
        for ngram in ngrams
    ]


def brute_force_matches(texts, items, radius):
    """Compare every sliding window with every benchmark item and yield the best match per text and item."""
    bags = [Counter(shingles_of(item)) for item in items]
    doc_freqs = Counter(shingle for bag in bags for shingle in bag)
    idf = {
        shingle: math.ceil(math.log1p(len(bags) / n) / math.log1p(len(bags)) * 1000)
        for shingle, n in doc_freqs.items()
    }

    def sum_weights(bag):
        return sum(idf.get(shingle, 1000) * count for shingle, count in bag.items())

    def compute_simhash(bag):
        signs = np.array(
            [[(shingle >> bit & 1) * 2 - 1 for bit in range(64)] for shingle in bag]
        )
        return (
            np.array([idf.get(shingle, 0) * count for shingle, count in bag.items()])
            @ signs
            > 0
        )

    for doc_id, shingles in enumerate(map(shingles_of, texts)):
        for item_id, bag in enumerate(bags):
            starts = range(max(len(shingles) - bag.total(), 0) + 1)
            windows = [
                Counter(shingles[start : start + bag.total()]) for start in starts
            ]
            scored = [
                (sum_weights(window & bag) / sum_weights(window | bag), -start)
                for start, window in enumerate(windows)
            ]
            matches = [
                entry
                for entry in scored
                if entry[0] >= 0.8
                and (compute_simhash(windows[-entry[1]]) != compute_simhash(bag)).sum()
                <= radius
            ]
            if matches:
                yield doc_id, item_id, max(matches)[0], -max(matches)[1]


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(radius=5, blocks=3)])
def test_indexed_search_matches_brute_force(spark, rule, without_broadcasts):
    rng = random.Random(2)
    items = [
        generate_text(seed, n_words)
        for seed, n_words in enumerate([5, 14, 14, 30, 60, 90])
    ]
    items += [
        f"{generate_text('template', 12)} {generate_text(seed, 20)}"
        for seed in (20, 21, 22)
    ] + ["tick tock " * 10]
    texts = []
    for seed, item in enumerate(items * 5):
        n_words = len(item.split())
        variant = replace_words(
            item, *rng.sample([0, 1, n_words // 2, n_words - 1], rng.randrange(3))
        )
        prefix, suffix = (
            generate_text(seed_offset + seed, rng.choice([0, 15]))
            for seed_offset in (100, 200)
        )
        texts.append(f"{prefix} {variant} {suffix}")
    texts += [
        " ".join(items[5].split()[:80]),
        f"{items[1]} {items[3]} {items[1]}",
        "tick tock " * 30,
    ]
    leaks_df = find_leaks(
        indexed_documents_frame(spark, texts),
        benchmark_frame(spark, enumerate(items)),
        rule,
    )
    expected = list(brute_force_matches(texts, items, rule.radius))
    assert_same_rows(
        rows(leaks_df.select("doc_id", "item_id", "similarity", "first_word")), expected
    )
    assert sum(similarity < 1 for _, _, similarity, _ in expected) > 5


def test_flags_only_contaminated_texts_regardless_of_match_position(spark):
    item = generate_text("item", 40)
    template = generate_text("template", 15)
    items = [
        (7, item),
        (3, item.upper()),
        (None, generate_text("no id", 20)),
        (4, None),
        (5, ""),
        (6, "Two words"),
    ]
    items += [(10 + seed, f"{template} {generate_text(seed, 10)}") for seed in range(3)]
    leaks = [f"{generate_text(50, 200_000)} {item}", item.replace(" ", ",\n").title()]
    leaks.append(f"{generate_text('no id', 20)} {replace_words(item, 0)}")
    clean = [
        *EDGE_CASE_TEXTS,
        generate_text("item", 20),
        f"{template} {generate_text(99, 10)}",
        " ".join(reversed(item.split())),
    ]
    records_by_id = collect_by_id(
        with_contamination(
            indexed_documents_frame(spark, leaks + clean), benchmark_frame(spark, items)
        )
    )
    columns = ("contaminated", "n_items", "item_id", "similarity")
    actual = [
        tuple(records_by_id[doc_id][name] for name in columns)
        for doc_id in sorted(records_by_id)
    ]
    assert actual == [(True, 1, 3, 1.0)] * 2 + [(True, 2, None, 1.0)] + [
        (False, 0, None, None)
    ] * len(clean)


def test_large_benchmark_filters_shingles_before_shuffle(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    texts = [generate_text(seed, 30) for seed in range(40)]
    leaks_df = find_leaks(
        indexed_documents_frame(spark, texts),
        benchmark_frame(spark, enumerate(texts[:20])),
    )
    assert re.search(
        r"Exchange hashpartitioning\(shingle.*\n.*BroadcastHashJoin .*LeftSemi",
        get_query_plan(leaks_df),
    )
    assert rows(leaks_df.select("doc_id", "item_id", "similarity")) == [
        (i, i, 1.0) for i in range(20)
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    item = generate_text(1, 20)
    clean = generate_text(2, 20)
    benchmark = benchmark_frame(spark, [(1, item)] * 2).withColumn("words", lit(0))
    documents = documents_frame(
        spark,
        [(1, item), (1, item), (1, clean), (None, item), (None, clean), (None, clean)],
    )
    documents = documents.withColumns(
        {name: lit("mine") for name in ("key", "item_id", "contaminated", "words")}
    )
    expected = [record for record in records(documents) if record["text"] == clean]
    assert sorted(records(decontaminate(documents, benchmark)), key=str) == sorted(
        expected, key=str
    )
    flagged_df = with_contamination(documents, benchmark).select(
        "text", "key", "contaminated", "item_id"
    )
    assert Counter(rows(flagged_df)) == {
        (item, "mine", True, 1): 3,
        (clean, "mine", False, None): 3,
    }


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        decontaminate(
            indexed_documents_frame(spark, [generate_text(1, 20)]),
            benchmark_frame(spark, []),
        ).count()
        == 1
    )
    assert (
        with_contamination(
            indexed_documents_frame(spark, []),
            benchmark_frame(spark, [(1, generate_text(1, 20))]),
        ).count()
        == 0
    )
