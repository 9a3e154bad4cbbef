import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents_frame,
    replace_words,
    indexed_documents_frame,
    generate_text,
    records,
    split_words,
)
from tests.support import get_query_plan
from tests.support import settings as session_settings
from watchtally.llm.kernels.fm_index import SEPARATOR, FMIndex
from watchtally.llm.kernels.passages import Windows
from watchtally.llm.repeated_passages import remove_repeated_passages


def brute_force_remaining_words(texts, length):
    """Return the words of each text that remain after removing all repeated windows of ``length`` words."""
    doc_words = [split_words(text) for text in texts]
    windows = [
        [
            " ".join(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        for words in doc_words
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    repeated_starts = [
        [start for start, window in enumerate(doc_windows) if counts[window] > 1]
        for doc_windows in windows
    ]
    removed_positions = [
        {start + offset for start in starts for offset in range(length)}
        for starts in repeated_starts
    ]
    return [
        [word for i, word in enumerate(words) if i not in removed]
        for words, removed in zip(doc_words, removed_positions)
    ]


def assert_matches_brute_force(spark, texts, length, **options):
    actual = collect_by_id(
        remove_repeated_passages(
            indexed_documents_frame(spark, texts), length, **options
        )
    )
    for doc_id, expected_words in enumerate(brute_force_remaining_words(texts, length)):
        n_words = len(split_words(texts[doc_id]))
        record = actual[doc_id]
        assert split_words(record["text"]) == expected_words
        assert (record["n_words"], record["n_removed"]) == (
            n_words,
            n_words - len(expected_words),
        )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=50), min_size=1, max_size=6),
    st.integers(1, 3),
)
def test_matching_statistics_agree_with_brute_force(texts, min_count):
    joined = "".join(f"{text}|" for text in texts)
    stream = np.array(
        [SEPARATOR if letter == "|" else ord(letter) - 96 for letter in joined]
    )

    def is_matched(pattern):
        return (
            "|" not in pattern
            and sum(joined.startswith(pattern, start) for start in range(len(joined)))
            >= min_count
        )

    ends = np.arange(len(stream))
    expected = [
        max(
            (n for n in range(1, end + 1) if is_matched(joined[end - n : end])),
            default=0,
        )
        for end in ends
    ]
    assert (
        FMIndex(stream)
        .matching_statistics(stream, ends, np.full(len(ends), min_count), 50)
        .tolist()
        == expected
    )


def test_fm_index_transform_uses_under_two_bytes_per_symbol():
    symbols = np.append(np.random.default_rng(1).integers(1, 1_000, 50_000), SEPARATOR)
    assert FMIndex(symbols).transform.nbytes < 2 * len(symbols)


def test_removes_only_repeated_passages_of_at_least_window_length(spark):
    short_passage = generate_text("short", 34)
    long_passage = generate_text("long", 35)
    repeated_passage = generate_text("twice", 40)
    texts = [
        f"a {short_passage} b",
        f"c {short_passage} d",
        f"Kept\nline. {long_passage}\n\nAlso\tkept.",
        long_passage.replace(" ", " \n"),
        long_passage.upper(),
        f"{repeated_passage} between {repeated_passage}",
        "echo " * 35,
        "hum " * 36,
    ]
    actual = collect_by_id(
        remove_repeated_passages(indexed_documents_frame(spark, texts))
    )
    expected = [
        *texts[:2],
        "Kept\nline. Also\tkept.",
        "",
        texts[4],
        "between ",
        texts[6],
        "",
    ]
    assert [actual[doc_id]["text"] for doc_id in range(len(texts))] == expected
    assert actual[5]["spans"] == [{"begin": 0, "end": 40}, {"begin": 41, "end": 81}]


def test_duplicates_boilerplate_and_long_texts_match_brute_force(
    spark, without_broadcasts
):
    rng = random.Random(3)
    original = generate_text("original", 300)
    texts = [
        replace_words(original, *rng.sample(range(300), 12), mark=f"x{copy}-")
        for copy in range(30)
    ]
    texts += [
        f"{generate_text(seed, 40, 3)} {generate_text('phrase', 28)} {generate_text(-seed - 99, 40, 3)}"
        for seed in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *[generate_text("hot", 60)] * 100,
        "a b c " * 200,
        f"{generate_text('long', 200_000)} {generate_text('hot', 50)}",
    ]
    assert_matches_brute_force(spark, texts, 35, shard_words=20_000, crowd_size=10)


@pytest.mark.parametrize("length", [1, 9])
def test_short_windows_with_small_vocabulary_match_brute_force(spark, length):
    texts = [
        generate_text(seed, seed % 40, 3 if length > 1 else 2_000)
        for seed in range(150)
    ]
    assert_matches_brute_force(spark, texts, length, shard_words=500)


def test_detects_and_redistributes_skewed_anchors():
    texts = [
        f"{generate_text(seed, 30)} {generate_text('phrase', 30)} {generate_text(-seed - 999, 30)}"
        for seed in range(300)
    ]
    batch = pa.record_batch({"key": range(300), "text": texts})
    windows = Windows(35)
    shared_anchors = next(windows.shared_anchors([batch])).to_pylist()
    assert max(row["passages"] for row in shared_anchors) > 200
    skewed_anchors = np.sort(
        [row["anchor"] for row in shared_anchors if row["passages"] > 10]
    )
    assert (
        max(
            Counter(
                next(windows.passages(skewed_anchors, [batch]))["anchor"].to_pylist()
            ).values()
        )
        <= 10
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    documents_df = documents_frame(
        spark, [(1, a), (1, a), (1, b), (None, c), (None, None)]
    )
    actual = records(
        remove_repeated_passages(
            documents_df.withColumns({"key": lit(1), "spans": lit(2)})
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        [(1, ""), (1, b), (None, c), (None, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(indexed_documents_frame(spark, [])).count() == 0


def test_texts_are_shuffled_once(spark, sample_dir, without_broadcasts):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_query_plan(
            remove_repeated_passages(
                spark.read.parquet(f"{sample_dir}/documents.parquet")
            )
        )
    assert plan.count("ReusedExchange") == 1 and "hashpartitioning(cast(" not in plan
