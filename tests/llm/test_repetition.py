from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents_frame,
    indexed_documents_frame,
    generate_text,
    records,
    split_words,
)
from tests.support import get_query_plan
from watchtally.llm.kernels.repetition import measure_repetition
from watchtally.llm.repetition import RepetitionThresholds, with_repetition_metrics

TOP, COVERING = (2, 3, 4), range(5, 11)
REPETITIVE_TEXTS = st.lists(
    st.sampled_from(["a ", "é ", "a\n", "#", "\t"]), max_size=60
).map("".join)


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    word_chars = sum(map(len, words))

    def find_duplicate_ngram_positions(n, n_skipped=0):
        starts_by_ngram = defaultdict(list)
        for start in range(len(words) - n + 1):
            starts_by_ngram[tuple(words[start : start + n])].append(start)
        duplicate_starts = [
            starts[n_skipped:] for starts in starts_by_ngram.values() if len(starts) > 1
        ]
        return [
            {start + offset for start in starts for offset in range(n)}
            for starts in duplicate_starts
        ]

    def get_char_share(positions):
        return sum(len(words[i]) for i in positions) / max(word_chars, 1)

    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(set().union(*find_duplicate_ngram_positions(3))),
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_char_share": sum(map(len, split_words(" ".join(duplicate_lines))))
        / max(word_chars, 1),
        **{
            f"top_{n}gram_share": max(
                map(get_char_share, find_duplicate_ngram_positions(n)), default=0.0
            )
            for n in TOP
        },
        **{
            f"dup_{n}gram_share": get_char_share(
                set().union(*find_duplicate_ngram_positions(n, n_skipped=1))
            )
            for n in COVERING
        },
    }


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | REPETITIVE_TEXTS, min_size=1))
def test_rolling_hash_metrics_match_brute_force(texts):
    metrics = measure_repetition(TOP, COVERING, pa.array(texts, pa.string()))
    assert metrics.to_pylist() == [brute_force_metrics(text) for text in texts]


def test_edge_case_and_long_texts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 250_000)} {generate_text(1, 20)}",
        "la " * 5_000,
    ]
    metrics = collect_by_id(
        with_repetition_metrics(indexed_documents_frame(spark, texts))
    )
    for doc_id, text in enumerate(texts):
        assert brute_force_metrics(text).items() <= metrics[doc_id].items()


def test_rejects_threshold_violations_and_keeps_clean_text(spark):
    expected = {
        generate_text(1, 50): (False, True),
        generate_text(1, 49): (True, False),
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}": (
            False,
            False,
        ),
        f"{generate_text(1, 26)} {generate_text(2, 50)} {generate_text(1, 26)}": (
            True,
            False,
        ),
        f"{generate_text(1, 10)} {generate_text(2, 400)} {generate_text(1, 10)}": (
            False,
            True,
        ),
        "\n".join(f"{generate_text(seed, 30)}\nmenu" for seed in range(5)): (
            False,
            False,
        ),
        " ".join(f"bargain prices {generate_text(seed, 3)}" for seed in range(20)): (
            False,
            False,
        ),
        None: (True, False),
    }
    results = records(with_repetition_metrics(indexed_documents_frame(spark, expected)))
    assert {
        record["text"]: (record["base_failed"], record["kept"]) for record in results
    } == expected


def test_preserves_rows_and_overwrites_colliding_columns(spark):
    documents_df = documents_frame(spark, [(None, "a b"), (1, "a b c"), (1, "a b c")])
    colliding_df = documents_df.withColumns(
        {name: lit("mine") for name in ("n_words", "kept", "extra")}
    )
    results = records(
        with_repetition_metrics(
            colliding_df,
            RepetitionThresholds(min_words=3, top_ngrams={}, dup_ngrams={2: 0.5}),
        )
    )
    actual = [
        (record["doc_id"], record["n_words"], record["kept"], record["extra"])
        for record in results
    ]
    assert actual == [
        (None, 2, False, "mine"),
        (1, 3, True, "mine"),
        (1, 3, True, "mine"),
    ]
    assert with_repetition_metrics(indexed_documents_frame(spark, [])).count() == 0


def test_filter_evaluates_udf_once_without_shuffle(spark):
    plan = get_query_plan(
        with_repetition_metrics(indexed_documents_frame(spark, ["a"])).filter("kept")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rejects_ngram_size_below_two(spark):
    with pytest.raises(ValueError):
        with_repetition_metrics(
            indexed_documents_frame(spark, []),
            RepetitionThresholds(top_ngrams={1: 0.5}),
        )
