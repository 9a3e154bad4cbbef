import re
import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_frame,
    indexed_documents_frame,
    records,
)
from watchtally.llm.kernels.hypervectors import bundle, letter_vector
from watchtally.llm.language import (
    filter_by_language,
    train_language_model,
    with_language,
)

TRAINING_RECORDS = [
    (
        1,
        "the weather there is rather nice and the other things are fine with them",
        "en",
    ),
    (2, "das wetter ist nicht schlecht und die anderen sachen sind auch schön", "de"),
    (None, "погода там хорошая и все остальные дела тоже в порядке", "ru"),
    (4, "unlabelled zzz qqq", None),
    (5, None, "xx"),
    (6, "1234", "xx"),
]


def brute_force_text_vector(text, dimensions):
    letters = "".join(
        char if unicodedata.category(char)[0] in "LM" else " "
        for char in f" {text.lower()} "
    )
    vectors = [
        1 - 2 * np.unpackbits(letter_vector(char, dimensions)).astype(int)
        for char in re.sub(" +", " ", letters)
    ]
    trigram_vectors = (
        np.roll(a, 16) * np.roll(b, 8) * c
        for a, b, c in zip(vectors, vectors[1:], vectors[2:])
    )
    return sum(trigram_vectors, np.zeros(dimensions, int))


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents_frame(spark, TRAINING_RECORDS + TRAINING_RECORDS[:1]).repartition(3)
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.text(max_size=20) | st.text("ab İ.", max_size=20), min_size=1, max_size=40
    )
)
def test_bundle_matches_brute_force_trigram_sum(texts):
    profiles = bundle(texts, np.arange(len(texts)), len(texts), 64)
    assert np.array_equal(
        profiles, [brute_force_text_vector(text, 64) for text in texts]
    )


def test_prototype_is_normalized_bundle_of_labelled_texts(model):
    assert model.languages == ("de", "en", "ru")
    expected = brute_force_text_vector(TRAINING_RECORDS[0][1], 2048)
    assert model.prototypes[1] == pytest.approx(expected / np.linalg.norm(expected))


def test_prediction_uses_full_text_and_ignores_other_columns(spark, model):
    mostly_german = (
        "the other weather " * 2_000 + "nicht schlecht und auch schön " * 60_000
    )
    input_rows = [
        (1, "THE OTHER ONE", "de"),
        (1, "THE OTHER ONE", "ru"),
        (None, "хорошая погода"),
        (2, mostly_german),
    ]
    documents = documents_frame(spark, input_rows).withColumns(
        {"score": lit("mine"), "lang_pred": lit(7)}
    )
    predictions = records(with_language(documents, model))
    assert [record["lang_pred"] for record in predictions] == ["en", "en", "ru", "de"]
    assert predictions[0]["score"] == predictions[1]["score"] and all(
        0.3 < record["score"] <= 1 for record in predictions
    )


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    for record in records(
        with_language(
            indexed_documents_frame(spark, [*EDGE_CASE_TEXTS, "́", "x", "Ⅷ ½"]), model
        )
    ):
        has_letter = any(map(str.isalpha, record["text"] or ""))
        assert record["lang_pred"] in (model.languages if has_letter else ["und"])
        assert 0 <= record["score"] <= has_letter


def test_breaks_language_ties_alphabetically(spark):
    documents = documents_frame(spark, [(1, "same words", "b"), (2, "same words", "a")])
    predictions = records(with_language(documents, train_language_model(documents)))
    assert {(record["lang_pred"], record["score"]) for record in predictions} == {
        ("a", 1.0)
    }


def test_filter_drops_unknown_scripts_and_preserves_columns(spark, model):
    documents = indexed_documents_frame(
        spark,
        [
            "the other thing",
            "nicht schlecht",
            "日本語の文章はここにあります",
            "42",
            None,
        ],
    )
    documents = documents.withColumns({"score": lit("mine"), "record": lit("mine")})
    assert records(filter_by_language(documents, model)) == records(documents)[:2]
    assert (
        records(filter_by_language(documents, model, ["de"])) == records(documents)[1:2]
    )


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    empty_model = train_language_model(indexed_documents_frame(spark, []))
    assert [
        record["lang_pred"]
        for record in records(
            with_language(indexed_documents_frame(spark, ["text"]), empty_model)
        )
    ] == ["und"]
    assert (
        filter_by_language(indexed_documents_frame(spark, []), empty_model).count() == 0
    )
