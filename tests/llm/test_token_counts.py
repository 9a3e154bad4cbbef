from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import Metaspace

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_frame,
    indexed_documents_frame,
    generate_text,
)
from tests.support import rows
from watchtally.llm.documents import get_tokenizer_path
from watchtally.llm.kernels.pre_tokens import ByteLevelPreTokenizer, load_pre_tokenizer
from watchtally.llm.token_counts import count_tokens

FRAGMENTS = st.sampled_from(
    ["'", "s", "re", "l", "d", "S", "7", "!", " ", " ", "\n", " ", "\x1c", "é", "😀"]
)
SPECIAL_TOKENS = st.sampled_from(
    ["▁", "<s>", "<0x41>", "<|endoftext|>", "<|ENDOFTEXT|>", "<|STARTOFTEXT|>"]
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "piece_bpe_32k.model"])
def normalising(request):
    """Return a normalising tokenizer's path, its pre-tokenizer and a library-based token counter for whole texts."""
    path = get_tokenizer_path(request.param)
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return path, load_pre_tokenizer(path), lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return (
        path,
        load_pre_tokenizer(path),
        lambda text: len(tokenizer.encode(text, add_special_tokens=False)),
    )


def counted(tokenizer, doc_id, text):
    return (
        doc_id,
        len((text or "").encode()),
        len(tokenizer.encode(text or "", add_special_tokens=False)),
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS, max_size=25).map("".join) | st.text(max_size=10),
        min_size=1,
        max_size=8,
    )
)
def test_pre_tokens_match_library(tokenizer, texts):
    pre_tokens, row_indices, _ = ByteLevelPreTokenizer(tokenizer).split(pa.array(texts))
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    expected = [
        (row, text[begin:end].encode())
        for row, text in enumerate(texts)
        for _, (begin, end) in pre_tokenize(text)
    ]
    assert list(zip(row_indices.tolist(), pre_tokens.to_pylist())) == expected


@pytest.mark.parametrize("n_common", [0, 20, 1 << 18])
def test_counts_match_library_regardless_of_join_split(
    spark, path, tokenizer, n_common, without_broadcasts
):
    special_texts = [
        "<|endoftext|>",
        "a  <|endoftext|><|endoftext|>'s b<|endoftext",
        "it's 'd we'll''re",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *special_texts,
        generate_text(1, 400_000),
        "x" * 5_000,
        *["the same hot text"] * 30,
    ]
    expected = [counted(tokenizer, doc_id, text) for doc_id, text in enumerate(texts)]
    assert (
        rows(
            count_tokens(
                indexed_documents_frame(spark, texts).repartition(3), path, n_common
            )
        )
        == expected
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(
    spark, path, tokenizer
):
    input_rows = [
        (1, "said twice"),
        (1, "said twice"),
        (1, "another text"),
        (None, "without any id"),
        (None, None),
    ]
    documents_df = documents_frame(spark, input_rows).withColumns(
        {"n_tokens": lit(-1), "key": lit(-1)}
    )
    assert Counter(rows(count_tokens(documents_df, path, 2))) == Counter(
        {counted(tokenizer, *row) for row in input_rows}
    )


def test_empty_input_returns_no_rows(spark, path):
    assert count_tokens(indexed_documents_frame(spark, []), path).count() == 0


@settings(max_examples=500, deadline=None)
@given(
    st.lists(FRAGMENTS | SPECIAL_TOKENS | st.text(max_size=3), max_size=25).map("".join)
)
def test_normalised_pre_token_piece_counts_sum_to_full_text_count(normalising, text):
    _, pre_tokenizer, count_with_library = normalising
    pre_tokens, _, n_added = pre_tokenizer.split(pa.array([text]))
    assert sum(pre_tokenizer.count_pieces(pre_tokens).to_pylist()) + n_added[
        0
    ] == count_with_library(text)


def test_counts_match_library_for_normalising_tokenizers(spark, normalising):
    path, _, count_with_library = normalising
    texts = [
        *EDGE_CASE_TEXTS,
        "A <|endoftext|> <|STARTOFTEXT|> <s>  ▁b ",
        generate_text(1, 100_000),
        *["the same hot text"] * 30,
    ]
    expected = [
        (doc_id, len((text or "").encode()), count_with_library(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        rows(
            count_tokens(indexed_documents_frame(spark, texts).repartition(3), path, 20)
        )
        == expected
    )
    assert rows(count_tokens(indexed_documents_frame(spark, [None, ""]), path)) == [
        (0, 0, 0),
        (1, 0, 0),
    ]


@pytest.mark.parametrize(
    "alter",
    [
        lambda tokenizer: setattr(tokenizer, "pre_tokenizer", None),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", Metaspace(prepend_scheme="first")
        ),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("<mask>", lstrip=True)]),
    ],
)
def test_rejects_tokenizer_without_independent_pre_tokens(path, tmp_path, alter):
    tokenizer = Tokenizer.from_file(path)
    altered_path = str(tmp_path / "altered.json")
    alter(tokenizer)
    tokenizer.save(altered_path)
    with pytest.raises(ValueError, match="pre-tokens"):
        load_pre_tokenizer(altered_path)
