from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_frame,
    indexed_documents_frame,
    generate_text,
    records,
)
from watchtally.llm.documents import get_tokenizer_path
from watchtally.llm.kernels.feistel import FeistelPermutation
from watchtally.llm.kernels.vocabularies import load_vocabulary
from watchtally.llm.training_order import (
    iterate_batches,
    iterate_sequences,
    read_document_index,
    read_sequences,
    write_training_shards,
)

INPUT_RECORDS = [
    *enumerate([*EDGE_CASE_TEXTS, "a <|endoftext|> b", generate_text(1, 200_000)]),
    (3, "one"),
    (None, "no id"),
]


def write(documents_df, folder, key="first"):
    return write_training_shards(
        documents_df,
        str(folder),
        get_tokenizer_path("byte_bpe_50k.tiktoken"),
        key,
        128,
        300,
    )


def read_shard_bytes(folder):
    return [file.read_bytes() for file in sorted(Path(folder).glob("shard-*.bin"))]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shards") / "with space"
    documents_df = documents_frame(spark, INPUT_RECORDS).withColumns(
        {"tokens": lit(1), "offset": lit(2), "task": lit(3)}
    )
    return str(folder), write(documents_df, folder)


@settings(max_examples=100, deadline=None)
@given(st.integers(0, 3_000), st.text(max_size=5))
def test_permutation_is_bijective_and_round_trips(size, key):
    permutation = FeistelPermutation(size, key)
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert np.array_equal(np.sort(slots), indices) and np.array_equal(
        permutation.backward(slots), indices
    )


def test_permutation_is_uniform_uncorrelated_and_key_dependent():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(10**13, key).forward(indices) for key in "ab"
    )
    assert (
        slots_a.max() < 10**13
        and np.histogram(slots_a, 10, (0, 10**13))[0].min() > 1_800
    )
    assert all(
        abs(np.corrcoef(slots_a, other)[0, 1]) < 0.03
        for other in (indices, slots_b, np.roll(slots_a, 1))
    )


def test_documents_round_trip_through_shards(spark, written):
    folder, layout = written
    sequences = sorted(
        records(read_sequences(spark, folder)), key=lambda record: record["sequence"]
    )
    token_ids = np.frombuffer(
        b"".join(record["tokens"] for record in sequences), layout.dtype
    ).tolist()
    assert sum(record["n_tokens"] for record in sequences) == layout.n_tokens
    assert set(token_ids[layout.n_tokens :]) == {layout.end_id}

    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    index = sorted(
        records(read_document_index(spark, folder)), key=lambda record: record["offset"]
    )
    actual = [
        (
            entry["doc_id"],
            token_ids[entry["offset"] : entry["offset"] + entry["n_tokens"]],
        )
        for entry in index
    ]
    assert actual == [
        (doc_id, [*tokenizer.encode(text or "").ids, layout.end_id])
        for doc_id, text in INPUT_RECORDS
    ]


def test_supports_random_access_and_resuming_from_any_slot(spark, written):
    folder, layout = written
    shard_contents = read_shard_bytes(folder)
    assert len(shard_contents) == layout.n_shards > 8 and {
        len(content) for content in shard_contents[:-1]
    } == {300 * 128 * 2}
    sequences = sorted(
        records(read_sequences(spark, folder)), key=lambda record: record["slot"]
    )
    assert [record["slot"] for record in sequences] == list(range(layout.n_sequences))
    assert all(
        shard_contents[record["shard"]].startswith(
            record["tokens"], record["byte_offset"]
        )
        for record in sequences
    )
    for slot in (0, 299, 300, 1_234, layout.n_sequences):
        resumed = [sequence.tobytes() for sequence in iterate_sequences(folder, slot)]
        assert resumed == [record["tokens"] for record in sequences[slot:]]


@pytest.mark.parametrize(
    ("batch_size", "n_ranks", "from_slot"), [(7, 3, 0), (400, 8, 299), (1, 1, 1_234)]
)
def test_remaining_sequences_are_split_across_ranks_in_order(
    written, batch_size, n_ranks, from_slot
):
    folder, _ = written
    batches_by_rank = [
        iterate_batches(folder, batch_size, rank, n_ranks, from_slot)
        for rank in range(n_ranks)
    ]
    steps = list(zip(*batches_by_rank, strict=True))
    assert all(
        batch.shape == (batch_size, 128) for step in steps[:-1] for batch in step
    )
    actual = np.concatenate([batch for step in steps for batch in step])
    assert np.array_equal(actual, list(iterate_sequences(folder, from_slot)))


def test_shards_depend_on_shuffle_key_but_not_partitioning(spark, tmp_path):
    for name, n_partitions, key in (
        ("a", 1, "first"),
        ("b", 5, "first"),
        ("c", 1, "second"),
    ):
        documents_df = spark.range(0, 900, 1, n_partitions).selectExpr(
            "id AS doc_id", "md5(string(id)) AS text"
        )
        write(documents_df, tmp_path / name, key)
    assert (
        read_shard_bytes(tmp_path / "a")
        == read_shard_bytes(tmp_path / "b")
        != read_shard_bytes(tmp_path / "c")
    )


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(spark, folder):
    assert write(indexed_documents_frame(spark, []), folder).n_shards == 0
    assert (
        read_sequences(spark, folder).count() == 0
        and list(iterate_sequences(folder)) == []
    )
    with pytest.raises(FileExistsError):
        write(indexed_documents_frame(spark, ["text"]), folder)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"]
)
def test_special_token_text_is_not_encoded_as_end_id(name):
    vocabulary = cloudpickle.loads(
        cloudpickle.dumps(load_vocabulary(get_tokenizer_path(name)))
    )
    ids = list(vocabulary.encode("é <|endoftext|> </s>"))
    assert (
        ids
        and vocabulary.end_id not in ids
        and max(*ids, vocabulary.end_id) < vocabulary.size
    )


def test_long_whitespace_run_is_encoded_losslessly():
    text = f"a{' ' * 1_100_000}b"
    ids = load_vocabulary(get_tokenizer_path("byte_bpe_50k.tiktoken")).encode(text)
    assert (
        Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).decode(
            ids.tolist()
        )
        == text
    )
