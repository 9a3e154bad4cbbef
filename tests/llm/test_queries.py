"""Check each query on the sample tables against a brute-force reference implementation."""

import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import test_near_duplicates, test_repetition, test_sharding
from tests.llm.corpus import collect_by_id, records, split_words
from tests.llm.test_web_archives import sha1_base32
from tests.support import to_sorted_records, rows
from watchtally.llm import queries
from watchtally.llm.documents import get_tokenizer_path


@pytest.fixture(scope="module")
def documents(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="module")
def n_tokens(documents):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    return [
        len(tokenizer.encode(document["text"], add_special_tokens=False))
        for document in documents
    ]


def test_training_sequences_include_all_tokens_and_eos_ids(spark, sample_dir, n_tokens):
    sequences = records(queries.training_sequences(spark, sample_dir))
    assert sum(sequence["n_tokens"] for sequence in sequences) == sum(n_tokens) + len(
        n_tokens
    )
    assert sorted(sequence["slot"] for sequence in sequences) == sorted(
        sequence["sequence"] for sequence in sequences
    )


def test_repetition_scores_keep_non_repetitive_texts(spark, sample_dir, documents):
    scores = collect_by_id(queries.repetition_scores(spark, sample_dir))
    for document in documents:
        score = scores[document["doc_id"]]
        assert (
            test_repetition.brute_force_metrics(document["text"]).items()
            <= score.items()
        )
        assert (
            score["kept"]
            or score["base_failed"]
            or score["n_repeat_words"]
            or score["n_dup_lines"]
        )


def test_shard_placement_depends_only_on_doc_id(spark, sample_dir, documents):
    assignments = collect_by_id(queries.shard_placement(spark, sample_dir))
    test_sharding.assert_contiguous_slots(assignments.values())
    for document in documents:
        text = document["text"].encode()
        record = assignments[document["doc_id"]]
        assert (record["size"], record["text_crc32"], record["law"]) == (
            len(text) + 16,
            zlib.crc32(text),
            "key",
        )
        shards = [
            test_sharding.brute_force_shard(
                document["doc_id"], dict.fromkeys(range(n), 1)
            )
            for n in (40, 41)
        ]
        assert [record["shard"], record["grown_shard"]] == shards


def test_archived_pages_round_trip_with_digests(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    latest_id_by_html = {page["html"]: page["page_id"] for page in pages}
    expected = []
    for page in pages:
        payload = page["html"].encode()
        canonical_id = latest_id_by_html[page["html"]]
        warc_fields = (
            ("response", None)
            if canonical_id == page["page_id"]
            else ("revisit", canonical_id)
        )
        expected.append(
            (page["page_id"], len(payload), sha1_base32(payload), *warc_fields)
        )
    assert rows(queries.archived_pages(spark, sample_dir)) == expected


def test_source_mix_matches_weights_assigned_in_name_order(
    spark, sample_dir, documents
):
    mix = collect_by_id(queries.source_mix(spark, sample_dir))
    sampled_words = Counter()
    sizes = {
        document["doc_id"]: len(split_words(document["text"])) for document in documents
    }
    sources = sorted({document["source"] for document in documents})
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {
        source: sum(sizes.values()) * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    for doc_id, size in sizes.items():
        record = mix[doc_id]
        assert record["size"] == size and record["taken"] in (
            0,
            size,
            2 * size,
            3 * size,
        )
        assert record["target"] == pytest.approx(targets[record["source"]])
        sampled_words[record["source"]] += record["taken"]
    assert sampled_words == pytest.approx(targets, abs=max(sizes.values()) / 2)


def test_passage_removal_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = to_sorted_records(
            connection.sql(queries.PASSAGE_REMOVAL_SQL).to_arrow_table()
        )
    assert rows(queries.passage_removal(spark, sample_dir)) == expected


def test_simhash_groups_match_brute_force(spark, sample_dir, documents):
    groups = test_near_duplicates.brute_force_groups(
        [document["text"] for document in documents]
    )
    ids = [document["doc_id"] for document in documents]
    expected = [
        (doc_id, f"{fp % 2**64:016x}", ids[root_index])
        for doc_id, (fp, root_index) in zip(ids, groups)
    ]
    assert rows(queries.simhash_groups(spark, sample_dir)) == expected


def test_language_predictions_are_accurate_on_held_out_documents(
    spark, sample_dir, documents
):
    predictions = collect_by_id(queries.language_predictions(spark, sample_dir))
    held_out = {
        doc["doc_id"]: doc["lang"]
        for doc in documents
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    }
    assert {
        doc_id for doc_id, record in predictions.items() if record["held_out"]
    } == held_out.keys()
    assert sum(
        predictions[doc_id]["lang_pred"] == lang for doc_id, lang in held_out.items()
    ) >= 0.97 * len(held_out)


def test_flags_only_documents_containing_benchmark_items(spark, sample_dir, documents):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    expected = [
        (document["doc_id"], any(item in document["text"] for item in items))
        for document in documents
    ]
    assert (
        rows(
            queries.benchmark_contamination(spark, sample_dir).select(
                "doc_id", "contaminated"
            )
        )
        == expected
    )


def test_token_counts_match_tokenizers_library(spark, sample_dir, documents, n_tokens):
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), n, n > 1024)
        for doc, n in zip(documents, n_tokens)
    ]
    assert rows(queries.document_token_counts(spark, sample_dir)) == expected
