"""End-to-end tests on a synthetic corpus that exercises all five pipeline stages."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    documents_frame,
    replace_words,
    generate_text,
    records,
    split_words,
)
from tests.llm.test_sharding import assert_contiguous_slots
from tests.support import frame
from watchtally.sources.workspace import stage

DIGITS_TO_LETTERS = str.maketrans("0123456789", "aeioutnsrl")
UNDETERMINED_LANGUAGE_TEXTS = {
    100: None,
    101: "",
    102: "12 34",
    103: "日本語の文章はここにあります",
}
COPIES, LEAKS = {200, 201}, {300, 301}


def text(seed, n_words):
    return generate_text(seed, n_words).translate(DIGITS_TO_LETTERS)


def write_tables(spark, tables_dir, input_rows):
    colliding_columns = {
        name: lit("mine")
        for name in ("key", "score", "fingerprint", "copies", "record", "shard")
    }
    documents_frame(spark, input_rows).withColumns(colliding_columns).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    frame(spark, [(1, text("item", 30))], "item_id BIGINT, text STRING").write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return str(tables_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """The input records, followed by each stage's output. Each stage reads the previous materialized result."""
    input_rows = [
        (doc_id, text(doc_id, 100), "xx", ["web", "web", "books", None][doc_id % 4])
        for doc_id in range(80)
    ]
    input_rows += [
        (doc_id, value, None, "web")
        for doc_id, value in UNDETERMINED_LANGUAGE_TEXTS.items()
    ]
    input_rows += [
        (None, text("no id", 100), None, "web"),
        input_rows[5],
        (80, text("long", 1_500), "xx", "web"),
    ]
    input_rows += [
        (200, text(1, 100).upper(), "xx", "web"),
        (201, replace_words(text("long", 1_500), 0), "xx", "books"),
    ]
    input_rows += [
        (300, f"{text(300, 50)}\n{text('item', 30)}", "xx", "web"),
        (301, text("item", 30).title(), "xx", None),
    ]
    tables_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), input_rows)
    tables = [spark.read.parquet(f"{tables_dir}/documents.parquet")]
    for name, step in corpus_pipeline.STAGES:
        tables.append(stage(step(spark, tables[-1], tables_dir), name))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    return [records(table) for table in tables]


def ids(table):
    return Counter(record["doc_id"] for record in table)


def test_each_filter_stage_drops_only_expected_rows(outputs):
    for before, after, dropped in zip(
        outputs, outputs[1:], [UNDETERMINED_LANGUAGE_TEXTS.keys(), {5, *COPIES}, LEAKS]
    ):
        assert ids(before) - ids(after) == Counter(dropped)
        assert all(record in before for record in after)


def test_mix_word_counts_match_source_weights(outputs):
    total_words = sum(len(split_words(record["text"])) for record in outputs[3])
    sampled_words = Counter()
    for record in outputs[4]:
        sampled_words[record["source"]] += len(split_words(record["text"]))
    assert sampled_words == pytest.approx(
        {"books": total_words * 5 / 8, "web": total_words / 4, None: total_words / 8},
        abs=60,
    )
    assert max(ids(outputs[4]).values()) == 3


def test_sharding_assigns_slot_to_every_row(outputs):
    assert ids(outputs[5]) == ids(outputs[4])
    assert_contiguous_slots(outputs[5])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0


def test_cli_writes_sharded_mix(spark, tmp_path):
    input_rows = [(doc_id, text(doc_id, 60), "xx", "web") for doc_id in range(30)]
    corpus_pipeline.main(
        [write_tables(spark, tmp_path, input_rows), str(tmp_path / "mix")]
    )
    output_records = records(spark.read.parquet(str(tmp_path / "mix")))
    assert ids(output_records) == Counter(range(30))
    assert_contiguous_slots(output_records)
