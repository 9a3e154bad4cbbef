"""Test that writes are idempotent when tasks fail after writing their files and are retried."""

from pathlib import Path

from pyspark import TaskContext

from tests.llm.corpus import indexed_documents_frame, generate_text
from tests.llm.test_training_order import write
from tests.llm.test_web_archives import captures_frame
from watchtally.llm import training_order, web_archives


def fail_first_attempt(writer):
    """Wrap ``writer`` so that each task's first attempt fails right after committing a file."""

    def failing_writer(*args):
        for batch in writer(*args):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost, as made up for the test")
            yield batch

    return failing_writer


def read_file_contents(folder, pattern):
    return {file.name: file.read_bytes() for file in Path(folder).glob(pattern)}


def test_token_shards_are_identical_after_retries(spark, tmp_path, monkeypatch):
    documents_df = indexed_documents_frame(
        spark, [generate_text(seed, 4_000) for seed in range(40)]
    )
    write(documents_df, tmp_path / "calm")
    monkeypatch.setattr(
        training_order, "write_shards", fail_first_attempt(training_order.write_shards)
    )
    layout = write(documents_df, tmp_path / "stormy")
    assert (
        read_file_contents(tmp_path / "stormy", "shard-*")
        == read_file_contents(tmp_path / "calm", "shard-*")
        and layout.n_shards > 8
    )


def test_archives_are_identical_after_retries(spark, tmp_path, monkeypatch):
    captures_df = captures_frame(
        spark,
        [
            (page_id, f"http://{page_id}.example/", generate_text(page_id % 20, 50))
            for page_id in range(60)
        ],
    )
    web_archives.write_deduplicated(
        captures_df, str(tmp_path / "calm"), archive_bytes=2_000
    )
    monkeypatch.setattr(
        web_archives, "write_archives", fail_first_attempt(web_archives.write_archives)
    )
    assert (
        web_archives.write_deduplicated(
            captures_df, str(tmp_path / "stormy"), archive_bytes=2_000
        )
        == 60
    )
    assert read_file_contents(tmp_path / "stormy", "pages-*") == read_file_contents(
        tmp_path / "calm", "pages-*"
    )
