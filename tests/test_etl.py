"""Tests for the batch ETL job that builds the rankings and warehouse from raw files."""

import logging
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import raise_error

from tests import example
from tests.support import list_data_files, rows, write_lines
from watchtally import build_warehouse, read_warehouse, run_etl
from watchtally.jobs import etl


def rows_per_partition(spark, folder):
    return Counter(rows(read_warehouse(spark, folder).select("year", "country")))


def test_etl_produces_rankings_stage_counts_and_warehouse(
    spark, example_logs, example_catalog, folder, caplog
):
    with caplog.at_level(logging.INFO, logger="watchtally"):
        result = run_etl(spark, example_logs, example_catalog, folder)
    for raw_file in (example_logs, example_catalog):
        Path(raw_file).write_text("The result must not read this again.")

    assert rows(result.top_genres) == example.TOP_GENRES
    assert rows(result.top_binge_watchers) == example.TOP_BINGE_WATCHERS
    assert result.stage_counts == example.STAGE_COUNTS
    assert "'enriched': 13" in caplog.text
    assert rows_per_partition(spark, folder) == example.ROWS_PER_PARTITION
    assert rows(result.report().filter("place = 1")) == [
        ("top_binge_watchers", 1, "1", 2),
        ("top_genres", 1, "Drama", 145),
        ("warehouse", 1, "rows", 13),
    ]


def test_empty_logs_produce_empty_warehouse(spark, tmp_path, example_catalog, folder):
    result = run_etl(
        spark, write_lines(tmp_path / "empty.txt", []), example_catalog, folder
    )
    assert result.stage_counts == {
        "plays": 0,
        "catalog": 7,
        "enriched": 0,
        "genres": 0,
        "binge_users": 0,
    }
    assert rows(result.report()) == [("warehouse", 1, "rows", 0)]


def test_failed_run_leaves_warehouse_unchanged(
    spark, example_logs, example_catalog, folder, monkeypatch
):
    build_warehouse(spark, example_logs, example_catalog, folder)
    files_before = list_data_files(folder)

    with pytest.raises(AnalysisException):
        run_etl(spark, f"{example_logs}.missing", example_catalog, folder)
    monkeypatch.setattr(
        etl,
        "binge_counts",
        lambda plays, _: plays.filter(raise_error("broken stage").isNull()),
    )
    with pytest.raises(PySparkException, match="broken stage"):
        run_etl(spark, example_logs, example_catalog, folder)

    assert list_data_files(folder) == files_before


def test_rerun_removes_files_from_interrupted_write(
    spark, example_logs, example_catalog, folder
):
    for stale_dir in (
        "_temporary/0/task_1/year=2024/country=ES",
        "year=1999/country=FR",
    ):
        write_lines(
            Path(folder, stale_dir, "leftover.parquet"),
            ["half a file, made up for the test"],
        )
    build_warehouse(spark, example_logs, example_catalog, folder)
    assert not any("leftover" in name for name in list_data_files(folder))
    assert rows_per_partition(spark, folder) == example.ROWS_PER_PARTITION


@pytest.mark.parametrize("job", [run_etl, build_warehouse])
def test_rejects_output_directory_containing_an_input(
    spark, example_logs, example_catalog, job
):
    with pytest.raises(ValueError, match="would destroy"):
        job(
            spark, example_logs, example_catalog, f"file://{Path(example_logs).parent}/"
        )
    assert Path(example_logs).exists()
