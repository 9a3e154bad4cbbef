"""Test the CLI using the shared test SparkSession."""

from contextlib import nullcontext
from pathlib import Path

import pytest

from tests import example
from tests.support import assert_matches_sql, rows, write_lines
from watchtally import cli, read_warehouse, write_warehouse
from watchtally.jobs.archive import PlayArchive
from watchtally.jobs.deliveries import DailyGenreTotals, read_loads
from watchtally.jobs.quarantine import read_quarantine
from watchtally.plans import core_sql, maintenance_sql, quality_sql
from watchtally.plans.inputs import Inputs
from watchtally.plans.registry import REPORTS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda _: nullcontext(spark))


def test_etl_prints_both_rankings(spark, example_logs, example_catalog, folder, capsys):
    assert cli.main(["etl", example_logs, example_catalog, folder, "--top", "2"]) == 0
    stdout = capsys.readouterr().out
    assert "Action" in stdout and "Sci-Fi" not in stdout and "binge_count" in stdout
    assert read_warehouse(spark, folder).count() == example.STAGE_COUNTS["enriched"]


def test_etl_requires_three_paths(example_logs, example_catalog, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["etl", example_logs, example_catalog])
    assert exc_info.value.code == 2
    assert "usage" in capsys.readouterr().err


def test_failed_job_logs_error_and_returns_exit_code_one(
    example_catalog, folder, caplog
):
    assert cli.main(["etl", f"{folder}-missing", example_catalog, folder]) == 1
    assert "PATH_NOT_FOUND" in caplog.text
    assert not Path(folder).exists()


def test_reports_are_listed_and_do_not_overwrite_existing_output(
    spark, awkward_dir, folder, capsys
):
    assert cli.main(["reports"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        REPORTS
    )
    assert [
        cli.main(["report", "top_genres", awkward_dir, "--output", folder])
        for _ in range(2)
    ] == [0, 1]
    assert_matches_sql(spark.read.parquet(folder), awkward_dir, core_sql.TOP_GENRES_SQL)


def test_warehouse_passes_audit_after_restatement_and_compaction(
    spark, awkward_dir, folder
):
    write_warehouse(Inputs(spark, awkward_dir).enriched, folder)
    assert cli.main(["audit", awkward_dir, folder, "--output", f"{folder}-before"]) == 0
    assert cli.main(["restate", awkward_dir, folder]) == 0
    assert cli.main(["compact", folder]) == 0
    assert cli.main(["audit", awkward_dir, folder, "--output", f"{folder}-after"]) == 0
    assert rows(spark.read.parquet(f"{folder}-before")) != []
    assert rows(spark.read.parquet(f"{folder}-after")) == []


def test_incremental_loads_select_delivery_by_month(spark, awkward_dir, folder):
    assert cli.main(["load", awkward_dir, "2026-01", folder]) == 0
    january_sql = f"SELECT * FROM ({maintenance_sql.WAREHOUSE_INCREMENTAL_LOAD_SQL}) WHERE load_month = '2026-01-01'"
    assert_matches_sql(read_loads(spark, folder), awkward_dir, january_sql)
    assert cli.main(["daily-genres", awkward_dir, "2026-01", f"{folder}-totals"]) == 0
    assert rows(DailyGenreTotals(spark, f"{folder}-totals").read()) != []


def test_archive_and_quarantine_commands_write_expected_rows(
    spark, awkward_dir, folder
):
    assert cli.main(["archive", awkward_dir, f"{folder}/history"]) == 0
    merge_sql = f"SELECT * EXCLUDE (outcome) FROM ({maintenance_sql.ARCHIVE_MERGE_SQL})"
    assert_matches_sql(
        PlayArchive(spark, f"{folder}/history").read(), awkward_dir, merge_sql
    )
    assert cli.main(["quarantine", awkward_dir, folder]) == 0
    assert_matches_sql(
        read_quarantine(spark, f"{folder}/rejected"),
        awkward_dir,
        quality_sql.LOG_QUARANTINE_SQL,
    )


def test_stream_processes_available_data_and_terminates(
    spark, tmp_path, example_catalog, folder
):
    write_lines(tmp_path / "inbox" / "logs.txt", example.LOG_LINES)
    assert (
        cli.main(["stream-warehouse", str(tmp_path / "inbox"), example_catalog, folder])
        == 0
    )
    assert (
        read_warehouse(spark, f"{folder}/warehouse").count()
        == example.STAGE_COUNTS["enriched"]
    )
