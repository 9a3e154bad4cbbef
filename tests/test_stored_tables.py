"""Tests for the catalog store, play archive, daily totals and their underlying storage layer."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests import example
from tests.support import (
    catalog_frame,
    changes_frame,
    list_data_files,
    delivered_lines_frame,
    frame,
    play_line,
    plays_frame,
    rows,
)
from watchtally import parse_plays
from watchtally.jobs.archive import PlayArchive
from watchtally.jobs.catalog_store import CatalogStore
from watchtally.jobs.deliveries import DailyGenreTotals
from watchtally.jobs.quarantine import quarantine_logs, read_quarantine
from watchtally.schemas import RAW_CATALOG
from watchtally.sources.snapshots import MergeOnReadTable, SnapshotTable
from watchtally.sources.workspace import (
    CHECKPOINT_SETTING,
    release,
    restage,
    get_shared_folder,
    stage,
    stage_concurrently,
)

NOON = "2026-01-10 12:00:00"


def test_staged_tables_are_written_to_shared_folder(spark):
    staged_df = stage(spark.range(3), "numbers")
    assert rows(staged_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file for file in staged_df.inputFiles()
    )


def test_restage_deletes_old_files_and_release_rejects_unstaged_tables(spark, folder):
    staged_df = stage(spark.range(3), "numbers")
    files = [Path(file.removeprefix("file://")) for file in staged_df.inputFiles()]
    assert rows(restage(staged_df, staged_df.filter("id > 1"), "numbers")) == [(2,)]
    assert files and not any(file.exists() for file in files)
    spark.range(1).write.parquet(folder)
    with pytest.raises(KeyError):
        release(spark.read.parquet(folder))


def test_stage_concurrently_preserves_order_and_job_tag(spark):
    sc = spark.sparkContext
    sc.addJobTag("together")
    try:
        staged_dfs = stage_concurrently(many=spark.range(50_000), few=spark.range(2))
    finally:
        sc.removeJobTag("together")
    assert [df.count() for df in staged_dfs] == [50_000, 2]
    assert len(sc._jsc.sc().statusTracker().getJobIdsForTag("together")) == 2


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)


def test_failed_publish_preserves_current_snapshot(spark, folder):
    table = SnapshotTable(spark, folder, "id LONG")
    assert rows(table.read()) == []
    table.publish(spark.range(1))
    with pytest.raises(PySparkException):
        table.publish(spark.range(9).filter(raise_error("crash").isNull()))
    assert rows(table.read()) == [(0,)]

    table.publish(table.read().union(spark.range(5, 6)))
    assert (table.version(), rows(table.read())) == (1, [(0,), (5,)])
    with pytest.raises(ValueError, match="at version 1"):
        table.publish(spark.range(1), version=1)


def test_snapshot_retention_is_bounded_by_slot_count(spark, folder):
    table = SnapshotTable(spark, folder, "id LONG", slots=2)
    for version in (0, 2, 4, 10, 11):
        table.publish(table.read().union(spark.range(version, version + 1)), version)
    assert rows(table.read()) == [(0,), (2,), (4,), (10,), (11,)]
    assert table.read(10).count() == 4
    assert len(list(Path(folder).iterdir())) == 2


def test_merge_on_read_table_compacts_revisions_and_reuses_slots(spark, folder):
    table = MergeOnReadTable(
        spark, folder, "id LONG, value LONG", ("id",), fold_every=2
    )
    expected = {}
    for key, version in zip([1, 2, 3, 2, 4, 2, 3], [0, 1, 2, 3, 7, 8, 9]):
        table.revise(frame(spark, [(key, version)], "id LONG, value LONG"), version)
        expected[key] = version
        assert (table.version(), dict(rows(table.read()))) == (version, expected)
    assert rows(table.read(only=spark.range(2))) == [(1, 0)]
    assert len(list(Path(folder).glob("*/slot-*"))) == 6


def test_late_and_duplicate_changes_do_not_overwrite_updates_or_undo_deletes(
    spark, folder
):
    store = CatalogStore(spark, folder)
    unchanged = [(None, None), (0, "same"), (0, "same")]
    store.initialise(
        frame(spark, [*unchanged, (1, "old"), (1, "twin"), (2, "old")], RAW_CATALOG)
    )
    store.upsert(
        changes_frame(
            spark,
            [(1, 9, 1, "first"), (2, 9, 1, "second"), (3, 9, 2), (4, 9, None, "no id")],
        )
    )
    store.initialise(frame(spark, [], RAW_CATALOG))
    store.upsert(
        changes_frame(
            spark,
            [
                (1, 9, 1, "first"),
                (5, 2, 1, "late"),
                (6, 2, 2, "late"),
                (7, 2, 4, "new"),
            ],
        )
    )
    assert rows(store.read().select("id", "title")) == [
        *unchanged,
        (1, "second"),
        (4, "new"),
    ]


def test_archive_merge_keeps_latest_received_duration(spark, folder):
    archive = PlayArchive(spark, folder)
    july_timestamp = "2025-07-01 12:00:00"
    with pytest.raises(ValueError, match="no initialised play history"):
        archive.merge(delivered_lines_frame(spark, []))
    archive.initialise(
        plays_frame(
            spark,
            [
                (1, 1, 5, NOON),
                (1, 1, 8, NOON),
                (1, 2, 8, NOON),
                (1, 4, 8, july_timestamp),
            ],
        )
    )
    unaffected_files = {name for name in list_data_files(folder) if "2025-07" in name}

    def merge(records):
        lines = [
            (play_line(NOON, 1, movie, minutes), f"2026-01-{day}")
            for movie, minutes, day in records
        ]
        return rows(
            archive.merge(delivered_lines_frame(spark, lines)).select(
                "movie_id", "duration_minutes", "outcome"
            )
        )

    updates = [(1, 50, 11), (1, 20, 12), (1, 30, 12), (2, 8, 12), (3, 9, 12)]
    assert merge(updates) == [
        (1, 30, "updated"),
        (2, 8, "unchanged"),
        (3, 9, "inserted"),
        (4, 8, "unchanged"),
    ]
    archive.initialise(plays_frame(spark, [(1, 1, 5, NOON)]))
    for replayed in (updates, updates[:1]):
        assert merge(replayed) == [
            (1, 30, "unchanged"),
            (2, 8, "unchanged"),
            (3, 9, "unchanged"),
            (4, 8, "unchanged"),
        ]
    assert unaffected_files <= list_data_files(folder)


def test_daily_totals_are_idempotent_and_count_late_plays_by_event_date(spark, folder):
    lines = delivered_lines_frame(
        spark,
        [(play_line(NOON, 1, 1, 10), NOON), (play_line(NOON, 2, 1, 5), "2026-02-03")],
    )
    totals = DailyGenreTotals(spark, folder)
    catalog = catalog_frame(spark, [(1, "a", "Drama")])
    for month, expected in [(1, (1, 10)), (2, (2, 15)), (2, (2, 15)), (1, (2, 15))]:
        totals.apply(lines, catalog, date(2026, month, 1))
        assert rows(totals.read()) == [(date(2026, 1, 10), "Drama", *expected)]
    with pytest.raises(ValueError, match="first day"):
        totals.apply(lines, catalog, date(2026, 1, 2))


def test_every_line_is_parsed_or_quarantined(spark, folder):
    lines = delivered_lines_frame(spark, [(line, NOON) for line in example.LOG_LINES])
    quarantine_logs(lines, f"{folder}/plays", f"{folder}/rejected")
    assert rows(spark.read.parquet(f"{folder}/plays")) == rows(parse_plays(lines))
    rejected = read_quarantine(spark, f"{folder}/rejected")
    assert sorted(line.value for line in rejected.collect()) == sorted(
        example.LOG_LINES[14:]
    )
    assert Path(folder, "rejected", "reason=bad_user").is_dir()
