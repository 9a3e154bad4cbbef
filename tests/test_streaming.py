"""Tests for the streaming jobs. Jobs are stopped after each batch and restarted from their checkpoints."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import example
from tests.support import (
    catalog_frame,
    changes_frame,
    list_data_files,
    delivered_lines_frame,
    frame,
    lines_frame,
    play_line,
    rows,
    settings,
    write_lines,
)
from watchtally import clean_catalog, enrich_plays, parse_plays, read_catalog
from watchtally.jobs.compaction import compact_warehouse
from watchtally.schemas import RAW_CATALOG
from watchtally.streaming.binge import BingeCounts
from watchtally.streaming.catalog import CatalogUpsert
from watchtally.streaming.errors import PlayErrors
from watchtally.streaming.ingest import PlayDeduplication, WarehouseIngest
from watchtally.streaming.orphans import OrphanRelease
from watchtally.streaming.rankings import GenreWatchTime, TrendingTitles
from watchtally.streaming.sessions import ViewingSessions
from watchtally.streaming.sources import (
    catalog_change_stream,
    delivered_line_stream,
    log_file_stream,
)


def run_batch(job, batch_df, source=delivered_line_stream):
    """Append a batch to the job's input directory, process all available data and return the output rows."""
    input_dir = f"{job.path}-inbox"
    batch_df.coalesce(1).write.mode("append").parquet(input_dir)
    job.run(source(job.spark, input_dir))
    return rows(job.read())


def run_lines_batch(job, received_at, *lines):
    return run_batch(
        job, delivered_lines_frame(job.spark, [(line, received_at) for line in lines])
    )


def simulate_crash_before_commit(job):
    """Delete the latest commit from each checkpoint so Spark replays the already written batch on restart."""
    for commits_dir in Path(job.path).glob("progress/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def at(day, time):
    return f"2026-01-{day:02d} {time}:00"


def make_datetime(day, time):
    return datetime.fromisoformat(at(day, time))


@pytest.fixture
def catalog(spark, example_catalog):
    return clean_catalog(read_catalog(spark, example_catalog))


def test_ingest_stores_every_row_exactly_once(spark, folder, catalog):
    job = WarehouseIngest(spark, folder, catalog)
    assert rows(job.read()) == []
    run_lines_batch(job, at(1, "00:00"), *example.LOG_LINES[:8])
    simulate_crash_before_commit(job)
    stored_rows = run_lines_batch(job, at(2, "00:00"), *example.LOG_LINES[7:])
    lines = lines_frame(spark, example.LOG_LINES[:8] + example.LOG_LINES[7:])
    assert stored_rows == rows(enrich_plays(parse_plays(lines), catalog))

    assert set(
        rows(compact_warehouse(spark, f"{folder}/warehouse").select("files_after"))
    ) == {(1,)}
    simulate_crash_before_commit(job)
    assert run_lines_batch(job, at(3, "00:00"), "no play at all") == stored_rows


def test_genre_totals_count_replayed_batch_once(spark, folder, catalog):
    job = GenreWatchTime(spark, folder, catalog)
    assert run_lines_batch(job, at(1, "00:00"), example.LOG_LINES[0]) == [
        ("Action", 40),
        ("Sci-Fi", 40),
    ]
    simulate_crash_before_commit(job)
    assert run_lines_batch(job, at(2, "00:00"), *example.LOG_LINES[1:]) == sorted(
        row[1:] for row in example.TOP_GENRES
    )


def test_files_are_processed_regardless_of_modification_time(
    spark, tmp_path, folder, catalog
):
    job = GenreWatchTime(spark, folder, catalog)
    input_dir = tmp_path / "inbox"
    now = datetime.now().timestamp()
    for mtime in (now, now - 60 * 86_400, 0):
        os.utime(
            write_lines(input_dir / f"{mtime}.txt", example.LOG_LINES[:1]),
            (mtime, mtime),
        )
        job.run(log_file_stream(spark, str(input_dir)))
    assert rows(job.read()) == [("Action", 120), ("Sci-Fi", 120)]


def test_backlog_can_be_processed_one_file_per_batch(spark, tmp_path, folder, catalog):
    for part in range(3):
        write_lines(tmp_path / "inbox" / f"{part}.txt", example.LOG_LINES[part::3])
    job = BingeCounts(spark, folder, catalog)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job.run(log_file_stream(spark, str(tmp_path / "inbox"), files_per_batch=1))
    assert rows(job.read()) == [row[1:] for row in example.TOP_BINGE_WATCHERS]


def test_late_play_can_create_or_retract_binge(spark, folder, catalog):
    job = BingeCounts(spark, folder, catalog)
    initial_lines = [
        play_line("2025-12-31 23:30:00", 1, 1, 25),
        play_line(at(1, "10:00"), 2, 1, 10),
    ]
    binge_lines = [
        play_line(at(1, "10:00"), 3, 1, 10),
        play_line(at(1, "10:15"), 3, 1, 10),
    ]
    assert run_lines_batch(job, at(1, "00:00"), "no play at all") == []
    assert run_lines_batch(job, at(2, "00:00"), *initial_lines, *binge_lines) == [
        (3, 1)
    ]
    assert run_lines_batch(
        job, at(3, "00:00"), play_line(at(1, "00:05"), 1, 1, 10)
    ) == [(1, 1), (3, 1)]
    simulate_crash_before_commit(job)
    late_lines = [
        play_line("2025-12-31 23:40:00", 1, 1, 60),
        play_line(at(1, "09:00"), 2, 1, 50),
    ]
    assert run_lines_batch(job, at(30, "00:00"), *late_lines) == [(2, 1), (3, 1)]


def test_single_line_batch_writes_state_only_for_affected_user(spark, folder, catalog):
    job = BingeCounts(spark, folder, catalog)
    initial_lines = [
        play_line(at(day, "10:00"), user, 1, 10)
        for user in range(50)
        for day in (1, 15, 25)
    ]
    assert run_lines_batch(job, at(26, "00:00"), *initial_lines) == []
    files_before = list_data_files(folder)
    assert run_lines_batch(
        job, at(27, "00:00"), play_line(at(15, "10:15"), 7, 1, 10)
    ) == [(7, 1)]
    new_tables = [
        pq.ParquetFile(Path(folder, name)).read()
        for name in list_data_files(folder) - files_before
    ]
    assert files_before <= list_data_files(folder)
    assert [user for table in new_tables for user in table["user_id"].to_pylist()] == [
        7
    ] * 3


def test_orphan_play_is_released_once_by_next_matching_catalog_upsert(
    spark, tmp_path, folder
):
    def append_changes(*changes):
        changes_frame(spark, changes).write.mode("append").parquet(
            str(tmp_path / "edits")
        )

    def process_plays(day, *movies):
        run_lines_batch(
            job,
            at(day, "00:00"),
            *(play_line(at(day, "00:00"), day, movie, 5) for movie in movies),
        )
        return rows(
            job.read().select("user_id", "movie_id", "status", "title", "released_at")
        )

    append_changes((1, 2, 1))
    change_stream = catalog_change_stream(spark, str(tmp_path / "edits"))
    job = OrphanRelease(
        spark,
        folder,
        frame(spark, [(1, "withdrawn"), (2, "listed")], RAW_CATALOG),
        change_stream,
    )
    matched = (2, 2, "direct", "listed", None)
    unmatched = (2, 3, "waiting", None, None)
    assert process_plays(2, 1, 2, 3) == [
        (2, 1, "waiting", None, None),
        matched,
        unmatched,
    ]
    simulate_crash_before_commit(job)
    append_changes((2, 5, 1, "back"), (3, 6, 1, "renamed"), (4, 6, 2))
    released = (2, 1, "released", "back", make_datetime(5, "00:00"))
    assert process_plays(6, 1) == [
        released,
        matched,
        unmatched,
        (6, 1, "direct", "renamed", None),
    ]


def test_on_time_plays_are_deduplicated_and_others_are_quarantined(spark, folder):
    job = PlayDeduplication(spark, folder)
    noon = at(10, "12:00")
    rejected_times = [
        "2026-01-08 11:59:59",
        "2037-01-01 00:00:00",
        "????-??-?? ??:??:??",
    ]
    run_lines_batch(
        job,
        noon,
        *[play_line(noon, 1, 1, 40)] * 2,
        *(play_line(time, 1, 1, 40) for time in rejected_times),
    )
    simulate_crash_before_commit(job)
    run_lines_batch(job, at(12, "12:00"), play_line(at(12, "12:00"), 2, 1, 5))
    assert run_lines_batch(
        job, at(12, "12:00"), play_line(noon, 1, 1, "040"), play_line(noon, 1, 1, 41)
    ) == [
        (noon, 1, 1, 40),
        (noon, 1, 1, 41),
        (at(12, "12:00"), 2, 1, 5),
    ]
    assert rows(job.read_untimely()) == [(time, 1, 1, 40) for time in rejected_times]


def test_partial_startup_failure_leaves_no_active_queries(spark, tmp_path, folder):
    write_lines(
        Path(folder, "progress", "untimely"),
        ["a file where the second query needs a folder"],
    )
    (tmp_path / "inbox").mkdir()
    with pytest.raises(Exception, match="untimely"):
        PlayDeduplication(spark, folder, interval="1 hour").start(
            delivered_line_stream(spark, str(tmp_path / "inbox"))
        )
    assert spark.streams.active == []


def test_running_job_processes_files_as_they_arrive(spark, tmp_path, folder, catalog):
    job = GenreWatchTime(spark, folder, catalog, interval="100 milliseconds")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (query,) = job.start(log_file_stream(spark, str(input_dir)))
    try:
        for n_files in (1, 2):
            Path(write_lines(tmp_path / "upload", example.LOG_LINES[1:2])).rename(
                input_dir / f"{n_files}.txt"
            )
            query.processAllAvailable()
            assert rows(job.read()) == [("Drama", 30 * n_files)]
    finally:
        query.stop()


def test_late_play_updates_ranking_in_open_utc_aligned_windows(spark, folder):
    job = TrendingTitles(spark, folder, k=1)
    template = play_line(at(10, "05:59"), 1, "{}", 5)
    window_starts = [
        make_datetime(9, "06:00"),
        make_datetime(9, "12:00"),
        make_datetime(9, "18:00"),
        make_datetime(10, "00:00"),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert run_lines_batch(
            job, at(10, "07:00"), template.format(1), template.format(2)
        ) == [(start, 1, 1, 1) for start in window_starts]
        simulate_crash_before_commit(job)
        assert run_lines_batch(job, at(12, "05:59"), template.format(2)) == [
            (start, 1, 2, 2) for start in window_starts
        ]


def test_late_play_merges_sessions_and_old_sessions_are_retained(spark, folder):
    job = ViewingSessions(spark, folder)
    initial_lines = [
        play_line(at(10, time), 1, 1, 40) for time in ("22:00", "23:00")
    ] + [play_line(at(11, "00:00"), 1, 1, 0)]
    assert len(run_lines_batch(job, at(11, "01:00"), *initial_lines)) == 3
    merged = (1, make_datetime(10, "22:00"), make_datetime(11, "00:00"), 4, 122)
    assert run_lines_batch(
        job, at(12, "22:59"), play_line(at(10, "22:59"), 1, 1, 42)
    ) == [merged]
    run_lines_batch(job, at(20, "10:00"), play_line(at(20, "09:00"), 1, 1, 30))
    simulate_crash_before_commit(job)
    assert run_lines_batch(job, at(21, "10:00"), "") == [
        merged,
        (1, make_datetime(20, "09:00"), make_datetime(20, "09:30"), 1, 30),
    ]


def test_errors_join_to_plays_regardless_of_arrival_order(spark, folder):
    def error_line(time, movie=1):
        return f"[ERROR] 2026-01-10 {time}|User:1|Play:Movie_{movie}"

    job = PlayErrors(spark, folder)
    start = "2026-01-10 12:30:30"
    assert (
        run_lines_batch(
            job,
            at(10, "13:00"),
            error_line("12:30:29"),
            error_line("12:59:59"),
            error_line("12:40:00", movie=2),
        )
        == []
    )
    assert run_lines_batch(job, at(10, "14:00"), *[play_line(start, 1, 1, 60)] * 2) == [
        (start, 1, 1, 60, 1, 1769)
    ]
    simulate_crash_before_commit(job)
    run_lines_batch(
        job,
        at(12, "12:00"),
        *map(error_line, ["12:30:30", "12:59:59", "13:30:29", "13:30:30"]),
    )
    assert run_lines_batch(
        job, at(20, "12:00"), play_line(at(20, "11:00"), 1, 1, 60)
    ) == [(start, 1, 1, 60, 3, 0)]


def test_late_changes_do_not_overwrite_updates_or_undo_deletes(spark, folder):
    job = CatalogUpsert(
        spark, folder, catalog_frame(spark, [(1, "old"), (1, "twin"), (2, "old")])
    )
    run_batch(
        job,
        changes_frame(spark, [(1, 9, 1, "new", "a|b", "$2", "2020-01-01"), (2, 9, 2)]),
        catalog_change_stream,
    )
    simulate_crash_before_commit(job)
    late_changes = changes_frame(spark, [(3, 2, 1, "late"), (4, 2, 2, "late")])
    assert run_batch(job, late_changes, catalog_change_stream) == [
        (1, "new", "a,b", 2.0, "2020-01-01", None, "2020")
    ]


def test_catalog_upsert_writes_only_changed_titles(spark, folder):
    job = CatalogUpsert(
        spark,
        folder,
        catalog_frame(spark, [(movie, "old") for movie in (*range(50), None)]),
    )
    run_batch(
        job,
        changes_frame(spark, [(movie, 5, movie, "new") for movie in range(20)]),
        catalog_change_stream,
    )
    files_before = list_data_files(folder)
    changes = changes_frame(
        spark, [(20, 6, 7, "newer"), (21, 4, 7, "late"), (22, 6, None, "no id")]
    )
    titles = {
        movie: title
        for movie, title, *_ in run_batch(job, changes, catalog_change_stream)
    }
    assert titles == dict.fromkeys([*range(20, 50), None], "old") | dict.fromkeys(
        range(20), "new"
    ) | {7: "newer"}
    new_tables = [
        pq.ParquetFile(Path(folder, name)).read()
        for name in list_data_files(folder) - files_before
    ]
    assert files_before <= list_data_files(folder)
    assert [movie for table in new_tables for movie in table["id"].to_pylist()] == [7]
