"""Tests for writing, reading and maintaining the partitioned warehouse."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.support import (
    catalog_frame,
    changes_frame,
    list_data_files,
    delivered_lines_frame,
    frame,
    sort_records,
    play_line,
    plays_frame,
    rows,
    settings,
)
from watchtally import (
    enrich_plays,
    parse_plays,
    read_partition,
    read_warehouse,
    write_warehouse,
)
from watchtally.jobs.archive import PlayArchive
from watchtally.jobs.audit import audit_warehouse
from watchtally.jobs.compaction import compact_warehouse, file_inventory
from watchtally.jobs.deliveries import load_delivery, read_loads
from watchtally.jobs.erasure import erase_viewers
from watchtally.jobs.restatement import restate_warehouse
from watchtally.schemas import ENRICHED_PLAYS
from watchtally.sources.warehouse import append_files, normalize_partition_values

NOON = "2026-01-10 12:00:00"
JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))


def one_row_per_partition(spark, partition_values):
    return frame(
        spark,
        [(1, 1, 10, NOON, "a", "Drama", *partition) for partition in partition_values],
        ENRICHED_PLAYS,
    )


def partitions(df):
    return rows(df.select("year", "country"))


def title(movie_id, year, country, name="a"):
    return movie_id, name, "Drama", "$1", year, country


def test_special_partition_values_round_trip_and_empty_strings_become_null(
    spark, folder
):
    special_values = [
        ("01/01/2019", " US"),
        ("ERROR", "es"),
        ("007", "ES"),
        ("a=b%20*", "é:?"),
        ("_1", ".."),
        (None, "ES"),
    ]
    write_warehouse(one_row_per_partition(spark, [*special_values, ("", "")]), folder)
    assert partitions(read_warehouse(spark, folder)) == sort_records(
        [*special_values, (None, None)]
    )


def test_write_replaces_all_partitions_even_in_dynamic_overwrite_mode(spark, folder):
    write_warehouse(
        one_row_per_partition(spark, [("2024", "US"), ("2025", "ES")]), folder
    )
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_warehouse(one_row_per_partition(spark, [("2025", "ES")]), folder)
        assert [Path(name).parent.as_posix() for name in list_data_files(folder)] == [
            "year=2025/country=ES"
        ]
        write_warehouse(one_row_per_partition(spark, []), folder)
        assert rows(read_warehouse(spark, folder)) == []


@pytest.mark.parametrize(
    ("dropped", "named"), [(["country"], "country"), (["country", "year"], "year")]
)
def test_missing_partition_column_raises_before_modifying_output(
    spark, folder, dropped, named
):
    original_df = one_row_per_partition(spark, [("2025", "ES")])
    write_warehouse(original_df, folder)
    with pytest.raises(ValueError, match=f"'{named}' is missing"):
        write_warehouse(original_df.drop(*dropped), folder)
    assert rows(read_warehouse(spark, folder)) == rows(original_df)


@pytest.mark.parametrize(
    "year",
    ["9" * 251, "é" * 126, "/" * 84, "20\x0025"],
    ids=["long", "wide", "escaped", "nul"],
)
def test_invalid_partition_value_raises_before_modifying_output(spark, folder, year):
    original_df = one_row_per_partition(spark, [("9" * 250, "ES")])
    write_warehouse(original_df, folder)
    with pytest.raises(ValueError, match="'country': 'FR'} cannot be named"):
        write_warehouse(
            one_row_per_partition(spark, [("2025", "ES"), (year, "FR")]), folder
        )
    lines = delivered_lines_frame(spark, [(play_line(NOON, 1, 1, 10), NOON)])
    with pytest.raises(ValueError, match="cannot be named"):
        load_delivery(
            lines, catalog_frame(spark, [title(1, year, "FR")]), JANUARY, folder
        )
    assert rows(read_warehouse(spark, folder)) == rows(original_df)


def test_read_partition_does_not_scan_other_partitions(spark, folder):
    write_warehouse(
        one_row_per_partition(spark, [("2025", "ES"), ("2025", "es"), ("2024", "ES")]),
        folder,
    )
    for name in list_data_files(folder):
        if not name.startswith("year=2025/country=ES"):
            Path(folder, name).write_text("corrupted for the test")
    assert partitions(read_partition(spark, folder, "2025", "ES")) == [("2025", "ES")]
    assert partitions(read_partition(spark, folder, "1999", "ES")) == []


def test_load_can_be_retried_after_crash_or_catalog_change(spark, folder):
    arrivals = [
        (1, "2026-01-31 23:59:59"),
        (1, "2026-02-01"),
        (1, "2026-02-01"),
        (2, "2026-02-28"),
        (2, "2026-03-01"),
    ]
    lines = delivered_lines_frame(
        spark, [(play_line(NOON, 1, movie, 10), time) for movie, time in arrivals]
    )
    catalog = catalog_frame(spark, [title(1, "2024", "ES"), title(2, "2025", None)])

    def read_loaded_rows():
        return rows(read_loads(spark, folder).select("load_month", "movie_id", "year"))

    load_delivery(lines, catalog, JANUARY, folder)
    january_files = list_data_files(folder)
    load_delivery(
        lines.filter(col("value").contains("Movie_1")).distinct(),
        catalog,
        FEBRUARY,
        folder,
    )
    assert january_files < list_data_files(folder)
    for _ in range(2):
        load_delivery(lines, catalog, FEBRUARY, folder)
        assert read_loaded_rows() == [
            (JANUARY, 1, "2024"),
            (FEBRUARY, 1, "2024"),
            (FEBRUARY, 1, "2024"),
            (FEBRUARY, 2, "2025"),
        ]

    complete_files = list_data_files(folder)
    load_delivery(lines, catalog, JANUARY, folder)
    assert list_data_files(folder) == complete_files

    load_delivery(
        lines, catalog_frame(spark, [title(2, "1999", "FR")]), FEBRUARY, folder
    )
    assert read_loaded_rows() == [(JANUARY, 1, "2024"), (FEBRUARY, 2, "1999")]


def test_temporary_files_from_aborted_load_are_not_committed_by_next_load(
    spark, folder
):
    lines = delivered_lines_frame(
        spark,
        [(play_line(NOON, 1, 1, 10), time) for time in ("2026-01-10", "2026-02-10")],
    )
    catalog = catalog_frame(spark, [title(1, "2024", "ES")])
    load_delivery(lines, catalog, JANUARY, folder)
    shutil.copytree(
        Path(folder, "year=2024"),
        Path(folder, "_temporary/0/task_1_0001_m_000000/year=2024"),
    )
    for file in Path(folder, "_temporary").rglob("part-*"):
        file.rename(file.with_name("part-unfinished.parquet"))
    load_delivery(lines, catalog, JANUARY, folder)
    load_delivery(lines, catalog, FEBRUARY, folder)
    assert rows(read_loads(spark, folder).select("load_month")) == [
        (JANUARY,),
        (FEBRUARY,),
    ]


def test_restatement_matches_full_rebuild_and_skips_unaffected_partitions(
    spark, folder
):
    plays = plays_frame(spark, [(1, movie, 10, NOON) for movie in range(1, 9)] * 2)
    unchanged = [title(1, "2020", "ES"), title(2, "2021", "ES")]
    deleted = [title(3, "01/01/2019", None), title(8, "2020", "it's *")]
    old_titles = [
        title(4, "2021", "ES"),
        title(5, "2022", "US"),
        title(5, "2022", "US", "twin"),
    ]
    new_titles = [title(4, "2023", ""), title(5, "2022", "US"), title(6, "2022", "US")]
    changes = changes_frame(
        spark,
        [(index, 1, *record) for index, record in enumerate([*new_titles, (3,), (8,)])],
    )
    updated_catalog = catalog_frame(spark, unchanged + new_titles)
    write_warehouse(
        enrich_plays(plays, catalog_frame(spark, unchanged + deleted + old_titles)),
        folder,
    )
    unaffected_files = {
        name
        for name in list_data_files(folder)
        if name.startswith("year=2020/country=ES")
    }

    for _ in range(2):
        restate_warehouse(plays, updated_catalog, changes, folder)
        assert rows(read_warehouse(spark, folder)) == rows(
            normalize_partition_values(enrich_plays(plays, updated_catalog))
        )
    assert unaffected_files <= list_data_files(folder)
    assert len(list(Path(folder).glob("year=*/country=*"))) == 4


def test_interleaved_load_and_maintenance_jobs_keep_warehouse_consistent(spark, folder):
    arrivals = [
        (user, movie, month)
        for user in (1, 2)
        for movie in (1, 2, 3)
        for month in (JANUARY, FEBRUARY, MARCH)
    ]
    lines = delivered_lines_frame(
        spark,
        [
            (play_line(NOON, user, movie, 10), str(month))
            for user, movie, month in arrivals
        ],
    )
    plays = parse_plays(lines, "received_at")
    catalog = catalog_frame(spark, [title(1, "2024", "ES"), title(2, "", "")])
    changes = [title(2, "2025", "US"), title(3, "2024", "ES")]
    updated_catalog = catalog_frame(spark, [title(1, "2024", "ES"), *changes])

    load_delivery(lines, catalog, JANUARY, folder)
    load_delivery(lines, catalog, FEBRUARY, folder)
    assert rows(
        compact_warehouse(spark, folder).select("files_before", "files_after")
    ) == [(2, 1), (2, 1)]
    load_delivery(lines, catalog, JANUARY, folder)
    erase_viewers(frame(spark, [(2,)], "user_id LONG"), folder)
    restate_warehouse(
        plays,
        updated_catalog,
        changes_frame(spark, [(1, 1, *change) for change in changes]),
        folder,
    )
    load_delivery(lines, updated_catalog, FEBRUARY, folder)

    expected = [
        (1, movie, month) for movie in (1, 2, 3) for month in (JANUARY, FEBRUARY)
    ]
    assert (
        rows(read_loads(spark, folder).select("user_id", "movie_id", "load_month"))
        == expected
    )
    assert rows(audit_warehouse(plays, updated_catalog, folder).select("status")) == [
        ("ok",),
        ("ok",),
    ]


def test_erasure_removes_user_plays_from_all_files_and_skips_unaffected_partitions(
    spark, folder
):
    plays = plays_frame(
        spark,
        [
            (1, 1, 10, NOON),
            (1, 2, 10, "2025-12"),
            (7, 2, 10, NOON),
            (7, 3, 10, "garbled"),
        ],
    )
    catalog = catalog_frame(
        spark, [title(1, "2020", "ES"), title(2, "2021", "ES"), title(3, "2022", None)]
    )
    warehouse = f"{folder}/warehouse"
    archive = PlayArchive(spark, f"{folder}/archive")
    write_warehouse(enrich_plays(plays, catalog), warehouse)
    archive.initialise(plays)
    unaffected_files = {
        name
        for name in list_data_files(folder)
        if "year=2020" in name or "2025-12" in name
    }

    requests = frame(spark, [(7,), (7,), (None,), (404,)], "user_id LONG")
    assert erase_viewers(requests, warehouse) == {("2021", "ES"), ("2022", None)}
    assert erase_viewers(requests, warehouse) == set()
    archive.erase(requests)
    archive.merge(delivered_lines_frame(spark, [(play_line(NOON, 7, 1, 10), NOON)]))

    tables = [
        pq.ParquetFile(Path(folder, name)).read() for name in list_data_files(folder)
    ]
    assert [
        play["user_id"]
        for table in tables
        for play in table.to_pylist()
        if "movie_id" in play
    ] == [1] * 4
    assert len(unaffected_files) == 2 and unaffected_files <= list_data_files(folder)
    assert (
        not list(Path(warehouse).glob("year=2022/*"))
        and not Path(archive.path, "play_month=undated").exists()
    )


def test_audit_reports_status_per_partition(spark, folder):
    plays = plays_frame(spark, [(1, movie, 10, NOON) for movie in (1, 2, 3)] * 2)
    old_catalog = catalog_frame(
        spark, [title(1, "2020", ""), title(2, "2021", "ES"), title(3, "2022", "ES")]
    )
    new_catalog = catalog_frame(
        spark,
        [
            title(1, "2020", None),
            title(2, "2021", "ES", "renamed"),
            title(3, "2023", "ES"),
        ],
    )
    write_warehouse(enrich_plays(plays, old_catalog), folder)
    assert rows(audit_warehouse(plays, new_catalog, folder)) == [
        ("2020", None, 2, 2, "ok"),
        ("2021", "ES", 2, 2, "differs"),
        ("2022", "ES", 2, 0, "surplus"),
        ("2023", "ES", 0, 2, "missing"),
    ]


def test_compaction_merges_small_files_splits_large_ones_and_keeps_every_row(
    spark, folder
):
    def append_rows(n_rows, year, country):
        random_value = xxhash64(lit(len(list_data_files(folder))), "id")
        string_columns = (
            lit(value).cast("string") for value in (NOON, "a", "Drama", year, country)
        )
        df = spark.range(n_rows, numPartitions=1).select(
            random_value, random_value, random_value, *string_columns
        )
        append_files(df.toDF(*ENRICHED_PLAYS.names), folder)

    for n_rows, year, country in [
        (3, "small", None),
        (800, "many", "ES"),
        (800, "many", "ES"),
    ] * 4:
        append_rows(n_rows, year, country)
    append_rows(20_000, "huge", "ES")
    append_rows(3, "fine", "ES")
    rows_before = rows(read_warehouse(spark, folder))
    unaffected_files = {name for name in list_data_files(folder) if "fine" in name}
    target_bytes = 64 * 1024

    report = {
        row.year: row
        for row in compact_warehouse(spark, folder, target_bytes).collect()
    }

    assert rows(read_warehouse(spark, folder)) == rows_before
    assert unaffected_files <= list_data_files(folder)
    assert (
        report["small"].n_rows,
        report["small"].files_before,
        report["small"].files_after,
    ) == (12, 4, 1)
    for partition in (
        file_inventory(spark, folder).filter("year IN ('many', 'huge')").collect()
    ):
        assert 1 < partition.files <= 2 * partition.bytes / target_bytes + 1
        assert partition.largest <= 2 * target_bytes


def test_compaction_raises_when_target_size_is_unreachable(spark, folder):
    write_warehouse(one_row_per_partition(spark, [("2025", "ES")]), folder)
    with pytest.raises(RuntimeError, match="'year': '2025'"):
        compact_warehouse(spark, folder, target_bytes=400)
    assert partitions(read_warehouse(spark, folder)) == [("2025", "ES")]
