"""Tests for reading and cleaning raw inputs. All malformed data here is synthetic."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from tests import example
from tests.support import frame, sort_records, lines_frame, rows, write_lines
from watchtally import clean_catalog, parse_plays, read_catalog, read_logs
from watchtally.operators.catalog_quality import catalog_csv_audit
from watchtally.operators.plays import get_rejected_lines
from watchtally.schemas import CATALOG_LINES
from watchtally.sources.files import (
    drop_malformed,
    read_malformed_records,
    split_catalog_lines,
)

HEADER = example.CATALOG_LINES[0]


def test_read_logs_preserves_lines_across_file_layouts(spark, tmp_path):
    lines = [
        "",
        "   ",
        '"quoted", \\ and\ttabbed',
        "📺 é",
        "x" * 100_000,
        "twice",
        "twice",
    ]
    write_lines(tmp_path / "a.txt", lines[:3])
    write_lines(tmp_path / "server=b" / "b.log", lines[3:6])
    (tmp_path / "c.gz").write_bytes(gzip.compress(lines[6].encode()))
    assert rows(read_logs(spark, str(tmp_path))) == sort_records(
        (line,) for line in lines
    )


@pytest.mark.parametrize("read", [read_logs, read_catalog])
def test_missing_path_raises(spark, folder, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, folder)


def test_parse_plays_reads_fields_by_position_and_ignores_labels(spark):
    lines = [
        "[INFO] 2026-03-01 09:00:00|Acct:5:x|Stop:Show_3_hd|Len:12.9|extra",
        "[INFO]|:1|_2|:-3",
    ]
    assert rows(parse_plays(lines_frame(spark, lines))) == [
        ("2026-03-01 09:00:00", 5, 3, 12),
        (":1|_2|:-3", 1, 2, -3),
    ]


def test_rejected_line_gets_first_matching_reason(spark):
    expected_reasons = {
        "": "not_info",
        " [INFO] t|User:1|Play:Movie_1|Dur:1": "not_info",
        "[INFO] t|User:x|Play:Movie_1": "missing_field",
        "[INFO] t|User:x|Play:Movie|Dur:x": "bad_user",
        "[INFO] t|User:1|Play:Movie|Dur:x": "bad_movie",
        "[INFO] t|User:1|Play:Movie_1|": "bad_duration",
    }
    lines = lines_frame(
        spark, [*expected_reasons, "[INFO] t|User:1|Play:Movie_1|Dur:-1"]
    )
    assert dict(rows(get_rejected_lines(lines))) == expected_reasons


def test_catalog_records_are_padded_truncated_and_cleaned(spark, example_catalog):
    assert rows(clean_catalog(read_catalog(spark, example_catalog))) == [
        (None, "No Id", "Drama", 1.0, "2024-01-01", "ES", "2024"),
        (1, "Alpha", "Action,Sci-Fi", 9.99, "2024-03-15", "ES", "2024"),
        (2, "Beta", "Drama", 12.5, "2025-07-01", "US", "2025"),
        (3, "Gamma", "Unknown", 5.0, "ERROR", "US", "ERROR"),
        (4, "Delta, The", "Action,Drama", None, None, "ES", None),
        (5, "Epsilon", "Comedy", 7.0, "2025-01-20", None, "2025"),
        (6, "Unplayed", "Horror", 1.0, "2024-10-31", "US", "2024"),
    ]
    assert rows(read_malformed_records(spark, example_catalog).select("id")) == [
        ("abc",)
    ]


@pytest.mark.parametrize("columns", [[], ["id"], ["title"], ["title", "country"]])
def test_column_pruning_does_not_change_catalog_row_count(
    spark, example_catalog, columns
):
    assert (
        len(read_catalog(spark, example_catalog).select(*columns).collect())
        == example.STAGE_COUNTS["catalog"]
    )


def test_parsing_csv_lines_from_table_matches_file_reader(spark, tmp_path):
    values = [
        "",
        "  ",
        HEADER,
        r'+007,"Say \"hi\", \\",""',
        "8, padded ,a|b,,,,",
        HEADER,
        " 9,x",
        "1;x;y",
        ",x,,,,",
    ]
    lines = frame(
        spark,
        [("a.csv", number, value) for number, value in enumerate(values, 1)],
        CATALOG_LINES,
    )
    file_df = read_catalog(spark, write_lines(tmp_path / "a.csv", values))

    assert rows(file_df.select("id", "title", "genres")) == [
        (None, "x", None),
        (7, 'Say "hi", \\', None),
        (8, " padded ", "a|b"),
    ]
    assert rows(drop_malformed(split_catalog_lines(lines))) == rows(file_df)
    assert rows(catalog_csv_audit(lines).drop("file_name")) == [
        (4, "too_few_fields", 3),
        (5, "too_many_fields", 7),
        (6, "bad_id", 6),
        (7, "bad_id", 2),
        (8, "bad_id", 1),
        (9, "missing_id", 6),
    ]
