"""Parse raw log lines into typed play records.

A play is logged as ``[INFO] yyyy-MM-dd HH:mm:ss|User:<id>|Play:Movie_<id>|Dur:<minutes>``. Lines are
parsed by position: labels are not validated, and extra fields and tokens are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size, split, substring, when

from watchtally.functions.columns import all_not_null, with_columns_evaluated_once
from watchtally.functions.numbers import lenient_long
from watchtally.functions.times import (
    date_from_epoch,
    end_seconds,
    strict_epoch_seconds,
)

# The log format: level tags, the timestamp length, and each numeric field's zero-based index
# in the pipe-delimited line along with the separator between its label and value.
INFO, WARN, ERROR = "[INFO]", "[WARN]", "[ERROR]"
_TIMESTAMP_LENGTH = 19
_NUMERIC_FIELDS = {
    "user_id": (1, ":"),
    "movie_id": (2, "_"),
    "duration_minutes": (3, ":"),
}

PLAY_COLUMNS = ("played_at", "user_id", "movie_id", "duration_minutes")
_TIMED_PLAY_KEY = ("user_id", "movie_id", "start_s")

# Longer durations indicate a stuck player rather than actual viewing.
MAX_PLAY_MINUTES = 24 * 60


def has_level(level: str) -> Column:
    """Check whether the line starts with exactly this level tag."""
    return col("value").startswith(level)


def _split_fields() -> Column:
    return split("value", r"\|", len(_NUMERIC_FIELDS) + 2)


def extract_raw_timestamp(level: str) -> Column:
    """Extract the unvalidated timestamp string from a line of the given log level."""
    return substring("value", len(level) + 2, _TIMESTAMP_LENGTH)


def _extract_raw_numeric_fields() -> dict[str, Column]:
    return {
        name: get(split(get(_split_fields(), field_index), separator), 1)
        for name, (field_index, separator) in _NUMERIC_FIELDS.items()
    }


def _with_numeric_fields(lines: DataFrame) -> DataFrame:
    raw_fields = {
        f"_{name}_text": raw_value
        for name, raw_value in _extract_raw_numeric_fields().items()
    }
    parsed_fields = {
        name: lenient_long(col(f"_{name}_text")) for name in _NUMERIC_FIELDS
    }
    return with_columns_evaluated_once(
        lines.withColumns(raw_fields), **parsed_fields
    ).drop(*raw_fields)


def filter_info_lines(lines: DataFrame) -> DataFrame:
    """Keep only ``[INFO]`` lines, the level at which plays are logged."""
    return lines.filter(has_level(INFO))


def extract_fields(lines: DataFrame) -> DataFrame:
    """Extract the four play fields from each ``[INFO]`` line as raw strings; missing fields are null."""
    raw_fields = (
        raw_value.alias(name)
        for name, raw_value in _extract_raw_numeric_fields().items()
    )
    return filter_info_lines(lines).select(
        extract_raw_timestamp(INFO).alias("played_at"), *raw_fields
    )


def parse_plays(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one play per ``[INFO]`` line whose three numeric fields parse, passing through ``extra_columns``.

    ``played_at`` remains an unvalidated string. Duplicate lines and zero or negative durations are kept.
    """
    return (
        _with_numeric_fields(
            filter_info_lines(lines).withColumn(
                "played_at", extract_raw_timestamp(INFO)
            )
        )
        .filter(all_not_null(*_NUMERIC_FIELDS))
        .select(*PLAY_COLUMNS, *extra_columns)
    )


def parse_errors(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse ``failed_at``, ``user_id`` and ``movie_id`` from each ``[ERROR]`` line that has both ids."""
    return (
        _with_numeric_fields(
            lines.filter(has_level(ERROR)).withColumn(
                "failed_at", extract_raw_timestamp(ERROR)
            )
        )
        .filter(all_not_null("user_id", "movie_id"))
        .select("failed_at", "user_id", "movie_id", *extra_columns)
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the play columns and a rejection ``reason`` to every line; ``reason`` is null for plays."""
    reason = (
        when(~has_level(INFO), "not_info")
        .when(size(_split_fields()) <= len(_NUMERIC_FIELDS), "missing_field")
        .when(col("user_id").isNull(), "bad_user")
        .when(col("movie_id").isNull(), "bad_movie")
        .when(col("duration_minutes").isNull(), "bad_duration")
    )
    return _with_numeric_fields(lines).withColumns(
        {"played_at": extract_raw_timestamp(INFO), "reason": reason}
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that do not parse as plays, unchanged, with their rejection ``reason``."""
    return (
        classify_lines(lines)
        .filter(col("reason").isNotNull())
        .select(*lines.columns, "reason")
    )


def filter_by_period(plays: DataFrame, period: str | None) -> DataFrame:
    """Keep plays whose timestamp starts with ``period``, such as ``'2026'``, or all plays if it is ``None``.

    The timestamp is not validated, so an invalid date such as 2026-02-30 still matches 2026.
    """
    return (
        plays if period is None else plays.filter(col("played_at").startswith(period))
    )


def with_time_columns(plays: DataFrame) -> DataFrame:
    """Add ``start_s`` and ``end_s`` in epoch seconds and ``play_date``; all are null for an invalid timestamp."""
    return _with_end_and_date(
        with_columns_evaluated_once(
            plays, start_s=strict_epoch_seconds(col("played_at"))
        )
    )


def _with_end_and_date(plays: DataFrame) -> DataFrame:
    start_s = col("start_s")
    return plays.withColumns(
        {
            "end_s": end_seconds(start_s, col("duration_minutes")),
            "play_date": date_from_epoch(start_s),
        }
    )


def get_timed_plays(plays: DataFrame) -> DataFrame:
    """Return the plays that have a valid timestamp, with the columns added by :func:`with_time_columns`."""
    return with_time_columns(plays).filter(col("start_s").isNotNull())


def deduplicate_plays(plays: DataFrame) -> DataFrame:
    """Return distinct plays, dropping duplicates from redelivered lines."""
    return plays.select(*PLAY_COLUMNS).distinct()


def deduplicate_timed_plays(plays: DataFrame) -> DataFrame:
    """Return the distinct plays from :func:`get_timed_plays`.

    ``played_at`` is dropped because it would double the shuffle size; ``format_epoch_seconds`` restores it.
    """
    return _with_end_and_date(
        get_timed_plays(plays).select(*_TIMED_PLAY_KEY, "duration_minutes").distinct()
    )


def deduplicate_by_max_duration(plays: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_timed_plays`, but keep only the maximum duration per user, title and start time."""
    max_duration = F.max("duration_minutes").alias("duration_minutes")
    return _with_end_and_date(
        get_timed_plays(plays).groupBy(*_TIMED_PLAY_KEY).agg(max_duration)
    )
