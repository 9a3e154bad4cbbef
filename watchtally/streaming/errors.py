"""Streaming attribution of error events to the plays they occurred in."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
)
from pyspark.sql.streaming import DataStreamWriter

from watchtally.distributed.joins import lookup_join
from watchtally.functions.numbers import bit_mask, lowest_set_bit
from watchtally.functions.times import (
    HOUR_S,
    MINUTE_S,
    period_index,
    strict_epoch_seconds,
)
from watchtally.operators.concurrency import hours_covered
from watchtally.operators.plays import MAX_PLAY_MINUTES, PLAY_COLUMNS, parse_errors
from watchtally.streaming.job import StreamJob, cached
from watchtally.streaming.timeliness import (
    WatermarkedResultTable,
    compute_watermark,
    is_timely,
    timely_plays,
)

# An event is a play or an error. Errors populate only user_id, movie_id and start_s (the error time).
# The job's table stores open events and matched plays. Only matched plays populate the last two columns.
_EVENT_COLUMNS = (*PLAY_COLUMNS, "start_s", "end_s")
_MATCHED_EVENT_SCHEMA = """played_at STRING, user_id LONG, movie_id LONG, duration_minutes LONG, start_s LONG, end_s LONG,
    errors LONG, first_error_s LONG"""


@dataclass(frozen=True)
class PlayErrors(StreamJob):
    """Report each timely play during which the same user had errors with the same title.

    A play and its errors can arrive in any order, so three days of deduplicated events are kept in state.
    A stream-stream join would emit a row per (play, error) pair; this job only counts the matches.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        plays = (
            timely_plays(stream)
            .filter(col("duration_minutes").between(1, MAX_PLAY_MINUTES))
            .select(*_EVENT_COLUMNS)
        )
        errors = (
            parse_errors(stream, "received_at")
            .withColumn("start_s", strict_epoch_seconds(col("failed_at")))
            .filter(is_timely(col("start_s")))
            .select("user_id", "movie_id", "start_s")
        )
        return {
            "matches": plays.unionByName(
                errors, allowMissingColumns=True
            ).writeStream.foreachBatch(self._match)
        }

    def _match(self, new_events: DataFrame, batch_id: int) -> None:
        table = self._events
        if table.has_applied(batch_id):
            return
        events = new_events.unionByName(
            table.open_rows().select(*_EVENT_COLUMNS)
        ).distinct()
        with cached(events), cached(count_errors(events)) as matched:
            # Retain an error until every play it could match has ended.
            expiry_s = coalesce("end_s", col("start_s") + MAX_PLAY_MINUTES * MINUTE_S)
            is_final = expiry_s <= compute_watermark(events, "start_s")
            open_events = matched.unionByName(events, allowMissingColumns=True).filter(
                ~is_final
            )
            table.advance(
                batch_id, settled=matched.filter(is_final), still_open=open_events
            )

    def read(self) -> DataFrame:
        return (
            self._events.read()
            .filter(col("errors") > 0)
            .select(*PLAY_COLUMNS, "errors", "first_error_s")
        )

    @property
    def _events(self) -> WatermarkedResultTable:
        return WatermarkedResultTable(
            self.spark, f"{self.path}/events", _MATCHED_EVENT_SCHEMA
        )


def count_errors(events: DataFrame) -> DataFrame:
    """Return plays with errors from deduplicated events, with the ``errors`` count and seconds to the first error.

    Error times are packed into one bitmask per user, title and minute. A play therefore joins to at
    most 60 rows for each hour it spans, regardless of the number of errors.
    """
    start_s = col("start_s")
    minute_s = col("minute_s")
    second_of_minute = pmod(start_s, lit(MINUTE_S))
    error_bitmasks = (
        events.filter(col("end_s").isNull())
        .groupBy("user_id", "movie_id", (start_s - second_of_minute).alias("minute_s"))
        .agg(bit_or(bit_mask(second_of_minute)).alias("seconds"))
        .withColumn("hour", period_index(minute_s, HOUR_S))
    )
    plays_by_hour = events.filter(col("end_s").isNotNull()).withColumn(
        "hour", explode(hours_covered())
    )
    play_bitmask = _seconds_bitmask_before(
        col("end_s") - minute_s
    ) - _seconds_bitmask_before(start_s - minute_s)
    overlap_bitmask = col("hits")
    return (
        lookup_join(plays_by_hour, error_bitmasks, ["user_id", "movie_id", "hour"])
        .withColumn("hits", col("seconds").bitwiseAND(play_bitmask))
        .filter(overlap_bitmask > 0)
        .groupBy(*_EVENT_COLUMNS)
        .agg(
            F.sum(bit_count(overlap_bitmask)).alias("errors"),
            (F.min(minute_s + lowest_set_bit(overlap_bitmask)) - start_s).alias(
                "first_error_s"
            ),
        )
    )


def _seconds_bitmask_before(offset_s: Column) -> Column:
    """Return a bitmask of the first ``offset_s`` seconds of a minute, clamping the offset to [0, 60]."""
    return bit_mask(least(greatest(offset_s, lit(0)), lit(MINUTE_S))) - 1
