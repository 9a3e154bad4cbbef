"""Concurrent stream metrics. Each play covers the half-open interval [start, end).

A sweep line avoids pairwise interval comparisons. Each interval emits a +1 and a -1 delta, the deltas are
summed per second, and their running total gives the number of concurrent streams.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from watchtally.distributed.ordered import with_running_totals
from watchtally.functions.numbers import exact_sum, narrow_to_long
from watchtally.functions.times import DAY_S, HOUR_S, period_index, timestamp_from_epoch
from watchtally.operators.plays import (
    MAX_PLAY_MINUTES,
    deduplicate_timed_plays,
    deduplicate_by_max_duration,
)

_MAX_EPOCH_S = 2**63 - 1


def hours_covered() -> Column:
    """Return the indexes of the clock hours spanned by a timed play with a positive duration."""
    return sequence(
        period_index(col("start_s"), HOUR_S), period_index(col("end_s") - 1, HOUR_S)
    )


def _compute_concurrency_deltas(
    intervals: DataFrame, key: str, start: Column, end: Column
) -> DataFrame:
    """Compute the net ``change`` in the number of active intervals per key and ``second``."""
    endpoints = intervals.select(
        key, posexplode(array(start, end)).alias("is_end", "second")
    )
    return endpoints.groupBy(key, "second").agg(
        F.sum(1 - 2 * col("is_end")).alias("change")
    )


def hourly_concurrency(plays: DataFrame) -> DataFrame:
    """Compute peak concurrent streams and total seconds streamed for each clock hour.

    Duplicate plays and overlong plays from stuck players are excluded. Plays are clipped at hour
    boundaries, so each hour is swept independently over at most 3,601 rows.
    """
    valid_plays = deduplicate_timed_plays(
        plays.filter(col("duration_minutes").between(1, MAX_PLAY_MINUTES))
    )
    hour_start_s = col("hour") * HOUR_S
    deltas = _compute_concurrency_deltas(
        valid_plays.withColumn("hour", explode(hours_covered())),
        "hour",
        start=greatest(col("start_s") - hour_start_s, lit(0)),
        end=least(col("end_s") - hour_start_s, lit(HOUR_S)),
    )
    return (
        deltas.withColumn(
            "streams",
            F.sum("change").over(Window.partitionBy("hour").orderBy("second")),
        )
        .groupBy("hour")
        .agg(
            F.max("streams").alias("peak_streams"),
            F.sum(-col("change") * col("second")).alias("streamed_seconds"),
        )
        .select(
            timestamp_from_epoch(hour_start_s).alias("hour_start"),
            "peak_streams",
            "streamed_seconds",
        )
    )


def overlapping_streams(plays: DataFrame) -> DataFrame:
    """Return accounts with concurrent plays, with their peak, active time (1+ streams) and overlap time (2+)."""
    valid_plays = deduplicate_by_max_duration(plays.filter(col("duration_minutes") > 0))
    deltas = _compute_concurrency_deltas(
        valid_plays, "user_id", col("start_s"), coalesce("end_s", lit(_MAX_EPOCH_S))
    )
    week = period_index(col("second"), 7 * DAY_S)
    return (
        with_running_totals(
            deltas, ["user_id"], ["second"], week, streams=col("change")
        )
        .groupBy("user_id")
        .agg(
            F.max("streams").alias("peak_streams"),
            _seconds_with_at_least(1).alias("active_seconds"),
            _seconds_with_at_least(2).alias("overlap_seconds"),
        )
        .filter(col("peak_streams") >= 2)
    )


def _seconds_with_at_least(min_streams: int) -> Column:
    """Return the seconds with at least ``min_streams`` streams (end times minus start times), or null if unbounded."""
    before = col("streams") - col("change")
    after = col("streams")
    signed_crossing_s = (
        (before >= min_streams).cast("int") - (after >= min_streams).cast("int")
    ) * col("second")
    return when(
        F.max(signed_crossing_s) < _MAX_EPOCH_S,
        narrow_to_long(exact_sum(signed_crossing_s)),
    )
