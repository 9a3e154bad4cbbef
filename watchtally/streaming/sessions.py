"""Streaming sessionisation of plays by user."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from watchtally.functions.times import (
    DAY_S,
    MINUTE_S,
    period_index,
    timestamp_from_epoch,
)
from watchtally.operators.binge import MAX_GAP_MINUTES
from watchtally.operators.plays import MAX_PLAY_MINUTES
from watchtally.streaming.job import StreamJob, cached
from watchtally.streaming.timeliness import (
    WatermarkedResultTable,
    compute_watermark,
    timely_plays,
)

_SESSION_SCHEMA = "user_id LONG, start_s LONG, last_start_s LONG, end_s LONG, plays LONG, total_minutes LONG"


@dataclass(frozen=True)
class ViewingSessions(StreamJob):
    """Merge a user's timely plays into one session if they overlap or are less than ``max_gap_minutes`` apart.

    Spark's session windows would shuffle all plays of a shared account to one task, and would emit a
    session only after it closes. Instead, open sessions are stored as rows that each batch extends and merges.
    """

    max_gap_minutes: int = MAX_GAP_MINUTES

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        plays = timely_plays(stream).filter(
            col("duration_minutes").between(0, MAX_PLAY_MINUTES)
        )
        sessions = plays.select(
            "user_id",
            "start_s",
            col("start_s").alias("last_start_s"),
            "end_s",
            lit(1).alias("plays"),
            col("duration_minutes").alias("total_minutes"),
        )
        return {"sessions": sessions.writeStream.foreachBatch(self._extend)}

    def _extend(self, new_sessions: DataFrame, batch_id: int) -> None:
        table = self._sessions
        gap_s = self.max_gap_minutes * MINUTE_S
        if table.has_applied(batch_id):
            return
        with cached(
            merge_sessions(new_sessions.unionByName(table.open_rows()), gap_s)
        ) as sessions:
            is_final = col("end_s") + gap_s <= compute_watermark(
                sessions, "last_start_s"
            )
            table.advance(
                batch_id,
                settled=sessions.filter(is_final),
                still_open=sessions.filter(~is_final),
            )

    def read(self) -> DataFrame:
        return self._sessions.read().select(
            "user_id",
            timestamp_from_epoch(col("start_s")).alias("session_start"),
            timestamp_from_epoch(col("end_s")).alias("session_end"),
            "plays",
            "total_minutes",
        )

    @property
    def _sessions(self) -> WatermarkedResultTable:
        return WatermarkedResultTable(
            self.spark, f"{self.path}/sessions", _SESSION_SCHEMA
        )


def merge_sessions(sessions: DataFrame, gap_s: int) -> DataFrame:
    """Merge each user's sessions that overlap or are less than ``gap_s`` apart.

    Sessions are merged per second, then per day, then per user. No step sorts more than 86,400 rows per
    account per day, and the last step sorts only a few dozen.
    """
    by_second = _aggregate_sessions(
        sessions.withColumn("second", col("start_s")), "user_id", "second"
    )
    by_day = _merge_adjacent_sessions(
        by_second.withColumn("day", period_index(col("start_s"), DAY_S)),
        gap_s,
        "user_id",
        "day",
    )
    return _merge_adjacent_sessions(by_day, gap_s, "user_id")


def _merge_adjacent_sessions(sessions: DataFrame, gap_s: int, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start_s")
    max_previous_end = F.max("end_s").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = when(col("start_s") - max_previous_end < gap_s, 0).otherwise(1)
    with_session_ids = sessions.withColumn("opens", new_session_flag).withColumn(
        "number", F.sum("opens").over(window)
    )
    return _aggregate_sessions(with_session_ids, *keys, "number").drop("number")


def _aggregate_sessions(sessions: DataFrame, *keys: str) -> DataFrame:
    aggregations = {
        "start_s": F.min,
        "last_start_s": F.max,
        "end_s": F.max,
        "plays": F.sum,
        "total_minutes": F.sum,
    }
    return sessions.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )
