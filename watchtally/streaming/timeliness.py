"""Late-data filtering, watermarks and result finalisation for jobs that evict old state."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_dt_interval,
    timestamp_seconds,
)

from watchtally.functions.times import (
    HOUR_S,
    strict_epoch_seconds,
    timestamp_from_epoch,
)
from watchtally.operators.log_quality import LATE_AFTER_S
from watchtally.operators.plays import (
    INFO,
    extract_raw_timestamp,
    parse_plays,
    with_time_columns,
)
from watchtally.sources.snapshots import SnapshotTable

# Retain state an hour beyond the allowed lateness, since files from different servers arrive out of order.
RETENTION_S = LATE_AFTER_S + HOUR_S


def is_timely(event_time_s: Column) -> Column:
    """Return whether a line has a valid event time and was received 0 to 48 hours after it."""
    delay = col("received_at") - timestamp_from_epoch(event_time_s)
    return coalesce(
        delay.between(make_dt_interval(), make_dt_interval(secs=lit(LATE_AFTER_S))),
        lit(False),
    )


def timely_plays(lines: DataFrame) -> DataFrame:
    """Return plays received within the allowed lateness, with their start and end times."""
    return with_time_columns(parse_plays(lines, "received_at")).filter(
        is_timely(col("start_s"))
    )


def untimely_plays(lines: DataFrame) -> DataFrame:
    """Return plays that fail ``is_timely``. These are rare, so lines are filtered by timestamp before full parsing."""
    return parse_plays(
        lines.filter(~is_timely(strict_epoch_seconds(extract_raw_timestamp(INFO)))),
        "received_at",
    )


def watermarked_plays(lines: DataFrame) -> DataFrame:
    """Return timely plays with a watermark on their start time, ``started``.

    Plays are filtered first so that an incorrect far-future timestamp cannot advance the watermark.
    """
    plays = timely_plays(lines).withColumn("started", timestamp_seconds("start_s"))
    return plays.withWatermark("started", f"{RETENTION_S} seconds")


@dataclass(frozen=True)
class WatermarkedResultTable:
    """A result table whose rows can be updated until the watermark passes them.

    Only *open* rows are carried between batches as state; a row that timely data can no longer affect
    is final (*settled*) and written once. Reads return both, and replayed batches are detected and skipped.
    """

    spark: SparkSession
    path: str
    schema: str

    def has_applied(self, batch_id: int) -> bool:
        """Return whether this batch was already committed before a restart."""
        return self._open.version() >= batch_id

    def open_rows(self) -> DataFrame:
        """Return the rows that the next batch may still update."""
        return self._open.read()

    def advance(self, batch_id: int, settled: DataFrame, still_open: DataFrame) -> None:
        """Write a batch's results. Publishing the open rows is the last step and commits the batch."""
        settled.write.mode("overwrite").parquet(f"{self.path}/settled/batch={batch_id}")
        self._open.publish(still_open, batch_id)

    def read(self) -> DataFrame:
        """Return all settled and open rows as of the last committed batch."""
        last_batch_id = self._open.version()
        still_open = self._open.read(last_batch_id)
        if last_batch_id < 0:
            return still_open
        settled = self.spark.read.schema(f"{self.schema}, batch BIGINT").parquet(
            f"{self.path}/settled"
        )
        return (
            settled.filter(col("batch") <= last_batch_id)
            .drop("batch")
            .unionByName(still_open)
        )

    @property
    def _open(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/open", self.schema)


def compute_watermark(df: DataFrame, event_time_col: str) -> int:
    """Return the watermark in epoch seconds: a lower bound on the event time of timely lines arriving after ``df``."""
    (max_event_time_s,) = df.agg(F.max(event_time_col)).first()
    return (max_event_time_s or 0) - RETENTION_S
