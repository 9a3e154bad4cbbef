"""Long-term play history: one row per viewer, title and start time, partitioned by play month."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, substring, when
from pyspark.sql.types import StructType

from watchtally.jobs.erasure import erase_viewers
from watchtally.jobs.ledger import LoadLedger
from watchtally.operators.plays import PLAY_COLUMNS, parse_plays
from watchtally.sources import storage
from watchtally.sources.warehouse import overwrite_partitions, write_warehouse
from watchtally.sources.workspace import release, stage

_KEY_COLUMNS = ("played_at", "user_id", "movie_id")
_PARTITION_COLUMNS = ("play_month",)
_SCHEMA = """played_at STRING, user_id BIGINT, movie_id BIGINT, duration_minutes BIGINT,
    received_at TIMESTAMP_NTZ, outcome STRING, play_month STRING"""


@dataclass(frozen=True)
class PlayArchive:
    """Play history table at ``path``. Each play stores the ``received_at`` of the log line that set its duration."""

    spark: SparkSession
    path: str

    def initialise(self, plays: DataFrame) -> None:
        """Write the initial history, deduplicating plays by maximum duration. No-op if already initialised."""
        if storage.exists(self.spark, self._marker):
            return
        deduplicated = plays.groupBy(*_KEY_COLUMNS).agg(
            F.max("duration_minutes").alias("duration_minutes"),
            lit(None).cast("timestamp_ntz").alias("received_at"),
            lit("inserted").alias("outcome"),
            _month_partition().alias("play_month"),
        )
        overwrite_partitions(
            deduplicated.hint("rebalance", *_PARTITION_COLUMNS),
            self.path,
            _PARTITION_COLUMNS,
        )
        storage.touch(self.spark, self._marker)

    def store_as_given(self, plays: DataFrame) -> None:
        """Overwrite the table with ``plays``, keeping duplicates. The result supports read and erase, but not merge."""
        write_warehouse(
            plays.withColumn("play_month", _month_partition()),
            self.path,
            _PARTITION_COLUMNS,
        )

    def erase(self, requests: DataFrame) -> None:
        """Permanently delete the plays of closed accounts; see :func:`erase_viewers`."""
        erase_viewers(
            requests, self.path, StructType.fromDDL(_SCHEMA), _PARTITION_COLUMNS
        )

    def merge(self, lines: DataFrame) -> DataFrame:
        """Upsert the plays in ``lines``, and return the full history with this merge's ``outcome`` per play.

        The most recently received line sets a play's duration, with ties broken by maximum duration, so
        replaying the same or older logs changes no play. Only the affected month partitions are rewritten.
        """
        if not storage.exists(self.spark, self._marker):
            raise ValueError(f"{self.path} holds no initialised play history")
        play_version = struct("received_at", "duration_minutes")
        plays = LoadLedger(self.spark, self.path).without_erased(
            parse_plays(lines, "received_at")
        )
        latest = plays.groupBy(*_KEY_COLUMNS).agg(F.max(play_version).alias("new"))
        updates = stage(latest, "reports")
        months = [
            month
            for (month,) in updates.select(_month_partition()).distinct().collect()
        ]
        is_affected_month = col("play_month").isin(months)

        latest_version = greatest("old", "new")
        outcome = (
            when(col("old").isNull(), "inserted")
            .when(
                latest_version["duration_minutes"] != col("old.duration_minutes"),
                "updated",
            )
            .otherwise("unchanged")
        )
        merged = (
            self._stored()
            .filter(is_affected_month)
            .select(*_KEY_COLUMNS, play_version.alias("old"))
            .join(updates, list(_KEY_COLUMNS), "full")
            .select(
                *_KEY_COLUMNS, latest_version.alias("winner"), outcome.alias("outcome")
            )
            .select(
                *_KEY_COLUMNS,
                "winner.*",
                "outcome",
                _month_partition().alias("play_month"),
            )
        )
        overwrite_partitions(
            merged.hint("rebalance", *_PARTITION_COLUMNS), self.path, _PARTITION_COLUMNS
        )
        release(updates)
        current_outcome = when(is_affected_month, col("outcome")).otherwise("unchanged")
        return self._stored().select(*PLAY_COLUMNS, current_outcome.alias("outcome"))

    def read(self) -> DataFrame:
        """Read the stored plays."""
        return self._stored().select(*PLAY_COLUMNS)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    @property
    def _marker(self) -> str:
        return f"{self.path}/_INITIALISED"


def _month_partition() -> Column:
    """Return the play's month partition value: ``yyyy-MM`` as logged, or ``undated`` for other formats."""
    month = substring("played_at", 1, len("yyyy-MM"))
    return when(month.rlike(r"^\d{4}-\d\d"), month).otherwise("undated")
