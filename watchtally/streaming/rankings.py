"""Streaming aggregations for genre watch time and trending titles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from watchtally.distributed.ranking import top_rows_per
from watchtally.functions.numbers import narrow_to_long
from watchtally.functions.times import timestamp_from_epoch
from watchtally.operators.genres import DEFAULT_PERIOD, aggregate_genre_totals
from watchtally.operators.plays import filter_by_period, parse_plays
from watchtally.sources.snapshots import SnapshotTable
from watchtally.streaming.job import StreamJob
from watchtally.streaming.timeliness import watermarked_plays


@dataclass(frozen=True)
class GenreWatchTime(StreamJob):
    """Publish the period's minutes per genre after each batch, including late and duplicate plays.

    The published totals are the only state: one row per genre, versioned by batch id.
    """

    catalog: DataFrame
    period: str | None = DEFAULT_PERIOD

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "totals": filter_by_period(
                parse_plays(stream), self.period
            ).writeStream.foreachBatch(self._add)
        }

    def _add(self, plays: DataFrame, batch_id: int) -> None:
        if self._totals.version() >= batch_id:
            return
        batch_totals = aggregate_genre_totals(plays, self.catalog).select(
            "genre", "minutes"
        )
        totals = (
            batch_totals.unionByName(self._totals.read())
            .groupBy("genre")
            .agg(F.sum("minutes").alias("minutes"))
        )
        self._totals.publish(totals, batch_id)

    def read(self) -> DataFrame:
        return self._totals.read().select(
            "genre", narrow_to_long(col("minutes")).alias("total_minutes")
        )

    @property
    def _totals(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.path}/totals", "genre STRING, minutes DECIMAL(38, 0)"
        )


@dataclass(frozen=True)
class TrendingTitles(StreamJob):
    """Publish the top ``k`` titles by timely play count in each sliding window, including open windows.

    Spark keeps the counts of open windows in state and emits those updated by each batch. Counts only increase,
    so a window's new top ``k`` is a subset of its previous top ``k`` plus the updated titles.
    """

    k: int = 5
    window: str = "24 hours"
    slide: str = "6 hours"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        counts = (
            watermarked_plays(stream)
            .groupBy(F.window("started", self.window, self.slide), "movie_id")
            .agg(count("*").alias("plays"))
            .select(
                timestamp_from_epoch(unix_seconds("window.start")).alias(
                    "window_start"
                ),
                "movie_id",
                "plays",
            )
        )
        return {
            "leaders": counts.writeStream.outputMode("update").foreachBatch(
                self._promote
            )
        }

    def _promote(self, updated_counts: DataFrame, batch_id: int) -> None:
        candidates = self._rank(updated_counts).unionByName(self._leaders.read())
        latest_counts = candidates.groupBy("window_start", "movie_id").agg(
            F.max("plays").alias("plays")
        )
        self._leaders.publish(self._rank(latest_counts))

    def _rank(self, counts: DataFrame) -> DataFrame:
        return top_rows_per(counts, "window_start", [desc("plays"), "movie_id"], self.k)

    def read(self) -> DataFrame:
        return self._leaders.read()

    @property
    def _leaders(self) -> SnapshotTable:
        schema = "window_start TIMESTAMP_NTZ, place INT, movie_id BIGINT, plays BIGINT"
        return SnapshotTable(self.spark, f"{self.path}/leaders", schema)
