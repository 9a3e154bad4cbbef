"""Streaming binge counts with support for arbitrarily late plays."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, when
from pyspark.sql.streaming import DataStreamWriter

from watchtally.distributed.joins import lookup_join
from watchtally.functions.numbers import zero_if_null
from watchtally.operators import binge
from watchtally.operators.enrichment import filter_matched_plays
from watchtally.operators.plays import parse_plays
from watchtally.sources.snapshots import MergeOnReadTable
from watchtally.sources.warehouse import overwrite_partitions
from watchtally.sources.workspace import release, stage
from watchtally.streaming.job import StreamJob

_PLAY_STATE_SCHEMA = (
    "bucket INT, user_id LONG, played_at STRING, duration_minutes LONG, early_ends LONG"
)
_SEGMENT_SCHEMA = (
    "bucket INT, user_id LONG, stretch STRING, binges LONG, start_s LONG, end_s LONG"
)
_BINGE_COUNT_SCHEMA = "user_id LONG, binge_count LONG"
_NUM_BUCKETS = 256


@dataclass(frozen=True)
class BingeCounts(StreamJob):
    """Publish per-user binge counts after each micro-batch, matching a batch run over all input so far.

    A late play can create or invalidate a binge anywhere in a user's history, so state never expires and
    is unbounded per user. It is therefore stored in tables, one for each of the batch computation's three
    aggregation levels. Each micro-batch recomputes only the ten-day segments in which a user has new plays,
    recounts only those users, and writes only those rows to the tables. Files are sorted by user hash
    bucket so that small batches benefit from data skipping.
    """

    catalog: DataFrame
    max_gap_minutes: int = binge.MAX_GAP_MINUTES

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"counts": parse_plays(stream).writeStream.foreachBatch(self._update)}

    def read(self) -> DataFrame:
        return self._counts.read().filter(col("binge_count") > 0)

    def _update(self, plays: DataFrame, batch_id: int) -> None:
        if self._counts.version() >= batch_id:
            return
        start_aggregates = binge.aggregate_by_start_time(
            filter_matched_plays(plays, self.catalog), self.max_gap_minutes
        )
        batch_aggregates = stage(
            start_aggregates.withColumns(
                {"bucket": _user_bucket(), "days": _segment_partition_value()}
            ),
            "moments",
        )
        partitions, buckets = batch_aggregates.agg(
            collect_set("days"), collect_set("bucket")
        ).first()
        if partitions:
            bucket_filter = (
                col("bucket").isin(buckets)
                if len(buckets) < _NUM_BUCKETS / 2
                else lit(True)
            )
            if self._stretches.version() < batch_id:
                stored_aggregates = self._file(
                    batch_aggregates, partitions, batch_id
                ).filter(bucket_filter)
                self._stretches.revise(
                    self._summarise(batch_aggregates, stored_aggregates), batch_id
                )
            self._counts.revise(
                self._recount(
                    batch_aggregates.select("user_id").distinct(), bucket_filter
                ),
                batch_id,
            )
        release(batch_aggregates)

    def _file(
        self, batch_aggregates: DataFrame, partitions: list[str], batch_id: int
    ) -> DataFrame:
        """Write a batch's start-time aggregates, partitioned by segment, and return all rows in ``partitions``."""
        path = f"{self.path}/moments"
        partitioned = batch_aggregates.withColumn(
            "batch", lit(batch_id)
        ).repartitionByRange("days", "bucket", "played_at")
        overwrite_partitions(
            partitioned.sortWithinPartitions("days", "batch", "bucket"),
            path,
            ["days", "batch"],
        )
        paths = [f"{path}/days={partition}" for partition in partitions]
        return self.spark.read.schema(_PLAY_STATE_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def _summarise(
        self, batch_aggregates: DataFrame, stored_aggregates: DataFrame
    ) -> DataFrame:
        segment = binge.ten_day_bucket()
        affected_keys = batch_aggregates.select(
            "user_id", segment.alias("stretch")
        ).distinct()
        affected_aggregates = lookup_join(
            stored_aggregates.withColumn("stretch", segment),
            affected_keys,
            affected_keys.columns,
            "left_semi",
        )
        summaries = binge.summarise_time_buckets(
            binge.merge_start_aggregates(affected_aggregates), self.max_gap_minutes
        )
        return summaries.withColumn("bucket", _user_bucket())

    def _recount(self, users: DataFrame, bucket_filter: Column) -> DataFrame:
        counts = binge.count_binges(
            self._stretches.read(only=users).filter(bucket_filter), self.max_gap_minutes
        )
        return users.join(counts, "user_id", "left").withColumn(
            "binge_count", zero_if_null("binge_count")
        )

    @property
    def _stretches(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark,
            f"{self.path}/stretches",
            _SEGMENT_SCHEMA,
            ("bucket", "user_id", "stretch"),
        )

    @property
    def _counts(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark, f"{self.path}/counts", _BINGE_COUNT_SCHEMA, ("user_id",)
        )


def _user_bucket() -> Column:
    return pmod(F.hash("user_id"), lit(_NUM_BUCKETS))


def _segment_partition_value() -> Column:
    """Return the ten-day segment as a partition value. Malformed timestamps share one partition."""
    segment = binge.ten_day_bucket()
    return when(segment.rlike(r"^\d{4}-\d\d-\d"), segment).otherwise("undated")
