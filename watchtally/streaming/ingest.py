"""Streaming ingestion and deduplication of plays."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from watchtally.jobs.deliveries import load_plays
from watchtally.operators.plays import PLAY_COLUMNS, parse_plays
from watchtally.schemas import ENRICHED_PLAYS, PLAYS
from watchtally.sources.tables import read_or_empty
from watchtally.streaming.job import StreamJob
from watchtally.streaming.timeliness import untimely_plays, watermarked_plays


@dataclass(frozen=True)
class WarehouseIngest(StreamJob):
    """Parse log lines, enrich them with the cleaned ``catalog`` and write them to ``<path>/warehouse``.

    Each batch is a separate load, so a restart neither drops nor duplicates rows. Once the stream has stopped
    after a completed batch, the warehouse supports compaction, restatement and erasure as usual.
    """

    catalog: DataFrame

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"warehouse": parse_plays(stream).writeStream.foreachBatch(self._load)}

    def _load(self, plays: DataFrame, batch_id: int) -> None:
        load_plays(plays, self.catalog, f"batch-{batch_id}", f"{self.path}/warehouse")

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/warehouse", ENRICHED_PLAYS)


@dataclass(frozen=True)
class PlayDeduplication(StreamJob):
    """Write deduplicated timely plays to ``<path>/plays``, and untimely plays to ``<path>/untimely``.

    ``dropDuplicates`` would shuffle every copy of a heavily duplicated line to one task. Partial aggregation
    combines them before the shuffle instead; a play is new if its earliest and latest batch timestamps are equal.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        deduplicated_plays = (
            watermarked_plays(stream)
            .withColumn("batch_time", current_timestamp())
            .groupBy("started", *PLAY_COLUMNS)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
            .select(*PLAY_COLUMNS)
        )
        return {
            "plays": deduplicated_plays.writeStream.outputMode("update").foreachBatch(
                self._write_batch
            ),
            "untimely": untimely_plays(stream)
            .writeStream.format("parquet")
            .option("path", f"{self.path}/untimely"),
        }

    def _write_batch(self, plays: DataFrame, batch_id: int) -> None:
        plays.write.mode("overwrite").parquet(f"{self.path}/plays/batch={batch_id}")

    def read(self) -> DataFrame:
        return self._read("plays")

    def read_untimely(self) -> DataFrame:
        """Return plays that arrived too early or too late, or have an invalid timestamp."""
        return self._read("untimely")

    def _read(self, table_name: str) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/{table_name}", PLAYS).select(
            *PLAY_COLUMNS
        )
