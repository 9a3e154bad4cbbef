"""Streaming upserts of change records into the cleaned catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from watchtally.operators.catalog import clean_catalog
from watchtally.operators.catalog_changes import (
    apply_changes,
    get_current_records,
    get_latest_changes,
    init_change_tracking,
)
from watchtally.sources.snapshots import MergeOnReadTable, SnapshotTable
from watchtally.streaming.job import StreamJob, cached


@dataclass(frozen=True)
class CatalogUpsert(StreamJob):
    """Start from the cleaned ``catalog`` and publish a new version after each batch of changes.

    The base catalog is written once. Each batch then writes one row per affected id: its latest change,
    which is a tombstone for a delete. Out-of-order and duplicate changes therefore do not affect the
    result, and the amount written per batch is independent of catalog size.
    """

    catalog: DataFrame

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"catalog": clean_catalog(stream).writeStream.foreachBatch(self._apply)}

    def read(self) -> DataFrame:
        base_catalog = self.catalog if self._start.version() < 0 else self._start.read()
        return get_current_records(
            apply_changes(init_change_tracking(base_catalog), self._edits.read())
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        if self._start.version() < 0:
            self._start.publish(self.catalog)
        if self._edits.version() < batch_id:
            with cached(changes):
                existing_changes = self._edits.read(
                    only=changes.select("id").distinct()
                )
                self._edits.revise(
                    get_latest_changes(existing_changes.unionByName(changes), "id"),
                    batch_id,
                )

    @property
    def _start(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/start", self.catalog.schema)

    @property
    def _edits(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark,
            f"{self.path}/edits",
            init_change_tracking(self.catalog).schema.toDDL(),
            ("id",),
        )
