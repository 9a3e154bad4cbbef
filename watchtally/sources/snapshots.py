"""Versioned tables, updated through full snapshots or merge-on-read upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from watchtally.distributed.joins import lookup_join
from watchtally.sources import storage
from watchtally.sources.tables import create_empty_df

_SLOT_PREFIX = "slot-"
_MARKER_PREFIX = "_VERSION-"


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table stored in rotating Parquet folders. The highest version marker identifies the current one.

    A new version may be derived from the current one. Publishing is atomic: readers never see a partial write,
    and a crash leaves the current version intact. Only one writer at a time is supported. A version stays
    readable until its slot is reused, so storage is bounded at ``slots`` copies.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    slots: int = 5

    def version(self) -> int:
        """Return the current version number, or -1 if nothing has been published."""
        return max(self._slot_of_versions())

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``version`` (default: current). The result is empty if nothing has been published."""
        slot_by_version = self._slot_of_versions()
        version = max(slot_by_version) if version is None else version
        if version < 0:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self._folder(slot_by_version[version])
        )

    def read_after(self, version: int) -> DataFrame:
        """Read all retained versions newer than ``version``."""
        folders = [
            self._folder(slot)
            for version_no, slot in self._slot_of_versions().items()
            if version_no > version
        ]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Publish ``df`` as the current snapshot under ``version`` (default: the next version number)."""
        current_version, slot = max(self._slot_of_versions().items())
        version = current_version + 1 if version is None else version
        if version <= current_version:
            raise ValueError(
                f"Cannot publish version {version} of {self.path}: it is at version {current_version}"
            )
        folder = self._folder((slot + 1) % self.slots)
        df.write.mode("overwrite").parquet(folder)
        storage.touch(self.spark, f"{folder}/{_MARKER_PREFIX}{version}")

    def _slot_of_versions(self) -> dict[int, int]:
        slot_by_version = {
            int(marker.removeprefix(_MARKER_PREFIX)): int(
                folder.removeprefix(_SLOT_PREFIX)
            )
            for folder in storage.list_names(self.spark, self.path, f"{_SLOT_PREFIX}*")
            for marker in storage.list_names(
                self.spark, f"{self.path}/{folder}", f"{_MARKER_PREFIX}*"
            )
        }
        return slot_by_version | {-1: -1}

    def _folder(self, slot: int) -> str:
        return f"{self.path}/{_SLOT_PREFIX}{slot}"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table with primary key ``keys``, where each version stores only the changed rows.

    Reads return the latest row per key. After ``fold_every`` versions, the revisions are compacted into a
    snapshot, which bounds both the number of files to read and the storage used.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    fold_every: int = 32

    def version(self) -> int:
        """Return the current version number, or -1 if nothing has been published."""
        return self._revisions.version()

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered by a semi join on all columns of ``only``."""
        snapshot_version = self._snapshots.version()
        df = self._snapshots.read(snapshot_version).union(
            self._revisions.read_after(snapshot_version)
        )
        if only is not None:
            df = lookup_join(df, only, only.columns, "left_semi")
        latest = max_by(
            struct(*df.drop(*self.keys, "revision").columns), "revision"
        ).alias("latest")
        return df.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")

    def revise(self, df: DataFrame, version: int) -> None:
        """Atomically upsert ``df`` as the given version."""
        current_version = self.version()
        if current_version - self._snapshots.version() >= self.fold_every:
            self._publish(self._snapshots, self.read(), current_version)
        self._publish(self._revisions, df, version)

    def _publish(self, table: SnapshotTable, df: DataFrame, version: int) -> None:
        versioned_df = df.withColumn("revision", lit(version).cast("long"))
        table.publish(versioned_df.sortWithinPartitions(*self.keys), version)

    @property
    def _snapshots(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.path}/folded", f"{self.schema}, revision LONG", slots=2
        )

    @property
    def _revisions(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark,
            f"{self.path}/revisions",
            f"{self.schema}, revision LONG",
            2 * self.fold_every,
        )
