"""Maintain the stored catalog and its version history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from watchtally.operators.catalog_changes import (
    apply_changes,
    catalog_history,
    get_current_records,
    init_change_tracking,
)
from watchtally.schemas import CATALOG_CHANGES
from watchtally.sources.snapshots import SnapshotTable


@dataclass(frozen=True)
class CatalogStore:
    """Raw catalog table at ``path``. Retains the latest change for each id, including delete tombstones."""

    spark: SparkSession
    path: str

    def initialise(self, raw_catalog: DataFrame) -> None:
        """Write the initial catalog. No-op if already initialised."""
        if self._table.version() < 0:
            self._table.publish(init_change_tracking(raw_catalog))

    def upsert(self, changes: DataFrame) -> None:
        """Insert, update and delete records. Applying changes is idempotent and order-independent."""
        self._table.publish(
            apply_changes(self._table.read(), changes).hint("rebalance")
        )

    def read(self) -> DataFrame:
        """Read the current raw catalog."""
        return get_current_records(self._table.read())

    @property
    def _table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path, CATALOG_CHANGES)


def write_catalog_history(
    raw_catalog: DataFrame, changes: DataFrame, path: str
) -> DataFrame:
    """Overwrite the table at ``path`` with the catalog's version history, and return the stored rows."""
    history = catalog_history(raw_catalog, changes)
    history.write.mode("overwrite").parquet(path)
    return history.sparkSession.read.schema(history.schema).parquet(path)
