"""Table metadata that tracks started loads and erased accounts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, substring, when

from watchtally.distributed.joins import salted_lookup
from watchtally.functions.columns import require_columns
from watchtally.schemas import STORED_PLAYS
from watchtally.sources import storage
from watchtally.sources.tables import read_or_empty
from watchtally.sources.warehouse import read_warehouse


def delivery_id(received_at: Column) -> Column:
    """Return the ``load_id`` of a log line's delivery: the month it was received, as ``yyyy-MM``."""
    return substring(received_at.cast("string"), 1, len("yyyy-MM"))


@dataclass(frozen=True)
class LoadLedger:
    """Load and erasure metadata in a hidden directory under ``path``. A full table overwrite also deletes it."""

    spark: SparkSession
    path: str

    def has_begun(self, load_id: str) -> bool:
        """Return whether this load has started, meaning the table may contain its rows."""
        return storage.exists(self.spark, f"{self._loads}/{load_id}")

    def begin(self, load_id: str) -> None:
        """Mark a load as started. Call this before writing any of its rows."""
        storage.touch(self.spark, f"{self._loads}/{load_id}")

    def note_erased(self, accounts: DataFrame) -> None:
        """Record each ``user_id`` as erased, so that later jobs do not reinsert its plays."""
        accounts.join(self._erased(), "user_id", "left_anti").write.mode(
            "append"
        ).parquet(self._erased_accounts)

    def without_erased(self, plays: DataFrame) -> DataFrame:
        """Filter out the plays of erased accounts."""
        if not storage.exists(self.spark, self._erased_accounts):
            return plays
        return salted_lookup(plays, self._erased(), "user_id", "left_anti")

    def expected_plays(self, plays: DataFrame) -> DataFrame:
        """Return the ``plays`` that the warehouse should contain, each with its ``load_id``.

        If monthly deliveries have been loaded, ``plays`` must have a ``received_at`` column. Plays from other months
        are included only if the warehouse also has rows not loaded from a delivery, such as those from a full build.
        """
        loaded_months = storage.list_names(self.spark, self._loads, "????-??")
        if not loaded_months:
            return self.without_erased(plays).withColumn(
                "load_id", lit(None).cast("string")
            )
        require_columns(plays, ["received_at"])
        month = delivery_id(col("received_at"))
        with_load_id = self.without_erased(plays).withColumn(
            "load_id", when(month.isin(loaded_months), month)
        )
        stored = read_warehouse(self.spark, self.path, STORED_PLAYS)
        has_only_deliveries = stored.filter(
            isnull("load_id") | ~col("load_id").isin(loaded_months)
        ).isEmpty()
        return (
            with_load_id.dropna(subset="load_id")
            if has_only_deliveries
            else with_load_id
        )

    def _erased(self) -> DataFrame:
        return read_or_empty(self.spark, self._erased_accounts, "user_id BIGINT")

    @property
    def _loads(self) -> str:
        return f"{self.path}/_ledger/loads"

    @property
    def _erased_accounts(self) -> str:
        return f"{self.path}/_ledger/erased"
