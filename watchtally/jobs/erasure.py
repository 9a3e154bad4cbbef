"""Delete the plays of closed accounts from stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from watchtally.distributed.joins import salted_lookup
from watchtally.jobs.ledger import LoadLedger
from watchtally.schemas import STORED_PLAYS
from watchtally.sources import storage, warehouse
from watchtally.sources.warehouse import PARTITION_COLUMNS, Partition
from watchtally.sources.workspace import release, stage


def erase_viewers(
    requests: DataFrame,
    path: str,
    schema: StructType = STORED_PLAYS,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
) -> set[Partition]:
    """Delete all plays for each requested ``user_id`` from the table at ``path``, by default a warehouse.

    Rewrites and returns only the affected partitions. Null, duplicate and unknown ids have no effect on the stored
    plays, so the job is idempotent. The accounts are recorded in the ledger first, so later loads, restatements
    and merges exclude them. No intermediate copy of their plays is written.
    """
    spark = requests.sparkSession
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is no table to erase from at {path}")
    accounts = stage(requests.select("user_id").dropna().distinct(), "closed-accounts")
    LoadLedger(spark, path).note_erased(accounts)
    warehouse.recover_interrupted_appends(spark, path, schema, partition_by)

    stored = warehouse.read_warehouse(spark, path, schema)
    affected_partitions = warehouse.collect_partitions(
        salted_lookup(stored, accounts, "user_id", "left_semi"), partition_by
    )
    partition_rows = stored.filter(
        warehouse.build_partition_filter(affected_partitions, partition_by)
    )
    remaining = salted_lookup(partition_rows, accounts, "user_id", "left_anti")
    warehouse.rewrite_partitions(remaining, path, affected_partitions, partition_by)
    release(accounts)
    return affected_partitions
