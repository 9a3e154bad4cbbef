"""Compact the small files that incremental loads leave in the warehouse."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, pmod, when

from watchtally.distributed.joins import lookup_join
from watchtally.schemas import STORED_PLAYS
from watchtally.sources import warehouse
from watchtally.sources.tables import create_empty_df
from watchtally.sources.warehouse import PARTITION_COLUMNS
from watchtally.sources.workspace import stage

TARGET_FILE_BYTES = 128 * 1024 * 1024

_FILE_LISTING_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY, year STRING, country STRING"


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return each partition's data file count, total bytes and largest file size, without opening any files."""
    listing = spark.read.format("binaryFile").schema(_FILE_LISTING_SCHEMA).load(path)
    if not len(listing._jdf.inputFiles()):
        listing = create_empty_df(spark, _FILE_LISTING_SCHEMA)
    return listing.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("files"),
        F.sum("length").alias("bytes"),
        F.max("length").alias("largest"),
    )


def compact_warehouse(
    spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite fragmented partitions into files of about ``target_bytes``, without changing any row.

    A partition smaller than the target becomes one file. A larger one gets at most ``ceil(2 * bytes / target_bytes)``
    files, none larger than twice the target. Partitions already within these limits are skipped.
    Returns each partition's rows and minutes, read after compaction, with ``files_before`` and ``files_after``.

    Compaction changes the compression ratio, so a partition can miss its target and need another pass. Passes repeat
    while they make progress; ``RuntimeError`` is raised if progress stops with a partition still fragmented.
    """
    initial_inventory = inventory = stage(file_inventory(spark, path), "inventory")
    previous_fragmentation = (math.inf,)
    while True:
        fragmented = _find_fragmented_partitions(inventory, target_bytes)
        files_to_write, *fragmentation = fragmented.agg(
            F.sum("wanted_files"), count("*"), F.sum("excess")
        ).first()
        if not files_to_write:
            break
        if tuple(fragmentation) >= previous_fragmentation:
            example = fragmented.select(*PARTITION_COLUMNS).first().asDict()
            raise RuntimeError(
                f"{fragmentation[0]} partitions, such as {example}, do not fit files of {target_bytes} bytes"
            )
        previous_fragmentation = tuple(fragmentation)
        _compact_partitions(spark, path, fragmented, files_to_write)
        inventory = stage(file_inventory(spark, path), "inventory")

    report = warehouse.partition_totals(warehouse.read_warehouse(spark, path))
    for name, file_stats in (
        ("files_before", initial_inventory),
        ("files_after", inventory),
    ):
        report = lookup_join(
            report,
            file_stats.select(*PARTITION_COLUMNS, col("files").alias(name)),
            PARTITION_COLUMNS,
        )
    return report


def _find_fragmented_partitions(inventory: DataFrame, target_bytes: int) -> DataFrame:
    partition_bytes = col("bytes")
    max_files = when(partition_bytes < target_bytes, 1).otherwise(
        ceil(2 * partition_bytes / target_bytes)
    )
    excess_ratio = greatest(
        col("files") / max_files, col("largest") / (2 * target_bytes)
    )
    target_files = ceil(partition_bytes / target_bytes).alias("wanted_files")
    return inventory.filter(excess_ratio > 1).select(
        *PARTITION_COLUMNS, target_files, excess_ratio.alias("excess")
    )


def _compact_partitions(
    spark: SparkSession, path: str, fragmented: DataFrame, n_tasks: int
) -> None:
    """Rewrite each fragmented partition, distributing its rows evenly over consecutive tasks, one per target file.

    Task assignment is deterministic, based on file path and row index, so a retried task gets the same rows.
    """
    stored = warehouse.read_warehouse(spark, path, STORED_PLAYS)
    rows_to_compact = stored.filter(
        warehouse.build_partition_filter(warehouse.collect_partitions(fragmented))
    )
    indexed = rows_to_compact.withColumn(
        "ticket", F.hash("_metadata.file_path") + col("_metadata.row_index")
    )
    task_id = pmod(
        F.hash(*PARTITION_COLUMNS) + pmod("ticket", "wanted_files"), lit(n_tasks)
    ).cast("int")
    repartitioned = lookup_join(indexed, fragmented, PARTITION_COLUMNS).repartitionById(
        n_tasks, task_id
    )
    warehouse.overwrite_partitions(repartitioned.select(stored.columns), path)
