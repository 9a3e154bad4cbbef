"""Streaming file sources. Files must be added to the input directory atomically, for example by a rename.

Each batch reads the oldest ``files_per_batch`` new files, or all of them if that is ``None``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from watchtally.schemas import CATALOG_CHANGES, DELIVERED_LINES

FILES_PER_BATCH = 10_000

# By default Spark skips files modified over a week before the newest one, which can drop late or unpacked files.
# maxFileAge cannot be disabled, so use a value larger than any possible difference in modification times.
_UNLIMITED_FILE_AGE = f"{2**62}ms"


def _make_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        maxFileAge=_UNLIMITED_FILE_AGE, recursiveFileLookup=True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def log_file_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Stream raw log lines from text files."""
    return _make_stream_reader(spark, files_per_batch).text(path)


def delivered_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream log lines with ``server`` and ``received_at`` from Parquet files that arrive in order of receipt.

    Downstream jobs evict old state as the watermark advances. Set ``files_per_batch`` only if file
    modification times follow ``received_at`` order, which is not the case for a bulk export.
    """
    return (
        _make_stream_reader(spark, files_per_batch)
        .schema(DELIVERED_LINES)
        .parquet(path)
    )


def catalog_change_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Stream catalog changes from Parquet files."""
    return (
        _make_stream_reader(spark, files_per_batch)
        .schema(CATALOG_CHANGES)
        .parquet(path)
    )
