"""Staging of intermediate results in shared storage, so that they survive executor loss."""

import tempfile
from concurrent.futures import ThreadPoolExecutor
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from watchtally.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_staged_folders: WeakKeyDictionary[DataFrame, storage.TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it then works in the temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_work_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage and return its path. It is deleted on application exit."""
    return storage.TemporaryFolder(spark, get_shared_folder(spark), prefix).path


def stage(rows: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table with the given write ``options`` and read it back.

    Unlike caching, this truncates the lineage, survives executor loss, allows column pruning
    and provides size statistics for later broadcast decisions. The table is deleted by
    :func:`release` or on application exit.
    """
    spark = rows.sparkSession
    folder = storage.TemporaryFolder(spark, get_shared_folder(spark), prefix)
    rows.write.options(**options).parquet(f"{folder.path}/rows")
    staged_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _staged_folders[staged_df] = folder
    return staged_df


def stage_concurrently(**tables: DataFrame) -> list[DataFrame]:
    """Run :func:`stage` on independent DataFrames concurrently to improve core utilization.

    The jobs inherit the caller's tags and can be cancelled by tag. Failures are raised after all jobs finish.
    """
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(df.sparkSession)(stage), df, prefix)
            for prefix, df in tables.items()
        ]
    return [future.result() for future in futures]


def release(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`stage`. They must not be read afterwards."""
    for df in staged_dfs:
        _staged_folders.pop(df).remove()


def restage(previous_df: DataFrame, rows: DataFrame, prefix: str) -> DataFrame:
    """Stage ``rows`` for the next iteration, then release the previous iteration's table."""
    staged_df = stage(rows, prefix)
    release(previous_df)
    return staged_df
