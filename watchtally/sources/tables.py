"""Parquet table readers. The six input tables are stored in one folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchtally import schemas
from watchtally.sources import storage

TABLE_SCHEMAS = {
    "playback_logs": schemas.DELIVERED_LINES,
    "play_archive": schemas.PLAYS,
    "movie_catalog": schemas.RAW_CATALOG,
    "catalog_csv": schemas.CATALOG_LINES,
    "catalog_changes": schemas.CATALOG_CHANGES,
    "erasure_requests": schemas.ERASURE_REQUESTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, which may be a single Parquet file or a folder of them."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so no tasks are run."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if storage.exists(spark, path)
        else create_empty_df(spark, schema)
    )
