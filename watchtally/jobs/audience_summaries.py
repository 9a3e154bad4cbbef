"""Storage for daily audience sketches, used to estimate reach over any period."""

from pyspark.sql import DataFrame, SparkSession

from watchtally.operators.sketches import build_daily_audience_summaries


def write_audience_summaries(plays: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` with one bounded-size summary per day."""
    build_daily_audience_summaries(plays).write.mode("overwrite").parquet(path)


def read_audience_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored summaries. The source plays are not required."""
    return spark.read.schema("play_date DATE, plays BIGINT, audience BINARY").parquet(
        path
    )
