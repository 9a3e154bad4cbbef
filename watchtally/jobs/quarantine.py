"""Split a delivery into valid plays and quarantined lines that parsing would otherwise drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from watchtally.operators.plays import PLAY_COLUMNS, classify_lines
from watchtally.schemas import DELIVERED_LINES
from watchtally.sources.workspace import stage


def quarantine_logs(lines: DataFrame, plays_path: str, quarantine_path: str) -> None:
    """Overwrite ``plays_path`` with valid plays and ``quarantine_path`` with rejected lines, partitioned by reason.

    Rejected lines are stored unchanged, so that they can be inspected and reprocessed by any job. The logs
    are parsed once, and the raw text of valid lines is dropped before staging.
    """
    is_rejected = col("reason").isNotNull()
    classified = stage(
        classify_lines(lines).withColumn("value", when(is_rejected, col("value"))),
        "verdicts",
    )
    classified.filter(~is_rejected).select(*PLAY_COLUMNS).write.mode(
        "overwrite"
    ).parquet(plays_path)
    rejected = classified.filter(is_rejected).select(*DELIVERED_LINES.names, "reason")
    rejected.write.option("partitionOverwriteMode", "static").parquet(
        quarantine_path, "overwrite", "reason"
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined lines with their rejection ``reason``."""
    return spark.read.schema(f"{DELIVERED_LINES.toDDL()}, reason STRING").parquet(path)
