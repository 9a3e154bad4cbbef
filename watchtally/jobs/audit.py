"""Reconcile the warehouse against a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when, xxhash64

from watchtally.functions.numbers import widen_to_decimal
from watchtally.jobs.ledger import LoadLedger
from watchtally.operators.enrichment import enrich_plays
from watchtally.schemas import ENRICHED_PLAYS
from watchtally.sources.warehouse import (
    PARTITION_COLUMNS,
    normalize_partition_values,
    read_warehouse,
)


def audit_warehouse(plays: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Compare the warehouse with a full rebuild from its expected plays; see :func:`compare_partitions`."""
    spark = plays.sparkSession
    expected = enrich_plays(LoadLedger(spark, path).expected_plays(plays), catalog)
    return compare_partitions(
        read_warehouse(spark, path), normalize_partition_values(expected)
    )


def compare_partitions(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return each partition's ``stored_rows``, ``expected_rows`` and ``status``: ok, missing, surplus or differs.

    Only partial aggregates are shuffled. Each partition's checksum adds the 64-bit hashes of stored rows and
    subtracts those of expected rows, so equal contents sum to zero regardless of row order or file layout.
    Duplicate rows are counted.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(
        *ENRICHED_PLAYS.names, *(isnull(name) for name in ENRICHED_PLAYS.names)
    )
    stored_hashes, expected_hashes = (
        df.select(
            *PARTITION_COLUMNS,
            lit(sign).alias("sign"),
            widen_to_decimal(row_hash).alias("hash")
        )
        for df, sign in ((stored, 1), (expected, -1))
    )
    status = (
        when(col("stored_rows") == 0, "missing")
        .when(col("expected_rows") == 0, "surplus")
        .when(col("balance") != 0, "differs")
        .otherwise("ok")
    )
    return (
        stored_hashes.unionByName(expected_hashes)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count_if(col("sign") > 0).alias("stored_rows"),
            count_if(col("sign") < 0).alias("expected_rows"),
            F.sum(col("sign") * col("hash")).alias("balance"),
        )
        .select(
            *PARTITION_COLUMNS, "stored_rows", "expected_rows", status.alias("status")
        )
    )
