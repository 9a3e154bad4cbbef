"""Explode a count column into repeated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from watchtally.distributed.joins import get_shuffle_partitions

_ROWS_PER_CHUNK = 10_000


def repeat_rows(
    df: DataFrame,
    n_repeats: Column,
    index_col: str,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Repeat each row ``n_repeats`` times, with a 1-based index in ``index_col``.

    Each row is split into chunks, which are repartitioned by ``spread_by`` (default: all columns) and chunk
    start before being exploded. This keeps a large count from building a huge array or overloading one task.
    """
    chunk_start = col("_first")
    chunks = df.filter(n_repeats > 0).withColumn(
        "_first", explode(sequence(lit(1), n_repeats, lit(_ROWS_PER_CHUNK)))
    )
    # Set the partition count explicitly, or AQE would coalesce partitions that look small before the explode.
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        chunks.repartition(n_partitions, *(spread_by or df.columns), chunk_start)
        .withColumn(
            index_col,
            explode(
                sequence(
                    chunk_start, least(chunk_start + _ROWS_PER_CHUNK - 1, n_repeats)
                )
            ),
        )
        .drop("_first")
    )
