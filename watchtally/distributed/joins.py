"""Lookup joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

# Compressed size on disk: about three million titles, which take up to 500 MB of executor memory.
CATALOG_BROADCAST_BYTES = 64 * 1024 * 1024

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_MIN_SALTS = 8

# Broadcast a table repeatedly only if it is this small, or if that avoids shuffling this many times its size.
_SMALL_TABLE_BYTES = 1024 * 1024
_MIN_BROADCAST_GAIN = 100


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate for ``df`` without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def row_salt(rows: DataFrame) -> Column:
    """Return a salt that distributes rows evenly, including exact duplicates.

    Duplicates differ only in their input partition ID. Unlike a random salt, that is stable across task retries.
    """
    return F.hash(*rows.columns).cast("long") + spark_partition_id()


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on shared key columns, using null-safe equality.

    The lookup table is broadcast only if it is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise
    both sides are shuffled and adaptive query execution (AQE) splits the skewed partitions. AQE skips
    this for a join that shares its shuffle with an adjacent aggregation; the null-safe comparison
    forces a separate shuffle. Consecutive lookups on the same keys would still share one,
    so join those lookup tables to each other first.
    """
    return _null_safe_join(
        rows,
        lookup_df,
        _as_list(on),
        how,
        broadcast=estimate_size_bytes(lookup_df)
        <= _get_broadcast_threshold(lookup_df.sparkSession),
    )


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join raw rows to a catalog-sized table like :func:`lookup_join`, scanning the rows only once.

    ``how`` must be ``inner`` or a left join type.

    The lookup table is broadcast if it is within ``broadcast_bytes``, which defaults to the session's threshold if
    explicitly set, and otherwise to ``CATALOG_BROADCAST_BYTES``. Above that, every key is salted and the lookup
    table is replicated once per salt. This needs no extra scan to find hot keys, and it handles skew from
    duplicate rows, which AQE misses because it measures compressed bytes.
    """
    spark = lookup_df.sparkSession
    keys = _as_list(on)
    lookup_bytes = estimate_size_bytes(lookup_df)
    if broadcast_bytes is None:
        broadcast_bytes = (
            _get_broadcast_threshold(spark)
            if spark.conf.get(_BROADCAST_THRESHOLD_KEY, None)
            else CATALOG_BROADCAST_BYTES
        )
    if lookup_bytes <= broadcast_bytes:
        return _null_safe_join(rows, lookup_df, keys, how, broadcast=True)

    # Use enough salts to balance a key with a third of the rows, provided the replicated table stays relatively small.
    salt_budget = (
        0
        if rows.isStreaming
        else estimate_size_bytes(rows) // (4 * max(lookup_bytes, 1))
    )
    n_salts = max(_MIN_SALTS, min(salt_budget, get_shuffle_partitions(spark) // 3))
    return _salted_join(rows, lookup_df, keys, how, lit(n_salts))


def stored_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join materialized rows like :func:`salted_lookup`, for jobs that reuse a table across iterations or batches.

    Every broadcast goes through the driver again, so ``broadcast_bytes`` defaults to the larger of 1 MB and 1% of
    the size of ``rows``, capped at the session's threshold. Above that, rows are counted by the first join key and
    only the hot keys are salted. For a small batch, the lookup table is first filtered to the batch's keys.
    """
    spark = lookup_df.sparkSession
    keys = _as_list(on)
    rows_bytes = estimate_size_bytes(rows)
    if broadcast_bytes is None:
        broadcast_bytes = min(
            _get_broadcast_threshold(spark),
            max(_SMALL_TABLE_BYTES, rows_bytes // _MIN_BROADCAST_GAIN),
        )
    if estimate_size_bytes(lookup_df) <= broadcast_bytes:
        return _null_safe_join(rows, lookup_df, keys, how, broadcast=True)
    if rows_bytes <= min(_get_broadcast_threshold(spark), _SMALL_TABLE_BYTES):
        lookup_df = _null_safe_join(
            lookup_df, rows.select(*keys).distinct(), keys, "left_semi", broadcast=True
        )

    n_partitions = get_shuffle_partitions(spark)
    n_salts = max(_MIN_SALTS, n_partitions)
    # The collect is bounded: at most 2 * n_partitions keys can exceed half the average partition size.
    is_hot = col("count") > max(rows.count() / (2 * n_partitions), n_salts)
    hot_keys = [
        value for value, _ in rows.groupBy(keys[0]).count().filter(is_hot).collect()
    ]
    return _salted_join(
        rows,
        lookup_df,
        keys,
        how,
        when(col(keys[0]).isin(hot_keys), n_salts).otherwise(1),
    )


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    n_salts: Column,
) -> DataFrame:
    salted_df = rows.withColumn("_salt", pmod(row_salt(rows), n_salts).cast("int"))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return _null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how, broadcast=False
    ).drop("_salt")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _null_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    broadcast: bool,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    right_df = lookup_df.withColumnsRenamed(key_aliases)
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in key_aliases.items()
    ]
    return rows.join(
        F.broadcast(right_df) if broadcast else right_df, conditions, how
    ).drop(*key_aliases.values())
