"""Warehouse I/O for enriched plays, stored as Parquet partitioned by ``year=.../country=...``.

Both partition columns describe the title (its release year and catalog country), not the play or the
viewer. Null and empty values share Spark's default partition and are read back as null. Every job uses
this layout. Rows appended by a load record its id in the ``load_id`` column.
"""

from collections.abc import Iterable, Sequence, Set
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    lit,
    nullif,
    octet_length,
    pmod,
    regexp_count,
)
from pyspark.sql.types import StructType

from watchtally.distributed.joins import lookup_join, row_salt, get_shuffle_partitions
from watchtally.functions.columns import require_columns
from watchtally.functions.numbers import exact_sum, narrow_to_long
from watchtally.schemas import ENRICHED_PLAYS, STORED_PLAYS
from watchtally.sources import storage
from watchtally.sources.tables import create_empty_df
from watchtally.sources.workspace import release, stage

PARTITION_COLUMNS = ("year", "country")

Partition = tuple[str | None, ...]

# The file system limit on name length, the characters that Spark percent-encodes as three bytes in
# partition paths, and the partition value reserved for null.
_MAX_FOLDER_BYTES = 255
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MIN_ROWS_PER_SPLIT = 25_000


def normalize_partition_values(df: DataFrame) -> DataFrame:
    """Replace empty year and country values with null, matching how they are read back."""
    return df.withColumns({name: nullif(name, lit("")) for name in PARTITION_COLUMNS})


def rebalance_for_write(
    df: DataFrame, partition_by: Sequence[str] = PARTITION_COLUMNS
) -> DataFrame:
    """Rebalance ``df`` by its partition columns for writing, salting skewed partitions.

    Rows are counted per partition first, so materialize ``df`` if it is expensive to compute. Raises
    ``ValueError`` before anything is written if a column is missing or a value is not a valid folder name.
    """
    return _rebalance_by_counts(
        df, _count_rows_per_partition(df, partition_by), partition_by
    )


def _count_rows_per_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    require_columns(df, partition_by)
    return df.groupBy(*partition_by).count()


def _rebalance_by_counts(
    df: DataFrame, counts_df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    spark = df.sparkSession
    n_tasks = get_shuffle_partitions(spark)
    is_unwritable = reduce(or_, map(_is_invalid_partition_value, partition_by))
    counts_df = counts_df.withColumn("is_unwritable", is_unwritable)
    # At most n_tasks partitions can exceed one task's share of the rows, so only collect that many.
    largest = (
        counts_df.orderBy(desc("is_unwritable"), desc("count")).limit(n_tasks).toArrow()
    )
    if (
        invalid_partitions := largest.filter(largest["is_unwritable"])
        .select(list(partition_by))
        .to_pylist()
    ):
        raise ValueError(
            f"The partition {invalid_partitions[0]} cannot be named as a folder"
        )

    counts = largest["count"].to_numpy()
    n_splits = -(-counts // max(counts.sum() // n_tasks, _MIN_ROWS_PER_SPLIT))
    if (n_splits <= 1).all():
        return df.hint("rebalance", *partition_by)
    splits_df = spark.createDataFrame(
        largest.select(list(partition_by)).append_column("_pieces", pa.array(n_splits))
    )
    joined_df = lookup_join(df, broadcast(splits_df), partition_by, "left")
    salt = pmod(row_salt(df), "_pieces").alias("_piece")
    return (
        joined_df.select(*df.columns, salt)
        .hint("rebalance", *partition_by, "_piece")
        .drop("_piece")
    )


def _is_invalid_partition_value(name: str) -> Column:
    value = coalesce(col(name).cast("string"), lit(""))
    folder_bytes = (
        len(f"{name}=")
        + octet_length(value)
        + 2 * regexp_count(value, lit(_ESCAPED_CHARS_PATTERN))
    )
    return (
        (folder_bytes > _MAX_FOLDER_BYTES)
        | value.contains("\x00")
        | (value == _HIVE_DEFAULT_PARTITION)
    )


def write_warehouse(
    df: DataFrame, path: str, partition_by: Sequence[str] = PARTITION_COLUMNS
) -> None:
    """Overwrite everything at ``path`` with ``df``, including partitions that receive no new rows.

    The validation in :func:`rebalance_for_write` runs before the output is modified.
    """
    _make_overwrite_writer(
        rebalance_for_write(df, partition_by), partition_by, "static"
    ).parquet(path)


def append_files(
    df: DataFrame, path: str, partition_by: Sequence[str] = PARTITION_COLUMNS
) -> None:
    """Append ``df`` as one new file per task and partition. Not idempotent: a retry writes duplicate rows."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def recover_interrupted_appends(
    spark: SparkSession,
    path: str,
    schema: StructType = STORED_PLAYS,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
) -> None:
    """Commit files left in ``_temporary`` by an interrupted append, by appending an empty DataFrame.

    Otherwise the next append would commit them silently, after the table has already been checked.
    """
    if storage.exists(spark, f"{path}/_temporary"):
        append_files(create_empty_df(spark, schema), path, partition_by)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str] = PARTITION_COLUMNS
) -> None:
    """Overwrite only the partitions present in ``df``, writing one file per task and partition.

    The old files stay in place until all new ones are written, so ``df`` may read from them.
    """
    _make_overwrite_writer(df, partition_by, "dynamic").parquet(path)


def rewrite_partitions(
    df: DataFrame,
    path: str,
    partitions: Set[Partition],
    partition_by: Sequence[str] = PARTITION_COLUMNS,
) -> None:
    """Replace the contents of ``partitions`` with ``df``, deleting any that receive no rows."""
    if not partitions:
        return
    # Each action on df reruns its broadcasts, so count once to find both the empty and the skewed partitions.
    counts_df = stage(_count_rows_per_partition(df, partition_by), "folder-sizes")
    spark = df.sparkSession
    empty_partitions = partitions - collect_partitions(counts_df, partition_by)
    overwrite_partitions(
        _rebalance_by_counts(df, counts_df, partition_by), path, partition_by
    )
    release(counts_df)
    # Dynamic overwrite skips partitions that receive no rows, so clear those with a static overwrite.
    spec = ", ".join(f"{name} = :{name}" for name in partition_by)
    statement = (
        f"INSERT OVERWRITE {{target}} PARTITION ({spec}) SELECT * FROM {{nothing}}"
    )
    empty_df = create_empty_df(spark, df.schema).drop(*partition_by)
    for partition in empty_partitions:
        target_df = (
            spark.read.schema(df.schema)
            .option("partitionOverwriteMode", "static")
            .parquet(path)
        )
        spark.sql(
            statement,
            args=dict(zip(partition_by, partition)),
            target=target_df,
            nothing=empty_df,
        )


def _make_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrameWriter:
    # Set the mode on the writer so that the session config cannot change which partitions are overwritten.
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy(*partition_by)
    )


def read_warehouse(
    spark: SparkSession, path: str, schema: StructType = ENRICHED_PLAYS
) -> DataFrame:
    """Read all rows. The explicit schema keeps ``year`` a string and makes an empty warehouse readable."""
    return spark.read.schema(schema).parquet(path)


def read_partition(
    spark: SparkSession, path: str, year: str, country: str
) -> DataFrame:
    """Read one release year and country by exact string match. All other partitions are pruned."""
    return read_warehouse(spark, path).filter(
        (col("year") == year) & (col("country") == country)
    )


def collect_partitions(
    df: DataFrame, partition_by: Sequence[str] = PARTITION_COLUMNS
) -> set[Partition]:
    """Collect the distinct partition values in ``df``, treating empty strings as null."""
    return set(
        map(
            tuple,
            df.select(*(nullif(name, lit("")) for name in partition_by))
            .distinct()
            .collect(),
        )
    )


def partition_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``n_rows`` and ``total_minutes`` by ``keys`` and the partition columns."""
    aggregates = count("*").alias("n_rows"), narrow_to_long(
        exact_sum("duration_minutes")
    ).alias("total_minutes")
    return df.groupBy(*keys, *PARTITION_COLUMNS).agg(*aggregates)


def build_partition_filter(
    partitions: Iterable[Partition], partition_by: Sequence[str] = PARTITION_COLUMNS
) -> Column:
    """Build a predicate matching ``partitions`` that Spark can use for partition pruning."""
    # NUL is a safe separator because it cannot appear in a folder name.
    partition_key = concat_ws(
        "\x00", *(coalesce(name, lit("")) for name in partition_by)
    )
    return partition_key.isin(
        ["\x00".join(value or "" for value in partition) for partition in partitions]
    )
