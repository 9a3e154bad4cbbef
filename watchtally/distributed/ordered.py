"""Window functions for skewed keys that may have too many rows for one task.

A window partitioned by user would sort a shared guest account, with a large share of all plays, in a
single task. Here each key's rows are split into range buckets, such as days, that are sorted
independently; only one or two rows per bucket are needed to combine them. The bucket expression, ``stretch``,
must be non-null and non-decreasing in the sort order. It affects only the partitioning, not the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from watchtally.functions.numbers import zero_if_null
from watchtally.sources.workspace import stage


def with_lag_lead(
    rows: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    stretch: Column,
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_<name>`` (lag) and ``next_<name>`` (lead) per key for the named columns.

    They are null on a key's first and last row respectively. ``order_by`` must have no ties within a key.
    Rows are shuffled once, by key and bucket. Only each bucket's first and last rows are shuffled again.
    """
    is_first = col("_is_first")
    is_last = col("_is_last")
    bucket_window = Window.partitionBy(key, "_stretch").orderBy(*order_by)
    key_window = Window.partitionBy(key).orderBy(*order_by)
    column_specs = {f"previous_{name}": (lag(name), is_first) for name in previous}
    column_specs |= {f"next_{name}": (lead(name), is_last) for name in following}

    bucket_cols = {
        name: window_func.over(bucket_window)
        for name, (window_func, _) in column_specs.items()
    }
    bucket_cols["_is_first"] = lag(lit(False), default=True).over(bucket_window)
    bucket_cols["_is_last"] = lead(lit(False), default=True).over(bucket_window)
    boundary_cols = {
        name: when(is_boundary, window_func.over(key_window)).otherwise(col(name))
        for name, (window_func, is_boundary) in column_specs.items()
    }
    bucketed_df = rows.withColumn("_stretch", stretch).withColumns(bucket_cols)
    boundary_df = bucketed_df.filter(is_first | is_last).withColumns(boundary_cols)
    return (
        bucketed_df.filter(~is_first & ~is_last)
        .union(boundary_df)
        .select(*rows.columns, *column_specs)
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    stretch: Column,
    **measures: Column,
) -> DataFrame:
    """Add a running total ``<name>`` and an overall total ``<name>_overall`` per key for each named measure.

    ``rows`` is read twice, so it should be materialized or come directly from an aggregation.
    """
    bucketed_df = rows.withColumn("_stretch", stretch)
    # The join and the window share one shuffle. The struct makes the join null-safe, and the hash speeds up sorting.
    join_keys = {
        "_group_hash": xxhash64(*keys, "_stretch"),
        "_group": struct(*keys, "_stretch"),
    }
    key_window = Window.partitionBy(*keys).orderBy("_stretch")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*keys, "_stretch")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *(column.alias(name) for name, column in join_keys.items()),
            *(
                zero_if_null(F.sum(name).over(preceding_window)).alias(
                    f"_before_{name}"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_overall")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy(*join_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.withColumns(join_keys)
        .join(offsets_df, list(join_keys))
        .select(
            *rows.columns,
            *(
                (col(f"_before_{name}") + F.sum(measure).over(running_window)).alias(
                    name
                )
                for name, measure in measures.items()
            ),
            *(f"{name}_overall" for name in measures),
        )
    )


def with_global_running_totals(
    rows: DataFrame, order_by: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Apply :func:`with_running_totals` across all rows, using Spark's range partitions as the buckets.

    Range boundaries come from sampling, so the partition IDs are materialized before they are used.
    """
    partitioned_df = stage(
        rows.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    return with_running_totals(
        partitioned_df, [], order_by, col("_range"), **measures
    ).drop("_range")
