"""Stable assignment of records to weighted shards by rendezvous hashing. All rows are processed in the JVM."""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    call_function,
    col,
    count,
    from_json,
    least,
    lit,
    ln,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from watchtally.sources import storage
from watchtally.sources.workspace import stage

Shards = int | Mapping[int, float]

_FRACTION_BITS = 52
_NUM_SECTIONS = 16


def rendezvous_shard(key: Column | str, shards: Shards) -> Column:
    """Return the shard id for ``key`` using weighted rendezvous hashing.

    ``shards`` is either a number of equally weighted shards or a mapping from shard id to weight. Each shard id is
    hashed with the key into an exponentially distributed score whose rate is the shard's weight, and the lowest
    score is selected (Schindelhauer and Schomaker, 2005). Shards therefore receive records in proportion to their
    weights. Scores are independent, so adding, removing or reweighting a shard only moves records into or out of
    that shard. Keys are hashed as strings, so their data type may change. Null is treated as a regular key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and every weight must be positive"
        )
    shards_json = json.dumps(
        [{"shard": shard, "weight": weight} for shard, weight in weights.items()]
    )
    key = (col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(entry: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key, entry.shard), 64 - _FRACTION_BITS) + 0.5
        ) / 2**_FRACTION_BITS
        return struct(
            (-ln(uniform) / entry.weight).alias("wait"), entry.shard.alias("shard")
        )

    return array_min(
        transform(
            from_json(lit(shards_json), "ARRAY<STRUCT<shard: INT, weight: DOUBLE>>"),
            score_shard,
        )
    ).shard


def assign_shards(records: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` from :func:`rendezvous_shard`, and ``slot``, a contiguous zero-based index within the shard.

    Each shard's rows are sorted by key hash and distributed round-robin over sixteen sections of its slots, so they
    are well shuffled regardless of input order. Rows with the same key, including null, go to the same shard. Up to
    sixteen of them are spaced a section apart, so a trainer does not read copies of a document consecutively.
    Existing ``shard`` and ``slot`` columns are replaced, and all others pass through unchanged. Empty input
    produces empty output.

    No task needs to hold a whole shard. Rows are sorted once across range partitions, which may split a shard or
    a duplicated key, and each sorted run is offset by the row count of the shard's preceding runs.
    """
    sharded = records.drop("slot").withColumn("shard", rendezvous_shard(key, shards))
    sort_keys = ["shard", "ticket", "key"]
    hashed = sharded.select(
        struct("*").alias("record"),
        "shard",
        xxhash64(col(key).cast("string")).alias("ticket"),
        col(key).alias("key"),
        spark_partition_id().alias("origin"),
    )
    sorted_df = hashed.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    # Range boundaries are sampled, so materialize the partition and row ids before using them.
    id_columns = [
        spark_partition_id().alias("run"),
        monotonically_increasing_id().alias("position"),
    ]
    numbered = stage(sorted_df.select("record", "shard", *id_columns), "shards")

    window = Window.partitionBy("shard")
    runs = numbered.groupBy("shard", "run").agg(
        count("*").alias("rows"), F.min("position").alias("first")
    )
    offset = F.sum("rows").over(window.orderBy("run")) - col("rows") - col("first")
    run_offsets = runs.select(
        "shard",
        "run",
        offset.alias("shift"),
        F.sum("rows").over(window).alias("shard_rows"),
    )
    # Safe to broadcast: the rows are sorted, so there are fewer runs than partitions plus shards.
    joined = numbered.join(broadcast(run_offsets), ["shard", "run"])
    slot = _round_robin_slot(col("position") + col("shift"), col("shard_rows"))
    return joined.select("record.*", slot.alias("slot"))


def write_shards(records: DataFrame, folder: str) -> None:
    """Write the output of :func:`assign_shards` to a new or empty ``folder`` as Parquet, partitioned by ``shard``.

    Reading a shard's files in filename order yields its rows in slot order. Large shards are written by
    multiple tasks. All rows and columns are written unchanged, and empty input produces no shards.
    """
    sorted_df = records.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.mode("append").partitionBy("shard").parquet(
        storage.make_empty_folder(records.sparkSession, folder)
    )


def find_reassigned_records(
    records: DataFrame, shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose ``shard`` changes under the layout ``shards``, with the destination as ``new_shard``.

    Only these rows need to be copied, and finding them requires no shuffle. Rows with the same key, including null,
    move together. Any existing ``new_shard`` column is replaced. Unassigned rows (null shard) are always returned.
    """
    assignments = records.withColumn("new_shard", rendezvous_shard(key, shards))
    return assignments.filter(~col("new_shard").eqNullSafe(col("shard")))


def _round_robin_slot(rank: Column, n_rows: Column) -> Column:
    """Return the slot for ``rank`` when ``n_rows`` rows are distributed round-robin over contiguous sections."""
    section = rank % _NUM_SECTIONS
    index_in_section, min_section_size = (
        call_function("div", n, lit(_NUM_SECTIONS)) for n in (rank, n_rows)
    )
    return (
        section * min_section_size
        + least(section, n_rows % _NUM_SECTIONS)
        + index_in_section
    )
