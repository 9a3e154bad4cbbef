import math
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_frame,
    indexed_documents_frame,
    generate_text,
    records,
)
from tests.support import rows, settings
from watchtally.llm.sharding import (
    assign_shards,
    find_reassigned_records,
    rendezvous_shard,
    write_shards,
)

pytestmark = pytest.mark.usefixtures("without_python_tasks")


def brute_force_shard(key, weights):
    def compute_score(shard):
        hash_value = xxhash.xxh64_intdigest(
            shard.to_bytes(4, "little"), xxhash.xxh64_intdigest(str(key).encode(), 42)
        )
        return -math.log(((hash_value >> 12) + 0.5) / 2**52) / weights[shard]

    return min(weights, key=compute_score)


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for record in assignments:
        slots_by_shard[record["shard"]].append(record["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 1.0, 3: 2.0, 7: 5.0}
    assignments = rows(
        spark.range(16_000).select("id", rendezvous_shard("id", weights))
    )
    assert assignments == [
        (key, brute_force_shard(key, weights)) for key in range(16_000)
    ]
    assert Counter(shard for _, shard in assignments) == pytest.approx(
        {0: 2_000, 3: 4_000, 7: 10_000}, rel=0.06
    )


def test_resharding_moves_records_only_to_or_from_changed_shard(spark):
    base_weights = dict.fromkeys(range(10), 1.0)
    layouts = [
        10,
        11,
        {shard: 1.0 for shard in base_weights if shard != 4},
        base_weights | {2: 3.0},
    ]
    assignments = rows(
        spark.range(11_000).select(
            *(rendezvous_shard("id", layout) for layout in layouts)
        )
    )
    for before, after_add, after_remove, after_reweight in assignments:
        assert (
            after_add in (before, 10)
            and after_reweight in (before, 2)
            and (after_remove == before) == (before != 4)
        )
    assert sum(after_add == 10 for _, after_add, _, _ in assignments) == pytest.approx(
        1_000, rel=0.1
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    keys_df = spark.range(3_000).toDF("doc_id")
    sharded_df = assign_shards(keys_df.coalesce(1), 5)
    assert_contiguous_slots(records(sharded_df))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert rows(assign_shards(keys_df.repartition(7), 5)) == rows(sharded_df)


def test_hot_key_slots_are_assigned_by_multiple_tasks(spark):
    keys_df = spark.range(0, 6_000, 1, 8).select(
        when(col("id") % 2 == 0, col("id")).alias("doc_id")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assignments = records(
            assign_shards(keys_df, 3).withColumn("task", spark_partition_id())
        )
    assert_contiguous_slots(assignments)
    hot_key_records = [record for record in assignments if record["doc_id"] is None]
    assert (
        len({record["shard"] for record in hot_key_records}) == 1
        and len({record["task"] for record in hot_key_records}) > 2
    )


def test_duplicate_documents_are_spaced_apart_within_shard(spark):
    assignments = records(
        assign_shards(spark.range(3_000).select((col("id") % 1_000).alias("doc_id")), 2)
    )
    assert_contiguous_slots(assignments)
    shard_sizes = Counter(record["shard"] for record in assignments)
    for previous, current in pairwise(
        sorted(assignments, key=lambda record: (record["doc_id"], record["slot"]))
    ):
        if previous["doc_id"] == current["doc_id"]:
            assert (
                previous["shard"] == current["shard"]
                and current["slot"] - previous["slot"]
                >= shard_sizes[previous["shard"]] // 16
            )


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(
        indexed_documents_frame(spark, EDGE_CASE_TEXTS * 200), {0: 1.0, 5: 9.0}
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(sharded_df, str(tmp_path / "full"))
    files_by_shard = {
        shard: sorted(Path(tmp_path, "full", f"shard={shard}").glob("*.parquet"))
        for shard in (0, 5)
    }
    stored_records = [
        record | {"shard": shard}
        for shard, files in files_by_shard.items()
        for file in files
        for record in pq.ParquetFile(file).read().to_pylist()
    ]
    assert stored_records == sorted(
        records(sharded_df), key=lambda record: (record["shard"], record["slot"])
    )
    assert len(files_by_shard[5]) > 4
    write_shards(sharded_df.limit(0), str(tmp_path / "empty"))
    assert not list(tmp_path.glob("empty/shard=*"))
    with pytest.raises(FileExistsError):
        write_shards(sharded_df, str(tmp_path / "full"))


def test_reassigns_only_records_whose_shard_changes(spark):
    sharded_df = assign_shards(
        spark.range(500).toDF("doc_id").withColumn("new_shard", lit("mine")), 4
    )
    expected = [
        (key, 4)
        for key in range(500)
        if brute_force_shard(key, dict.fromkeys(range(5), 1.0)) == 4
    ]
    assert (
        rows(find_reassigned_records(sharded_df, 5).select("doc_id", "new_shard"))
        == expected
    )
    assert find_reassigned_records(sharded_df, 4).count() == 0
    assert (
        find_reassigned_records(sharded_df.withColumn("shard", lit(None)), 4).count()
        == 500
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 250_000)]),
        (3, "one"),
        (None, None),
    ]
    colliding_columns = {
        name: lit("mine")
        for name in ("shard", "slot", "record", "key", "position", "a.b")
    }
    assignments = records(
        assign_shards(
            documents_frame(spark, input_rows).withColumns(colliding_columns), 2
        )
    )
    assert Counter(
        (record["doc_id"], record["text"]) for record in assignments
    ) == Counter(input_rows)
    assert {
        record[name]
        for record in assignments
        for name in ("record", "key", "position", "a.b")
    } == {"mine"}
    assert_contiguous_slots(assignments)
    assert assign_shards(indexed_documents_frame(spark, []), 2).count() == 0


@pytest.mark.parametrize("shards", [0, {}, {0: 0.0}, {0: math.nan}])
def test_rejects_invalid_shard_config(shards):
    with pytest.raises(ValueError):
        rendezvous_shard("id", shards)
