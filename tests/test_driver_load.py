"""Jobs that repeatedly join a large catalog must not send it through the driver."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tests.support import arrow_table, frame, get_query_plan, play_line, rows, settings
from tests.traffic import traffic
from watchtally.distributed.joins import lookup_join, stored_lookup
from watchtally.jobs.etl import write_enriched_plays
from watchtally.jobs.restatement import restate_warehouse
from watchtally.plans import maintenance
from watchtally.plans.inputs import Inputs
from watchtally.sources.tables import TABLE_SCHEMAS
from watchtally.sources.warehouse import read_warehouse
from watchtally.streaming import sources
from watchtally.streaming.ingest import WarehouseIngest
from watchtally.streaming.orphans import OrphanRelease

CATALOG_BYTES = 16_000_000
HIGH_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "64m"}
# Synthetic test data: plays of two titles by three viewers.
LINES = [play_line("2026-01-01 10:00:00", user, user % 2, 30) for user in range(3)]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write two log deliveries, a catalog change, an erasure request and a large catalog with synthetic names."""
    folder = tmp_path_factory.mktemp("large-catalog")
    rng = random.Random(1)
    names = (rng.randbytes(1_000).hex() for _ in range(CATALOG_BYTES // 2_000))
    records_by_table = {
        "movie_catalog": [
            (movie, name, "Drama", "$1", "2020-01-01", "ES")
            for movie, name in enumerate(names)
        ],
        "playback_logs": [
            (line, "server", datetime(2026, month, 2))
            for month in (1, 2)
            for line in LINES
        ],
        "catalog_changes": [(1, datetime(2026, 1, 20), True, 1)],
        "erasure_requests": [(2, datetime(2026, 1, 20))],
    }
    for name, records in records_by_table.items():
        (folder / f"{name}.parquet").mkdir()
        pq.write_table(
            arrow_table(records, TABLE_SCHEMAS[name]),
            folder / f"{name}.parquet" / "rows.parquet",
        )
    return str(folder)


def test_incremental_load_and_retry_do_not_collect_large_catalog(
    spark, tables, tmp_path
):
    with traffic(spark, tmp_path) as io_bytes:
        warehouse = maintenance.warehouse_incremental_load(spark, tables)
    assert rows(warehouse.select("user_id", "movie_id")) == sorted(
        [(0, 0), (1, 1), (2, 0)] * 2
    )
    assert io_bytes.driver < CATALOG_BYTES / 2


def test_warehouse_lifecycle_does_not_collect_large_catalog(spark, tables, tmp_path):
    with traffic(spark, tmp_path) as io_bytes:
        report = maintenance.warehouse_lifecycle(spark, tables)
    expected_counts = {
        "loaded": 3,
        "compacted": 3,
        "erased": 2,
        "restated": 1,
        "extended": 2,
        "retried": 2,
    }
    assert rows(report.select("stage", "n_rows")) == sorted(expected_counts.items())
    assert io_bytes.driver < CATALOG_BYTES / 2


def test_compaction_load_does_not_collect_large_catalog(spark, tables, tmp_path):
    with traffic(spark, tmp_path) as io_bytes:
        assert rows(maintenance.warehouse_compaction(spark, tables)) == [
            ("2020", "ES", 6, 180, 2, 1)
        ]
    assert io_bytes.driver < CATALOG_BYTES / 2


def test_orphan_release_does_not_collect_large_catalog(spark, tables, tmp_path, folder):
    changes = sources.catalog_change_stream(spark, f"{tables}/catalog_changes.parquet")
    job = OrphanRelease(spark, folder, Inputs(spark, tables).raw_catalog, changes)
    with traffic(spark, tmp_path) as io_bytes:
        job.run(sources.delivered_line_stream(spark, f"{tables}/playback_logs.parquet"))
    assert rows(job.read().select("movie_id", "status")) == [(0, "direct")] * 4 + [
        (1, "direct"),
        (1, "waiting"),
    ]
    assert io_bytes.driver < CATALOG_BYTES / 2


def test_streaming_ingest_does_not_collect_large_catalog(
    spark, tables, tmp_path, folder
):
    job = WarehouseIngest(spark, folder, Inputs(spark, tables).catalog)
    with traffic(spark, tmp_path) as io_bytes:
        job.run(sources.delivered_line_stream(spark, f"{tables}/playback_logs.parquet"))
    assert rows(job.read().select("user_id", "movie_id")) == sorted(
        [(0, 0), (1, 1), (2, 0)] * 2
    )
    assert io_bytes.driver < CATALOG_BYTES / 2


def test_rebuild_does_not_collect_large_catalog(spark, tables, tmp_path, folder):
    inputs = Inputs(spark, tables)
    with traffic(spark, tmp_path) as io_bytes:
        write_enriched_plays(inputs.plays, inputs.catalog, folder)
    assert rows(read_warehouse(spark, folder).select("user_id", "movie_id")) == sorted(
        [(0, 0), (1, 1), (2, 0)] * 2
    )
    assert io_bytes.driver < CATALOG_BYTES / 2


def test_restatement_does_not_collect_large_change_set(spark, tables, tmp_path, folder):
    inputs = Inputs(spark, tables)
    write_enriched_plays(inputs.plays, inputs.catalog, folder)
    updated_catalog = inputs.catalog.withColumn(
        "country", when(col("id") > 0, "FR").otherwise("ES")
    )
    with traffic(spark, tmp_path) as io_bytes:
        restate_warehouse(
            inputs.plays, updated_catalog, updated_catalog.filter(col("id") > 0), folder
        )
    warehouse = read_warehouse(spark, folder)
    assert rows(warehouse.select("user_id", "country")) == sorted(
        [(0, "ES"), (1, "FR"), (2, "ES")] * 2
    )
    assert io_bytes.driver < CATALOG_BYTES / 2


def test_loads_do_not_rebroadcast_catalog_under_high_broadcast_threshold(
    spark, tables, tmp_path
):
    with settings(spark, HIGH_BROADCAST_THRESHOLD_CONF), traffic(
        spark, tmp_path
    ) as io_bytes:
        assert rows(maintenance.warehouse_compaction(spark, tables)) == [
            ("2020", "ES", 6, 180, 2, 1)
        ]
    assert io_bytes.driver < CATALOG_BYTES / 2


@pytest.mark.parametrize(
    ("n_rows", "join"), [(10**7, "SortMergeJoin"), (10**8, "BroadcastHashJoin")]
)
def test_lookup_is_broadcast_only_when_left_side_is_much_larger(spark, n_rows, join):
    left = spark.range(n_rows, numPartitions=8).select((col("id") % 2).alias("id"))
    assert join in get_query_plan(stored_lookup(left, spark.range(500_000), "id"))


def test_small_micro_batches_transfer_only_referenced_titles(
    spark, tables, tmp_path, folder
):
    inputs = Inputs(spark, tables)
    input_dir = str(tmp_path / "inbox")
    inputs.logs.select("value").repartition(2).write.text(input_dir)
    job = WarehouseIngest(spark, folder, inputs.catalog)
    with settings(spark, HIGH_BROADCAST_THRESHOLD_CONF), traffic(
        spark, tmp_path
    ) as io_bytes:
        job.run(sources.log_file_stream(spark, input_dir, files_per_batch=1))
    assert rows(job.read().select("user_id", "movie_id")) == sorted(
        [(0, 0), (1, 1), (2, 0)] * 2
    )
    assert io_bytes.driver + io_bytes.disk < CATALOG_BYTES / 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_pruning_preserves_null_and_duplicate_keys(spark, how):
    batch = frame(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key LONG, name STRING"
    )
    lookup = frame(
        spark, [(1, 10), (1, 10), (1, 11), (3, 30), (None, 40)], "key LONG, value LONG"
    )
    assert rows(stored_lookup(batch, lookup, "key", how, broadcast_bytes=0)) == rows(
        lookup_join(batch, lookup, "key", how)
    )
