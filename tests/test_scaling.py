"""Tests for the query plan properties needed to scale to large inputs."""

import re
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
)

from tests.support import get_query_plan, settings
from watchtally import clean_catalog, enrich_plays, play_gaps
from watchtally.distributed.joins import lookup_join
from watchtally.jobs.deliveries import delivery
from watchtally.operators.binge import aggregate_by_start_time, summarise_time_buckets
from watchtally.plans import catalog as catalog_reports
from watchtally.plans import core, estimates, viewing
from watchtally.plans.inputs import Inputs
from watchtally.schemas import PLAYS, RAW_CATALOG
from watchtally.sources.warehouse import rebalance_for_write

N_PLAYS = 300_000


@pytest.fixture
def like_a_cluster(spark):
    """Yield a session with size thresholds scaled down so test inputs are planned like production data."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "100",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with settings(spark, conf_overrides):
        yield spark


def skewed_plays(spark, *skewed_columns):
    """Generate four months of plays, a third of which share the same values in ``skewed_columns``."""

    def random_column(name, cardinality):
        value = pmod(xxhash64(lit(name), "id"), lit(cardinality))
        return (
            when(col("id") % 3 == 0, 1).otherwise(value)
            if name in skewed_columns
            else value
        ).alias(name)

    played_at = (
        timestamp_seconds(1_767_225_600 + random_column("played_at", 120 * 86_400))
        .cast("string")
        .alias("played_at")
    )
    numeric_columns = (
        random_column("user_id", 5_000),
        random_column("movie_id", 2_000),
        random_column("duration_minutes", 90),
    )
    return spark.range(N_PLAYS, numPartitions=16).select(*numeric_columns, played_at)


def max_partition_share(df):
    """Return the row count of the largest output partition as a fraction of ``N_PLAYS``."""
    return (
        df.select("*", spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
        .max()
        / N_PLAYS
    )


@pytest.mark.parametrize("report", [core.top_genres, core.top_binge_watchers])
def test_ranking_scans_one_log_column_once_without_python_udfs_or_global_sort(
    spark, sample_dir, report
):
    plan = get_query_plan(report(spark, sample_dir))
    assert plan.count("ReadSchema: struct<value:string>") == 1
    assert "TakeOrderedAndProject" in plan
    assert not re.search(
        "Python|Cartesian|NestedLoop|rangepartitioning|subscription_price", plan
    )


def test_field_filters_do_not_reparse_lines(spark, sample_dir):
    filters = [
        node
        for node in get_query_plan(core.enrich_plays(spark, sample_dir)).splitlines()
        if "Filter" in node
    ]
    assert filters and not any("split(" in node for node in filters)


def test_period_filter_is_applied_before_parsing(spark, sample_dir):
    plan = get_query_plan(core.genre_watch_time(spark, sample_dir))
    assert re.search(
        r"Filter .*StartsWith\(substring\(value#\d+, 8, 19\), 2026\).*\n.*FileScan",
        plan,
    )


@pytest.mark.parametrize(
    "report", [core.play_gaps, estimates.approx_gap_quantiles, viewing.title_scorecard]
)
def test_report_branches_share_one_scan_of_plays(spark, sample_dir, report):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            len(
                re.findall(
                    "ReadSchema: struct<(?:value|user_id)",
                    get_query_plan(report(spark, sample_dir)),
                )
            )
            == 1
        )


def test_delivery_filter_is_pushed_down(spark, sample_dir):
    plan = get_query_plan(delivery(Inputs(spark, sample_dir).logs, date(2026, 1, 1)))
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(received_at,2026-01-01", plan
    )


def test_small_catalog_is_broadcast_without_shuffling_plays(spark, sample_dir):
    plan = get_query_plan(core.enrich_plays(spark, sample_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("hot", [["movie_id"], PLAYS.names], ids=["hit", "copies"])
def test_large_catalog_uses_sort_merge_join_and_splits_hot_key(like_a_cluster, hot):
    string_columns = (
        col("id").cast("string").alias(name) for name in RAW_CATALOG.names[1:]
    )
    catalog = clean_catalog(like_a_cluster.range(2_000).select("id", *string_columns))
    with settings(like_a_cluster, {"spark.sql.adaptive.enabled": "false"}):
        enriched = enrich_plays(skewed_plays(like_a_cluster, *hot), catalog)
        assert "SortMergeJoin" in get_query_plan(enriched)
        assert enriched.count() == N_PLAYS
        assert max_partition_share(enriched) < 0.15


@pytest.mark.parametrize("hot", [["movie_id"], PLAYS.names], ids=["hit", "copies"])
def test_hot_key_in_stored_plays_is_detected_and_split(like_a_cluster, hot):
    string_columns = (
        col("id").cast("string").alias(name) for name in RAW_CATALOG.names[1:]
    )
    catalog = clean_catalog(like_a_cluster.range(2_000).select("id", *string_columns))
    with settings(like_a_cluster, {"spark.sql.adaptive.enabled": "false"}):
        enriched = enrich_plays(
            skewed_plays(like_a_cluster, *hot), catalog, are_stored=True
        )
        assert "SortMergeJoin" in get_query_plan(enriched)
        assert enriched.count() == N_PLAYS
        assert max_partition_share(enriched) < 0.15


@pytest.mark.parametrize(
    "report",
    [core.enrich_plays, core.top_binge_watchers, catalog_reports.enrich_plays_as_of],
)
def test_logs_are_scanned_once_when_catalog_is_not_broadcast(
    spark, awkward_dir, tmp_path, report
):
    shutil.copytree(awkward_dir, tmp_path / "tables")
    (tmp_path / "tables" / "playback_logs.parquet").write_text(
        "Made up for the test: planning must not read this."
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(report(spark, str(tmp_path / "tables")))
    assert (
        plan.count("ReadSchema: struct<value:string>") == 1
        and "_salt" in plan
        and "Broadcast" not in plan
    )


def test_catalog_is_broadcast_only_within_size_threshold(spark, sample_dir):
    plays = Inputs(spark, sample_dir).plays
    string_columns = [
        col("id").cast("string").alias(name) for name in RAW_CATALOG.names[1:]
    ]
    large_catalog, huge_catalog = (
        clean_catalog(spark.range(n_titles).select("id", *string_columns))
        for n_titles in (10**6, 10**7)
    )
    assert "BroadcastHashJoin" in get_query_plan(enrich_plays(plays, large_catalog))
    assert "BroadcastHashJoin" not in get_query_plan(
        enrich_plays(plays, large_catalog, broadcast_bytes=10**6)
    )
    assert "BroadcastHashJoin" not in get_query_plan(enrich_plays(plays, huge_catalog))


def test_partition_of_duplicates_is_split_by_row_count_regardless_of_compression(
    like_a_cluster,
):
    with settings(
        like_a_cluster,
        {"spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "false"},
    ):
        assert (
            max_partition_share(
                rebalance_for_write(
                    skewed_plays(like_a_cluster, *PLAYS.names), ["movie_id"]
                )
            )
            < 0.15
        )


def test_lookup_join_handles_skew_when_followed_by_aggregation(like_a_cluster):
    lookup_df = like_a_cluster.range(2_000).select(
        col("id").alias("movie_id"), col("id").alias("weight")
    )
    joined = lookup_join(
        skewed_plays(like_a_cluster, "movie_id"), lookup_df, "movie_id"
    )
    totals = joined.groupBy("movie_id").agg(F.sum(col("user_id") * col("weight")))
    totals.collect()
    assert "skew=true" in get_query_plan(totals)


def test_large_partition_is_written_by_multiple_tasks(like_a_cluster):
    assert (
        max_partition_share(
            rebalance_for_write(skewed_plays(like_a_cluster, "movie_id"), ["movie_id"])
        )
        < 0.1
    )
