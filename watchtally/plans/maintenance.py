"""Dry runs of the table maintenance jobs.

Each dry run builds its table from the inputs in a new work directory, runs the job and reports the
resulting state, so a job's effect can be previewed before it is run on the production table.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, trunc

from watchtally.functions.numbers import exact_sum, narrow_to_long
from watchtally.jobs.archive import PlayArchive
from watchtally.jobs.audit import audit_warehouse
from watchtally.jobs.compaction import compact_warehouse
from watchtally.jobs.deliveries import (
    DailyGenreTotals,
    list_delivery_months,
    load_delivery,
    read_loads,
)
from watchtally.jobs.erasure import erase_viewers
from watchtally.jobs.etl import write_enriched_plays
from watchtally.jobs.restatement import restate_warehouse
from watchtally.operators.enrichment import enrich_plays
from watchtally.plans.inputs import Inputs
from watchtally.sources import warehouse
from watchtally.sources.workspace import (
    release,
    stage,
    stage_concurrently,
    create_work_folder,
)


def _create_warehouse(inputs: Inputs) -> str:
    path = create_work_folder(inputs.spark, "warehouse")
    write_enriched_plays(inputs.plays, inputs.catalog, path)
    return path


def warehouse_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched plays to a warehouse and read them back."""
    return warehouse.read_warehouse(spark, _create_warehouse(Inputs(spark, data_dir)))


def warehouse_pruned_read(
    spark: SparkSession, data_dir: str, year: str = "2025", country: str = "ES"
) -> DataFrame:
    """Read the stored plays for one release year and country using partition pruning."""
    return warehouse.read_partition(
        spark, _create_warehouse(Inputs(spark, data_dir)), year, country
    )


def warehouse_overwrite(
    spark: SparkSession, data_dir: str, country: str = "ES"
) -> DataFrame:
    """Overwrite a full warehouse with one country's plays and return totals for the remaining partitions."""
    inputs = Inputs(spark, data_dir)
    path = create_work_folder(spark, "warehouse")
    plays, catalog = stage_concurrently(plays=inputs.plays, catalog=inputs.catalog)
    for titles in (catalog, catalog.filter(col("country") == country)):
        warehouse.write_warehouse(enrich_plays(plays, titles, are_stored=True), path)
    release(plays, catalog)
    return warehouse.partition_totals(warehouse.read_warehouse(spark, path))


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse incrementally by month, repeating the last load to simulate a retry after a crash."""
    inputs = Inputs(spark, data_dir)
    path = create_work_folder(spark, "warehouse")
    months = list_delivery_months(inputs.logs)
    for month in months + months[-1:]:
        load_delivery(inputs.logs, inputs.catalog, month, path)
    return read_loads(spark, path)


def warehouse_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply catalog changes to a warehouse and return row counts and minutes per title record."""
    inputs = Inputs(spark, data_dir)
    path = _create_warehouse(inputs)
    restate_warehouse(inputs.plays, inputs.edited_catalog, inputs.changes, path)
    return warehouse.partition_totals(
        warehouse.read_warehouse(spark, path), "movie_id", "title", "genres"
    )


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which warehouse partitions are stale after catalog changes."""
    inputs = Inputs(spark, data_dir)
    return audit_warehouse(
        inputs.plays, inputs.edited_catalog, _create_warehouse(inputs)
    )


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a warehouse built from monthly loads and return rows, minutes and file counts per partition."""
    inputs = Inputs(spark, data_dir)
    path = create_work_folder(spark, "warehouse")
    for month in list_delivery_months(inputs.logs):
        load_delivery(inputs.logs, inputs.catalog, month, path)
    return compact_warehouse(spark, path)


def warehouse_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partition totals after each step: load, compaction, erasure, restatement, incremental load and retry."""
    inputs = Inputs(spark, data_dir)
    path = create_work_folder(spark, "warehouse")
    snapshots = []
    months = list_delivery_months(inputs.logs)
    updated_catalog = stage(inputs.edited_catalog, "catalog")
    initial_plays = inputs.received_plays.filter(
        trunc(col("received_at").cast("date"), "month").isin(months[:-1])
    )

    def load_months(delivery_months: list[date], catalog: DataFrame) -> None:
        for month in delivery_months:
            load_delivery(inputs.logs, catalog, month, path)

    steps = {
        "loaded": lambda: load_months(months[:-1], inputs.catalog),
        "compacted": lambda: compact_warehouse(spark, path),
        "erased": lambda: erase_viewers(inputs.erasure_requests, path),
        "restated": lambda: restate_warehouse(
            initial_plays, updated_catalog, inputs.changes, path
        ),
        "extended": lambda: load_months(months[-1:], updated_catalog),
        "retried": lambda: load_months(months[:1], updated_catalog),
    }
    for name, step in steps.items():
        step()
        by_partition = warehouse.read_warehouse(spark, path).groupBy(
            lit(name).alias("stage"), "year", "country"
        )
        totals = by_partition.agg(
            count("*").alias("n_rows"),
            count_distinct("user_id").alias("viewers"),
            narrow_to_long(exact_sum("duration_minutes")).alias("total_minutes"),
        )
        snapshots.append(stage(totals, "partition-totals"))
    return reduce(DataFrame.union, snapshots)


def viewer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete closed accounts' plays from a warehouse and an archive, and return the remaining plays."""
    inputs = Inputs(spark, data_dir)
    path = _create_warehouse(inputs)
    archive = PlayArchive(spark, create_work_folder(spark, "archive"))
    archive.store_as_given(inputs.archive)
    erase_viewers(inputs.erasure_requests, path)
    archive.erase(inputs.erasure_requests)
    warehouse_plays = warehouse.read_warehouse(spark, path).select(
        lit("warehouse").alias("store"), "*"
    )
    return warehouse_plays.unionByName(
        archive.read().withColumn("store", lit("archive")), allowMissingColumns=True
    )


def archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged plays into the archive and return every play with its merge outcome."""
    inputs = Inputs(spark, data_dir)
    archive = PlayArchive(spark, create_work_folder(spark, "archive"))
    archive.initialise(inputs.archive)
    return archive.merge(inputs.logs)


def genre_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily watch time per genre in monthly batches, applying the last batch twice."""
    inputs = Inputs(spark, data_dir)
    totals = DailyGenreTotals(spark, create_work_folder(spark, "genre-daily"))
    months = list_delivery_months(inputs.logs)
    for month in months + months[-1:]:
        totals.apply(inputs.logs, inputs.catalog, month)
    return totals.read()
