"""Restate the warehouse after catalog changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from watchtally.distributed.joins import lookup_join, salted_lookup
from watchtally.jobs.ledger import LoadLedger
from watchtally.operators.enrichment import enrich_plays
from watchtally.schemas import PLAYS, STORED_PLAYS
from watchtally.sources import warehouse
from watchtally.sources.warehouse import Partition
from watchtally.sources.workspace import release, stage


def restate_warehouse(
    plays: DataFrame, catalog: DataFrame, changes: DataFrame, path: str
) -> set[Partition]:
    """Update the warehouse to match a full rebuild from ``plays`` and the updated, cleaned ``catalog``.

    Rewrites and returns only the partitions that contain or receive plays for an id in ``changes``.
    ``plays`` is required because the warehouse has no rows for titles newly added to the catalog. Erased
    accounts and deliveries that have not been loaded are excluded; see :meth:`LoadLedger.expected_plays`.

    Plays are first filtered by id alone, so joining a large set of changed records shuffles only the affected plays.
    """
    spark = plays.sparkSession
    changed_ids = stage(
        changes.select(col("id").alias("movie_id")).dropna().distinct(), "changed-ids"
    )
    changed_records = stage(
        lookup_join(
            catalog, changed_ids.withColumnRenamed("movie_id", "id"), "id", "left_semi"
        ),
        "records",
    )
    expected = (
        LoadLedger(spark, path).expected_plays(plays).select(*PLAYS.names, "load_id")
    )
    affected_plays = stage(
        salted_lookup(expected, changed_ids, "movie_id", "left_semi"), "affected-plays"
    )
    restated = stage(
        warehouse.normalize_partition_values(
            enrich_plays(affected_plays, changed_records, "load_id", are_stored=True)
        ),
        "restated-plays",
    )
    release(changed_records, affected_plays)

    stored = warehouse.read_warehouse(spark, path, STORED_PLAYS)
    affected_partitions = warehouse.collect_partitions(
        salted_lookup(stored, changed_ids, "movie_id", "left_semi").unionByName(
            restated
        )
    )
    unchanged = salted_lookup(
        stored.filter(warehouse.build_partition_filter(affected_partitions)),
        changed_ids,
        "movie_id",
        "left_anti",
    )
    warehouse.rewrite_partitions(
        unchanged.unionByName(restated), path, affected_partitions
    )
    release(changed_ids, restated)
    return affected_partitions
