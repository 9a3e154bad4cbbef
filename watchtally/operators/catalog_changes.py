"""Catalog change data capture (CDC): applying a change feed, building version history and diffing snapshots.

Changes can arrive late or be duplicated. For each id, the latest ``changed_at`` takes precedence, with ties
broken by the highest ``change_id``. Changes with a null id are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from watchtally.distributed.joins import lookup_join
from watchtally.distributed.ordered import with_lag_lead
from watchtally.schemas import RAW_CATALOG

_PRECEDENCE_COLUMNS = ("changed_at", "change_id")


def get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change per ``keys``, using an aggregate so that hot keys are combined map-side."""
    value_cols = [name for name in changes.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*_PRECEDENCE_COLUMNS))
    return (
        changes.filter(col("id").isNotNull())
        .groupBy(*keys)
        .agg(latest.alias("winner"))
        .select(*keys, "winner.*")
    )


def init_change_tracking(catalog: DataFrame) -> DataFrame:
    """Add tracking columns that record which change produced each row, initially none."""
    return catalog.select(
        lit(None).cast("long").alias("change_id"),
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(False).alias("is_deleted"),
        "*",
    )


def apply_changes(tracked_catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change for each changed id, replacing all of its rows and leaving other ids unchanged.

    Deletes are kept as tombstones, so a late-arriving update cannot overwrite a newer one or restore a
    deleted title. The merge is idempotent and independent of how the feed is batched or ordered.
    """
    changed_ids = changes.select("id").dropna().distinct()
    unchanged = lookup_join(tracked_catalog, changed_ids, "id", "left_anti")
    prior_changes = lookup_join(
        tracked_catalog.filter(col("change_id").isNotNull()),
        changed_ids,
        "id",
        "left_semi",
    )
    return unchanged.unionByName(
        get_latest_changes(prior_changes.unionByName(changes), "id")
    )


def get_current_records(tracked_catalog: DataFrame) -> DataFrame:
    """Return the current catalog without tombstones or tracking columns."""
    return tracked_catalog.filter(~col("is_deleted")).drop(
        "is_deleted", *_PRECEDENCE_COLUMNS
    )


def catalog_history(raw_catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 title history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    A null bound is open-ended. A delete closes the previous version without creating a new one.
    """
    deduped = get_latest_changes(changes, "id", "changed_at")
    updated_versions = (
        with_lag_lead(
            deduped,
            "id",
            ["changed_at"],
            col("changed_at").cast("date"),
            following=["changed_at"],
        )
        .filter(~col("is_deleted"))
        .select(
            *RAW_CATALOG.names,
            col("changed_at").alias("valid_from"),
            col("next_changed_at").alias("valid_to")
        )
    )
    first_changes = changes.groupBy("id").agg(F.min("changed_at").alias("valid_to"))
    initial_versions = lookup_join(
        raw_catalog.filter(col("id").isNotNull()), first_changes, "id", "left"
    )
    return updated_versions.unionByName(initial_versions, allowMissingColumns=True)


def catalog_snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ids ``added``, ``removed`` or ``changed`` between two raw catalog snapshots.

    An id has changed if its sets of distinct records differ. Empty strings are treated as null because
    a CSV export cannot distinguish them.
    """
    value_cols = [
        nullif(name, lit("")).alias(name) for name in RAW_CATALOG.names if name != "id"
    ]
    snapshots = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    old_rows = col("old_rows")
    new_rows = col("new_rows")
    status = (
        when(old_rows == 0, "added").when(new_rows == 0, "removed").otherwise("changed")
    )
    return (
        snapshots.filter(col("id").isNotNull())
        .groupBy("id", *value_cols)
        .agg(
            count_if(~col("is_new")).alias("old_rows"),
            count_if("is_new").alias("new_rows"),
        )
        .groupBy("id")
        .agg(
            F.sum(old_rows).alias("old_rows"),
            F.sum(new_rows).alias("new_rows"),
            bool_or((old_rows == 0) | (new_rows == 0)).alias("differs"),
        )
        .filter("differs")
        .select("id", status.alias("status"), "old_rows", "new_rows")
    )
