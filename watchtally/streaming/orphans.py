"""Streaming enrichment that buffers orphan plays until their title appears in the catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from watchtally.distributed.joins import stored_lookup
from watchtally.distributed.ordered import with_lag_lead
from watchtally.operators.catalog import clean_catalog, titles
from watchtally.operators.catalog_changes import catalog_history
from watchtally.operators.enrichment import TITLE_ATTRIBUTES, join_validity_periods
from watchtally.operators.plays import parse_plays
from watchtally.schemas import CATALOG_CHANGES, ENRICHED_PLAYS, PLAYS
from watchtally.sources.snapshots import SnapshotTable
from watchtally.sources.tables import read_or_empty
from watchtally.sources.workspace import release, stage
from watchtally.streaming.job import StreamJob

_PENDING_SCHEMA = StructType(list(PLAYS.fields)).add("received_at", "timestamp_ntz")
_RESOLVED_SCHEMA = (
    StructType(list(ENRICHED_PLAYS.fields))
    .add("received_at", "timestamp_ntz")
    .add("status", "string")
    .add("released_at", "timestamp_ntz")
    .add("batch", "long")
)


@dataclass(frozen=True)
class OrphanRelease(StreamJob):
    """Enrich plays with the catalog as of ``received_at``, buffering unmatched plays until their title is listed.

    A play is ``direct``, ``released`` by its title's next version, or still ``waiting``; later changes never
    modify an enriched row. ``changes`` is the raw catalog's change stream. Both streams must be time-ordered
    and in sync: each batch must deliver every change that took effect up to its last log line.
    """

    raw_catalog: DataFrame
    changes: DataFrame

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        events = parse_plays(stream, "received_at").unionByName(
            self.changes, allowMissingColumns=True
        )
        return {"plays": events.writeStream.foreachBatch(self._settle)}

    def read(self) -> DataFrame:
        version = self._held.version()
        resolved = read_or_empty(
            self.spark, f"{self.path}/plays", _RESOLVED_SCHEMA
        ).filter(col("batch") <= version)
        pending = self._held.read(version).withColumn("status", lit("waiting"))
        return resolved.drop("batch").unionByName(pending, allowMissingColumns=True)

    def _settle(self, events: DataFrame, batch_id: int) -> None:
        """Process a batch and commit it by publishing the pending plays. A retry overwrites uncommitted output."""
        if self._held.version() >= batch_id:
            return
        events = stage(events, "events")
        batch_changes = events.dropna(subset="change_id").select(CATALOG_CHANGES.names)
        batch_changes.hint("rebalance").write.mode("overwrite").parquet(
            f"{self.path}/changes/batch={batch_id}"
        )
        all_changes = (
            self.spark.read.schema(CATALOG_CHANGES)
            .parquet(f"{self.path}/changes")
            .drop("batch")
        )
        periods = stage(
            _build_validity_periods(catalog_history(self.raw_catalog, all_changes)),
            "periods",
        )

        plays = (
            events.filter(isnull("change_id"))
            .select(_PENDING_SCHEMA.names)
            .union(self._held.read())
        )
        resolved = join_validity_periods(
            plays, periods, col("received_at"), are_stored=True
        ).drop("valid_from", "valid_to")
        resolved.write.mode("overwrite").parquet(f"{self.path}/plays/batch={batch_id}")
        unlisted_titles = stage(
            _find_unlisted_titles(plays, periods), "unlisted-titles"
        )
        self._held.publish(_find_unmatched_plays(plays, unlisted_titles), batch_id)
        release(events, periods, unlisted_titles)

    @property
    def _held(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/held", _PENDING_SCHEMA)


def _build_validity_periods(history: DataFrame) -> DataFrame:
    """Return each version's validity period as ``direct``, and any gap immediately before it as ``released``."""
    versions = titles(clean_catalog(history)).select(
        "movie_id", *TITLE_ATTRIBUTES, "valid_from", "valid_to"
    )
    valid_from = col("valid_from")
    gap_start = col("previous_valid_to")
    periods = versions.select("movie_id", "valid_from", "valid_to").distinct()
    day = coalesce(valid_from.cast("date").cast("string"), lit(""))
    gaps = with_lag_lead(
        periods, "movie_id", ["valid_from"], day, previous=["valid_to"]
    ).drop("valid_to")
    versions_after_gaps = versions.join(
        gaps.filter(~gap_start.eqNullSafe(valid_from)), ["movie_id", "valid_from"]
    )
    release_columns = {
        "status": lit("released"),
        "released_at": valid_from,
        "valid_from": gap_start,
        "valid_to": valid_from,
    }
    released_periods = versions_after_gaps.withColumns(release_columns).drop(
        "previous_valid_to"
    )
    return versions.withColumn("status", lit("direct")).unionByName(
        released_periods, allowMissingColumns=True
    )


def _find_unlisted_titles(plays: DataFrame, periods: DataFrame) -> DataFrame:
    """Return played titles missing from the current catalog, with ``listed_until`` (null if never listed)."""
    is_listed = bool_or(isnull("valid_to"))
    listed_until = F.max("valid_to")
    listing_status = periods.groupBy("movie_id").agg(
        is_listed.alias("is_listed"), listed_until.alias("listed_until")
    )
    played_titles = (
        plays.select("movie_id")
        .distinct()
        .join(listing_status.hint("merge"), "movie_id", "left")
    )
    return played_titles.filter(~col("is_listed").eqNullSafe(True)).drop("is_listed")


def _find_unmatched_plays(plays: DataFrame, unlisted_titles: DataFrame) -> DataFrame:
    """Return plays with no validity period. A title's periods are contiguous, so only the last end is checked."""
    is_covered = coalesce(col("received_at") < col("listed_until"), lit(False))
    return (
        stored_lookup(plays, unlisted_titles, "movie_id")
        .filter(~is_covered)
        .select(plays.columns)
    )
