"""Raw input tables of a data directory, and the cleaned DataFrames used by most reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from watchtally.operators.catalog import clean_catalog
from watchtally.operators.catalog_changes import (
    apply_changes,
    get_current_records,
    init_change_tracking,
)
from watchtally.operators.enrichment import enrich_plays, filter_matched_plays
from watchtally.operators.plays import parse_plays
from watchtally.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    """Lazily evaluated DataFrames over the tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    @property
    def logs(self) -> DataFrame:
        """Raw log lines with their server and arrival timestamp."""
        return read_table(self.spark, self.data_dir, "playback_logs")

    @property
    def archive(self) -> DataFrame:
        """Plays archived from earlier logs."""
        return read_table(self.spark, self.data_dir, "play_archive")

    @property
    def raw_catalog(self) -> DataFrame:
        """The catalog as ingested, before cleaning."""
        return read_table(self.spark, self.data_dir, "movie_catalog")

    @property
    def catalog_lines(self) -> DataFrame:
        """Raw lines of the catalog's CSV export, with line numbers."""
        return read_table(self.spark, self.data_dir, "catalog_csv")

    @property
    def changes(self) -> DataFrame:
        """The catalog change feed of upserts and deletes."""
        return read_table(self.spark, self.data_dir, "catalog_changes")

    @property
    def erasure_requests(self) -> DataFrame:
        """Closed accounts whose plays must be deleted."""
        return read_table(self.spark, self.data_dir, "erasure_requests")

    @property
    def received_plays(self) -> DataFrame:
        """Plays parsed from the logs, each with its source line's ``received_at``."""
        return parse_plays(self.logs, "received_at")

    @property
    def plays(self) -> DataFrame:
        """Plays parsed from the logs."""
        return parse_plays(self.logs)

    @property
    def catalog(self) -> DataFrame:
        """The cleaned catalog."""
        return clean_catalog(self.raw_catalog)

    @property
    def edited_catalog(self) -> DataFrame:
        """The cleaned catalog with all changes applied."""
        return clean_catalog(
            get_current_records(
                apply_changes(init_change_tracking(self.raw_catalog), self.changes)
            )
        )

    @property
    def enriched(self) -> DataFrame:
        """Parsed plays enriched with catalog attributes."""
        return enrich_plays(self.plays, self.catalog)

    @property
    def listed(self) -> DataFrame:
        """Plays that match the catalog, without join fan-out; ``copies`` holds the match count."""
        return filter_matched_plays(self.plays, self.catalog)
