"""Batch ETL job that builds two rankings and the warehouse from log files and the catalog CSV."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from watchtally.distributed.joins import lookup_join
from watchtally.functions.numbers import zero_if_null
from watchtally.operators.binge import MAX_GAP_MINUTES, binge_counts, top_binge_watchers
from watchtally.operators.catalog import clean_catalog, listings
from watchtally.operators.enrichment import enrich_plays, filter_matched_plays
from watchtally.operators.genres import DEFAULT_PERIOD, genre_watch_time, top_genres
from watchtally.operators.plays import parse_plays
from watchtally.sources import storage
from watchtally.sources.files import read_catalog, read_logs
from watchtally.sources.warehouse import read_warehouse, write_warehouse
from watchtally.sources.workspace import (
    release,
    get_shared_folder,
    stage,
    stage_concurrently,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageOutputs:
    """Intermediate results computed before the warehouse write. Each DataFrame is materialized to storage."""

    plays: DataFrame
    catalog: DataFrame
    genre_watch_time: DataFrame
    binge_counts: DataFrame

    def counts(self) -> DataFrame:
        """Return ``n_rows`` per ``stage``. Enriched rows are counted per title, without materializing them."""
        title_counts = lookup_join(
            self.plays.groupBy("movie_id").count(), listings(self.catalog), "movie_id"
        )
        count_specs = {
            "plays": (self.plays, count("*")),
            "catalog": (self.catalog, count("*")),
            "enriched": (
                title_counts,
                zero_if_null(F.sum(col("count") * col("listings"))),
            ),
            "genres": (self.genre_watch_time, count("*")),
            "binge_users": (self.binge_counts, count("*")),
        }
        counts = (
            df.agg(lit(name).alias("stage"), expr.alias("n_rows"))
            for name, (df, expr) in count_specs.items()
        )
        return reduce(DataFrame.unionByName, counts)


@dataclass(frozen=True)
class EtlResult:
    """Result of a successful run. Reading it does not rescan the raw files."""

    stage_counts: dict[str, int]
    top_genres: DataFrame
    top_binge_watchers: DataFrame
    warehouse: DataFrame

    def report(self) -> DataFrame:
        """Combine both rankings and the warehouse row count into one table of ``section, place, item, amount``."""
        row_count = self.warehouse.agg(
            lit(1).alias("place"), count("*").alias("n_rows")
        )
        sections = [
            _to_report_section(
                self.top_genres, "top_genres", col("genre"), "total_minutes"
            ),
            _to_report_section(
                self.top_binge_watchers,
                "top_binge_watchers",
                col("user_id"),
                "binge_count",
            ),
            _to_report_section(row_count, "warehouse", lit("rows"), "n_rows"),
        ]
        return reduce(DataFrame.unionByName, sections)


def _to_report_section(
    rows: DataFrame, name: str, item: Column, amount: str
) -> DataFrame:
    return rows.select(
        lit(name).alias("section"),
        "place",
        item.cast("string").alias("item"),
        col(amount).alias("amount"),
    )


def run_stages(
    spark: SparkSession,
    logs_path: str,
    catalog_path: str,
    *,
    period: str | None = DEFAULT_PERIOD,
    max_gap_minutes: int = MAX_GAP_MINUTES,
    broadcast_bytes: int | None = None,
) -> StageOutputs:
    """Run all stages except the warehouse write. The raw files are read and parsed exactly once.

    Plays are staged before enrichment, because enriched rows duplicate the catalog's text columns.
    """
    lines = read_logs(spark, logs_path)
    raw_catalog = read_catalog(spark, catalog_path)
    plays, catalog = stage_concurrently(
        plays=parse_plays(lines), catalog=clean_catalog(raw_catalog)
    )
    genres, binges = stage_concurrently(
        genres=genre_watch_time(plays, catalog, period),
        binges=binge_counts(
            filter_matched_plays(plays, catalog, broadcast_bytes), max_gap_minutes
        ),
    )
    return StageOutputs(
        plays=plays, catalog=catalog, genre_watch_time=genres, binge_counts=binges
    )


def run_etl(
    spark: SparkSession,
    logs_path: str,
    catalog_path: str,
    output_path: str,
    *,
    period: str | None = DEFAULT_PERIOD,
    max_gap_minutes: int = MAX_GAP_MINUTES,
    k: int = 10,
    broadcast_bytes: int | None = None,
) -> EtlResult:
    """Rank genres and binge watchers, log each stage's row count and overwrite the warehouse.

    The write runs last, so a missing input or a failed stage leaves the existing warehouse unchanged.
    Rerun the job to recover from an interrupted write. The catalog is broadcast to avoid shuffling
    the plays if it fits within ``broadcast_bytes``.
    """
    storage.validate_output_path(
        spark, output_path, logs_path, catalog_path, get_shared_folder(spark)
    )
    stages = run_stages(
        spark,
        logs_path,
        catalog_path,
        period=period,
        max_gap_minutes=max_gap_minutes,
        broadcast_bytes=broadcast_bytes,
    )
    stage_counts = dict(stages.counts().collect())
    logger.info("Rows per stage: %s", stage_counts)
    write_warehouse(
        enrich_plays(stages.plays, stages.catalog, broadcast_bytes=broadcast_bytes),
        output_path,
    )
    release(stages.plays, stages.catalog)
    logger.info("Wrote the warehouse to %s", output_path)
    return EtlResult(
        stage_counts=stage_counts,
        top_genres=top_genres(stages.genre_watch_time, k),
        top_binge_watchers=top_binge_watchers(stages.binge_counts, k),
        warehouse=read_warehouse(spark, output_path),
    )


def build_warehouse(
    spark: SparkSession, logs_path: str, catalog_path: str, output_path: str
) -> None:
    """Rebuild the warehouse from the raw files, without computing the rankings."""
    storage.validate_output_path(
        spark, output_path, logs_path, catalog_path, get_shared_folder(spark)
    )
    lines = read_logs(spark, logs_path)
    raw_catalog = read_catalog(spark, catalog_path)
    write_enriched_plays(parse_plays(lines), clean_catalog(raw_catalog), output_path)


def write_enriched_plays(
    plays: DataFrame, catalog: DataFrame, output_path: str
) -> None:
    """Overwrite the warehouse with enriched ``plays``. Inputs are read twice, so stage them to avoid recomputation."""
    plays, catalog = stage_concurrently(plays=plays, catalog=catalog)
    write_warehouse(enrich_plays(plays, catalog, are_stored=True), output_path)
    release(plays, catalog)
