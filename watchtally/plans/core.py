"""Final and intermediate results of the batch job, for inspecting a run."""

from pyspark.sql import DataFrame, SparkSession

from watchtally.operators import binge, catalog, enrichment, genres, plays
from watchtally.plans.inputs import Inputs
from watchtally.schemas import PLAYS


def filter_log_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the logs to ``[INFO]``, the level at which plays are logged."""
    return plays.filter_info_lines(Inputs(spark, data_dir).logs).select("value")


def extract_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four raw string fields from each ``[INFO]`` line, before casting."""
    return plays.extract_fields(Inputs(spark, data_dir).logs)


def parse_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logs into typed play records."""
    return Inputs(spark, data_dir).plays


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the catalog's price, genres and release date, and derive the release year."""
    return Inputs(spark, data_dir).catalog


def catalog_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's numeric price."""
    return Inputs(spark, data_dir).catalog.select("id", "subscription_price")


def catalog_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's genres as a comma-separated string."""
    return Inputs(spark, data_dir).catalog.select("id", "genres")


def catalog_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's cleaned release date and the year used to partition its plays."""
    return Inputs(spark, data_dir).catalog.select("id", "release_date", "year")


def enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich plays with title, genres, release year and country from the catalog."""
    return Inputs(spark, data_dir).enriched


def filter_play_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched plays within the genre ranking's reporting period."""
    inputs = Inputs(spark, data_dir)
    return enrichment.enrich_plays(
        plays.filter_by_period(inputs.plays, genres.DEFAULT_PERIOD), inputs.catalog
    )


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the plays in the reporting period into one row per play and genre."""
    return catalog.explode_genres(filter_play_period(spark, data_dir)).select(
        *PLAYS.names, "genre"
    )


def genre_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the minutes watched per genre in the reporting period."""
    inputs = Inputs(spark, data_dir)
    return genres.genre_watch_time(inputs.plays, inputs.catalog)


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten genres by watch time in the reporting period."""
    return genres.top_genres(genre_watch_time(spark, data_dir))


def play_end_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end time of each enriched play in epoch seconds."""
    return plays.with_time_columns(Inputs(spark, data_dir).enriched).select(
        *PLAYS.names, "start_s", "end_s"
    )


def play_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enriched play with the gap since the viewer's previous play and a binge flag."""
    return binge.play_gaps(Inputs(spark, data_dir).listed)


def previous_play_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enriched play with the end time of the viewer's previous play."""
    return play_gaps(spark, data_dir).select(*PLAYS.names, "prev_end_s")


def binge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count binges (short gaps between plays) per viewer, omitting viewers with none."""
    return binge.binge_counts(Inputs(spark, data_dir).listed)


def top_binge_watchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten viewers by binge count."""
    return binge.top_binge_watchers(binge_counts(spark, data_dir))


def binge_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binge metrics for a range of maximum gap thresholds."""
    return binge.binge_threshold_sweep(play_gaps(spark, data_dir))
