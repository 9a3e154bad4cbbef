"""Viewing reports covering genres, titles, audience and concurrency."""

from pyspark.sql import DataFrame, SparkSession

from watchtally.operators import (
    acquisition,
    audience,
    concurrency,
    genres,
    series,
    titles,
)
from watchtally.plans.inputs import Inputs


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly watch time and rank per genre from the play archive."""
    inputs = Inputs(spark, data_dir)
    return genres.genre_monthly_trend(inputs.archive, inputs.catalog)


def genre_apportioned_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watch hours per genre in the reporting period, apportioned to avoid double counting."""
    inputs = Inputs(spark, data_dir)
    return genres.genre_apportioned_hours(inputs.plays, inputs.catalog)


def top_titles_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by watch time for each catalog country."""
    inputs = Inputs(spark, data_dir)
    return titles.top_titles_per_country(inputs.archive, inputs.catalog)


def watch_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays, viewers and minutes by release year and country, with all subtotals."""
    inputs = Inputs(spark, data_dir)
    return titles.watch_time_cube(inputs.archive, inputs.catalog)


def title_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewers, repeat viewers and median play duration for every catalog title."""
    inputs = Inputs(spark, data_dir)
    return titles.title_scorecard(inputs.archive, inputs.catalog)


def trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten titles by week-over-week viewer growth."""
    return titles.trending_titles(Inputs(spark, data_dir).archive)


def price_band_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title counts and viewing metrics per subscription price band."""
    inputs = Inputs(spark, data_dir)
    return titles.price_band_engagement(inputs.archive, inputs.catalog)


def release_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays and watch time by weeks since title release."""
    inputs = Inputs(spark, data_dir)
    return titles.release_age_curve(inputs.archive, inputs.catalog)


def title_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank titles by watch time and compute their cumulative share of the total."""
    return titles.title_concentration(Inputs(spark, data_dir).archive)


def title_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute new and reactivated viewers, and their subsequent viewing, to each title."""
    return acquisition.title_acquisition(Inputs(spark, data_dir).archive)


def title_bundle_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select twenty titles by incremental viewer reach."""
    inputs = Inputs(spark, data_dir)
    return acquisition.title_bundle_reach(inputs.archive, inputs.raw_catalog)


def series_drop_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the viewers of each series episode who also watched the next episode."""
    inputs = Inputs(spark, data_dir)
    return series.series_drop_off(inputs.archive, inputs.catalog)


def viewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewing totals, active days, longest daily streak and top genre per viewer."""
    inputs = Inputs(spark, data_dir)
    return audience.viewer_profiles(inputs.archive, inputs.catalog)


def rolling_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active viewers per day over rolling 1-, 7- and 28-day windows."""
    return audience.rolling_active_viewers(Inputs(spark, data_dir).archive)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by week for each weekly cohort of new viewers."""
    return audience.cohort_retention(Inputs(spark, data_dir).archive)


def hourly_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent streams and time streamed per clock hour, for capacity planning."""
    return concurrency.hourly_concurrency(Inputs(spark, data_dir).archive)


def overlapping_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with concurrent streams, which may indicate account sharing."""
    return concurrency.overlapping_streams(Inputs(spark, data_dir).archive)
