"""Approximate reports that trade a small, bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from watchtally.jobs.audience_summaries import (
    read_audience_summaries,
    write_audience_summaries,
)
from watchtally.operators import sketches
from watchtally.plans.core import play_gaps
from watchtally.plans.inputs import Inputs
from watchtally.sources.workspace import create_work_folder


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers per genre and catalog country."""
    inputs = Inputs(spark, data_dir)
    return sketches.approx_genre_reach(inputs.archive, inputs.catalog)


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers per day, week, month and year from stored daily sketches."""
    path = create_work_folder(spark, "audience-summaries")
    write_audience_summaries(Inputs(spark, data_dir).archive, path)
    return sketches.approx_reach_rollup(read_audience_summaries(spark, path))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of viewers shared by each pair of genres."""
    inputs = Inputs(spark, data_dir)
    return sketches.approx_audience_overlap(inputs.archive, inputs.catalog)


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the gaps between plays by hour of day, for tuning the binge threshold."""
    return sketches.approx_gap_quantiles(play_gaps(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent accounts and titles in the logs."""
    return sketches.approx_heavy_hitters(Inputs(spark, data_dir).plays)
