"""Reports on title and viewer relationships: binge paths, audience similarity and near-duplicates."""

from pyspark.sql import DataFrame, SparkSession

from watchtally.operators import binge_paths, co_viewing, duplicate_titles, lookalikes
from watchtally.plans.inputs import Inputs


def binge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each viewer's plays into binge sessions: consecutive plays separated by short gaps."""
    return binge_paths.binge_sessions(Inputs(spark, data_dir).archive)


def next_title_after_binge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five titles most often played directly after each title within a binge session."""
    return binge_paths.next_title_after_binge(Inputs(spark, data_dir).archive)


def genre_binge_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genre-to-genre transitions within binge sessions."""
    inputs = Inputs(spark, data_dir)
    return binge_paths.genre_binge_transitions(inputs.archive, inputs.catalog)


def title_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's PageRank in the binge transition graph."""
    return binge_paths.title_pagerank(Inputs(spark, data_dir).archive)


def franchise_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles into franchises using only viewing history."""
    return binge_paths.franchise_clusters(Inputs(spark, data_dir).archive)


def title_binge_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected minutes watched after starting each title, including subsequent binge plays."""
    return binge_paths.title_binge_value(Inputs(spark, data_dir).archive)


def co_watched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's ten most similar titles by Jaccard similarity of their audiences."""
    return co_viewing.co_watched_titles(Inputs(spark, data_dir).archive)


def similar_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with highly similar viewing histories, such as linked accounts or bots."""
    return lookalikes.similar_viewers(Inputs(spark, data_dir).archive)


def duplicate_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog ids that refer to the same film by fuzzy matching their titles."""
    return duplicate_titles.duplicate_title_groups(Inputs(spark, data_dir).catalog)
