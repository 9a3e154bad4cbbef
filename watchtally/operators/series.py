"""Measure audience drop-off between the episodes of a series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, shiftright, when

from watchtally.distributed.joins import lookup_join, salted_lookup
from watchtally.distributed.ordered import with_lag_lead
from watchtally.operators.catalog import titles
from watchtally.operators.title_traits import episode_number, series_name
from watchtally.sources.workspace import stage


def series_drop_off(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the ``viewers`` of each watched episode of a numbered series, and how many also played the next one.

    ``next_episode`` is the next episode in the catalog, ignoring gaps in the numbering. For a finale it is
    null, as are ``went_on`` and ``carry_over``. Each play is also attributed to the previous episode, so
    two aggregations replace a self-join.
    """
    episodes = _extract_episodes(catalog)
    key = ["series", "episode"]
    episode_keys = episodes.select(key).distinct()
    range_bucket = shiftright("episode", 12)
    episode_order = stage(
        with_lag_lead(
            episode_keys,
            "series",
            key[1:],
            range_bucket,
            previous=key[1:],
            following=key[1:],
        ),
        "episodes",
    )
    attributed_episodes = posexplode(array("episode", "previous_episode")).alias(
        "is_next", "episode"
    )
    viewer_counts = (
        salted_lookup(
            plays.select("user_id", "movie_id"),
            stage(episodes.join(episode_order, key), "episodes"),
            "movie_id",
        )
        .select("series", "user_id", attributed_episodes)
        .dropna(subset="episode")
        .groupBy(*key, "user_id")
        .agg(F.min("is_next").alias("skipped"), F.max("is_next").alias("went_on"))
        .filter(col("skipped") == 0)
        .groupBy(key)
        .agg(count("*").alias("viewers"), F.sum("went_on").alias("went_on"))
    )
    n_retained = when(col("next_episode").isNotNull(), col("went_on"))
    retention_rate = (n_retained / col("viewers")).alias("carry_over")
    return viewer_counts.join(episode_order, key).select(
        *key, "next_episode", "viewers", n_retained.alias("went_on"), retention_rate
    )


def _extract_episodes(catalog: DataFrame) -> DataFrame:
    """Return the titles of each series that has a numbered episode. Unnumbered titles default to episode 1."""
    parsed_titles = titles(catalog).select(
        "movie_id", series_name().alias("series"), episode_number().alias("episode")
    )
    numbered_series = parsed_titles.dropna().select("series").distinct()
    return (
        lookup_join(parsed_titles, numbered_series, "series", "left_semi")
        .fillna({"episode": 1})
        .distinct()
    )
