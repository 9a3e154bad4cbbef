"""Watch duration prediction at the start of a play."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct

from watchtally.distributed.joins import lookup_join
from watchtally.distributed.ranking import median_of, ranked_histogram
from watchtally.functions.numbers import zero_if_null
from watchtally.functions.times import format_epoch_seconds
from watchtally.models.training import DEFAULT_CUTOFF, is_before
from watchtally.operators.plays import PLAY_COLUMNS, deduplicate_by_max_duration
from watchtally.operators.title_traits import title_traits
from watchtally.sources.workspace import stage

# Ordered from coarsest to finest.
_LEVELS = ("main_genre", "series", "movie_id")

# Weight, in plays, of the coarser level's estimate when smoothing the next level's median.
_PRIOR_PLAYS = 2


def watch_duration_prediction(
    plays: DataFrame, catalog: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each play on or after the cutoff with ``predicted_minutes`` estimated from plays before the cutoff.

    Predictions use medians, which minimize absolute error and are robust to outliers from stuck players. Starting
    from the global median, the estimate is blended with the genre, series and title medians in turn, weighted
    by play count, so a new episode falls back to the estimate for its series.
    """
    valid_plays = deduplicate_by_max_duration(
        plays.filter(col("duration_minutes") >= 0)
    )
    title_attributes = stage(title_traits(catalog), "title-traits")
    duration_counts = (
        valid_plays.filter(is_before(cutoff))
        .groupBy("movie_id", "duration_minutes")
        .count()
    )
    medians = stage(
        _compute_group_medians(
            lookup_join(duration_counts, title_attributes, "movie_id", "left")
        ),
        "median-lengths",
    )

    global_median = estimate = zero_if_null(
        medians.filter(col("level") == "all").agg(F.max("median")).scalar()
    )
    played_titles = medians.filter(col("level") == "movie_id").select(
        col("group").try_cast("long").alias("movie_id")
    )
    title_stats = title_attributes.join(played_titles, "movie_id", "full")
    for level in _LEVELS:
        count_col = f"{level}_plays"
        median_col = f"{level}_median"
        level_stats = (
            medians.filter(col("level") == level)
            .select("group", "plays", "median")
            .toDF("group", count_col, median_col)
        )
        title_stats = lookup_join(
            title_stats.withColumn("group", col(level).cast("string")),
            level_stats,
            "group",
            "left",
        )
        estimate = (
            zero_if_null(col(count_col) * col(median_col)) + _PRIOR_PLAYS * estimate
        ) / (zero_if_null(count_col) + _PRIOR_PLAYS)
    estimates = stage(
        title_stats.select("movie_id", estimate.alias("estimate")), "title-lengths"
    )
    return (
        lookup_join(
            valid_plays.filter(~is_before(cutoff)), estimates, "movie_id", "left"
        )
        .withColumn("played_at", format_epoch_seconds(col("start_s")))
        .select(
            *PLAY_COLUMNS,
            coalesce("estimate", global_median).alias("predicted_minutes"),
        )
    )


def _compute_group_medians(duration_counts: DataFrame) -> DataFrame:
    """Compute the ``plays`` count and exact ``median`` duration per ``level`` and ``group``, and across all plays."""
    groups = {"all": lit(""), **{level: col(level).cast("string") for level in _LEVELS}}
    keys = array(
        [
            struct(lit(level).alias("level"), group.alias("group"))
            for level, group in groups.items()
        ]
    )
    histograms = (
        duration_counts.withColumn("key", explode(keys))
        .filter(col("key.group").isNotNull())
        .groupBy("key", "duration_minutes")
        .agg(F.sum("count").alias("occurrences"))
    )
    ranked = ranked_histogram(histograms, "key", "duration_minutes")
    aggregations = F.sum("occurrences").alias("plays"), median_of(
        "duration_minutes"
    ).alias("median")
    return ranked.groupBy("key").agg(*aggregations).select("key.*", "plays", "median")
