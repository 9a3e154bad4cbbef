"""Binge prediction: whether a viewer will start another play right after the current one ends."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    sin,
    when,
)

from watchtally.distributed.joins import lookup_join
from watchtally.functions.numbers import zero_if_null
from watchtally.functions.times import DAY_S, MINUTE_S, format_epoch_seconds
from watchtally.models.training import (
    DEFAULT_CUTOFF,
    cutoff_seconds,
    fit_probability,
    is_before,
)
from watchtally.operators.binge import MAX_GAP_MINUTES
from watchtally.operators.binge_paths import sequenced_plays
from watchtally.operators.plays import PLAY_COLUMNS
from watchtally.operators.title_traits import title_traits
from watchtally.sources.workspace import stage

# Groups whose continuation rates are features, each with a pseudocount that smooths its rate towards the overall rate.
_PRIOR_PLAYS = {"user_id": 10, "movie_id": 10, "series": 20}


def binge_prediction(
    plays: DataFrame, catalog: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the predicted ``probability`` and actual ``continued`` label for each play on or after the cutoff.

    Fits a logistic regression on play duration, time of day and the continuation rates of the viewer, title
    and series. Training uses only plays whose outcome was known before the cutoff.
    """
    is_label_known = is_before(cutoff) & (
        col("end_s") <= cutoff_seconds(cutoff) - MAX_GAP_MINUTES * MINUTE_S
    )
    label = when(is_label_known, col("continued").cast("int"))
    examples = stage(
        sequenced_plays(plays)
        .withColumn("label", label)
        .drop("next_movie_id", "continues"),
        "examples",
    )
    n_labeled, n_continued = examples.agg(
        count("label"), zero_if_null(F.sum("label"))
    ).first()
    overall_rate = (n_continued + 1) / (n_labeled + 2)

    title_counts = stage(
        _aggregate_title_continuation_counts(examples, catalog), "title-habits"
    )
    enriched = lookup_join(
        lookup_join(examples, title_counts, "movie_id"),
        _aggregate_continuation_counts(examples, "user_id"),
        "user_id",
    )
    features = [
        *(
            _continuation_log_odds(group_col, overall_rate)
            for group_col in _PRIOR_PLAYS
        ),
        *_play_features(),
    ]
    probability = fit_probability(
        enriched.dropna(subset="label"), features, col("label")
    )
    return (
        enriched.filter(~is_before(cutoff))
        .withColumn("played_at", format_epoch_seconds(col("start_s")))
        .select(*PLAY_COLUMNS, "continued", probability.alias("probability"))
    )


def _aggregate_continuation_counts(examples: DataFrame, group_col: str) -> DataFrame:
    """Count labeled plays (``<group_col>_n``) and continued plays (``<group_col>_yes``) per group."""
    return examples.groupBy(group_col).agg(
        count("label").alias(f"{group_col}_n"), F.sum("label").alias(f"{group_col}_yes")
    )


def _aggregate_title_continuation_counts(
    examples: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return continuation counts for each title and its series. Titles without a series are pooled."""
    title_counts = _aggregate_continuation_counts(examples, "movie_id").join(
        title_traits(catalog), "movie_id", "left"
    )
    series_counts = title_counts.groupBy("series").agg(
        F.sum("movie_id_n").alias("series_n"), F.sum("movie_id_yes").alias("series_yes")
    )
    return lookup_join(title_counts, series_counts, "series").drop(
        "series", "main_genre"
    )


def _continuation_log_odds(group_col: str, overall_rate: float) -> Column:
    """Return the group's smoothed log-odds of continuing. Training rows use leave-one-out to avoid target leakage."""
    n_plays = (
        col(f"{group_col}_n")
        - col("label").isNotNull().cast("int")
        + _PRIOR_PLAYS[group_col]
    )
    n_continued = (
        zero_if_null(f"{group_col}_yes")
        - zero_if_null("label")
        + _PRIOR_PLAYS[group_col] * overall_rate
    )
    return log(n_continued / (n_plays - n_continued))


def _play_features() -> list[Column]:
    minutes = col("duration_minutes")
    log_minutes = log1p(greatest(minutes, lit(0)))
    time_of_day_angle = 2 * math.pi * pmod(zero_if_null("end_s"), lit(DAY_S)) / DAY_S
    return [
        minutes <= 0,
        log_minutes,
        log_minutes**2,
        sin(time_of_day_angle),
        cos(time_of_day_angle),
    ]
