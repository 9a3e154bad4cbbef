"""Daily watch time forecasts by genre."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    exp,
    explode,
    get,
    lit,
    sequence,
)

from watchtally.functions.numbers import narrow_to_long, zero_if_null
from watchtally.models.training import DEFAULT_CUTOFF
from watchtally.operators.genres import aggregate_genre_totals
from watchtally.operators.plays import get_timed_plays
from watchtally.sources.workspace import stage

# Weekly exponential decay factors for a genre's level and for the slower-changing trend and seasonality.
_LEVEL_DECAY = 0.75
_PATTERN_DECAY = 0.9
# Trend damping factor per week from the latest observed day, in either direction.
_TREND_DAMPING = 0.95


@dataclass(frozen=True)
class _PooledPattern:
    """Trend and seasonality shared by all genres. ``exposure`` is the expected decayed sum for a genre with level 1."""

    latest_day: int
    weekday_factors: list[float]
    growth: float
    exposure: float


def genre_demand_forecast(
    plays: DataFrame,
    catalog: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_days: int = 14,
) -> DataFrame:
    """Return daily forecast and actual minutes, starting at the cutoff, for every genre played before it.

    The forecast is the genre's level, exponentially smoothed over its full history, multiplied by a damped trend and
    a weekday factor. Trend and seasonality are pooled across genres because a single genre is too noisy to estimate
    them. Days with no plays at all are treated as missing data (out of range or an outage) and do not lower the level.
    """
    day = col("day")
    valid_plays = get_timed_plays(plays.filter(col("duration_minutes") > 0))
    plays_with_day = valid_plays.withColumn("day", datediff("play_date", lit(cutoff)))
    daily_totals = stage(
        aggregate_genre_totals(plays_with_day, catalog, "day").drop("plays"),
        "genre-days",
    )

    pattern = _fit_pooled_pattern(daily_totals.filter(day < 0))
    weeks = (day - pattern.latest_day) / 7
    level = F.sum(col("minutes") * _LEVEL_DECAY**-weeks) / pattern.exposure
    forecast = (
        col("level")
        * exp(pattern.growth * _damped_trend_factor(weeks))
        * get(lit(pattern.weekday_factors), day % 7)
    )
    return (
        daily_totals.filter(day < 0)
        .groupBy("genre")
        .agg(level.alias("level"))
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .join(daily_totals, ["genre", "day"], "left")
        .select(
            "genre",
            date_add(lit(cutoff), day).alias("play_date"),
            narrow_to_long(zero_if_null("minutes")).alias("actual_minutes"),
            forecast.alias("forecast_minutes"),
        )
    )


def _damped_trend_factor[Weeks](weeks: Weeks) -> Weeks:
    """Return the cumulative damped trend over ``weeks`` (a column or array), in equivalent undamped weeks."""
    return (1 - _TREND_DAMPING**weeks) / (1 - _TREND_DAMPING)


def _fit_pooled_pattern(history: DataFrame) -> _PooledPattern:
    """Fit the trend and weekday seasonality to daily totals across all genres, using only days with plays."""
    totals = (
        history.groupBy("day")
        .agg(F.sum("minutes").cast("double").alias("minutes"))
        .toArrow()
        .sort_by("day")
    )
    if not len(totals):
        return _PooledPattern(-1, [1.0] * 7, 0.0, 1.0)
    days = totals["day"].to_numpy()
    minutes = totals["minutes"].to_numpy()
    weeks_ago = (days[-1] - days) / 7
    weekdays = days % 7

    # Regress log minutes on trend and weekday. Weight by volume so that outlier dates have little influence.
    weights = _PATTERN_DECAY**weeks_ago * minutes / minutes[-1]
    design = np.column_stack(
        [np.ones(len(days)), -_damped_trend_factor(weeks_ago), np.eye(7)[weekdays]]
    )
    # Regularize towards no trend and no weekday effects.
    ridge_penalty = np.diag([0.0, 1.0, *[0.05] * 7]) * weights.max()
    _, growth, *weekday_effects = np.linalg.solve(
        design.T * weights @ design + ridge_penalty,
        design.T * weights @ np.log(minutes),
    )
    weekday_factors = np.exp(weekday_effects)
    exposure = _LEVEL_DECAY**weeks_ago @ (
        weekday_factors[weekdays] * np.exp(growth * design[:, 1])
    )
    return _PooledPattern(
        int(days[-1]), weekday_factors.tolist(), float(growth), float(exposure)
    )
