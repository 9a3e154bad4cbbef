"""Churn prediction for active viewers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    log,
    log1p,
    when,
)

from watchtally.functions.numbers import zero_if_null
from watchtally.models.training import DEFAULT_CUTOFF, fit_probability
from watchtally.operators.plays import deduplicate_timed_plays
from watchtally.sources.workspace import stage

# A viewer is active if they have a play in this window before a date, and churned if they have none in the window after.
WINDOW_DAYS = 28

# Interval between training snapshots, which cover the full play history.
_SNAPSHOT_DAYS = 14


def churn_prediction(plays: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return the predicted churn probability and actual ``churned`` label for each viewer active before the cutoff."""
    snapshots = stage(build_viewer_snapshots(plays, cutoff), "churn-snapshots")
    idle_days = col("idle_days")
    recent_days = col("recent_days")
    features = [
        idle_days,
        log(idle_days),
        log(recent_days),
        log("recent_plays"),
        log1p("last_week_days"),
        log1p("earlier_days"),
        # Inactivity is a stronger churn signal for viewers who used to watch daily.
        log1p(
            (idle_days - 1) * (recent_days + col("earlier_days")) / (2 * WINDOW_DAYS)
        ),
    ]
    training_data = snapshots.filter(col("lookback") > 0)
    recency_weight = WINDOW_DAYS / col("lookback")
    probability = fit_probability(
        training_data, features, col("churned"), penalty=0.01, weight=recency_weight
    )
    return snapshots.filter(col("lookback") == 0).select(
        "user_id", "recent_plays", "churned", probability.alias("churn_probability")
    )


def build_viewer_snapshots(plays: DataFrame, cutoff: date) -> DataFrame:
    """Build each active viewer's features and churn label as of the cutoff and each ``lookback`` before it.

    Historical snapshots are limited to those whose label was known at the cutoff. Each day of activity is
    exploded only into the few snapshots whose windows contain it.
    """
    days_ago = col("days_ago")
    days_before_cutoff = datediff(lit(cutoff), "play_date")
    steps = [
        floor(days_before_cutoff / _SNAPSHOT_DAYS) - offset
        for offset in range(3 * WINDOW_DAYS // _SNAPSHOT_DAYS + 1)
    ]
    lookbacks = array(
        lit(0),
        *(when(step >= 0, WINDOW_DAYS + step * _SNAPSHOT_DAYS) for step in steps)
    )

    def days_ago_between(min_days: int, max_days: int) -> Column:
        return days_ago.between(min_days, max_days)

    return (
        deduplicate_timed_plays(plays)
        .groupBy("user_id", "play_date")
        .count()
        .withColumn("lookback", explode(lookbacks))
        .withColumn("days_ago", days_before_cutoff - col("lookback"))
        .filter(days_ago_between(1 - WINDOW_DAYS, 2 * WINDOW_DAYS))
        .groupBy("user_id", "lookback")
        .agg(
            zero_if_null(
                F.sum(when(days_ago_between(1, WINDOW_DAYS), col("count")))
            ).alias("recent_plays"),
            count_if(days_ago_between(1, WINDOW_DAYS)).alias("recent_days"),
            count_if(days_ago_between(1, 7)).alias("last_week_days"),
            count_if(days_ago > WINDOW_DAYS).alias("earlier_days"),
            F.min(when(days_ago > 0, days_ago)).alias("idle_days"),
            (F.min(days_ago) > 0).alias("churned"),
        )
        .filter(col("recent_plays") > 0)
    )
