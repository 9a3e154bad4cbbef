"""Audience metrics: viewer profiles, active viewers and retention.

Windows partitioned by viewer run over one row per day or week, so their size is bounded even for skewed accounts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from watchtally.distributed.joins import lookup_join
from watchtally.functions.numbers import exact_sum, narrow_to_long, zero_if_null
from watchtally.operators.catalog import count_genre_listings
from watchtally.operators.plays import deduplicate_timed_plays, get_timed_plays

ACTIVE_WINDOWS_DAYS = (1, 7, 28)


def _get_active_days(plays: DataFrame) -> DataFrame:
    return get_timed_plays(plays).select("user_id", "play_date").distinct()


def viewer_profiles(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each viewer's totals, active days, longest streak and top genre from deduplicated timed plays."""
    per_title = (
        deduplicate_timed_plays(plays)
        .groupBy("user_id", "movie_id")
        .agg(count("*").alias("n"), exact_sum("duration_minutes").alias("minutes"))
    )
    viewer_totals = per_title.groupBy("user_id").agg(
        F.sum("n").alias("plays"),
        count("*").alias("titles"),
        narrow_to_long(F.sum("minutes")).alias("total_minutes"),
    )
    top_genres = (
        lookup_join(per_title, count_genre_listings(catalog), "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.sum("minutes").alias("minutes"))
        .groupBy("user_id")
        .agg(min_by("genre", struct(-col("minutes"), "genre")).alias("top_genre"))
    )
    return viewer_totals.join(_summarise_activity(plays), "user_id").join(
        top_genres, "user_id", "left"
    )


def _summarise_activity(plays: DataFrame) -> DataFrame:
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key = date_sub(
        "play_date",
        row_number().over(Window.partitionBy("user_id").orderBy("play_date")),
    )
    return (
        _get_active_days(plays)
        .withColumn("streak", streak_key)
        .groupBy("user_id", "streak")
        .agg(count("*").alias("days"), F.max("play_date").alias("last_day"))
        .groupBy("user_id")
        .agg(
            F.sum("days").alias("active_days"),
            F.max("last_day").alias("last_day"),
            F.max("days").alias("longest_streak"),
        )
    )


def rolling_active_viewers(
    plays: DataFrame, window_days: Sequence[int] = ACTIVE_WINDOWS_DAYS
) -> DataFrame:
    """Return exact distinct viewer counts over each trailing window, for every day with a play.

    Counting each viewer only by their most recent active day makes the counts additive. They are
    aggregated by day first, and only that small aggregate is exploded over the following dates.
    """
    max_window_days = max(window_days)
    next_active_day = lead("play_date").over(
        Window.partitionBy("user_id").orderBy("play_date")
    )
    age, viewers = col("age"), col("count")
    return (
        _get_active_days(plays)
        .withColumn(
            "latest_for",
            least(datediff(next_active_day, "play_date"), lit(max_window_days)),
        )
        .groupBy("play_date", "latest_for")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("latest_for") - 1)))
        .groupBy(date_add("play_date", age).alias("play_date"))
        .agg(
            F.min(age).alias("days_since_a_play"),
            *(
                zero_if_null(F.sum(when(age < days, viewers))).alias(f"viewers_{days}d")
                for days in window_days
            ),
        )
        .filter(col("days_since_a_play") == 0)
        .drop("days_since_a_play")
    )


def cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention for viewer cohorts defined by the week of their first play."""
    active_weeks = (
        get_timed_plays(plays)
        .select("user_id", trunc("play_date", "week").alias("week"))
        .distinct()
    )
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("viewers"))
        .withColumn(
            "cohort_size", F.max("viewers").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("viewers") / col("cohort_size"))
    )
