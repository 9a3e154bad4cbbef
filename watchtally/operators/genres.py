"""Watch time by genre."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc_nulls_last,
    greatest,
    lag,
    lit,
    lower,
    nullif,
    rank,
    trim,
    trunc,
    try_subtract,
    when,
)

from watchtally.distributed.joins import lookup_join
from watchtally.distributed.ranking import top_rows
from watchtally.functions.numbers import exact_sum, narrow_to_long
from watchtally.operators.catalog import (
    UNKNOWN_GENRE,
    explode_genres,
    count_genre_listings,
    titles,
)
from watchtally.operators.plays import (
    deduplicate_plays,
    filter_by_period,
    get_timed_plays,
)

# Default reporting year for the genre ranking.
DEFAULT_PERIOD = "2026"


def aggregate_genre_totals(
    plays: DataFrame, catalog: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate ``plays`` and exact decimal ``minutes`` by ``keys`` and genre, matching totals over enriched plays.

    Each of a title's genres is credited with the full duration. Plays are pre-aggregated by title before
    the catalog join, so even a popular title contributes only one row per key.
    """
    per_title = plays.groupBy("movie_id", *keys).agg(
        count("*").alias("plays"), exact_sum("duration_minutes").alias("minutes")
    )
    return (
        lookup_join(per_title, count_genre_listings(catalog), "movie_id")
        .groupBy(*keys, "genre")
        .agg(
            *(
                F.sum(col(name) * col("listings")).alias(name)
                for name in ("plays", "minutes")
            )
        )
    )


def genre_watch_time(
    plays: DataFrame, catalog: DataFrame, period: str | None = DEFAULT_PERIOD
) -> DataFrame:
    """Return the period's ``total_minutes`` per genre, null on 64-bit overflow. Totals can exceed actual watch time."""
    totals = aggregate_genre_totals(filter_by_period(plays, period), catalog)
    return totals.select("genre", narrow_to_long(col("minutes")).alias("total_minutes"))


def enriched_genre_watch_time(
    enriched: DataFrame, period: str | None = DEFAULT_PERIOD
) -> DataFrame:
    """Compute :func:`genre_watch_time` from plays that already include genres, such as warehouse rows."""
    total = narrow_to_long(exact_sum("duration_minutes"))
    return (
        explode_genres(filter_by_period(enriched, period))
        .groupBy("genre")
        .agg(total.alias("total_minutes"))
    )


def top_genres(watch_time: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` genres by total minutes, breaking ties by name."""
    return top_rows(watch_time, [desc_nulls_last("total_minutes"), "genre"], k)


def genre_monthly_trend(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each genre's monthly minutes, monthly rank and month-over-month change."""
    monthly_plays = get_timed_plays(plays).withColumn(
        "play_month", trunc("play_date", "month")
    )
    total = col("total_minutes")
    genre_window = Window.partitionBy("genre").orderBy("play_month")
    has_prev_month = lag("play_month").over(genre_window) == add_months(
        "play_month", -1
    )
    return (
        aggregate_genre_totals(monthly_plays, catalog, "play_month")
        .select(
            "play_month", "genre", narrow_to_long(col("minutes")).alias("total_minutes")
        )
        .withColumn(
            "month_rank",
            rank().over(Window.partitionBy("play_month").orderBy(total.desc())),
        )
        .withColumn(
            "change_minutes",
            when(has_prev_month, try_subtract(total, lag(total).over(genre_window))),
        )
    )


def genre_apportioned_hours(
    plays: DataFrame, catalog: DataFrame, period: str | None = DEFAULT_PERIOD
) -> DataFrame:
    """Apportion hours across normalised genres so that they sum to the period's actual watch time.

    Plays and catalog rows are deduplicated, and each play is split equally among its title's genres.
    """
    valid_plays = deduplicate_plays(
        filter_by_period(plays, period).filter(col("duration_minutes") > 0)
    )
    per_title = valid_plays.groupBy("movie_id").agg(
        F.sum(col("duration_minutes").cast("double")).alias("minutes")
    )
    return (
        per_title.join(_compute_genre_shares(catalog), "movie_id")
        .groupBy("genre")
        .agg((F.sum(col("minutes") / col("shared_by")) / 60).alias("hours"))
    )


def _compute_genre_shares(catalog: DataFrame) -> DataFrame:
    """Return each title's distinct trimmed, lower-case genres, with its genre count as ``shared_by``."""
    normalised_genre = nullif(lower(trim("genre")), lit(""))
    title_genres = (
        explode_genres(titles(catalog))
        .select("movie_id", normalised_genre.alias("genre"))
        .distinct()
    )
    return (
        title_genres.withColumn(
            "named", count("genre").over(Window.partitionBy("movie_id"))
        )
        .filter(col("genre").isNotNull() | (col("named") == 0))
        .select(
            "movie_id",
            coalesce("genre", lit(UNKNOWN_GENRE.lower())).alias("genre"),
            greatest("named", lit(1)).alias("shared_by"),
        )
    )
