"""Measure the impact of title price changes on viewing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
    unix_date,
)

from watchtally.distributed.joins import lookup_join
from watchtally.functions.numbers import zero_if_null
from watchtally.operators.catalog import titles
from watchtally.operators.plays import deduplicate_by_max_duration
from watchtally.sources.workspace import stage


def find_price_changes(history: DataFrame) -> DataFrame:
    """Return the changes from one non-null price to another in a cleaned catalog history.

    If an id has duplicate listings, the lowest of their prices is used as the old price.
    """
    priced_titles = titles(history).filter(col("subscription_price").isNotNull())
    by_valid_to = priced_titles.groupBy("movie_id", col("valid_to").alias("changed_at"))
    old_prices = by_valid_to.agg(F.min("subscription_price").alias("old_price"))
    new_prices = priced_titles.select(
        "movie_id", "valid_from", "subscription_price"
    ).toDF("movie_id", "changed_at", "new_price")
    return old_prices.join(new_prices, ["movie_id", "changed_at"]).filter(
        col("old_price") != col("new_price")
    )


def price_change_impact(
    plays: DataFrame, history: DataFrame, days: int = 7
) -> DataFrame:
    """Return each price change with the title's play counts in the ``days`` before and after the change date.

    Plays are deduplicated, so ``plays`` may be a union of overlapping sources. Windows are truncated at the edges
    of the data: ``days_before`` and ``days_after`` count the days with a recorded play of any title, and play
    counts must be normalised by them before comparison.

    To avoid a range join, changes and plays are reduced to one row per title and day and summed in a sliding window.
    """
    changes = find_price_changes(history).withColumn(
        "day", col("changed_at").cast("date")
    )
    by_title_day = deduplicate_by_max_duration(plays).groupBy(
        "movie_id", col("play_date").alias("day")
    )
    daily_plays = stage(by_title_day.agg(count("*").alias("plays")), "title-days")
    title_window = Window.partitionBy("movie_id").orderBy(unix_date("day"))
    window_totals = (
        daily_plays.unionByName(
            changes.select("movie_id", "day", lit(0).alias("plays")).distinct()
        )
        .withColumn(
            "plays_before",
            zero_if_null(F.sum("plays").over(title_window.rangeBetween(-days, -1))),
        )
        .withColumn(
            "plays_after",
            zero_if_null(F.sum("plays").over(title_window.rangeBetween(1, days))),
        )
        .filter(col("plays") == 0)
    )
    offset = col("offset")
    day_coverage = (
        daily_plays.select("day")
        .distinct()
        .withColumn("offset", explode(sequence(lit(-days), lit(days))))
        .groupBy(date_sub("day", offset).alias("day"))
        .agg(
            count_if(offset < 0).alias("days_before"),
            count_if(offset > 0).alias("days_after"),
        )
    )
    impact = lookup_join(
        lookup_join(changes, window_totals, ["movie_id", "day"]),
        day_coverage,
        "day",
        "left",
    )
    return impact.fillna({"days_before": 0, "days_after": 0}).drop("day", "plays")
