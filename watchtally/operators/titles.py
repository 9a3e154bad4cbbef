"""How titles perform: rankings, scorecards and viewing by country, price and age."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    floor,
    get,
    grouping_id,
    lit,
    trunc,
    unix_date,
    when,
)

from watchtally.distributed.joins import lookup_join, salted_lookup
from watchtally.distributed.ordered import with_global_running_totals
from watchtally.distributed.ranking import median_of, ranked_histogram, top_rows_per
from watchtally.functions.numbers import (
    exact_sum,
    narrow_to_long,
    zero_if_null,
    widen_to_decimal,
)
from watchtally.functions.times import strict_date
from watchtally.operators.catalog import listings, titles
from watchtally.operators.plays import deduplicate_plays, get_timed_plays

# Price bands with their exclusive upper bounds in dollars.
PRICE_BANDS = {"under_5": 5.0, "5_to_10": 10.0, "10_to_15": 15.0, "15_up": float("inf")}


def _total_minutes() -> Column:
    return narrow_to_long(exact_sum("duration_minutes")).alias("total_minutes")


def _zero_if_unplayed(*names: str) -> dict[str, Column]:
    return {name: when(col("plays").isNull(), 0).otherwise(col(name)) for name in names}


def top_titles_per_country(
    plays: DataFrame, catalog: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` titles with the most minutes from each catalog country, a missing country included."""
    viewing = plays.groupBy("movie_id").agg(
        _total_minutes(), count_distinct("user_id").alias("viewers")
    )
    by_country = (
        titles(catalog)
        .select("movie_id", "country")
        .distinct()
        .join(viewing, "movie_id")
    )
    return top_rows_per(by_country, "country", [desc("total_minutes"), "movie_id"], k)


def watch_time_cube(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enriched plays, exact viewers and minutes by release year and country, with all subtotals.

    ``grain`` tells a subtotal from a group whose year or country is really null.
    """
    minutes = widen_to_decimal(col("duration_minutes")) * col("listings")
    per_viewer = (
        salted_lookup(
            plays.drop("played_at"), listings(catalog, "year", "country"), "movie_id"
        )
        .groupBy("year", "country", "user_id")
        .agg(F.sum("listings").alias("n"), F.sum(minutes).alias("minutes"))
    )
    grain = get(
        lit(["year_country", "year", "country", "all"]), grouping_id().cast("int")
    )
    return (
        per_viewer.cube("year", "country")
        .agg(
            grain.alias("grain"),
            F.sum("n").alias("plays"),
            count_distinct("user_id").alias("viewers"),
            narrow_to_long(F.sum("minutes")).alias("total_minutes"),
        )
        .select("grain", "year", "country", "plays", "viewers", "total_minutes")
    )


def title_scorecard(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Audience, repeat viewing and exact median watch length of every listed title, played or not."""
    # The joins below imply this filter for one branch only; stating it lets both share one shuffle.
    distinct = deduplicate_plays(plays.filter(col("movie_id").isNotNull()))
    audience = (
        distinct.groupBy("movie_id", "user_id")
        .agg(
            count("*").alias("n"),
            (F.min("played_at") < F.max("played_at")).alias("returned"),
        )
        .groupBy("movie_id")
        .agg(
            F.sum("n").alias("plays"),
            count("*").alias("viewers"),
            count_if("returned").alias("repeat_viewers"),
        )
    )
    histogram = distinct.groupBy("movie_id", "duration_minutes").agg(
        count("*").alias("occurrences")
    )
    lengths = (
        ranked_histogram(histogram, "movie_id", "duration_minutes")
        .groupBy("movie_id")
        .agg(
            narrow_to_long(
                F.sum(widen_to_decimal(col("duration_minutes")) * col("occurrences"))
            ).alias("total_minutes"),
            median_of("duration_minutes").alias("median_minutes"),
        )
    )
    return (
        titles(catalog)
        .groupBy("movie_id")
        .agg(F.min("title").alias("title"))
        .join(audience, "movie_id", "left")
        .join(lengths, "movie_id", "left")
        .withColumns(
            _zero_if_unplayed("plays", "viewers", "repeat_viewers", "total_minutes")
        )
        .withColumnRenamed("movie_id", "id")
    )


def trending_titles(plays: DataFrame, k: int = 10) -> DataFrame:
    """For each week from Monday, the ``k`` titles whose audience grew most over the week before."""
    weekly = (
        get_timed_plays(plays)
        .groupBy(trunc("play_date", "week").alias("week_start"), "movie_id")
        .agg(count_distinct("user_id").alias("viewers"))
    )
    week_before = (
        Window.partitionBy("movie_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    growth = col("viewers") - col("previous_viewers")
    growing = weekly.withColumn(
        "previous_viewers", zero_if_null(F.max("viewers").over(week_before))
    ).filter(growth > 0)
    return top_rows_per(growing, "week_start", [growth.desc(), "movie_id"], k)


def price_band_engagement(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog size and viewing per price band. A title is banded by its lowest usable price."""
    price = col("subscription_price")
    lowest = F.min(when(price >= 0, price))
    band = coalesce(
        *(when(lowest < bound, name) for name, bound in PRICE_BANDS.items()),
        lit("unknown")
    )
    banded = titles(catalog).groupBy("movie_id").agg(band.alias("price_band"))
    viewing = (
        salted_lookup(plays.drop("played_at"), banded, "movie_id")
        .groupBy("price_band")
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id").alias("viewers"),
            _total_minutes(),
        )
    )
    return (
        banded.groupBy("price_band")
        .agg(count("*").alias("titles"))
        .join(viewing, "price_band", "left")
        .withColumns(_zero_if_unplayed("plays", "viewers", "total_minutes"))
    )


def release_age_curve(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Viewing by whole weeks since a title's earliest real release date; previews have negative ages."""
    releases = (
        titles(catalog)
        .groupBy("movie_id")
        .agg(F.min(strict_date(col("release_date"))).alias("released"))
    )
    age_weeks = floor(datediff("play_date", "released") / 7).cast("int")
    by_day = get_timed_plays(plays).groupBy("movie_id", "play_date")
    daily = by_day.agg(
        count("*").alias("n"), exact_sum("duration_minutes").alias("minutes")
    )
    return (
        lookup_join(daily, releases.dropna(), "movie_id")
        .groupBy(age_weeks.alias("age_weeks"))
        .agg(
            count_distinct("movie_id").alias("titles"),
            F.sum("n").alias("plays"),
            narrow_to_long(F.sum("minutes")).alias("total_minutes"),
        )
    )


def title_concentration(plays: DataFrame) -> DataFrame:
    """All titles ranked by positive minutes, each with the share held by it and the titles above it."""
    minutes = exact_sum("duration_minutes").alias("minutes")
    totals = plays.filter(col("duration_minutes") > 0).groupBy("movie_id").agg(minutes)
    ranked = with_global_running_totals(
        totals, [desc("minutes"), "movie_id"], place=lit(1), running=col("minutes")
    )
    return ranked.select(
        "movie_id",
        narrow_to_long(col("minutes")).alias("total_minutes"),
        "place",
        (col("running").cast("double") / col("running_overall").cast("double")).alias(
            "running_share"
        ),
    )
