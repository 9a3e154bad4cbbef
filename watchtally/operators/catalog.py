"""Title catalog cleaning and compact lookup tables for joining to plays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    replace,
    split,
    substring_index,
    translate,
)

from watchtally.functions.numbers import dollar_amount

# Catalog sentinel values: the default for missing genres, the export's marker for an unknown
# release date, and that marker's replacement after cleaning.
UNKNOWN_GENRE = "Unknown"
INVALID_DATE_MARKER = "invalid-date"
INVALID_DATE = "ERROR"


def clean_catalog(
    raw_catalog: DataFrame, unknown_genre: str = UNKNOWN_GENRE
) -> DataFrame:
    """Normalise price, genres and release date, and add the release ``year``. No rows are dropped.

    Genres become a comma-separated list. The year is the substring before the date's first ``-`` and is
    not validated, so ``'ERROR'`` and ``'01/01/2019'`` pass through as year values.
    """
    release_date = replace("release_date", lit(INVALID_DATE_MARKER), lit(INVALID_DATE))
    return raw_catalog.withColumns(
        {
            "genres": coalesce(translate("genres", "|", ","), lit(unknown_genre)),
            "subscription_price": dollar_amount(col("subscription_price")),
            "release_date": release_date,
            "year": substring_index(release_date, "-", 1),
        }
    )


def has_valid_year() -> Column:
    """Return whether the cleaned year is exactly four digits, or false if it is null."""
    return coalesce(col("year").rlike(r"^\d{4}\z"), lit(False))


def titles(catalog: DataFrame) -> DataFrame:
    """Return catalog rows with a non-null ``id``, renamed to the join key ``movie_id``."""
    return catalog.filter(col("id").isNotNull()).withColumnRenamed("id", "movie_id")


def listings(catalog: DataFrame, *attributes: str) -> DataFrame:
    """Count catalog rows per ``movie_id`` and ``attributes``, as ``listings``.

    Duplicate ids fan out a join to plays. Reports multiply by this count instead of materialising those rows.
    """
    return (
        titles(catalog)
        .groupBy("movie_id", *attributes)
        .agg(count("*").alias("listings"))
    )


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode comma-separated ``genres`` into ``genre`` rows, keeping whitespace, empty values and duplicates."""
    return df.withColumn("genre", explode(split("genres", ",")))


def count_genre_listings(catalog: DataFrame, *attributes: str) -> DataFrame:
    """Count the occurrences of each genre across a title's catalog rows, as ``listings``."""
    return listings(explode_genres(catalog), "genre", *attributes)
