"""Derive a title's series, episode number and main genre from its name and genres."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
)

from watchtally.operators.catalog import titles

# "Harbour Lights 3: The Return" and "Harbour Lights" belong to the series "harbour lights".
_INSTALMENT_PATTERN = r"(?s)(?: \d+)?:.*| \d+\z"
_EPISODE_PATTERN = r"^[^:]* (\d+)(?::|\z)"


def series_name() -> Column:
    """Return the lower-cased title without its instalment number and subtitle, or null if the result is empty."""
    return nullif(
        trim(regexp_replace(lower(trim("title")), _INSTALMENT_PATTERN, "")), lit("")
    )


def episode_number() -> Column:
    """Return the number that follows the series name in the title, or null if there is none."""
    return nullif(regexp_extract(trim("title"), _EPISODE_PATTERN, 1), lit("")).try_cast(
        "int"
    )


def main_genre() -> Column:
    """Return a catalog row's first genre, unchanged, or null if it has none."""
    return nullif(regexp_extract("genres", "^[^|,]*", 0), lit(""))


def title_traits(catalog: DataFrame) -> DataFrame:
    """Return ``series`` and ``main_genre`` per ``movie_id``, taking the minimum of each if duplicate rows conflict."""
    aggregations = F.min(series_name()).alias("series"), F.min(main_genre()).alias(
        "main_genre"
    )
    return titles(catalog).groupBy("movie_id").agg(*aggregations)
