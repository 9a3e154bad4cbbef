"""Catalog data quality checks and the impact of failures on reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    trim,
    try_divide,
    when,
)

from watchtally.distributed.joins import salted_lookup
from watchtally.functions.numbers import exact_sum, narrow_to_long, zero_if_null
from watchtally.operators.catalog import UNKNOWN_GENRE, has_valid_year, listings, titles
from watchtally.schemas import RAW_CATALOG
from watchtally.sources.files import is_malformed, split_catalog_lines


def catalog_csv_audit(lines: DataFrame) -> DataFrame:
    """Find CSV lines that are silently dropped, padded or truncated on load, each with its first ``problem``."""
    problem = (
        when(is_malformed(), "bad_id")
        .when(col("n_fields") < len(RAW_CATALOG), "too_few_fields")
        .when(col("n_fields") > len(RAW_CATALOG), "too_many_fields")
        .when(col("id").isNull(), "missing_id")
    )
    audited = split_catalog_lines(lines).select(
        "file_name", "line_no", problem.alias("problem"), "n_fields"
    )
    return audited.filter(col("problem").isNotNull())


def _row_quality_checks() -> dict[str, Column]:
    price = col("subscription_price")
    country = col("country")
    return {
        "missing_id": col("id").isNull(),
        "missing_title": col("title").isNull() | (trim("title") == ""),
        "unknown_genres": col("genres").isin(UNKNOWN_GENRE, ""),
        "bad_price": price.isNull() | (price < 0),
        "bad_year": ~has_valid_year(),
        "bad_country": country.isNull() | ~country.rlike(r"^[A-Z]{2}\z"),
    }


def catalog_quality_profile(catalog: DataFrame) -> DataFrame:
    """Return the count and share of cleaned catalog rows that fail each rule. A row can fail several rules."""
    checks = _row_quality_checks()
    per_id = (
        catalog.groupBy("id")
        .agg(
            count("*").alias("n"),
            *(
                count_if(is_violation).alias(rule)
                for rule, is_violation in checks.items()
            )
        )
        .withColumn(
            "repeated_id", when(col("id").isNotNull() & (col("n") > 1), col("n"))
        )
    )
    rules = [*checks, "repeated_id"]
    return (
        per_id.agg(*(zero_if_null(F.sum(name)).alias(name) for name in ["n", *rules]))
        .unpivot("n", rules, "rule_name", "n_rows")
        .select("rule_name", "n_rows", try_divide("n_rows", "n").alias("share"))
    )


def orphan_plays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return viewing totals for titles missing from the catalog, whose plays are dropped by enrichment."""
    return (
        salted_lookup(
            plays.drop("played_at"),
            listings(catalog).select("movie_id"),
            "movie_id",
            "left_anti",
        )
        .groupBy("movie_id")
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id").alias("viewers"),
            narrow_to_long(exact_sum("duration_minutes")).alias("total_minutes"),
        )
    )


def repeated_id_inflation(plays: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Report each duplicate id's row count, distinct versions, and the plays and minutes added by join fan-out."""
    duplicate_ids = (
        titles(raw_catalog.groupBy(RAW_CATALOG.names).count())
        .groupBy("movie_id")
        .agg(F.sum("count").alias("catalog_rows"), count("*").alias("versions"))
        .filter(col("catalog_rows") > 1)
    )
    play_totals = plays.groupBy("movie_id").agg(
        count("*").alias("plays"), exact_sum("duration_minutes").alias("minutes")
    )
    extra_rows = col("catalog_rows") - 1
    return duplicate_ids.join(play_totals, "movie_id", "left").select(
        col("movie_id").alias("id"),
        "catalog_rows",
        "versions",
        zero_if_null("plays").alias("plays"),
        (zero_if_null("plays") * extra_rows).alias("extra_plays"),
        narrow_to_long(zero_if_null("minutes") * extra_rows).alias("extra_minutes"),
    )
