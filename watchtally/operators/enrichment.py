"""Enrichment of plays with catalog attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from watchtally.distributed.joins import lookup_join, salted_lookup, stored_lookup
from watchtally.functions.numbers import zero_if_null
from watchtally.functions.times import epoch_seconds, timestamp_from_epoch
from watchtally.operators.catalog import listings, titles
from watchtally.operators.plays import get_timed_plays
from watchtally.schemas import ENRICHED_PLAYS, PLAYS
from watchtally.sources.workspace import stage

TITLE_ATTRIBUTES = ("title", "genres", "year", "country")

_SHORT_HISTORY_THRESHOLD = 8


def enrich_plays(
    plays: DataFrame,
    catalog: DataFrame,
    *extra_cols: str,
    broadcast_bytes: int | None = None,
    are_stored: bool = False
) -> DataFrame:
    """Inner join plays to the cleaned catalog on ``movie_id``, passing through ``extra_cols`` from the plays.

    Unmatched plays are dropped, and duplicate catalog ids duplicate their plays. The plays are not
    shuffled if the catalog fits within ``broadcast_bytes``; see :func:`salted_lookup`. Set ``are_stored``
    for plays read from storage to avoid collecting a large catalog on the driver; see :func:`stored_lookup`.
    """
    attributes = titles(catalog).select("movie_id", *TITLE_ATTRIBUTES)
    join_fn = stored_lookup if are_stored else salted_lookup
    joined = join_fn(plays, attributes, "movie_id", broadcast_bytes=broadcast_bytes)
    return joined.select(*ENRICHED_PLAYS.names, *extra_cols)


def filter_matched_plays(
    plays: DataFrame, catalog: DataFrame, broadcast_bytes: int | None = None
) -> DataFrame:
    """Return each play that matches the catalog once, with the number of ``copies`` enrichment would produce."""
    joined = salted_lookup(
        plays, listings(catalog), "movie_id", broadcast_bytes=broadcast_bytes
    )
    return joined.withColumnRenamed("listings", "copies")


def enrich_plays_as_of(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich plays that have a valid timestamp with the cleaned catalog record and price as of their start time."""
    versions = titles(history).select(
        "movie_id", *TITLE_ATTRIBUTES, "subscription_price", "valid_from", "valid_to"
    )
    timed_plays = get_timed_plays(plays).select(*PLAYS.names, "start_s")
    return join_validity_periods(
        timed_plays, versions, timestamp_from_epoch(col("start_s"))
    ).select(*ENRICHED_PLAYS.names, "subscription_price")


def join_validity_periods(
    df: DataFrame, periods: DataFrame, event_time: Column, are_stored: bool = False
) -> DataFrame:
    """Range join each row to the validity periods of its ``movie_id`` that contain ``event_time``.

    A period covers [``valid_from``, ``valid_to``), and a null bound is open-ended. Joining on the id alone
    would compare every play of a popular title with all of its periods. Instead, each title's timeline is
    split into equal-width buckets, one per change, and a row is compared only with periods that overlap its
    bucket. Periods expand to about two rows each on average. Titles with few changes use a single bucket.
    ``are_stored`` applies to ``df`` and has the same meaning as in :func:`enrich_plays`.
    """
    from_s = epoch_seconds(col("valid_from"))
    to_s = epoch_seconds(col("valid_to"))
    timelines = periods.groupBy("movie_id").agg(
        F.min(least(from_s, to_s)).alias("first_change_s"),
        F.max(greatest(from_s, to_s)).alias("last_change_s"),
        count("valid_from").alias("last_cell"),
    )
    timelines = stage(
        timelines.filter(col("last_cell") > _SHORT_HISTORY_THRESHOLD), "timelines"
    )
    period_buckets = sequence(
        when(from_s.isNull(), 0).otherwise(_timeline_bucket(from_s)),
        when(to_s.isNull(), zero_if_null(col("last_cell"))).otherwise(
            _timeline_bucket(to_s)
        ),
    )
    periods_with_timeline = lookup_join(periods, timelines, "movie_id", "left")
    bucketed_periods = periods_with_timeline.select(
        *periods.columns, explode(period_buckets).alias("cell")
    )
    event_bucket = _timeline_bucket(epoch_seconds(event_time)).alias("cell")
    bucketed_rows = salted_lookup(df, timelines, "movie_id", "left").select(
        *df.columns, event_bucket
    )
    join_fn = stored_lookup if are_stored else salted_lookup
    return (
        join_fn(
            bucketed_rows, stage(bucketed_periods, "period-cells"), ["movie_id", "cell"]
        )
        .filter(col("valid_from").isNull() | (col("valid_from") <= event_time))
        .filter(col("valid_to").isNull() | (event_time < col("valid_to")))
        .drop("cell")
    )


def _timeline_bucket(epoch_s: Column) -> Column:
    """Return the title's timeline bucket for ``epoch_s``, clamped to the valid range, or 0 without a timeline."""
    first_change_s = col("first_change_s")
    last_change_s = col("last_change_s")
    last_bucket = col("last_cell")
    bucket = floor(
        (epoch_s - first_change_s) / (last_change_s - first_change_s + 1) * last_bucket
    )
    return least(greatest(bucket, lit(0)), last_bucket)
